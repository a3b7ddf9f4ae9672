"""Detect credentials and distinguish live secrets from examples by how widely they are reused.

Regex rules find candidates. A value that appears under many owners has been copied from
documentation or a template, whereas a value unique to one owner may well be real. The output
contains only hashes of the values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.names import column
from dinwatch.llm.columns import bind, make_struct, text_or_empty
from dinwatch.llm.joins import measured
from dinwatch.llm.spans import find_matches, array_or_empty
from dinwatch.plans.lineage import checkpoint


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of credential.

    The value is taken from capture group ``value_group``, and values shorter than
    ``shortest_value`` are ignored. Matches of a ``certain`` rule are always reported; other
    matches are reported only if classified as live.
    """

    kind: str
    pattern: str
    value_group: int = 0
    shortest_value: int = 0
    certain: bool = False


RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([A-Za-z0-9+/_.=-]+)""",
        value_group=2,
        shortest_value=6,
        certain=True,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}", certain=True),
    SecretRule("hex", r"[0-9a-f]{24,}", certain=True),
    SecretRule(
        "vendor",
        r"(?<![\w-])(?:gh[pousr]_|glpat-|xox[abprs]-|[sr]k_live_|AIza)[\w-]{16,}",
    ),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.[\w-]{8,}+\.[\w-]{20,}"),
    SecretRule("url", r"://[^\s/:@]++:([^\s/@]++)@", value_group=1, shortest_value=6),
    SecretRule(
        "pem",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\s]{20,}+)"
        r"(?:-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
        value_group=1,
    ),
    SecretRule(
        "opaque",
        r"(?<![A-Za-z0-9+])(?=[A-Za-z+]*+[0-9])(?=[a-z0-9+]*+[A-Z])[A-Za-z0-9+]{32,}+={0,2}",
    ),
)

# Every rule requires one of these markers or a long token, so a cheap prefilter skips most texts.
_SECRET_MARKERS = (":", "=", "-----")
_LONG_TOKEN_PATTERN = r"[A-Za-z0-9+_-]{20}"
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|change_?me|your[_-]|x{5}|^password$|^123456"
)
_MIN_DISTINCT_CHARS = 5


@dataclass(frozen=True)
class ReuseThresholds:
    """Reuse thresholds for classifying a value as an example.

    A value qualifies if it has at least ``owners`` owners, or if it has multiple owners and
    appears in at least ``repositories`` repositories.
    """

    owners: int = 3
    repositories: int = 20


def scan_secrets(
    docs: DataFrame,
    repository: str,
    owner: str,
    thresholds: ReuseThresholds = ReuseThresholds(),
) -> DataFrame:
    """Return each input row's ``doc_id`` and its ``secrets``, sorted by start offset and rule.

    Each secret is a span covering the full match, with ``certain``, ``value_sha256``,
    ``n_repositories``, ``n_owners`` and a ``verdict``: ``example`` if the value is widely reused,
    else ``placeholder`` if it does not look random, else ``live``.

    ``repository`` and ``owner`` name the columns that identify a document's source. Null counts as
    a distinct name, and duplicate rows do not affect the counts. Null and empty texts have no
    secrets. Rows are keyed by a generated row ID, so ``doc_id`` may be null or duplicated.
    """
    scanned = checkpoint(
        docs.select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            column(repository).alias("repository"),
            column(owner).alias("owner"),
            _candidates(text_or_empty()).alias("candidates"),
        )
    )
    candidates = scanned.select("row", "repository", "owner", F.inline("candidates"))
    classified = candidates.join(
        measured(count_repos_and_owners(candidates), 64), "value_sha256"
    )
    classified = classified.withColumn("verdict", _classify_secret(thresholds))
    secret = F.struct(
        *("start", "rule", "kind", "end", "certain"),
        *("value_sha256", "n_repositories", "n_owners", "verdict"),
    )
    secrets_by_row = (
        classified.filter(F.col("certain") | (F.col("verdict") == "live"))
        .groupBy("row")
        .agg(F.sort_array(F.collect_list(secret)).alias("secrets"))
    )
    secrets = F.transform("secrets", lambda entry: entry.dropFields("rule"))
    return (
        scanned.select("row", "doc_id")
        .join(secrets_by_row, "row", "left")
        .select("doc_id", F.coalesce(secrets, F.array()).alias("secrets"))
    )


def count_repos_and_owners(candidates: DataFrame) -> DataFrame:
    """Return exact distinct counts of repositories and owners for each ``value_sha256``.

    Each step partially aggregates before its shuffle, so very common values do not cause skew.
    """
    sources = candidates.select("value_sha256", "owner", "repository").distinct()
    per_owner = sources.groupBy("value_sha256", "owner").count()
    return per_owner.groupBy("value_sha256").agg(
        F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    )


def _candidates(text: Column) -> Column:
    has_marker = F.exists(
        F.lit(list(_SECRET_MARKERS)), lambda marker: text.contains(marker)
    )
    candidates = F.concat(*[_find_rule_candidates(text, i) for i in range(len(RULES))])
    return array_or_empty(has_marker | text.rlike(_LONG_TOKEN_PATTERN), candidates)


def _find_rule_candidates(text: Column, rule_index: int) -> Column:
    rule = RULES[rule_index]

    def build_candidate(match: Column, value: Column) -> Column:
        candidate = make_struct(
            rule=F.lit(rule_index),
            kind=F.lit(rule.kind),
            start=match["start"],
            end=match["end"],
            certain=F.lit(rule.certain),
            value_sha256=F.sha2(value, 256),
            looks_random=_looks_random(value),
        )
        return F.when(F.length(value) >= rule.shortest_value, candidate)

    def extract_candidate(match: Column) -> Column:
        value = F.regexp_extract(match["value"], rule.pattern, rule.value_group)
        return bind(value, lambda bound: build_candidate(match, bound))

    return F.array_compact(
        F.transform(find_matches(text, rule.pattern), extract_candidate)
    )


def _looks_random(value: Column) -> Column:
    has_enough_distinct_chars = (
        F.size(F.array_distinct(F.split(value, ""))) >= _MIN_DISTINCT_CHARS
    )
    return has_enough_distinct_chars & ~value.rlike(_PLACEHOLDER_PATTERN)


def _classify_secret(thresholds: ReuseThresholds) -> Column:
    owners = F.col("n_owners")
    repos = F.col("n_repositories")
    is_example = (owners >= thresholds.owners) | (
        (owners > 1) & (repos >= thresholds.repositories)
    )
    is_placeholder = ~F.col("looks_random")
    return (
        F.when(is_example, "example")
        .when(is_placeholder, "placeholder")
        .otherwise("live")
    )
