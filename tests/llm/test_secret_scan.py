"""Test secret spans against Python regexes, and check ownership-based classification.

All credentials in these tests are fake.
"""

import hashlib
import random
import re

from dinwatch.llm.queries import secret_findings
from dinwatch.llm.secret_scan import scan_secrets
from tests.builders import table
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    uses_python_worker,
    read_sample_rows,
    with_conflicting_columns,
)

REPO_DOCUMENTS_SCHEMA = "doc_id long, text string, repo string, account string"
ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
REFERENCE_RULES = (
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
)
FRAGMENTS = [
    *(
        "token",
        "Api_Key",
        "PASSWD",
        "ſecret",
        "=",
        "=",
        ": ",
        " ",
        '"',
        "'",
        "\n",
        "😀",
        "abc",
        "x",
    ),
    *("AKIA", "AKIA" + "Q7" * 7, "Z", "0f1e2d3c4b5a", "0f1e2d3c4b5a69788796a5b"),
]


def reference_spans(text):
    matches = sorted(
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, pattern, group, min_length) in enumerate(REFERENCE_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    )
    return [f"{kind}:{start}:{end}" for start, _, kind, end in matches]


def run_secret_scan(spark, rows):
    docs = with_conflicting_columns(table(spark, rows, REPO_DOCUMENTS_SCHEMA))
    return scan_secrets(docs, repository="repo", owner="account")


def test_base_spans_match_reference_regexes(spark, tmp_path):
    rng = random.Random(0)
    texts = ["".join(rng.choices(FRAGMENTS, k=25)) for _ in range(2000)]
    texts += [row["text"] for row in read_sample_rows("documents")]
    texts += [None, "", "token=token: abcdefg", "a" * 300_000, "token=abcdef " * 20_000]
    docs = table(
        spark,
        [(n, text, None, None, 0) for n, text in enumerate(texts)],
        DOCUMENTS_SCHEMA,
    )
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    findings = secret_findings(spark, str(tmp_path))
    rows = findings.orderBy("doc_id").collect()
    for row, text in zip(rows, texts, strict=True):
        spans = reference_spans(text)
        assert (
            row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        ), text
        assert row[1:4] == tuple(
            sum(s.startswith(r[0]) for s in spans) for r in REFERENCE_RULES
        )
        assert set(spans) <= set(row.spans.split(","))
    assert all(
        sum(row[col_index] for row in rows[:2000]) > 50 for col_index in (1, 2, 3)
    )
    assert not uses_python_worker(findings)


def test_owner_count_distinguishes_examples_from_live_credentials(spark):
    shared_secret = "password=Zq81mWx7"
    private_secret = "password=Kp35tRv9"
    vendor_token = "ghp_" + "aB3dE6gH9jK2mN5p"
    rows = [
        (n, f"{shared_secret} {vendor_token}", "docs", owner)
        for n, owner in enumerate(["a", "b", None])
    ]
    rows += [(10 + n, private_secret, f"service{n}", "a") for n in range(30)] * 2
    rows += [(50, "secret: changeme", "x", "c"), (51, vendor_token + "q", "x", "c")]
    findings = {
        row.doc_id: [
            (s.kind, s.n_repositories, s.n_owners, s.verdict) for s in row.secrets
        ]
        for row in run_secret_scan(spark, rows).collect()
    }
    assert findings[0] == [("assign", 3, 3, "example")]
    assert findings[10] == [("assign", 30, 1, "live")]
    assert findings[50] == [("assign", 1, 1, "placeholder")]
    assert findings[51] == [("vendor", 1, 1, "live")]


def test_detects_other_secret_kinds_and_handles_edge_case_rows(spark):
    texts = {
        "url": "db://admin:Xk29fjq0@example.invalid",
        "jwt": "eyJ" + "abcdefghij.klmnopqrst.uvwxyz-abcdefghij-klmnop",
        "pem": "-----BEGIN " + "PRIVATE KEY-----\nbWFkZSB1cCBmb3IgYSB0ZXN0\n",
        "opaque": "Zx9Qm2Lp7Rt4Vw1Yb8Nc5Hd3Jf6Kg0Sa",
    }
    rows = [
        (None, text, None, None)
        for text in [*texts.values(), None, None, "plain: words"]
    ]
    kinds = [
        [secret.kind for secret in row.secrets]
        for row in run_secret_scan(spark, rows).collect()
    ]
    assert sorted(kinds) == [[], [], [], *([kind] for kind in sorted(texts))]
    assert run_secret_scan(spark, []).collect() == []
