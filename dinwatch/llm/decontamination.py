"""Detect documents that contain exact or approximate matches of benchmark items."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.llm.columns import unique_column_name, text_digest, text_or_empty
from dinwatch.llm.edit_search import ItemIndex, Leak
from dinwatch.llm.joins import measured
from dinwatch.llm.words import make_text_udf
from dinwatch.plans.lineage import checkpoint

_LEAK = "struct<item_id: long, distance: long, start: long, end: long>"
_HITS = f"array<struct<leak: {_LEAK}, is_short_quote: boolean>>"
_BYTES_PER_HIT = 72


@dataclass(frozen=True)
class MatchConfig:
    """Match tolerance and block size for benchmark searches.

    Up to ``error_rate`` of an item's words may be substituted, inserted or deleted. Case,
    punctuation and whitespace are ignored. An item shorter than ``min_words`` must match exactly.
    Since it may be a common phrase, it counts as a leak only if it makes up the whole document,
    and as a *short quote* otherwise.
    """

    error_rate: float = 0.25
    min_words: int = 6
    block_chars: int = 4_000_000

    def __post_init__(self) -> None:
        if not 0 <= self.error_rate < 1:
            raise ValueError("error_rate must be at least 0 and below 1")


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add ``leaks``: each match's ``distance``, ``start`` and ``end``, sorted by ``item_id``.

    ``short_quotes`` has the same schema and lists short items found inside a longer text.

    The benchmark needs ``item_id`` and ``text`` columns. Items without words match nothing, rows
    are deduplicated, and an id may be null or have several texts. Matching depends only on a
    document's text; null and empty texts have no leaks.

    The benchmark is searched in blocks of about ``block_chars``, which limits how much is collected
    or sent to a task at once. Each block scans the documents once. A single block needs no shuffle.
    """
    items = benchmark.select(
        F.col("item_id").cast("long"), text_or_empty().alias("text")
    ).distinct()
    n_blocks = (
        items.agg(F.sum(F.length("text"))).first()[0] or 0
    ) // config.block_chars + 1

    def search_block(block: int) -> Column:
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        return _search_index(
            ItemIndex(block_items.collect(), config.error_rate, config.min_words)
        )

    digest_col = unique_column_name(docs, "digest")
    hits_col = unique_column_name(docs, "found")
    if n_blocks == 1:
        return _split_hits(
            docs.withColumn(hits_col, F.array_distinct(search_block(0))), hits_col
        )

    scans = (
        docs.select(text_digest(), F.explode(search_block(block)))
        for block in range(n_blocks)
    )
    hits = reduce(DataFrame.union, map(checkpoint, scans)).toDF(digest_col, hits_col)
    hits_by_digest = hits.groupBy(digest_col).agg(
        F.collect_set(hits_col).alias(hits_col)
    )
    lookup = measured(hits_by_digest, F.size(hits_col) * _BYTES_PER_HIT)
    docs_with_hits = docs.withColumn(digest_col, text_digest()).join(
        lookup, digest_col, "left"
    )
    return _split_hits(docs_with_hits.drop(digest_col), hits_col)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    drop_short_quotes: bool = False,
) -> DataFrame:
    """Drop documents in which ``find_leaks`` finds a leak or, optionally, a short quote."""
    annotated = find_leaks(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, config
    )
    matches = F.concat("leaks", "short_quotes") if drop_short_quotes else F.col("leaks")
    return annotated.filter(F.size(matches) == 0).select("row.*")


def _split_hits(docs: DataFrame, hits_col: str) -> DataFrame:
    hits = F.sort_array(F.coalesce(F.col(hits_col), F.array()))
    leaks = F.filter(hits, lambda hit: ~hit["is_short_quote"])["leak"]
    short_quotes = F.filter(hits, lambda hit: hit["is_short_quote"])["leak"]
    return docs.withColumns({"leaks": leaks, "short_quotes": short_quotes}).drop(
        hits_col
    )


def _search_index(index: ItemIndex) -> Column:
    leak_type = pa.struct([(field, pa.int64()) for field in Leak._fields])
    hits_type = pa.list_(
        pa.struct([("leak", leak_type), ("is_short_quote", pa.bool_())])
    )
    return make_text_udf(lambda texts: pa.array(index.hits(texts), hits_type), _HITS)(
        text_or_empty()
    )
