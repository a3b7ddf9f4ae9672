"""Exact and near-duplicate detection using weighted MinHash LSH over word shingles.

Texts whose signatures match in a band share an LSH bucket and must be compared. A bucket may hold
much of the corpus, so candidate pairs are never materialised. Instead, each bucket picks its most
central text as its leader, and buckets with the same leader form a *candidate group*. A group's
texts are sent to a task once, which verifies their exact similarity and returns one link per text.

Oversized groups are split into tiles, with the leader replicated to each. Texts connected to the
leader in their tile already share a class. Only the rest are compared with the group's other tiles.
"""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.llm.bag_minhash import (
    band_keys,
    build_shingle_bags,
    compute_signatures,
    group_similar_bags,
)
from dinwatch.llm.columns import (
    document_key,
    unique_column_name,
    text_digest,
    text_or_empty,
)
from dinwatch.llm.joins import tile_ids, assign_tiles, measured, pair_tiles
from dinwatch.llm.words import sizes_to_offsets, decode_texts, make_text_udf
from dinwatch.plans.components import connected_components
from dinwatch.plans.lineage import coalesced_checkpoint, staged

# A text's weight is its length plus this fixed overhead, which bounds the number of texts per tile.
_CHARS_PER_TEXT = 500
_MIN_TILE_CHARS = 250_000


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings: ``threshold`` is the minimum weighted Jaccard index of shingle counts.

    With the default bands, the false negative rate is 1 in 16,000 at the threshold and 1 in four
    million at 0.85. ``tile_chars`` limits how much text a task compares at a time and does not
    affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 32
    rows_per_band: int = 6
    tile_chars: int = 3_000_000


def find_duplicate_classes(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``class_id``, ``class_size`` and a ``kept`` flag for each input row.

    A class is a connected component of near duplicates. Its id is its smallest ``doc_id``, and that
    document is kept; null ids sort last and ties are broken by text digest. Identical texts always
    share a class. Null text is treated as empty, and texts without words only match exactly. Rows
    with the same id and text are one document, but each counts towards ``class_size``.
    """
    return _assign_duplicate_classes(docs, config).select(
        "document.doc_id",
        F.col("keeper.doc_id").alias("class_id"),
        "class_size",
        (F.col("document") == F.col("keeper")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one row per ``find_duplicate_classes`` class, even if that row is repeated."""
    key_col, keep_col, row_col = (
        unique_column_name(docs, stem) for stem in ("document", "stays", "row")
    )
    is_kept = F.col("document") == F.col("keeper")
    duplicates = _assign_duplicate_classes(docs, config).filter(F.col("class_size") > 1)
    row_counts = duplicates.groupBy(
        F.col("document").alias(key_col), is_kept.alias(keep_col)
    ).count()
    affected_keys = measured(
        row_counts.filter(~F.col(keep_col) | (F.col("count") > 1)).drop("count")
    )

    keyed = docs.select(F.struct("*").alias(row_col), document_key().alias(key_col))
    unaffected = keyed.join(affected_keys, key_col, "left_anti").select(row_col)
    repeated_keys = affected_keys.filter(F.col(keep_col))
    if repeated_keys.isEmpty():
        return unaffected.select(f"{row_col}.*")
    first_row = F.min_by(row_col, F.col(row_col).cast("string")).alias(row_col)
    deduplicated = (
        keyed.join(repeated_keys, key_col, "left_semi")
        .groupBy(key_col)
        .agg(first_row)
        .select(row_col)
    )
    return unaffected.union(deduplicated).select(f"{row_col}.*")


def _assign_duplicate_classes(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each row's ``document`` key, class representative (``keeper``) and ``class_size``."""
    doc_buckets = docs.select(
        document_key().alias("document"),
        (F.length(text_or_empty()) + _CHARS_PER_TEXT).alias("weight"),
        _lsh_buckets(config).alias("buckets"),
    )
    with staged(doc_buckets) as staged_buckets:
        components = connected_components(
            _find_duplicate_links(docs, _build_candidate_groups(staged_buckets), config)
        )
        members = coalesced_checkpoint(
            staged_buckets.select("document", F.col("document.digest").alias("node"))
            .join(measured(components), "node", "left")
            .select("document", F.coalesce("component", "node").alias("class"))
        )
    class_stats = members.groupBy("class").agg(
        F.min("document").alias("keeper"), F.count("*").alias("class_size")
    )
    duplicate_classes = measured(class_stats.filter(F.col("class_size") > 1))
    return members.join(duplicate_classes, "class", "left").select(
        "document",
        F.coalesce("keeper", "document").alias("keeper"),
        F.coalesce("class_size", F.lit(1)).alias("class_size"),
    )


def _lsh_buckets(config: SimilarityConfig) -> Column:
    """Return a text's LSH bucket keys, one per band, or an empty array if it has no words."""

    def compute_bucket_keys(texts: list[str]) -> pa.Array:
        bags = build_shingle_bags(texts, config.shingle_words)
        signatures = compute_signatures(bags, config.bands * config.rows_per_band)
        has_words = bags.bounds[1:] > bags.bounds[:-1]
        keys = band_keys(signatures, config.rows_per_band)[has_words]
        return pa.ListArray.from_arrays(
            sizes_to_offsets(has_words * config.bands), keys.ravel()
        )

    return make_text_udf(compute_bucket_keys, "array<long>")(text_or_empty())


def _build_candidate_groups(doc_buckets: DataFrame) -> DataFrame:
    """Return a ``(leader, member, weight)`` row for each text in each candidate group.

    Texts are identified by a 64-bit hash. On a collision, both texts are fetched and compared.
    """
    texts = doc_buckets.select(
        F.xxhash64("document.digest").alias("member"), "weight", "buckets"
    )
    entries = texts.distinct().select(
        "member", "weight", F.explode("buckets").alias("bucket")
    )
    shared_buckets = measured(
        entries.groupBy("bucket").count().filter(F.col("count") > 1)
    )
    centrality = F.sum("count").over(Window.partitionBy("member"))
    memberships = coalesced_checkpoint(
        entries.join(shared_buckets, "bucket").withColumn("count", centrality)
    )
    most_central = F.max(F.struct("count", "member"))["member"]
    leaders = measured(memberships.groupBy("bucket").agg(most_central.alias("leader")))
    group_members = memberships.join(leaders, "bucket").select(
        "leader", "member", "weight"
    )
    return coalesced_checkpoint(group_members.distinct())


def _find_duplicate_links(
    docs: DataFrame, groups: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return digest pairs ``(a, b)`` that span the near-duplicate components of each group."""
    tiling_args = ("leader", "member", F.col("weight"), _tile_capacity(groups, config))
    tiled = assign_tiles(groups, *tiling_args)
    is_leader = F.col("member") == F.col("leader")
    member_tiles = F.when(is_leader, tile_ids("n_tiles")).otherwise(F.array("tile"))
    assignments = tiled.withColumn("tile", F.explode(member_tiles))

    keyed = docs.select(
        F.xxhash64(text_digest()).alias("member"), text_or_empty().alias("text")
    )
    candidate_texts = keyed.join(
        measured(groups.select("member")), "member", "left_semi"
    )
    with staged(candidate_texts.distinct().withColumn("a", text_digest())) as texts:
        verified = coalesced_checkpoint(
            _verify_candidates(texts, assignments, ["leader", "tile"], config)
        )
        split_group_members = verified.filter((F.col("n_tiles") > 1) & ~is_leader).drop(
            "a", "b"
        )
        if not split_group_members.filter(~F.col("reaches_leader")).isEmpty():
            tile_pairs = pair_tiles(
                split_group_members, ~F.col("reaches_leader"), *tiling_args
            )
            cross_tile_links = _verify_candidates(
                texts, tile_pairs, ["leader", "tile", "probe_tile"], config
            )
            verified = verified.union(cross_tile_links)
        return coalesced_checkpoint(
            verified.filter(F.col("a") != F.col("b")).select("a", "b")
        )


def _tile_capacity(groups: DataFrame, config: SimilarityConfig) -> int:
    """Size tiles to the average shuffle partition weight, within limits, to avoid stragglers."""
    n_partitions = int(groups.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    weight_per_partition = (groups.agg(F.sum("weight")).first()[0] or 0) // n_partitions
    return min(config.tile_chars, max(weight_per_partition, _MIN_TILE_CHARS))


def _verify_candidates(
    texts: DataFrame,
    assignments: DataFrame,
    group_cols: list[str],
    config: SimilarityConfig,
) -> DataFrame:
    """Link each digest ``a`` to ``b``, the smallest in its component, grouped by ``group_cols``."""
    passthrough_cols = ["leader", "member", "weight", "n_tiles", "tile", "a"]

    def link_duplicates(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("a")
        bags = build_shingle_bags(
            list(decode_texts(rows["text"])), config.shingle_words
        )
        min_digests = rows["a"].take(group_similar_bags(bags, config.threshold))
        leader_component = min_digests.filter(
            pc.equal(rows["member"], rows["leader"])
        ).slice(0, 1)
        links = rows.select(passthrough_cols).append_column("b", min_digests)
        return links.append_column(
            "reaches_leader", pc.is_in(min_digests, leader_component)
        )

    candidates = texts.join(measured(assignments), "member")
    schema = (
        candidates.select(*passthrough_cols)
        .schema.add("b", "binary")
        .add("reaches_leader", "boolean")
    )
    return candidates.groupBy(*group_cols).applyInArrow(link_duplicates, schema)
