"""Group near-duplicate embeddings by the connected components of a neighbour graph's links."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from dinwatch.llm.joins import assign_tiles, measured, pair_tiles
from dinwatch.llm.nn_descent import NNDescentConfig, build_neighbour_graph
from dinwatch.llm.vectors import group_by_dimension, prepare_vectors, normalize_vectors
from dinwatch.plans.components import connected_components
from dinwatch.plans.lineage import coalesced_checkpoint

TILE_VECTORS = 2000

_ROUNDING_MARGIN = 1e-9


def embedding_duplicates(embeddings: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Find near-duplicates in a DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.

    Returns one row per input row, with ``vec_id``, ``n_links`` (links to other vectors),
    ``component_id`` (the smallest id in its connected component), ``kept`` (whether it has that id)
    and the search's audited ``recall``. The search may miss links, but never for a vector in a
    dense component, and every reported link is exact.

    Only vectors with the same label and dimension are compared. A row has no links if its id,
    label or vector is null, or if the vector is empty, zero or has a null or non-finite element.
    Rows that share an id are treated as one vector and get the same result.
    """
    complete_groups = partial(_complete_groups, descent=descent)
    graph = build_neighbour_graph(prepare_vectors(embeddings), descent, complete_groups)
    results = graph.nodes.withColumnRenamed("node", "vec_id")
    component_id = F.coalesce("component_id", "vec_id")
    return (
        embeddings.select(F.col("vec_id").cast("long"))
        .join(measured(results), "vec_id", "left")
        .select(
            "vec_id",
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
            F.lit(graph.recall).alias("recall"),
        )
    )


def _complete_groups(
    lists: DataFrame, nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compute ``n_links`` and ``component_id`` for each linked ``node``.

    Includes links missing from the truncated neighbour lists of dense components.
    """
    links = lists.filter(F.col("is_link") & (F.col("node") < F.col("neighbour")))
    components = connected_components(links.select("node", "neighbour").toDF("a", "b"))
    members = _merge_components(
        nodes.withColumn("component", F.col("node")), components, descent
    )
    if not members.filter("is_crowded").isEmpty():
        merges = connected_components(
            _find_dense_component_links(members, descent.threshold)
        )
        if not merges.isEmpty():
            members = _merge_components(members, measured(merges), descent)
        dense_link_counts = _count_all_links(
            members.filter("is_crowded"), descent.threshold
        )
        members = members.join(dense_link_counts, "node", "left").withColumn(
            "n_links", F.coalesce("all_links", "n_links")
        )
    return members.filter(F.col("n_links") > 0).select(
        "node", "n_links", "component_id"
    )


def _merge_components(
    nodes: DataFrame, merges: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Relabel merged components, add ``component_id`` and flag dense ones as ``is_crowded``."""
    component = F.coalesce("merged", "component").alias("component")
    joined = nodes.join(merges.toDF("component", "merged"), "component", "left")
    members = coalesced_checkpoint(
        joined.select("node", "space", "vector", "n_links", component)
    )
    linked = members.filter(F.col("n_links") > 0)
    summaries = linked.groupBy("component").agg(
        F.min("node").alias("component_id"),
        (F.max("n_links") >= descent.crowded_links).alias("is_crowded"),
    )
    return members.join(measured(summaries), "component", "left").fillna(
        {"is_crowded": False}
    )


def _find_dense_component_links(members: DataFrame, threshold: float) -> DataFrame:
    """Find all linked pairs of components ``(a, b)`` where ``a`` is dense."""

    def find_links(tile_pair: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(tile_pair["vector"])
        is_probe = tile_pair["probing"].to_numpy()
        has_link = (
            unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= threshold
        ).any(axis=1)
        linked_ids = np.unique(tile_pair["home"].to_numpy()[is_probe][has_link])
        return pa.table(
            {
                "a": np.full_like(linked_ids, tile_pair["component"][0].as_py()),
                "b": linked_ids,
            }
        )

    dense_members = coalesced_checkpoint(
        _with_centre_cosines(members.filter("is_crowded"))
    )
    targets = dense_members.select(
        "component", F.col("component").alias("home"), "node", "vector"
    )
    candidates = _find_link_candidates(members, dense_members, threshold)
    combined = coalesced_checkpoint(targets.unionByName(candidates))
    tile_pairs = _group_by_tile_pair(
        combined, "component", F.col("home") != F.col("component")
    )
    return tile_pairs.applyInArrow(find_links, "a long, b long")


def _find_link_candidates(
    members: DataFrame, dense_members: DataFrame, threshold: float
) -> DataFrame:
    """Find vectors in other components (``home``) that may link to each dense ``component``.

    By the triangle inequality, a candidate's angle to the centre is at most the component's angular
    radius plus the threshold angle. A pair of dense components only needs checking in one direction.
    """

    def find_candidates(tile_pair: pa.Table) -> pa.Table:
        unit_vectors = normalize_vectors(tile_pair["vector"])
        is_probe = tile_pair["probing"].to_numpy()
        components = tile_pair["home"].to_numpy()
        is_dense = tile_pair["is_crowded"].to_numpy()
        is_near = (
            unit_vectors[is_probe] @ unit_vectors[~is_probe].T
            >= tile_pair["reach"].to_numpy()[is_probe, None]
        )
        is_near &= ~is_dense[~is_probe] | (
            components[is_probe, None] < components[~is_probe]
        )
        centre_idx, candidate_idx = np.nonzero(is_near)
        candidates = tile_pair.select(["home", "node"]).take(
            np.flatnonzero(~is_probe)[candidate_idx]
        )
        return candidates.append_column(
            "component", pa.array(components[is_probe][centre_idx])
        )

    radius = F.acos(F.greatest(F.min("cosine") - _ROUNDING_MARGIN, F.lit(-1.0)))
    min_cosine = (
        F.cos(F.least(radius + math.acos(threshold), F.pi())) - _ROUNDING_MARGIN
    )
    centres = dense_members.groupBy("component").agg(
        _centre_value("node"), min_cosine.alias("reach")
    )
    annotated = members.withColumnRenamed("component", "home").join(
        measured(centres.select("node", "reach")), "node", "left"
    )
    tile_pairs = _group_by_tile_pair(annotated, "space", F.col("reach").isNotNull())
    candidates = tile_pairs.applyInArrow(
        find_candidates, "home long, node long, component long"
    )
    return members.select("node", "vector").join(measured(candidates), "node")


def _count_all_links(members: DataFrame, threshold: float) -> DataFrame:
    """Count each node's links as ``all_links`` without materializing them.

    Used for components with incomplete neighbour lists. Vectors within half the threshold angle of
    the component's highest-degree node form its core. The core is a clique, so only the remaining
    vectors have to be compared, tile by tile.
    """
    in_core = F.col("cosine") >= math.cos(math.acos(threshold) / 2) + _ROUNDING_MARGIN
    annotated = coalesced_checkpoint(
        _with_centre_cosines(members).withColumn("in_core", in_core)
    )
    core_members = annotated.filter("in_core")
    core_links = core_members.groupBy("component").agg(
        (F.count("*") - 1).alias("links")
    )
    core_counts = core_members.join(measured(core_links), "component").select(
        "node", "links"
    )

    def count_links(tile_pair: pa.Table) -> pa.Table:
        nodes = tile_pair["node"].to_numpy()
        unit_vectors = normalize_vectors(tile_pair["vector"])
        is_probe = tile_pair["probing"].to_numpy()
        in_core = tile_pair["in_core"].to_numpy()
        is_link = unit_vectors[is_probe] @ unit_vectors[~is_probe].T >= threshold
        is_link &= nodes[is_probe, None] != nodes[~is_probe]
        link_counts = np.zeros(len(nodes), np.int64)
        link_counts[is_probe] = is_link.sum(axis=1)
        link_counts[~is_probe] = is_link.sum(axis=0) * in_core[~is_probe]
        return pa.table({"node": nodes, "links": link_counts})

    tile_pairs = _group_by_tile_pair(annotated, "component", ~F.col("in_core"))
    pairwise_counts = tile_pairs.applyInArrow(count_links, "node long, links long")
    return (
        core_counts.union(pairwise_counts)
        .groupBy("node")
        .agg(F.sum("links").alias("all_links"))
    )


def _group_by_tile_pair(
    rows: DataFrame, group_col: str, is_probe: Column
) -> GroupedData:
    """Group rows into bounded tile pairs that pair each probe with every vector in its group."""
    tile_args = (group_col, "node", F.lit(1), TILE_VECTORS)
    tile_pairs = pair_tiles(assign_tiles(rows, *tile_args), is_probe, *tile_args)
    return tile_pairs.groupBy(group_col, "tile", "probe_tile")


def _with_centre_cosines(members: DataFrame) -> DataFrame:
    projected = members.select("component", "node", "n_links", "vector")

    def compute_cosines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in group_by_dimension(batch):
                cosines = (unit_vectors * normalize_vectors(rows["centre"])).sum(axis=1)
                yield rows.drop_columns("centre").append_column(
                    "cosine", pa.array(cosines)
                )

    centres = (
        members.groupBy("component")
        .agg(_centre_value("vector"))
        .toDF("component", "centre")
    )
    schema = projected.withColumn("cosine", F.lit(None).cast("double")).schema
    with_centres = projected.join(measured(centres, F.size("centre") * 8), "component")
    return with_centres.mapInArrow(compute_cosines, schema)


def _centre_value(col_name: str) -> Column:
    """Return the column's value for a component's centre, its highest-degree node."""
    return F.max_by(col_name, F.struct("n_links", "node")).alias(col_name)
