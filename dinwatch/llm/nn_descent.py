"""Approximate nearest-neighbour graph construction with NN-descent (Dong, Charikar and Li, WWW 2011).

Each vector keeps a list of its nearest neighbours so far, initialised from the leaves of random
projection trees. Each iteration runs a *local join* that compares a vector's forward and reverse
neighbours with each other in one task, since a neighbour's neighbour is likely a neighbour.
Each iteration also adds a new tree to help the search escape local optima.

A *link* is a pair with cosine similarity at or above the threshold. A neighbour list doubles its
capacity when it fills up with links, so a discovered link is never evicted.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.llm.joins import assign_tiles, measured
from dinwatch.llm.vectors import group_by_dimension, iter_group_slices, rebatch_by_key
from dinwatch.plans.lineage import coalesced_checkpoint

_TREE_DEPTH = 40
# The search has converged when an iteration adds at most this fraction of the links found.
_CONVERGENCE_THRESHOLD = 0.005
_AUDIT_BLOCK_SIZE = 2000


@dataclass(frozen=True)
class NNDescentConfig:
    """Cosine similarity threshold and search parameters for NN-descent.

    A vector with at least ``crowded_links`` links is *crowded*. Only some links between crowded
    vectors are stored, to avoid materialising every pair in a large cluster. ``embedding_duplicates``
    accounts for the remaining links exactly, both within and between clusters.
    Recall is measured by collecting a hash sample of ``audit_vectors`` and comparing it with all vectors.
    """

    threshold: float
    neighbours: int = 8
    first_trees: int = 6
    leaf_size: int = 64
    crowded_links: int = 32
    audit_vectors: int = 2000
    target_recall: float = 0.98
    max_passes: int = 20
    seed: int = 0


@dataclass(frozen=True)
class NeighbourGraph:
    """Neighbour ``lists`` (rows of ``node``, ``neighbour``, ``cosine``) and the estimated recall.

    ``nodes`` holds the final ``n_links`` per ``node``, which was used to measure recall.
    """

    lists: DataFrame
    nodes: DataFrame
    recall: float


def build_neighbour_graph(
    vectors: DataFrame,
    descent: NNDescentConfig,
    finalise_nodes: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
) -> NeighbourGraph:
    """Run NN-descent until the link count converges and the estimated recall reaches the target.

    ``vectors`` comes from ``prepare_vectors``. Warns if the target is not met within ``max_passes``.
    ``finalise_nodes`` maps the neighbour lists and nodes to the final nodes, whose ``n_links`` includes
    the links omitted between crowded vectors. Without it, only stored links count towards recall.
    """
    vectors = coalesced_checkpoint(vectors)
    depths = _tree_depths(vectors, descent)
    true_link_counts = _count_true_links(vectors, descent)
    nodes = vectors.withColumns({"n_links": F.lit(0), "floor": F.lit(-np.inf)})
    assignments = _assign_leaves(vectors, depths, range(descent.first_trees), descent)
    edges, prev_link_count = None, None
    last_tree = descent.first_trees + descent.max_passes
    for tree in range(descent.first_trees, last_tree + 1):
        candidates = _local_join(assignments, nodes, descent)
        merged = (
            candidates
            if edges is None
            else candidates.union(edges.select(*candidates.columns))
        )
        edges = coalesced_checkpoint(_select_top_neighbours(merged, descent))
        nodes = coalesced_checkpoint(_with_list_summaries(vectors, edges))
        link_count = _count_listed_links(nodes, descent)
        converged = (
            prev_link_count is not None
            and link_count - prev_link_count <= _CONVERGENCE_THRESHOLD * link_count
        )
        if converged or tree == last_tree:
            final_nodes = (
                coalesced_checkpoint(finalise_nodes(edges, nodes))
                if finalise_nodes
                else nodes
            )
            recall = _estimate_recall(final_nodes, true_link_counts)
            if recall >= descent.target_recall:
                break
        prev_link_count = link_count
        assignments = _assign_neighbourhoods(edges, descent).union(
            _assign_leaves(vectors, depths, [tree], descent)
        )
    if recall < descent.target_recall:
        warnings.warn(
            f"the neighbour graph's recall is only {recall:.3f}", stacklevel=2
        )
    return NeighbourGraph(edges.drop("floor"), final_nodes.drop("floor"), recall)


def _tree_depths(vectors: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Return the depth that gives about ``leaf_size`` vectors per leaf, for spaces that need splitting."""
    depth = F.least(
        F.ceil(F.log2(F.count("*") / descent.leaf_size)), F.lit(_TREE_DEPTH)
    )
    depths = vectors.groupBy("space").agg(depth.cast("int").alias("depth"))
    return measured(depths.filter(F.col("depth") > 0))


def _assign_leaves(
    vectors: DataFrame,
    depths: DataFrame,
    trees: Sequence[int],
    descent: NNDescentConfig,
) -> DataFrame:
    """Assign each ``node`` to a leaf of each tree, identified by the local join key ``meeting``."""

    def find_leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in group_by_dimension(batch):
                for tree in trees:
                    rng = np.random.default_rng([descent.seed, tree])
                    sign_bits = (
                        unit_vectors
                        @ rng.standard_normal((unit_vectors.shape[1], _TREE_DEPTH))
                        > 0
                    )
                    path = sign_bits @ (1 << np.arange(_TREE_DEPTH))
                    leaf = path % (1 << rows["depth"].to_numpy().astype(np.int64))
                    leaf_ids = pa.array(leaf + (tree << _TREE_DEPTH))
                    yield rows.select(["node", "space"]).append_column("leaf", leaf_ids)

    with_depths = vectors.join(depths, "space", "left").fillna(0, ["depth"])
    leaves = with_depths.mapInArrow(find_leaves, "node long, space long, leaf long")
    return leaves.select(F.xxhash64("space", "leaf").alias("meeting"), "node")


def _assign_neighbourhoods(edges: DataFrame, descent: NNDescentConfig) -> DataFrame:
    """Assign each ``node`` to the groups (``meeting``) of its nearest forward and reverse neighbours."""
    both_directions = F.array(
        F.struct(F.col("node").alias("meeting"), F.col("neighbour").alias("node")),
        F.struct(F.col("neighbour").alias("meeting"), F.col("node").alias("node")),
    )
    nearest_first = Window.partitionBy("node").orderBy(F.desc("cosine"), "meeting")
    return (
        edges.select(F.inline(both_directions), "cosine")
        .withColumn("rank", F.row_number().over(nearest_first))
        .filter(F.col("rank") <= 2 * max(descent.neighbours, descent.crowded_links))
        .select("meeting", "node")
        .distinct()
    )


def _local_join(
    assignments: DataFrame, nodes: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Compare nodes within each group and return candidate (``node``, ``neighbour``, ``cosine``) edges."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_key(batches, "room"):
            for rows, unit_vectors in group_by_dimension(batch):
                yield _find_candidate_neighbours(rows, unit_vectors, descent)

    assignments = coalesced_checkpoint(assignments)
    tiled = assign_tiles(
        assignments, "meeting", "node", F.lit(1), 2 * descent.leaf_size
    )
    tile_members = tiled.select(F.xxhash64("meeting", "tile").alias("room"), "node")
    return (
        tile_members.join(nodes, "node")
        .repartition("room")
        .sortWithinPartitions("room", "space", "node")
        .mapInArrow(compare, "node long, neighbour long, cosine double")
    )


def _find_candidate_neighbours(
    rows: pa.Table, unit_vectors: np.ndarray, descent: NNDescentConfig
) -> pa.RecordBatch:
    """Return each vector's links and top-k neighbours per tile whose similarity exceeds its ``floor``."""
    nodes = rows["node"].to_numpy()
    cutoffs = rows["floor"].to_numpy()
    is_crowded = rows["n_links"].to_numpy() >= descent.crowded_links
    candidates = []
    for tile in iter_group_slices(rows["room"].to_numpy(), rows["space"].to_numpy()):
        cosines = unit_vectors[tile] @ unit_vectors[tile].T
        np.fill_diagonal(cosines, -np.inf)
        cosines[is_crowded[tile, None] & is_crowded[tile]] = -np.inf
        is_candidate = cosines > cutoffs[tile, None]
        if len(cosines) > descent.neighbours:
            kth_cosine = np.partition(cosines, -descent.neighbours)[
                :, [-descent.neighbours]
            ]
            is_candidate &= cosines >= np.minimum(kth_cosine, descent.threshold)
        if len(cosines) > descent.crowded_links:
            is_candidate &= ~_redundant_links(
                cosines >= descent.threshold, descent.crowded_links
            )
        node, neighbour = np.nonzero(is_candidate)
        candidates.append(
            (nodes[tile][node], nodes[tile][neighbour], cosines[node, neighbour])
        )
    return pa.record_batch(
        list(map(np.concatenate, zip(*candidates))), ["node", "neighbour", "cosine"]
    )


def _redundant_links(is_link: np.ndarray, min_degree: int) -> np.ndarray:
    """Return a mask of links whose endpoints both keep ``min_degree`` other links and share a neighbour."""
    if is_link.sum(axis=1).max() <= min_degree:
        return np.zeros_like(is_link)
    indices = np.arange(len(is_link))
    index_distances = np.where(
        is_link, np.abs(indices[:, None] - indices), len(indices)
    )
    is_kept = is_link & (
        index_distances
        <= np.partition(index_distances, min_degree - 1)[:, [min_degree - 1]]
    )
    adjacency = (is_kept | is_kept.T).astype(np.float32)
    return is_link & (adjacency == 0) & (adjacency @ adjacency > 0)


def _select_top_neighbours(
    candidates: DataFrame, descent: NNDescentConfig
) -> DataFrame:
    """Keep each node's most similar candidates. On a full list's last entry, ``floor`` is its cosine."""
    node_window = Window.partitionBy("node")
    n_links = F.count_if(F.col("cosine") >= descent.threshold).over(node_window)
    doublings = F.greatest(
        F.ceil(F.log2((n_links + 0.5) / descent.neighbours)), F.lit(0)
    )
    rank = F.row_number().over(node_window.orderBy(F.desc("cosine"), "neighbour"))
    return (
        candidates.repartition("node")
        .groupBy("node", "neighbour")
        .agg(F.max("cosine").alias("cosine"))
        .withColumn("room_left", descent.neighbours * F.pow(F.lit(2), doublings) - rank)
        .filter(F.col("room_left") >= 0)
        .withColumn("floor", F.when(F.col("room_left") == 0, F.col("cosine")))
        .withColumn("is_link", F.col("cosine") >= descent.threshold)
        .drop("room_left")
    )


def _with_list_summaries(vectors: DataFrame, edges: DataFrame) -> DataFrame:
    summaries = edges.groupBy("node").agg(
        F.count_if("is_link").alias("n_links"), F.max("floor").alias("floor")
    )
    return vectors.join(summaries, "node", "left").fillna(
        {"n_links": 0, "floor": -np.inf}
    )


def _count_true_links(vectors: DataFrame, descent: NNDescentConfig) -> dict[int, int]:
    """Count each sampled vector's links by brute force, omitting vectors with no links."""
    sample = vectors.orderBy(F.xxhash64(F.lit(descent.seed), "node")).limit(
        descent.audit_vectors
    )
    queries_by_space = {}
    for rows, unit_vectors in group_by_dimension(sample.toArrow().sort_by("space")):
        spaces, nodes = rows["space"].to_numpy(), rows["node"].to_numpy()
        queries_by_space |= {
            spaces[group.start]: (nodes[group], unit_vectors[group])
            for group in iter_group_slices(spaces)
        }

    def count_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, unit_vectors in group_by_dimension(batch.sort_by("space")):
                spaces = rows["space"].to_numpy()
                nodes = rows["node"].to_numpy()
                for block in iter_group_slices(
                    spaces, np.arange(len(nodes)) // _AUDIT_BLOCK_SIZE
                ):
                    if spaces[block.start] in queries_by_space:
                        query_nodes, query_vectors = queries_by_space[
                            spaces[block.start]
                        ]
                        is_link = (
                            query_vectors @ unit_vectors[block].T >= descent.threshold
                        )
                        n_links = (
                            is_link & (query_nodes[:, None] != nodes[block])
                        ).sum(axis=1)
                        yield pa.record_batch(
                            {"node": query_nodes, "links": n_links}
                        ).filter(n_links > 0)

    counts = vectors.mapInArrow(count_links, "node long, links long")
    return dict(counts.groupBy("node").sum("links").collect())


def _count_listed_links(nodes: DataFrame, descent: NNDescentConfig) -> int:
    """Count stored links, capped at ``crowded_links`` per node. Only used to decide when to check recall."""
    return (
        nodes.agg(F.sum(F.least("n_links", F.lit(descent.crowded_links)))).first()[0]
        or 0
    )


def _estimate_recall(nodes: DataFrame, true_link_counts: dict[int, int]) -> float:
    """Return the fraction of true links found, averaged over the sampled vectors."""
    sampled_nodes = nodes.filter(F.col("node").isin(list(true_link_counts)))
    found_counts = dict(sampled_nodes.select("node", "n_links").collect())
    recalls = [
        found_counts.get(node, 0) / count for node, count in true_link_counts.items()
    ]
    return float(np.mean(sorted(recalls))) if recalls else 1.0
