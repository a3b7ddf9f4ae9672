"""Test neighbour-graph clustering against a brute-force pairwise comparison."""

import numpy as np
import pyarrow as pa
import pytest

from dinwatch.llm import embedding_duplicates as module
from dinwatch.llm.embedding_duplicates import embedding_duplicates
from dinwatch.llm.nn_descent import (
    NNDescentConfig,
    _redundant_links,
    build_neighbour_graph,
)
from dinwatch.llm.vectors import prepare_vectors, rebatch_by_key
from tests.builders import INF, NAN, table
from tests.llm.corpora import find_connected_components, with_conflicting_columns

SCHEMA = "vec_id long, embedding array<double>, label int"


def generate_clusters(cluster_specs, seed=0, dim=24):
    rng = np.random.default_rng(seed)
    clusters = [
        rng.normal(rng.normal(size=dim), std, (n, dim)) for n, std in cluster_specs
    ]
    return rng.permutation(np.concatenate(clusters))


def exact_adjacency_matrix(vectors, labels):
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    return adjacency & ~np.eye(len(vectors), dtype=bool)


def make_embeddings_df(spark, vectors, labels):
    return table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )


def make_vectors_across_root_splits(offsets, trees, dim=64):
    """Return points on a line that the first `trees` trees each split at offset 0 at the root."""
    normals = [
        np.random.default_rng([0, n]).standard_normal((dim, 40))[:, 0]
        for n in range(trees)
    ]
    axes = np.linalg.svd(normals)[2]
    return axes[-1] + np.outer(offsets, axes[0])


def test_clusters_and_link_counts_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_VECTORS", 40)
    large_clusters = [(200, 0.02), (150, 0.17), (100, 0), (40, 0.1), (24, 0.25)]
    vectors = generate_clusters(large_clusters + [(3, 0.2)] * 60 + [(1, 0)] * 300)
    labels = np.arange(len(vectors)) % 2
    adjacency = exact_adjacency_matrix(vectors, labels)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = embedding_duplicates(
        make_embeddings_df(spark, vectors, labels), NNDescentConfig(0.93)
    ).collect()
    assert sorted(rows) == [
        (n, adjacency[n].sum(), min_id, n == min_id, 1)
        for n, min_id in components.items()
    ]


def test_merges_linked_clusters_split_by_every_tree(spark, monkeypatch):
    monkeypatch.setattr(module, "TILE_VECTORS", 30)
    linked = [-0.1] * 40 + [0.1] * 40
    disconnected = [-0.3] * 40 + [0.3] * 40
    bridged = [*disconnected, 0.01]
    linked_at_boundary = [-0.5] * 40 + [-0.15, 0.15] + [0.5] * 40
    with_outlier = [-0.1] * 80 + [0.1]
    cases = [linked, disconnected, bridged, linked_at_boundary, with_outlier]
    vectors = make_vectors_across_root_splits(np.concatenate(cases), trees=30)
    labels = np.repeat(np.arange(len(cases)), list(map(len, cases)))
    adjacency = exact_adjacency_matrix(vectors, labels)
    components = find_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    rows = embedding_duplicates(
        make_embeddings_df(spark, vectors, labels), NNDescentConfig(0.93)
    ).collect()
    assert (sum(row.kept for row in rows), sum(row.n_links for row in rows)) == (
        6,
        adjacency.sum(),
    )
    assert sorted(rows) == [
        (n, adjacency[n].sum(), min_id, n == min_id, 1)
        for n, min_id in components.items()
    ]


def test_nn_descent_improves_recall_and_reports_it_accurately(spark):
    vectors = generate_clusters([(2, 0.25)] * 500 + [(20, 0.2)] * 10)
    labels = np.zeros(len(vectors), int)
    true_counts = exact_adjacency_matrix(vectors, labels).sum(axis=1)
    prepared_vectors = prepare_vectors(make_embeddings_df(spark, vectors, labels))

    def compute_recall(graph):
        counts = np.array(
            [row.n_links for row in graph.nodes.orderBy("node").collect()]
        )
        return np.mean(counts[true_counts > 0] / true_counts[true_counts > 0])

    with pytest.warns(UserWarning, match="recall"):
        initial = build_neighbour_graph(
            prepared_vectors, NNDescentConfig(0.93, first_trees=1, max_passes=0)
        )
    refined = build_neighbour_graph(
        prepared_vectors, NNDescentConfig(0.93, first_trees=1)
    )
    assert (
        initial.recall == pytest.approx(compute_recall(initial))
        and initial.recall < 0.7
    )
    assert (
        refined.recall == pytest.approx(compute_recall(refined))
        and refined.recall >= 0.98
    )
    assert refined.lists.groupBy("node").count().agg({"count": "max"}).first()[0] > 16


def test_recall_counts_all_links_and_prevents_early_stopping(spark):
    vectors = make_vectors_across_root_splits([-0.1] * 32 + [0.1] * 132, trees=7)
    embeddings = make_embeddings_df(spark, vectors, (np.arange(164) >= 64).astype(int))
    rows = embedding_duplicates(
        embeddings, NNDescentConfig(0.93, leaf_size=32)
    ).collect()
    assert {(row.n_links, row.recall) for row in rows} == {(63, 1), (99, 1)}
    with pytest.warns(UserWarning, match="recall"):
        unrefined_df = embedding_duplicates(
            embeddings, NNDescentConfig(0.93, leaf_size=32, max_passes=0)
        )
    assert unrefined_df.first().recall == pytest.approx((64 * 31 / 63 + 100) / 164)


def test_link_pruning_preserves_bridge_between_dense_clusters():
    in_first_cluster = np.arange(120) < 60
    adjacency = (in_first_cluster[:, None] == in_first_cluster) & ~np.eye(
        120, dtype=bool
    )
    adjacency[0, 119] = adjacency[119, 0] = True
    pruned = adjacency & ~_redundant_links(adjacency, 32)
    assert pruned[0, 119] and (pruned == pruned.T).all()
    assert pruned.sum(axis=1).min() >= 32 and pruned.sum() < 0.7 * adjacency.sum()


def test_handles_edge_case_rows(spark):
    invalid_vectors = [None, [], [0.0, 0.0], [1.0, None], [1.0, NAN], [INF, 1.0]]
    rows = [(n, vector, 1) for n, vector in enumerate(invalid_vectors * 2, 10)]
    rows += [
        (1, [1.0, 1.0], 1),
        (1, [1.0, 1.0], 1),
        (2, [1e300, 1e300], 1),
        (3, [1e-300] * 2, 1),
    ]
    rows += [
        (4, [1.0, 1.0], 2),
        (5, [1.0, 1.0], None),
        (6, [1.0, 1.0], None),
        (7, [1.0] * 3, 1),
    ]
    rows += [(None, [1.0, 1.0], 1)]
    result = embedding_duplicates(
        with_conflicting_columns(table(spark, rows, SCHEMA)), NNDescentConfig(0.93)
    )
    assert [row[:4] for row in result.orderBy("vec_id").collect()] == [
        (None, 0, None, True),
        *[(n, 2, 1, n == 1) for n in (1, 1, 2, 3)],
        *[(n, 0, n, True) for n in (4, 5, 6, 7, *range(10, 22))],
    ]


def test_handles_empty_input(spark):
    assert (
        embedding_duplicates(table(spark, [], SCHEMA), NNDescentConfig(0.93)).collect()
        == []
    )


def test_rebatching_keeps_each_key_in_one_batch():
    batches = [
        pa.record_batch({"key": keys}) for keys in ([1, 2], [2, 2], [2, 3], [4], [4, 5])
    ]
    batch_keys = [
        batch["key"].to_pylist() for batch in rebatch_by_key(iter(batches), "key")
    ]
    assert batch_keys == [[1], [2, 2, 2, 2], [3, 4, 4], [5]]
