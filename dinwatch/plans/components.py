"""Connected components by randomised contraction (Boegeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.plans.lineage import coalesced_checkpoint, staged

# Maximum edge count for broadcasting the node mapping. File sizes would understate its memory use.
BROADCAST_EDGES = 50_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` of the edges ``(a, b)`` to a ``component``, identified by one of its nodes.

    Each iteration merges every node into the member of its neighbourhood with the lowest hash.
    Reseeding the hash each time shrinks even a long chain by a constant factor, so the number of
    iterations is logarithmic. Fully contracted components drop out immediately.

    Each step is staged as Parquet so that Spark estimates its size from the files. A checkpoint
    would inherit its plan's estimate, the product of all join input sizes. That estimate's digit
    count would triple every iteration, until computing it exhausts time and memory on even a
    small graph.
    """
    with ExitStack() as stack:

        def materialize(df: DataFrame) -> DataFrame:
            return stack.enter_context(staged(df))

        edges = materialize(edges.select("a", "b"))
        iterations = []
        while n_edges := edges.count():
            mapping = materialize(_find_min_neighbours(edges, seed=len(iterations)))
            join_hint = "broadcast" if n_edges <= BROADCAST_EDGES else "shuffle_merge"
            iterations.append((mapping, join_hint))
            edges = materialize(_contract_edges(edges, mapping.hint(join_hint)))
        if not iterations:
            return coalesced_checkpoint(edges.toDF("node", "component"))

        components, join_hint = iterations.pop()
        while iterations:
            final_labels = (
                materialize(components).toDF("component", "final").hint(join_hint)
            )
            mapping, join_hint = iterations.pop()
            components = mapping.join(final_labels, "component", "left").select(
                "node", F.coalesce("final", "component").alias("component")
            )
        return coalesced_checkpoint(components)


def _find_min_neighbours(edges: DataFrame, seed: int) -> DataFrame:
    def hashed_node(node_col: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(seed), node_col).alias("hash"),
            F.col(node_col).alias("node"),
        )

    min_endpoint = F.least(hashed_node("a"), hashed_node("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, mapping: DataFrame) -> DataFrame:
    return (
        edges.join(mapping.toDF("a", "new_a"), "a")
        .join(mapping.toDF("b", "new_b"), "b")
        .filter(F.col("new_a") != F.col("new_b"))
        .select(
            F.least("new_a", "new_b").alias("a"),
            F.greatest("new_a", "new_b").alias("b"),
        )
        .distinct()
    )
