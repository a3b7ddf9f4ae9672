"""Helpers for embedding vectors, as DataFrame rows and as NumPy matrices within a task."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def prepare_vectors(embeddings: DataFrame) -> DataFrame:
    """Return ``node``, ``space`` and ``vector`` for each ``vec_id`` with a valid embedding.

    Valid rows have an ID, a label and a finite, non-zero vector. Vectors share a space if they have
    the same ``label`` and dimension. Rows are deduplicated by ID, keeping the smallest by label and
    then by embedding.
    """
    embedding = F.col("embedding")
    is_finite = F.forall(embedding, lambda x: F.abs(x) < float("inf"))
    is_nonzero = F.exists(embedding, lambda x: x != 0)
    has_id_and_label = F.col("vec_id").isNotNull() & F.col("label").isNotNull()
    min_row = F.min(F.struct("label", "embedding"))
    space = F.xxhash64(min_row["label"], F.size(min_row["embedding"]))
    return (
        embeddings.filter(has_id_and_label & is_finite & is_nonzero)
        .groupBy(F.col("vec_id").cast("long").alias("node"))
        .agg(space.alias("space"), min_row["embedding"].alias("vector"))
    )


def normalize_vectors(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """L2-normalize vectors of equal dimension and return them as a float64 matrix."""
    matrix = (
        pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1).astype(np.float64)
    )
    # Scale by the largest component first to avoid overflow or underflow when squaring.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def group_by_dimension(
    rows: pa.Table | pa.RecordBatch,
) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Yield the rows and unit vectors for each ``vector`` dimension, preserving row order."""
    dimensions = pc.list_value_length(rows["vector"])
    for dimension in pc.unique(dimensions):
        group = rows.filter(pc.equal(dimensions, dimension))
        yield group, normalize_vectors(group["vector"])


def rebatch_by_key(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Rebatch rows so that no key is split across batches. The input must be sorted by ``key``."""
    pending = []
    for batch in batches:
        keys = batch[key].to_numpy()
        last_group_start = int(np.searchsorted(keys, keys[-1]))
        if last_group_start:
            yield pa.Table.from_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.Table.from_batches(pending)


def iter_group_slices(*keys: np.ndarray) -> Iterator[slice]:
    """Yield a slice for each run of consecutive rows with equal keys."""
    bounds = np.flatnonzero(np.any([key[1:] != key[:-1] for key in keys], axis=0)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *bounds.tolist(), len(keys[0])])
    )
