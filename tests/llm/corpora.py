"""Small test corpora. All text is synthetic, generated from random syllables."""

from __future__ import annotations

import os
import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.builders import table
from tests.comparing import data_dir

SAMPLE_DIR = data_dir("sf0.01")
DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "en": ("th", "ing", "er", "an", "wh", "ly", "ed", "sh", "ou", "ck"),
    "de": ("sch", "ung", "keit", "ä", "ver", "ge", "tz", "ein", "ß", "pf"),
    "ru": ("ст", "но", "ени", "ов", "пр", "ся", "ка", "ый", "щи", "то"),
}
# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "_row",
        "_document",
        "_removals",
        "_source",
        "_rate",
        "_candidates",
        "_digest",
    ),
    *(
        "document",
        "chunk",
        "count",
        "weight",
        "node",
        "member",
        "language",
        "toxic",
        "owner",
    ),
    *("Score", "rate", "copy", "spans", "leaks", "turns", "n_links", "odd.name"),
)


def words(count: int, seed: object, language: str = "en") -> list[str]:
    """Generate ``count`` synthetic words from the syllables of ``language``."""
    rng = random.Random(f"{seed} {language}")
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object, language: str = "en") -> str:
    """Generate a line of ``count`` space-separated synthetic words."""
    return " ".join(words(count, seed, language))


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, with extra columns to test name collisions."""
    return with_conflicting_columns(table(spark, rows, "doc_id long, text string"))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name in ``CONFLICTING_COLUMNS``."""
    return df.withColumns({name: F.lit("theirs") for name in CONFLICTING_COLUMNS})


def read_sample_rows(table_name: str, dataset_dir: str = SAMPLE_DIR) -> list[dict]:
    """Read a table of the sample corpus as a list of dicts."""
    return pq.read_table(os.path.join(dataset_dir, f"{table_name}.parquet")).to_pylist()


def uses_python_worker(df: DataFrame) -> bool:
    """Return whether the physical plan sends rows to a Python worker."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(node in plan for node in ("EvalPython", "InArrow", "InPandas"))


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return {node: min(component) for node, component in component_by_node.items()}
