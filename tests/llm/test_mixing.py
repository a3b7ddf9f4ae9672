"""Test source targets against hand-computed shares, and copy counts against expected values."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from dinwatch.llm.mixing import (
    MixConfig,
    mix_sources,
    named_weights,
    plan_mix,
    source_targets,
)
from dinwatch.llm.queries import TRAINING_MIX, source_mix
from tests.builders import table
from tests.llm.corpora import (
    SAMPLE_DIR,
    uses_python_worker,
    read_sample_rows,
    with_conflicting_columns,
)

SCHEMA = "doc_id long, text string, source string"


def test_redistributes_excess_from_capped_sources(spark):
    sizes = {"B": 10, "a": 1000, "ä": 400, None: 590, "😀": 0}
    rows = [(None, "w\t" * size or None, source) for source, size in sizes.items()]
    targets = source_targets(table(spark, rows, SCHEMA), TRAINING_MIX).collect()
    # Of 3000 words, B and ä are capped at 20 and 800; two equally weighted sources split the rest.
    assert {row.source: (row.weight, row.target) for row in targets} == {
        "B": (3, 20),
        "a": (1, 1090),
        "ä": (2, 800),
        "😀": (3, 0),
        None: (1, 1090),
    }


def test_caps_all_weighted_sources_when_volume_exceeds_capacity(spark):
    docs = table(spark, [(1, "a b", "x"), (2, "c d", ""), (3, "e", None)], SCHEMA)
    config = MixConfig(named_weights({"x": 1, "": 5}), volume=10, max_repeats=3)
    assert {r.source: r.target for r in plan_mix(docs, config).collect()} == {
        "x": 6,
        "": 3,
        None: 0,
    }


def test_copy_counts_match_sampling_rate_regardless_of_partitioning(spark):
    rows = [(n, "one two", "big" if n % 4 else "small") for n in range(4000)]
    docs = with_conflicting_columns(table(spark, rows + rows[:4], SCHEMA))
    config = MixConfig(named_weights({"big": 3, "small": 2}))
    plan_df = plan_mix(docs, config)
    copies = {row.doc_id: row.copies for row in plan_df.collect()}
    assert {copies[n] for n in range(0, 4000, 4)} == {1, 2}
    assert sum(copies[n] for n in range(0, 4000, 4)) == pytest.approx(1600, abs=60)
    assert sum(copies.values()) == pytest.approx(4000, abs=100)

    mixed_df = mix_sources(docs.repartition(5), config)
    emitted = Counter((row.doc_id, row.copy) for row in mixed_df.collect())
    assert emitted == Counter(
        (n, c + 1) for n, _, _ in rows + rows[:4] for c in range(copies[n])
    )
    assert set(mixed_df.columns) == set(docs.columns)
    assert mixed_df.filter(
        F.col("_rate") != "theirs"
    ).isEmpty() and not uses_python_worker(mixed_df)


def test_handles_empty_input(spark):
    assert mix_sources(table(spark, [], SCHEMA), TRAINING_MIX).collect() == []


def test_meets_source_targets_on_sample_data(spark):
    sizes = {
        row["doc_id"]: len(row["text"].encode().split())
        for row in read_sample_rows("documents")
    }
    rows = source_mix(spark, SAMPLE_DIR).collect()
    assert {row.doc_id: row.size for row in rows} == sizes
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    assert sum(
        source_rows[0].target for source_rows in by_source.values()
    ) == pytest.approx(1.5 * sum(sizes.values()))
    for source_rows in by_source.values():
        assert source_rows[0].source_size == sum(row.size for row in source_rows)
        assert all(row.taken <= 2 * row.size for row in source_rows)
        max_std = sum(row.size**2 / 4 for row in source_rows) ** 0.5
        assert sum(row.taken for row in source_rows) == pytest.approx(
            source_rows[0].target, abs=4 * max_std
        )
