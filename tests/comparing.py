"""Helpers for comparing Spark results with DuckDB results and hand-computed rows."""

from __future__ import annotations

import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

TOLERANCE = 1e-8


def data_dir(dataset: str) -> str:
    """Return the directory of a test dataset, such as ``sf0.001``."""
    return str(Path(os.environ["TEST_DATA_DIR"], dataset))


def run_sql(sql: str, dataset_dir: str) -> pa.Table:
    """Run DuckDB SQL over views of the Parquet tables in ``dataset_dir``."""
    connection = duckdb.connect()
    for path in Path(dataset_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
    return pa.table(connection.sql(sql))


def read_output_lines(table_dir: Path) -> list[str]:
    """Return a CSV table's header and data lines, reading its part files in name order."""
    parts = [part.read_text().splitlines() for part in sorted(table_dir.glob("part-*"))]
    return [parts[0][0], *(line for lines in parts for line in lines[1:])]


def read_all_output_lines(output_dir: Path) -> dict[str, list[str]]:
    """Return the CSV lines of every table written by a full pipeline run."""
    charts = [f"charts/{name}" for name in ("series", "heatmap", "scatter")]
    tables = ["clean", "rolling", "hourly_metrics", "events", *charts]
    return {name: read_output_lines(output_dir / name) for name in tables}


def assert_matches_sql(actual_df: DataFrame, sql: str, dataset_dir: str) -> None:
    """Assert that the columns, types and rows match the SQL result, ignoring row order."""
    actual = actual_df.toArrow()
    expected = run_sql(sql, dataset_dir)
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    _assert_same_rows(actual, expected)


def assert_rows(actual_df: DataFrame, expected_rows: Iterable[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, ignoring row order."""
    actual = actual_df.toArrow()
    records = [
        dict(zip(actual.column_names, row, strict=True)) for row in expected_rows
    ]
    schema = pa.schema([field.with_nullable(True) for field in actual.schema])
    _assert_same_rows(actual, pa.Table.from_pylist(records, schema))


def assert_same(actual_df: DataFrame, expected_df: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert actual_df.dtypes == expected_df.dtypes
    _assert_same_rows(actual_df.toArrow(), expected_df.toArrow())


def _assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for name in actual.column_names:
        left, right = actual[name], expected[name]
        is_equal = pc.equal(left, right)
        if pa.types.is_floating(left.type):
            is_close = np.isclose(
                left.to_numpy(), right.to_numpy(), rtol=1e-12, atol=TOLERANCE
            )
            is_equal = pc.or_(
                pa.array(is_close), pc.and_(pc.is_nan(left), pc.is_nan(right))
            )
        null_safe_equal = pc.or_(
            is_equal.fill_null(False), pc.and_(left.is_null(), right.is_null())
        )
        mismatch_index = pc.index(null_safe_equal, False).as_py()
        assert mismatch_index < 0, (
            f"{name} differs:\n{actual.slice(mismatch_index, 1).to_pylist()}\n"
            f"{expected.slice(mismatch_index, 1).to_pylist()}"
        )


def _sort_rows(table: pa.Table) -> pa.Table:
    """Sort by the non-float columns, using rounded float columns as tiebreakers."""
    exact_cols = [
        column for column in table.columns if not pa.types.is_floating(column.type)
    ]
    rounded_cols = [
        pc.floor(pc.add(pc.multiply(column, 1e6), 0.318))
        for column in table.columns
        if pa.types.is_floating(column.type)
    ]
    sort_keys = pa.table(
        {str(index): column for index, column in enumerate(exact_cols + rounded_cols)}
    )
    return table.take(
        pc.sort_indices(
            sort_keys, [(name, "ascending") for name in sort_keys.column_names]
        )
    )
