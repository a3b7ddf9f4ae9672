"""Builders for small test tables."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from datetime import datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dinwatch.sources.tables import SCHEMAS

START = datetime(2026, 1, 1)
NAN, INF = float("nan"), float("inf")

QUIET = [50.0] * 20
RAMP = [56.0, 60.0, 64.0, 68.0]


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after ``START``."""
    return START + timedelta(minutes=minutes)


def make_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table. ``schema`` is a Spark DDL string or a table name in ``SCHEMAS``."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Build a DataFrame from the same ``rows`` and ``schema`` as ``make_arrow_table``."""
    return spark.createDataFrame(
        make_arrow_table(rows, schema), SCHEMAS.get(schema, schema)
    )


def reading(
    minute: float,
    level: float | None,
    site: str | None = "A",
    reading_id: int | None = None,
    flag: str | None = "OK",
    delay: float = 1,
) -> tuple:
    """Build a readings row that is received ``delay`` minutes after its event time."""
    if reading_id is None:
        reading_id = round(minute * 60) * 1000 + sum((site or "").encode())
    max_level = None if level is None else level + 5
    return reading_id, at(minute), site, level, max_level, flag, at(minute + delay)


def make_minute_readings(
    levels: Iterable[float | None], site: str = "A", first: float = 0
) -> list[tuple]:
    """Build one reading per minute, starting at minute ``first``."""
    return [reading(first + minute, level, site) for minute, level in enumerate(levels)]


def collect_by_site(df: DataFrame, time_col: str = "ts") -> dict[str, list[Row]]:
    """Collect rows grouped by site and sorted by ``time_col``."""
    rows_by_site = defaultdict(list)
    for record in sorted(df.toArrow().to_pylist(), key=lambda record: record[time_col]):
        rows_by_site[record["site"]].append(Row(**record))
    return rows_by_site
