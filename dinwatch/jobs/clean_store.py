"""Parquet store for the clean series, partitioned by date."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from dinwatch.config import Columns
from dinwatch.functions.levels import OK
from dinwatch.functions.times import date_of


def publish_clean(
    clean: DataFrame,
    path: str,
    dates: Collection[date] | None = None,
    columns: Columns = Columns(),
) -> None:
    """Write clean rows, optionally filtered to ``dates``, overwriting only the partitions written.

    Rows are range-partitioned by date, site and time, so a large date partition is written by many
    tasks, its files are sorted, and a query for one site can skip most of them.
    """
    dated = clean.withColumn("obs_date", date_of(columns.time))
    if dates is not None:
        dated = dated.filter(F.col("obs_date").isin(*dates))
    writer = dated.orderBy("obs_date", columns.site, columns.time).write.partitionBy(
        "obs_date"
    )
    writer.option("partitionOverwriteMode", "dynamic").parquet(
        str(path), mode="overwrite"
    )


def read_clean_store(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read the store. Pass the ``schema`` of the published rows if the store may be empty."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(
            StructType([*schema.fields, StructField("obs_date", DateType())])
        )
    return reader.parquet(str(path))


def summarize_partitions(store: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Return counts, the time range and level statistics for each date partition."""
    return store.groupBy("obs_date").agg(
        F.count("*").alias("n_rows"),
        F.count_if(F.col("data_quality") == OK).alias("n_ok"),
        F.count_distinct(columns.site).alias("n_sites"),
        F.min(columns.time).alias("first_ts"),
        F.max(columns.time).alias("last_ts"),
        F.avg(columns.level).alias(columns.of_level("mean")),
        F.max(columns.maximum).alias(columns.of_maximum("max")),
    )
