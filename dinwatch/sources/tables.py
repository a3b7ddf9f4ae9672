"""Schemas and readers for a meter network's Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dinwatch.sources.folders import get_size_bytes, join_path

SCHEMAS = {
    "readings": (
        "reading_id bigint, ts timestamp_ntz, site string, laeq_db double, lamax_db double, "
        "quality_flag string, received_at timestamp_ntz"
    ),
    "csv_rows": (
        "row_id bigint, ts string, site string, laeq_db string, lamax_db string, "
        "quality_flag string"
    ),
    "logger_files": "file_id bigint, file_name string, uploaded_at timestamp_ntz, csv_text string",
    "corrections": (
        "correction_id bigint, ts timestamp_ntz, site string, laeq_db double, lamax_db double, "
        "quality_flag string, is_delete boolean, issued_at timestamp_ntz"
    ),
    "sound_labels": (
        "label_id bigint, site string, start_time timestamp_ntz, end_time timestamp_ntz, "
        "source_class string, listener string, remark string"
    ),
    "sites": "site string, district string, area_type string, x_m double, y_m double, notes string",
    "area_settings": (
        "area_type string, laeq_min double, laeq_max double, lamax_min double, lamax_max double, "
        "outlier_strategy string, window_min int, k_sigma double, min_duration_min int, "
        "day_limit_db double, night_limit_db double"
    ),
}

_MIN_SPLIT_BYTES = 4 * 2**20


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``, with its declared schema if it has one."""
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(join_path(data_dir, f"{table_name}.parquet"))


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table like ``read_table``, for expensive per-row processing.

    A table too small to produce one input split per core is repartitioned across all cores.
    """
    df = read_table(spark, data_dir, table_name)
    parallelism = spark.sparkContext.defaultParallelism
    is_small = (
        get_size_bytes(spark, join_path(data_dir, f"{table_name}.parquet"))
        < parallelism * _MIN_SPLIT_BYTES
    )
    return df.repartition(parallelism) if is_small else df


def empty_table(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer recognizes as empty."""
    return spark.createDataFrame([], schema).limit(0)
