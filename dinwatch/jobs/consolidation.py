"""Consolidate the live feed, uploaded logger files and CSV export into one history table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.operators.parsing import (
    RAW,
    coerce_levels,
    reject_reason,
    validate_text_rows,
)
from dinwatch.operators.screening import apply_level_rules
from dinwatch.plans.lineage import staged
from dinwatch.sources.folders import join_path
from dinwatch.sources.logger_files import parse_logger_files

SOURCES = ("feed", "upload", "export")


def consolidate_sources(
    readings: DataFrame,
    logger_files: DataFrame,
    csv_rows: DataFrame,
    output_dir: str,
    preference: Sequence[str] = SOURCES,
    rules: CleaningRules = CleaningRules(),
) -> DataFrame:
    """Write one row per site and time to a new ``history`` table in ``output_dir`` and return it.

    Each source is deduplicated to its latest version. Non-null levels take precedence, with ties
    broken by ``preference`` order. ``spread_db`` is the range of levels across sources. Rejected
    rows, files and lines go to a new ``quarantine`` table with their source, raw text and reason.
    """
    if sorted(preference) != sorted(SOURCES):
        raise ValueError(
            f"preference must name each of {SOURCES} once, not {preference}"
        )
    spark = readings.sparkSession
    history_dir = join_path(output_dir, "history")
    is_rejected = F.col("reject_reason").isNotNull()
    with staged(
        _parsed_candidates(logger_files, csv_rows, rules), split_by="reject_reason"
    ) as parsed:
        candidates = _feed_candidates(readings, rules).unionByName(parsed)
        history = _build_history(candidates.filter(~is_rejected), preference)
        rejected = candidates.filter(is_rejected).select(
            "source", "source_id", "line_no", "reject_reason", "raw_text"
        )
        rejected.write.parquet(join_path(output_dir, "quarantine"))
        history.write.parquet(history_dir)
    return spark.read.schema(history.schema).parquet(history_dir)


def _feed_candidates(readings: DataFrame, rules: CleaningRules) -> DataFrame:
    validated = coerce_levels(readings).withColumn("reject_reason", reject_reason())
    return _to_candidates(
        validated, "feed", "reading_id", F.to_json(F.struct(*readings.columns)), rules
    )


def _parsed_candidates(
    logger_files: DataFrame, csv_rows: DataFrame, rules: CleaningRules
) -> DataFrame:
    lines = parse_logger_files(logger_files, ("file_id", "uploaded_at"))
    exported = validate_text_rows(csv_rows, time_format=rules.time_format)
    uploads = _to_candidates(lines, "upload", "file_id", F.col("raw_line"), rules)
    return uploads.union(
        _to_candidates(exported, "export", "row_id", F.to_json(RAW), rules)
    )


def _to_candidates(
    df: DataFrame, source: str, id_col: str, raw_text: Column, rules: CleaningRules
) -> DataFrame:
    """Apply the level rules to one source and project it onto the common schema."""

    def col_or_null(name: str, data_type: str) -> Column:
        return (
            F.col(name) if name in df.columns else F.lit(None).cast(data_type)
        ).alias(name)

    return apply_level_rules(df.withColumn("raw_text", raw_text), rules).select(
        *("site", "ts", "laeq_db", "lamax_db"),
        F.lit(source).alias("source"),
        F.col(id_col).alias("source_id"),
        col_or_null("uploaded_at", "timestamp_ntz"),
        col_or_null("line_no", "bigint"),
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("raw_text")).alias("raw_text"),
    )


def _build_history(candidates: DataFrame, preference: Sequence[str]) -> DataFrame:
    """Merge each source's latest record, using one aggregation to deduplicate before the shuffle."""
    latest_by_source = candidates.groupBy("site", "ts").agg(
        *map(_latest_candidate, preference)
    )
    records = [F.col(source) for source in preference]
    levels = [record["laeq_db"] for record in records]

    def select_preferred(values: Sequence[Column | str]) -> Column:
        """Return the value for the first source with a level, or else the first with a record."""
        case_expr = F.when(levels[0].isNotNull(), values[0])
        for required_col, value in [
            *zip(levels[1:], values[1:]),
            *zip(records, values),
        ]:
            case_expr = case_expr.when(required_col.isNotNull(), value)
        return case_expr

    spread = F.when(_count_non_null(levels) > 1, F.greatest(*levels) - F.least(*levels))
    return latest_by_source.select(
        "site",
        "ts",
        F.coalesce(*levels).alias("laeq_db"),
        select_preferred([record["lamax_db"] for record in records]).alias("lamax_db"),
        select_preferred(preference).alias("source"),
        select_preferred([record["source_id"] for record in records]).alias(
            "source_id"
        ),
        _count_non_null(records).alias("n_sources"),
        spread.alias("spread_db"),
    )


def _latest_candidate(source: str) -> Column:
    """Return an aggregate for the source's latest version and its levels, aliased to ``source``."""
    version_cols = (
        ("uploaded_at", "source_id", "line_no")
        if source == "upload"
        else ("source_id",)
    )
    record = F.struct(*version_cols, "laeq_db", "lamax_db")
    return F.max(F.when(F.col("source") == source, record)).alias(source)


def _count_non_null(values: Sequence[Column]) -> Column:
    return sum(value.isNotNull().cast("bigint") for value in values)
