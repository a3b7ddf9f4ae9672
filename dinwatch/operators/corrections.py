"""Manual corrections of readings, and their effect on detected events.

Readings and corrections are both versions of a record keyed by site and time. The most recently
issued correction takes precedence, or else the reading with the highest id. This resolution is
associative and idempotent, so versions can be merged in any order, incrementally, and repeatedly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.levels import TOLERANCE
from dinwatch.operators.parsing import reject_reason
from dinwatch.operators.screening import parse_readings
from dinwatch.plans.latest import latest_per_key

VERSION_SCHEMA = (
    "site string, ts timestamp_ntz, laeq_db double, lamax_db double, quality_flag string, "
    "is_delete boolean, issued_at timestamp_ntz, source_id bigint, was_measured boolean"
)

_READING_COLUMNS = ("site", "ts", "laeq_db", "lamax_db", "quality_flag")
_EVENT_KEY = ("site", "start_time")
_EVENT_VALUES = ("end_time", "laeq_peak", "laeq_mean")


def readings_to_versions(readings: DataFrame) -> DataFrame:
    """Convert readings with a valid site and time to the version schema."""
    return parse_readings(readings).select(
        *_READING_COLUMNS,
        F.lit(False).alias("is_delete"),
        F.lit(None).cast("timestamp_ntz").alias("issued_at"),
        F.col("reading_id").alias("source_id"),
        F.lit(True).alias("was_measured"),
    )


def corrections_to_versions(corrections: DataFrame) -> DataFrame:
    """Convert corrections with a valid site and time to the version schema."""
    return parse_readings(corrections).select(
        *_READING_COLUMNS,
        "is_delete",
        "issued_at",
        F.col("correction_id").alias("source_id"),
        F.lit(False).alias("was_measured"),
    )


def rejected_corrections(corrections: DataFrame) -> DataFrame:
    """Return corrections that lack a valid site or time, with a ``reject_reason``."""
    reason = reject_reason()
    return corrections.withColumn("reject_reason", reason).filter(reason.isNotNull())


def winning_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version per site and time.

    Tombstones are retained because they must still supersede older versions.
    """
    order_cols = ["issued_at", "source_id"]
    return latest_per_key(
        versions, ["ts", "site"], order_cols, was_measured=F.max("was_measured")
    )


def drop_tombstones(latest: DataFrame) -> DataFrame:
    """Drop deleted records and add ``origin``: ``reading``, ``updated`` or ``inserted``."""
    origin = (
        F.when(F.col("issued_at").isNull(), "reading")
        .when(F.col("was_measured"), "updated")
        .otherwise("inserted")
    )
    return latest.filter(~F.col("is_delete")).select(
        *_READING_COLUMNS, origin.alias("origin")
    )


def merge_corrections(readings: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply corrections to the feed as upserts and deletes by site and time, ahead of cleaning.

    Uncorrected readings are not deduplicated here, since cleaning does that at no extra cost.
    """
    changes = corrections_to_versions(corrections)
    unchanged = readings_to_versions(readings).join(
        changes, ["ts", "site"], "left_anti"
    )
    upserts = winning_versions(changes).filter(~F.col("is_delete"))
    merged = unchanged.unionByName(upserts)
    return merged.select(F.col("source_id").alias("reading_id"), *_READING_COLUMNS)


def diff_events(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return ``added``, ``removed`` and ``changed`` events, joined on site and start time."""

    def add_prefix(events: DataFrame, prefix: str) -> DataFrame:
        values = [F.col(name).alias(f"{prefix}_{name}") for name in _EVENT_VALUES]
        return events.select(*_EVENT_KEY, *values)

    def differs(name: str) -> Column:
        return F.abs(F.col(f"new_{name}") - F.col(f"old_{name}")) > TOLERANCE

    old_end = F.col("old_end_time")
    new_end = F.col("new_end_time")
    kind = (
        F.when(old_end.isNull(), "added")
        .when(new_end.isNull(), "removed")
        .when(
            (old_end != new_end) | differs("laeq_peak") | differs("laeq_mean"),
            "changed",
        )
    )
    values = [f"{prefix}_{name}" for name in _EVENT_VALUES for prefix in ("old", "new")]
    joined = add_prefix(old, "old").join(
        add_prefix(new, "new"), list(_EVENT_KEY), "full"
    )
    return joined.filter(kind.isNotNull()).select(
        *_EVENT_KEY, kind.alias("change_kind"), *values
    )
