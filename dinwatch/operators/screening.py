"""The flag and range rules, and the choice between repeated readings. No grid applies here."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, Columns
from dinwatch.functions.levels import (
    OK,
    Bound,
    clamp,
    flag_equals,
    outside,
    quality_label,
)
from dinwatch.operators.parsing import coerce_levels, parse_timestamps
from dinwatch.plans.repeats import DedupPolicy
from dinwatch.plans.slices import SLICE

Ranges = tuple[tuple[Bound, Bound], tuple[Bound, Bound]]


def is_out_of_range(ranges: Ranges, columns: Columns = Columns()) -> Column:
    """Return whether either non-null level is strictly outside its range."""
    return outside(columns.level, *ranges[0]) | outside(columns.maximum, *ranges[1])


def blank_levels(
    rows: DataFrame, condition: Column, columns: Columns = Columns()
) -> DataFrame:
    """Set both levels to null where ``condition`` holds."""
    should_keep = ~condition
    return rows.withColumns(
        {
            name: F.when(should_keep, F.col(name))
            for name in (columns.level, columns.maximum)
        }
    )


def mask_flagged(rows: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Set both levels to null where the meter's flag is ``MISSING``, if the flag column exists."""
    return blank_levels(rows, _is_flagged_missing(rows, columns), columns)


def flag_out_of_range(
    rows: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Add ``out_of_range``, which is true when either non-null level is outside its range."""
    return rows.withColumn("out_of_range", is_out_of_range(rules.ranges, columns))


def null_outliers(
    rows: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Set both levels to null when either is outside its range."""
    return blank_levels(rows, is_out_of_range(rules.ranges, columns), columns)


def clip_outliers(
    rows: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Clamp each level to its own range."""
    ranges = zip((columns.level, columns.maximum), rules.ranges)
    return rows.withColumns({name: clamp(name, *bounds) for name, bounds in ranges})


def label_quality(rows: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Add ``data_quality``: ``OK`` where the level is present, else ``MISSING_OR_OUTLIER``."""
    return rows.withColumn("data_quality", quality_label(columns.level))


def parse_readings(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Parse timestamps and levels, dropping readings without a site or timestamp."""
    parsed = parse_timestamps(readings, columns, rules.time_format)
    return coerce_levels(parsed.filter(F.col(columns.site).isNotNull()), columns)


def apply_level_rules(
    rows: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Apply the flag rule and then the outlier strategy to parsed rows."""
    handle_outliers = clip_outliers if rules.clips else null_outliers
    return handle_outliers(mask_flagged(rows, columns), rules, columns)


def build_dedup_policy(
    rows: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DedupPolicy:
    """Build a deduplication policy that keeps the highest version.

    In strict mode, or without a version column, the policy fails on duplicates instead.
    """
    use_version = columns.version in rows.columns and not rules.strict
    return DedupPolicy(
        columns.site, columns.time, columns.version if use_version else None
    )


def deduplicate_readings(
    rows: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Deduplicate parsed rows by site and time, using ``build_dedup_policy``."""
    return build_dedup_policy(rows, rules, columns).resolve(rows).drop(SLICE)


def parse_and_apply_rules(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Parse readings and apply the level rules, without deduplicating.

    The rules run before any shuffle, so the flag column is only shuffled if the output includes it.
    """
    return apply_level_rules(parse_readings(readings, rules, columns), rules, columns)


def current_readings(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
    sliced: bool = False,
) -> DataFrame:
    """Return one row per site and time, with the level rules applied.

    With ``sliced``, the internal slice column is kept so that a downstream operator on ordered
    series can reuse the same shuffle.
    """
    cleaned = parse_and_apply_rules(readings, rules, columns)
    deduplicated = build_dedup_policy(cleaned, rules, columns).resolve(cleaned)
    return deduplicated if sliced else deduplicated.drop(SLICE)


def usable_readings(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
    sliced: bool = False,
) -> DataFrame:
    """Return the cleaned, deduplicated readings that have a non-null level."""
    deduplicated = current_readings(readings, rules, columns, sliced)
    return deduplicated.filter(F.col(columns.level).isNotNull())


def classify_readings(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Clean readings as ``parse_and_apply_rules`` does, and add a ``verdict`` column.

    The verdict is the first match of ``FLAGGED_MISSING``, ``OUT_OF_RANGE``, ``NO_LEVEL`` or ``OK``.
    """
    parsed = parse_readings(readings, rules, columns)
    verdict = (
        F.when(_is_flagged_missing(parsed, columns), "FLAGGED_MISSING")
        .when(is_out_of_range(rules.ranges, columns), "OUT_OF_RANGE")
        .when(F.col(columns.level).isNull(), "NO_LEVEL")
        .otherwise(OK)
    )
    return apply_level_rules(parsed.withColumn("verdict", verdict), rules, columns)


def screen_readings(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Return the cleaned, deduplicated readings with their ``verdict``."""
    return deduplicate_readings(
        classify_readings(readings, rules, columns), rules, columns
    )


def _is_flagged_missing(rows: DataFrame, columns: Columns) -> Column:
    return (
        flag_equals(columns.flag, "MISSING")
        if columns.flag in rows.columns
        else F.lit(False)
    )
