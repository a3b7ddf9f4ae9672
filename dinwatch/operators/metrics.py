"""Level metrics per site and period.

The four metrics are the arithmetic mean and exact 95th percentile of the level, the highest maximum
level, and the count of non-null levels. Means average decibels, not energy, unless named otherwise.
``few_values`` is a low-cardinality hint (see ``dinwatch.plans.percentiles``); it affects
performance, not results.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, Columns
from dinwatch.functions.buckets import CalendarBuckets, parse_buckets
from dinwatch.functions.levels import energy_to_db, db_to_energy, array_percentile
from dinwatch.functions.times import (
    DAY,
    HOUR,
    MINUTE,
    Width,
    bucket_start_micros,
    date_of,
    floor_to_multiple,
    from_micros,
    bucket_start_time,
    to_micros,
    duration_to_micros,
)
from dinwatch.operators.grid import Grid
from dinwatch.operators.screening import parse_readings
from dinwatch.plans.intervals import insert_missing_rows
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.percentiles import aggregate_with_percentiles, is_low_cardinality
from dinwatch.plans.slices import (
    SLICE,
    unbounded_frame,
    propagate_across_slices,
    with_series_span,
)

HIGH_QUANTILE = 0.95
PERIOD_KINDS = ("week", "month", "quarter", "year")

_MAX_STEPS_PER_INTERVAL = 100_000
_MONTHS_PER_PERIOD = {"month": 1, "quarter": 3, "year": 12}
# Periods are numbered from these dates.
_EPOCH_MONDAY = "DATE '1970-01-05'"
_EPOCH_MONTH = "DATE '1970-01-01'"


def metric_names(columns: Columns = Columns()) -> list[str]:
    """Return the four metric column names in output order."""
    return [
        columns.of_level("mean"),
        columns.of_level("p95"),
        columns.of_maximum("max"),
        "n_samples",
    ]


def metric_aggregates(columns: Columns = Columns()) -> list[Column]:
    """Return the four metrics as built-in aggregates, for groups with bounded level cardinality."""
    level = columns.level
    agg_exprs = [
        F.avg(level),
        F.percentile(level, HIGH_QUANTILE),
        F.max(columns.maximum),
        F.count(level),
    ]
    return [expr.alias(name) for expr, name in zip(agg_exprs, metric_names(columns))]


def grid_metrics(grid: Grid, width: Width = "1h") -> DataFrame:
    """Compute metrics per clock-aligned interval of a cleaned grid, including empty intervals."""
    width_micros = duration_to_micros(width)
    if DAY % width_micros:
        raise ValueError(
            "the width must divide a day; use window_metrics for any other"
        )
    if width_micros // grid.step > _MAX_STEPS_PER_INTERVAL:
        raise ValueError(
            "the width holds too many steps for one task; use window_metrics"
        )
    columns = grid.columns
    mean, _, maximum, count = metric_aggregates(columns)
    # With at most one level per step, sorting an interval is faster than building a histogram.
    p95 = array_percentile(F.collect_list(columns.level), HIGH_QUANTILE).alias(
        columns.of_level("p95")
    )
    return _metrics_table(
        grid.summarize(width_micros, mean, p95, maximum, count), columns
    )


def window_metrics(
    series: DataFrame,
    width: Width = "1h",
    columns: Columns = Columns(),
    few_values: bool | None = None,
) -> DataFrame:
    """Compute metrics per time bucket for any series, from each site's first bucket to its last.

    Fixed-width buckets are tumbling windows anchored at midnight of the site's first date and
    labelled with their start. See ``parse_buckets`` for week and month widths.
    """
    site, time = columns.site, columns.time
    if isinstance(parse_buckets(width), CalendarBuckets):
        return _metrics_table(
            _calendar_buckets(series, [width], columns, few_values), columns
        )

    width_micros = duration_to_micros(width)
    df = parse_readings(series, columns=columns)
    origin = F.lit(0)
    if DAY % width_micros:
        df = with_series_span(df, [site], time, "_first", "_last")
        origin = bucket_start_micros("_first", DAY)
    df = df.withColumn(
        "_period", origin + floor_to_multiple(to_micros(time) - origin, width_micros)
    )
    buckets = _aggregate_metrics(df, [site, "_period"], columns, few_values)
    if width_micros < HOUR:
        # A site can have too many sub-hour buckets for a single window partition.
        timestamped = buckets.withColumn(time, from_micros("_period"))
        grid = Grid.over(timestamped, CleaningRules(step=width), columns, unique=True)
        return _metrics_table(grid.table(), columns)
    gap_filled = insert_missing_rows(buckets, [site], "_period", width_micros)
    return _metrics_table(gap_filled.withColumn(time, from_micros("_period")), columns)


def metrics_by_width(
    series: DataFrame,
    widths: Sequence[str],
    columns: Columns = Columns(),
    few_values: bool | None = None,
) -> DataFrame:
    """Compute ``window_metrics`` for several widths, labelling each row with ``bucket_width``."""
    if not widths or len(set(widths)) < len(widths):
        raise ValueError(f"give one or more different widths, not {widths}")
    calendar_widths = [
        width for width in widths if isinstance(parse_buckets(width), CalendarBuckets)
    ]
    if few_values is None:
        few_values = is_low_cardinality(
            parse_readings(series, columns=columns), columns.level
        )
    metric_dfs = [
        window_metrics(series, width, columns, few_values).withColumn(
            "bucket_width", F.lit(width)
        )
        for width in widths
        if width not in calendar_widths
    ]
    if calendar_widths:
        metric_dfs.append(
            _calendar_buckets(series, calendar_widths, columns, few_values)
        )
    output_cols = [columns.site, "bucket_width", columns.time, *metric_names(columns)]
    return reduce(DataFrame.union, [df.select(*output_cols) for df in metric_dfs])


def calendar_metrics(
    series: DataFrame,
    kinds: Sequence[str] = PERIOD_KINDS,
    columns: Columns = Columns(),
    few_values: bool | None = None,
) -> DataFrame:
    """Compute metrics per week (Monday to Sunday), month, quarter or year, including empty periods.

    All period kinds are rolled up from a single level histogram per site, week and month. If not
    provided, ``few_values`` is inferred from the same histogram.
    """
    if not kinds or set(kinds) - set(PERIOD_KINDS):
        raise ValueError(f"kinds must be some of {PERIOD_KINDS}, not {kinds}")
    series_keys = [columns.site, "period_kind"]
    counts = _count_levels_per_week_and_month(
        parse_readings(series, columns=columns), columns
    )
    if few_values is None:
        counts = checkpoint(counts)
        few_values = is_low_cardinality(counts, columns.level)
    exploded = _explode_period_kinds(counts, kinds)
    periods = _aggregate_counts(
        exploded, [*series_keys, "_period"], columns, few_values
    )
    gap_filled = insert_missing_rows(periods, series_keys, "_period", 1).fillna(
        {"n_samples": 0}
    )
    return gap_filled.select(
        *series_keys,
        _period_start(F.col("_period")).alias("period_start"),
        F.date_sub(_period_start(F.col("_period") + 1), 1).alias("period_end"),
        *metric_names(columns),
    )


def daily_metrics(
    current_readings: DataFrame,
    columns: Columns = Columns(),
    few_values: bool | None = None,
) -> DataFrame:
    """Compute ``n_readings`` and the metrics for each site and ``obs_date`` with readings."""
    keys = [columns.site, "obs_date"]
    df = current_readings.withColumn("obs_date", date_of(columns.time))
    daily = _aggregate_metrics(
        df, keys, columns, few_values, F.count("*").alias("n_readings")
    )
    return daily.select(*keys, "n_readings", *metric_names(columns))


def resample(
    valid_readings: DataFrame, width: Width = "1min", columns: Columns = Columns()
) -> DataFrame:
    """Resample readings to clock-aligned intervals, computing arithmetic and energy means.

    Unlike the grid, this uses every reading from high-frequency or irregular meters. Empty
    intervals are omitted.
    """
    level = columns.level
    width_micros = duration_to_micros(width)
    # An interval that divides a minute falls within one slice, so no extra shuffle is needed.
    slice_keys = (
        [SLICE]
        if SLICE in valid_readings.columns and MINUTE % width_micros == 0
        else []
    )
    interval_start = bucket_start_time(columns.time, width_micros).alias(columns.time)
    intervals = valid_readings.groupBy(*slice_keys, columns.site, interval_start).agg(
        F.count(level).alias("n_samples"),
        F.avg(level).alias(columns.of_level("mean")),
        energy_to_db(F.avg(db_to_energy(level))).alias(columns.of_level("energy")),
        F.max(columns.maximum).alias(columns.of_maximum("max")),
    )
    return intervals.drop(SLICE)


def hourly_summaries(
    readings: DataFrame, columns: Columns = Columns(), few_values: bool | None = None
) -> DataFrame:
    """Compute ``n_readings`` and the metrics for each site and clock hour with readings."""
    keys = [columns.site, columns.time]
    df = readings.withColumn(columns.time, bucket_start_time(columns.time, HOUR))
    hourly = _aggregate_metrics(
        df, keys, columns, few_values, F.count("*").alias("n_readings")
    )
    return hourly.select(*keys, "n_readings", *metric_names(columns))


def _aggregate_metrics(
    df: DataFrame,
    keys: Sequence[str],
    columns: Columns,
    few_values: bool | None,
    *extra_aggs: Column,
) -> DataFrame:
    mean, _, maximum, count = metric_aggregates(columns)
    quantiles = {columns.of_level("p95"): HIGH_QUANTILE}
    agg_exprs = [mean, maximum, count, *extra_aggs]
    return aggregate_with_percentiles(
        df, keys, agg_exprs, columns.level, quantiles, few_values
    )


def _count_levels(df: DataFrame, keys: Sequence[str], columns: Columns) -> DataFrame:
    """Build a level histogram per group, with the highest maximum recorded for each level."""
    return df.groupBy(*keys, columns.level).agg(
        F.count(columns.level).alias("_weight"),
        F.max(columns.maximum).alias("_largest"),
    )


def _aggregate_counts(
    counts: DataFrame, keys: Sequence[str], columns: Columns, few_values: bool | None
) -> DataFrame:
    """Like ``_aggregate_metrics``, but for the pre-aggregated output of ``_count_levels``."""
    mean_col, p95_col, max_col, count_col = metric_names(columns)
    weighted_sum = F.sum(F.col(columns.level) * F.col("_weight"))
    agg_exprs = [
        F.try_divide(weighted_sum, F.sum("_weight")).alias(mean_col),
        F.max("_largest").alias(max_col),
        F.sum("_weight").alias(count_col),
    ]
    return aggregate_with_percentiles(
        counts,
        keys,
        agg_exprs,
        columns.level,
        {p95_col: HIGH_QUANTILE},
        few_values,
        weight="_weight",
    )


def _count_levels_per_slice(
    df: DataFrame, widths: Sequence[str], columns: Columns
) -> DataFrame:
    """Build a level histogram per site and time slice.

    A slice spans at most a week, crosses no bucket boundary of any of the widths, and is keyed by
    its start date. ``_first`` is the site's earliest slice.
    """
    period_starts = [
        parse_buckets(width).period_start(F.col(columns.time))
        for width in ("W", *widths)
    ]
    sliced = df.withColumn(SLICE, F.greatest(*period_starts))
    counts = _count_levels(sliced, [SLICE, columns.site], columns)
    # Referencing all columns keeps the aggregate identical on both join sides, so it is reused.
    return propagate_across_slices(
        counts,
        [columns.site],
        {"_head": F.min(F.struct(*counts.columns))},
        lambda window: {"_first": F.min("_head").over(unbounded_frame(window))[SLICE]},
    )


def _calendar_buckets(
    series: DataFrame, widths: Sequence[str], columns: Columns, few_values: bool | None
) -> DataFrame:
    """Compute metrics per ``bucket_width`` for week and month widths.

    Levels are pre-aggregated so that only the counts are replicated for each width.
    """
    site, time = columns.site, columns.time
    counts = _count_levels_per_slice(
        parse_readings(series, columns=columns), widths, columns
    )
    bucket_structs, labels = [], []
    for width in widths:
        buckets = parse_buckets(width)
        origin = buckets.origin(F.col("_first"))
        bucket_structs.append(
            F.struct(F.lit(width), origin, buckets.number(F.col(SLICE), origin))
        )
        label = buckets.label(F.col("_period"), F.col("_origin"))
        labels.append(F.when(F.col("bucket_width") == width, label))

    keys = [site, "bucket_width", "_origin"]
    exploded = counts.select(
        "*", F.inline(F.array(*bucket_structs)).alias(*keys[1:], "_period")
    )
    aggregated = _aggregate_counts(exploded, [*keys, "_period"], columns, few_values)
    gap_filled = insert_missing_rows(aggregated, keys, "_period", 1).fillna(
        {"n_samples": 0}
    )
    return gap_filled.withColumn(time, F.coalesce(*labels))


def _count_levels_per_week_and_month(df: DataFrame, columns: Columns) -> DataFrame:
    """Build a level histogram per site, week and month."""
    date = date_of(columns.time)
    week = F.floor(F.datediff(date, F.expr(_EPOCH_MONDAY)) / 7)
    month = (F.year(date) - F.year(F.expr(_EPOCH_MONTH))) * 12 + F.month(date) - 1
    with_periods = df.withColumns({"_week": week, "_month": month})
    return _count_levels(with_periods, [columns.site, "_week", "_month"], columns)


def _explode_period_kinds(counts: DataFrame, kinds: Sequence[str]) -> DataFrame:
    indices = {
        kind: F.floor(F.col("_month") / months)
        for kind, months in _MONTHS_PER_PERIOD.items()
    }
    indices["week"] = F.col("_week")
    period_structs = [
        F.struct(F.lit(kind).alias("period_kind"), indices[kind].alias("_period"))
        for kind in kinds
    ]
    return counts.select("*", F.inline(F.array(*period_structs)))


def _period_start(index: Column) -> Column:
    """Return the start date of the period at ``index`` for the row's ``period_kind``."""
    index = index.cast("int")
    kind = F.col("period_kind")
    start = F.when(kind == "week", F.date_add(F.expr(_EPOCH_MONDAY), index * 7))
    for name, months in _MONTHS_PER_PERIOD.items():
        start = start.when(
            kind == name, F.add_months(F.expr(_EPOCH_MONTH), index * months)
        )
    return start


def _metrics_table(buckets: DataFrame, columns: Columns) -> DataFrame:
    filled = buckets.fillna({"n_samples": 0})
    return filled.select(columns.time, *metric_names(columns), columns.site)
