"""Data quality audits for feed completeness, regularity and consistency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.levels import OK
from dinwatch.functions.times import (
    HOUR,
    SECOND,
    Width,
    date_of,
    micros_between,
    to_micros,
    integer_divide,
    duration_to_micros,
)
from dinwatch.operators.grid import Grid
from dinwatch.operators.screening import parse_readings
from dinwatch.plans.blocks import BLOCK_SIZE
from dinwatch.plans.lookups import broadcast_if_small
from dinwatch.plans.repeats import DedupPolicy
from dinwatch.plans.slices import with_previous_time

# Output column for each quality status that leaves a grid step without a level.
_UNUSABLE_REASONS = {
    "n_flagged": "FLAGGED_MISSING",
    "n_out_of_range": "OUT_OF_RANGE",
    "n_no_level": "NO_LEVEL",
}


def quality_counts() -> list[Column]:
    """Return aggregates that count the total, usable and unusable rows of a cleaned table."""
    is_usable = F.col("data_quality") == OK
    return [
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(is_usable).alias("n_ok"),
        F.count_if(~is_usable).alias("n_not_ok"),
    ]


def quality_summary(grid: Grid) -> DataFrame:
    """Count usable steps, and unusable steps by reason, for each site in a ``screened_grid``."""
    statuses = {"n_ok": OK, **_UNUSABLE_REASONS}
    blocks = grid.summarize(
        grid.step * BLOCK_SIZE,
        F.count("*").alias("n_readings"),
        *(
            F.count_if(F.col("verdict") == status).alias(name)
            for name, status in statuses.items()
        ),
    )
    totals = [F.sum(name).alias(name) for name in ("n_rows", "n_readings", *statuses)]
    return (
        blocks.groupBy(grid.columns.site)
        .agg(*totals)
        .select(
            grid.columns.site,
            "n_rows",
            "n_ok",
            (F.col("n_rows") - F.col("n_ok")).alias("n_not_ok"),
            (F.col("n_rows") - F.col("n_readings")).alias("n_gap"),
            *_UNUSABLE_REASONS,
        )
    )


def quality_totals(summary: DataFrame) -> DataFrame:
    """Aggregate a ``quality_summary`` into one row of total, usable and unusable step counts."""
    count_cols = ("n_rows", "n_ok", "n_not_ok")
    return summary.agg(
        *(F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in count_cols)
    )


def daily_completeness(grid: Grid, min_rows_per_hour: int = 45) -> DataFrame:
    """Compute the daily and rolling seven-day fraction of usable steps for each site."""
    site = grid.columns.site
    hourly = grid.summarize(HOUR, F.count(grid.columns.level).alias("n_ok")).fillna(
        {"n_ok": 0}
    )
    daily = hourly.groupBy(site, date_of(grid.columns.time).alias("obs_date")).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_ok").alias("n_ok"),
        F.count_if(F.col("n_ok") >= min_rows_per_hour).alias("n_full_hours"),
    )
    window_7d = Window.partitionBy(site).orderBy("obs_date").rowsBetween(-6, 0)
    return daily.withColumns(
        {
            "ok_share": F.col("n_ok") / F.col("n_rows"),
            "ok_share_7d": F.sum("n_ok").over(window_7d)
            / F.sum("n_rows").over(window_7d),
        }
    )


def duplicate_key_audit(readings: DataFrame, columns: Columns = Columns()) -> DataFrame:
    """Report duplicate (site, time) keys and whether their values are identical or conflicting.

    Candidates are found first by counting key hashes, so only their full rows are shuffled.
    """
    keys = [columns.site, columns.time]
    value_cols = [columns.level, columns.maximum, columns.flag]
    hashed = parse_readings(readings, columns=columns).withColumn(
        "_hash", F.xxhash64(*keys)
    )
    duplicate_hashes = (
        hashed.groupBy("_hash").count().filter(F.col("count") > 1).drop("count")
    )
    return (
        hashed.join(broadcast_if_small(duplicate_hashes), "_hash", "left_semi")
        .groupBy(*keys)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct(columns.version).alias("n_messages"),
            F.count_distinct(F.struct(*value_cols)).alias("n_versions"),
            F.max(columns.version).alias(f"kept_{columns.version}"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.col("n_rows") > 1)
    )


def grid_fit_audit(
    readings: DataFrame, step: Width = "1min", columns: Columns = Columns()
) -> DataFrame:
    """Count the grid steps and the on-grid and off-grid readings for each site."""
    step_micros = duration_to_micros(step)
    time = columns.time
    # Readings are a whole number of steps apart if and only if they have the same phase.
    phases = (
        _reading_intervals(readings, columns)
        .groupBy(columns.site, F.pmod(to_micros(time), F.lit(step_micros)))
        .agg(
            F.count("*").alias("n_readings"),
            F.min(time).alias("first_ts"),
            F.max(time).alias("last_ts"),
            F.max("interval").alias("interval"),
        )
    )
    first_ts = F.min("first_ts")
    last_ts = F.max("last_ts")
    n_steps = integer_divide(micros_between(first_ts, last_ts), step_micros) + 1
    n_on_grid = F.min_by("n_readings", "first_ts")
    return phases.groupBy(columns.site).agg(
        first_ts.alias("first_ts"),
        last_ts.alias("last_ts"),
        n_steps.alias("n_steps"),
        n_on_grid.alias("n_on_grid"),
        (F.sum("n_readings") - n_on_grid).alias("n_off_grid"),
        (n_on_grid / n_steps).alias("fill_share"),
        (F.max("interval") / SECOND).alias("longest_gap_s"),
    )


def sampling_step_profile(
    readings: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Find the most frequent sampling interval per site and date, choosing the shortest on ties."""
    keys = [columns.site, "obs_date"]
    interval = F.col("interval")
    count = F.col("count")
    histogram = (
        _reading_intervals(readings, columns)
        .filter(interval.isNotNull())
        .groupBy(columns.site, date_of(columns.time).alias("obs_date"), interval)
        .count()
    )
    by_frequency = Window.partitionBy(*keys).orderBy(count.desc(), interval)
    modal_interval = F.col("usual")
    return (
        histogram.withColumn("usual", F.first(interval).over(by_frequency))
        .groupBy(*keys)
        .agg(
            F.sum(count).alias("n_intervals"),
            (F.max(modal_interval) / SECOND).alias("usual_step_s"),
            F.sum(F.when(interval < modal_interval, count).otherwise(0)).alias(
                "n_shorter"
            ),
            F.sum(F.when(interval > modal_interval, count).otherwise(0)).alias(
                "n_longer"
            ),
        )
    )


def register_audit(
    readings: DataFrame, sites: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Reconcile the feed against the site registry and return the mismatched sites.

    ``finding`` is ``silent`` for a registered site with no rows and ``unlisted`` for a name found
    only in the feed. It is ``misspelt`` if that name differs from a registered one, ``meant_site``,
    only in case or surrounding spaces; such rows are missing from the intended site's time series.
    """
    site = columns.site
    site_key = F.upper(F.trim(columns.site))
    feed_sites = (
        readings.filter(F.col(site).isNotNull())
        .groupBy(site)
        .agg(F.count("*").alias("n_rows"), F.max(columns.time).alias("last_ts"))
    )
    registered_sites = sites.select(site, F.lit(True).alias("is_listed"))
    site_lookup = sites.groupBy(site_key.alias("spelling")).agg(
        F.min(site).alias("meant_site")
    )
    finding = (
        F.when(F.col("is_listed"), "silent")
        .when(F.col("meant_site").isNotNull(), "misspelt")
        .otherwise("unlisted")
    )
    return (
        feed_sites.join(registered_sites, site, "full")
        .filter(F.col("is_listed").isNull() | F.col("n_rows").isNull())
        .join(
            site_lookup,
            (site_key == F.col("spelling")) & F.col("is_listed").isNull(),
            "left",
        )
        .select(site, finding.alias("finding"), "meant_site", "n_rows", "last_ts")
        .fillna({"n_rows": 0})
    )


def _reading_intervals(readings: DataFrame, columns: Columns) -> DataFrame:
    """Return each distinct (site, time) with the microseconds since the site's previous reading."""
    site, time = columns.site, columns.time
    times = parse_readings(readings, columns=columns).select(
        site, time, F.lit(0).alias("_any")
    )
    deduplicated = DedupPolicy(site, time, "_any").resolve(times)
    lagged = with_previous_time(deduplicated, [site], time, "previous")
    return lagged.withColumn("interval", micros_between("previous", time))
