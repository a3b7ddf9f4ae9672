"""Approximate aggregations using mergeable sketches and histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.times import MINUTE, date_of, bucket_start_time
from dinwatch.operators.districts import with_register_columns
from dinwatch.operators.screening import parse_readings

# Histograms round levels to 0.1 dB, giving at most 901 bins and a maximum error of 0.05 dB.
BINS_PER_DB = 10

# The relative rank error of an approximate percentile is at most the reciprocal of this value.
_RANK_ACCURACY = 1000
# Distinct counts are exact up to 2**14 and have a standard error of 0.8 percent beyond.
_SKETCH_BITS = 14


def approx_level_percentiles(
    readings: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Estimate the p10, p50 and p95 levels of usable readings per site and month."""
    percentiles = (10, 50, 95)
    month = F.trunc(date_of(columns.time), "month").alias("month_start")
    estimates = F.percentile_approx(
        columns.level, [p / 100 for p in percentiles], _RANK_ACCURACY
    )
    return readings.groupBy(columns.site, month).agg(
        F.count("*").alias("n_samples"),
        *(
            estimates[index].alias(columns.of_level(f"p{p}"))
            for index, p in enumerate(percentiles)
        ),
    )


def daily_level_summaries(
    readings: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Build a ``histogram`` of usable levels per site and date, as a map from bin to count."""
    keys = [columns.site, "obs_date"]
    binned = readings.withColumns(
        {
            "obs_date": date_of(columns.time),
            "bin": F.rint(F.col(columns.level) * BINS_PER_DB).cast("int"),
        }
    )
    entries = F.sort_array(F.collect_list(F.struct("bin", "count")))
    counts = binned.groupBy(*keys, "bin").count()
    return counts.groupBy(*keys).agg(F.map_from_entries(entries).alias("histogram"))


def district_percentiles(
    summaries: DataFrame, sites: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Estimate p50 and p95 levels per district and quarter from ``daily_level_summaries`` alone."""
    bins = with_register_columns(summaries, sites, "district", columns=columns).select(
        "district",
        F.trunc("obs_date", "quarter").alias("quarter_start"),
        F.posexplode("histogram").alias("position", "bin", "count"),
    )
    estimates = F.percentile("bin", [0.5, 0.95], F.col("count"))
    return bins.groupBy("district", "quarter_start").agg(
        F.count_if(F.col("position") == 0).alias("n_site_days"),
        F.sum("count").alias("n_samples"),
        (estimates[0] / BINS_PER_DB).alias(columns.of_level("p50")),
        (estimates[1] / BINS_PER_DB).alias(columns.of_level("p95")),
    )


def approx_coverage_counts(
    readings: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Estimate distinct sites and site-minutes per day and month directly from the raw feed.

    Theta sketches keep the lowest hashes, so duplicates and row order do not affect them. Monthly
    sketches are unions of the daily ones, and individual readings are never shuffled.
    """
    hashed_keys = {
        "approx_sites": F.xxhash64(columns.site),
        "approx_site_minutes": F.xxhash64(columns.site, "_minute"),
    }
    daily_sketches = (
        parse_readings(readings, columns=columns)
        .withColumn("_minute", bucket_start_time(columns.time, MINUTE))
        .groupBy(date_of(columns.time).alias("date"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.theta_sketch_agg(key, _SKETCH_BITS).alias(name)
                for name, key in hashed_keys.items()
            ),
        )
    )
    periods = F.stack(
        F.lit(2), F.lit("day"), "date", F.lit("month"), F.trunc("date", "month")
    )
    return (
        daily_sketches.select("*", periods.alias("period_kind", "period_start"))
        .groupBy("period_kind", "period_start")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.theta_sketch_estimate(F.theta_union_agg(name, _SKETCH_BITS)).alias(
                    name
                )
                for name in hashed_keys
            ),
        )
    )
