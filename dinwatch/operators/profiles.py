"""Daily and weekly level profiles. All functions take valid readings and need no grid."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.levels import (
    round_for_comparison,
    energy_to_db,
    db_to_energy,
    array_median,
)
from dinwatch.functions.times import count_distinct_hours_of_day, date_of, day_angle
from dinwatch.operators.metrics import resample
from dinwatch.plans.percentiles import aggregate_with_percentiles

RATING_DAY_START_HOUR = 7

# Periods of a rating day in chronological order, as (duration in hours, penalty in dB).
RATING_PERIODS = {"day_db": (12, 0), "evening_db": (4, 5), "night_db": (8, 10)}


def day_evening_night_levels(
    valid_readings: DataFrame, columns: Columns = Columns()
) -> DataFrame:
    """Compute day, evening and night energy means and the 24-hour Lden, from 07:00 to 07:00."""
    shifted_time = F.col(columns.time) - F.make_dt_interval(
        hours=F.lit(RATING_DAY_START_HOUR)
    )
    df = valid_readings.select(
        columns.site,
        date_of(shifted_time).alias("obs_date"),
        F.hour(shifted_time).alias("hour"),
        db_to_energy(columns.level).alias("energy"),
    )
    means = []
    weighted_energy = F.lit(0.0)
    start_hour = 0
    for name, (hours, penalty) in RATING_PERIODS.items():
        in_period = F.col("hour").between(start_hour, start_hour + hours - 1)
        means.append(
            energy_to_db(F.avg(F.when(in_period, F.col("energy")))).alias(name)
        )
        weighted_energy += db_to_energy(F.col(name) + penalty) * (hours / 24)
        start_hour += hours
    daily = df.groupBy(columns.site, "obs_date").agg(
        F.count("*").alias("n_samples"), *means
    )
    return daily.withColumn("lden_db", energy_to_db(weighted_energy))


def statistical_levels(
    valid_readings: DataFrame,
    columns: Columns = Columns(),
    few_values: bool | None = None,
) -> DataFrame:
    """Compute the energy mean (Leq) and the L10, L50 and L90 exceedance levels per site and date.

    ``l90_db`` is the background and ``l10_db`` the intrusive noise. The traffic noise index,
    ``tni_db``, weights the spread between them, because fluctuation is more annoying than loudness.
    """
    l10, l90 = F.col("l10_db"), F.col("l90_db")
    daily = aggregate_with_percentiles(
        valid_readings.withColumn("obs_date", date_of(columns.time)),
        [columns.site, "obs_date"],
        [
            F.count("*").alias("n_samples"),
            energy_to_db(F.avg(db_to_energy(columns.level))).alias("leq_db"),
        ],
        columns.level,
        {"l10_db": 0.9, "l50_db": 0.5, "l90_db": 0.1},
        few_values,
    )
    return daily.withColumn("tni_db", 4 * (l10 - l90) + l90 - 30)


def weekly_profile(
    valid_readings: DataFrame,
    columns: Columns = Columns(),
    few_values: bool | None = None,
) -> DataFrame:
    """Compute the mean, p10, p50 and p90 level per site, weekday (1 is Monday) and hour of day."""
    time = columns.time
    mean = columns.of_level("mean")
    time_keys = {
        "day_of_week": F.weekday(date_of(time)) + 1,
        "hour_of_day": F.hour(time),
    }
    return aggregate_with_percentiles(
        valid_readings.withColumns(time_keys),
        [columns.site, *time_keys],
        [
            F.count("*").alias("n_samples"),
            F.size(F.collect_set(date_of(time))).cast("long").alias("n_dates"),
            F.avg(columns.level).alias(mean),
        ],
        columns.level,
        {columns.of_level(f"p{percent}"): percent / 100 for percent in (10, 50, 90)},
        few_values,
    )


def unusual_hours(
    valid_readings: DataFrame,
    history_days: int = 28,
    min_history: int = 3,
    margin_db: float = 5.0,
    columns: Columns = Columns(),
) -> DataFrame:
    """Classify each hourly mean against the median for the same hour on preceding days.

    This detects sustained loud or quiet periods that a short rolling threshold would adapt to.
    """
    site = columns.site
    time = columns.time
    mean = columns.of_level("mean")
    lookback_window = (
        Window.partitionBy(site, F.hour(time))
        .orderBy(F.unix_date(date_of(time)))
        .rangeBetween(-history_days, -1)
    )
    history = F.col("history")
    deviation = round_for_comparison(F.col(mean) - F.col("usual_db"))
    verdict = (
        F.when(deviation.isNull(), "unknown")
        .when(deviation > margin_db, "loud")
        .when(deviation < -margin_db, "quiet")
        .otherwise("usual")
    )
    return (
        resample(valid_readings, "1h", columns)
        .withColumn("history", F.collect_list(mean).over(lookback_window))
        .select(
            site,
            time,
            mean,
            F.size(history).cast("long").alias("n_history"),
            F.when(F.size(history) >= min_history, array_median(history)).alias(
                "usual_db"
            ),
        )
        .withColumn("verdict", verdict)
    )


def fit_daily_cycle(
    valid_readings: DataFrame, min_hours: int = 12, columns: Columns = Columns()
) -> DataFrame:
    """Fit ``base_db + sin_db * sin(a) + cos_db * cos(a)`` per site by least squares.

    ``a`` is the time of day as an angle. A single aggregation computes the moments, and the normal
    equations are solved in closed form. Sites covering fewer than ``min_hours`` distinct hours of
    the day are excluded.
    """
    angle = day_angle(columns.time)
    df = valid_readings.withColumns(
        {"_s": F.sin(angle), "_c": F.cos(angle), "_y": F.col(columns.level)}
    )
    cov_pairs = ("ss", "sc", "cc", "sy", "cy", "yy")
    moments = df.groupBy(columns.site).agg(
        F.count("*").alias("n_samples"),
        count_distinct_hours_of_day(columns.time).alias("n_hours"),
        *(F.avg(f"_{name}").alias(f"mean_{name}") for name in "scy"),
        *(
            F.covar_pop(f"_{first}", f"_{second}").alias(first + second)
            for first, second in cov_pairs
        ),
    )
    ss, sc, cc, sy, cy, yy = map(F.col, cov_pairs)
    determinant = ss * cc - sc * sc
    sin_coef = F.try_divide(sy * cc - cy * sc, determinant)
    cos_coef = F.try_divide(cy * ss - sy * sc, determinant)
    return moments.filter(F.col("n_hours") >= min_hours).select(
        columns.site,
        "n_samples",
        (
            F.col("mean_y") - sin_coef * F.col("mean_s") - cos_coef * F.col("mean_c")
        ).alias("base_db"),
        sin_coef.alias("sin_db"),
        cos_coef.alias("cos_db"),
        F.hypot(sin_coef, cos_coef).alias("swing_db"),
        F.sqrt(F.greatest(yy - sin_coef * sy - cos_coef * cy, F.lit(0.0))).alias(
            "rmse_db"
        ),
    )
