"""Detection of event shapes that recur across days and sites more often than expected by chance.

Each event's level profile is encoded as a short symbolic string, similar to SAX (Lin et al., 2003).
Grouping by this shape avoids pairwise comparison of events. In a large network every shape occurs
frequently, so a shape only counts as a pattern where it is overrepresented: at a time of day, at a
site, or both.
"""

from __future__ import annotations

import math
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.functions.levels import clamp, round_for_comparison
from dinwatch.functions.times import (
    HOUR,
    MINUTE,
    date_of,
    day_angle,
    floor_to_multiple,
    micros_between,
)
from dinwatch.plans.intervals import join_points_to_intervals
from dinwatch.plans.latest import latest_per_key
from dinwatch.plans.lineage import checkpoint

_PARTS = tuple(f"part_{index}" for index in range(4))
# Maximum drop from the loudest part for a part to be classified as high or middle rather than low.
_HIGH_WITHIN_DB = 2.5
_MIDDLE_WITHIN_DB = 6.0
# Time slot widths in minutes: wide for loosely scheduled events, narrow for timer-driven ones.
# Slots of the same width overlap by half, so each event falls in two per width.
_SLOT_WIDTHS = (30, 4)
_MINUTES_PER_DAY = 1440
# Upper bound on the probability of reporting a pattern when none exists.
_FALSE_ALARM_RATE = 0.05


def recurring_event_patterns(
    events: DataFrame,
    readings: DataFrame,
    min_dates: int = 3,
    min_lift: float = 4.0,
    max_misfit_db: float = 1.5,
) -> DataFrame:
    """Return one row per event that belongs to a recurring pattern.

    A ``pattern`` such as ``LMHH/4-7min around 06:00`` encodes the level of each quarter of the
    event, a duration band, and the time of day or site where that shape is overrepresented. It must
    occur there on at least ``min_lift`` times the expected number of dates, and the excess must be
    statistically significant.

    ``misfit_db`` is the RMSE between the event's profile and the pattern's mean profile; events
    above ``max_misfit_db`` are excluded. ``usual_hour`` is the pattern's circular mean time of day.
    ``punctuality`` is 1 if it always occurs at that time and near 0 if it is spread over the day.
    """
    candidates = checkpoint(
        _assign_patterns(checkpoint(_compute_event_shapes(events, readings)), min_lift)
    )
    mean_profiles = candidates.groupBy("pattern").agg(
        *(F.avg(part).alias(f"mean_{part}") for part in _PARTS)
    )
    squared_errors = [(F.col(part) - F.col(f"mean_{part}")) ** 2 for part in _PARTS]
    matched_events = (
        candidates.join(checkpoint(mean_profiles), "pattern")
        .withColumn("misfit_db", F.sqrt(sum(squared_errors) / len(_PARTS)))
        .filter(round_for_comparison("misfit_db") <= max_misfit_db)
    )
    angle = day_angle("start_time")
    mean_sin = F.avg(F.sin(angle))
    mean_cos = F.avg(F.cos(angle))
    patterns = matched_events.groupBy("pattern").agg(
        F.count("*").alias("n_occurrences"),
        F.count_distinct("site").alias("n_sites"),
        F.count_distinct(date_of("start_time")).alias("n_dates"),
        F.pmod(
            round_for_comparison(F.degrees(F.atan2(mean_sin, mean_cos)) / 15), F.lit(24)
        ).alias("usual_hour"),
        F.hypot(mean_sin, mean_cos).alias("punctuality"),
    )
    output_cols = (
        "pattern",
        "site",
        "start_time",
        "end_time",
        "duration_min",
        "laeq_peak",
        "misfit_db",
    )
    recurring_patterns = checkpoint(patterns.filter(F.col("n_dates") >= min_dates))
    return matched_events.select(*output_cols).join(recurring_patterns, "pattern")


def _assign_patterns(event_shapes: DataFrame, min_lift: float) -> DataFrame:
    """Return events whose shape is overrepresented at their time or site, with one ``pattern`` each.

    If several patterns match, the order of precedence is wide slot, narrow slot, then site.
    """
    n_events = max(event_shapes.count(), 1)
    event_slots = event_shapes.withColumn("slot", F.explode(_time_slots()))

    # The sizes of both lookup tables are bounded by the numbers of shapes and slots.
    shape_shares = event_shapes.groupBy("shape").agg(
        (F.count("*") / n_events).alias("share")
    )
    slot_total, shape_total = (
        F.sum("count").over(Window.partitionBy(key)) for key in ("slot", "shape")
    )
    n_shape_events = shape_total / (2 * len(_SLOT_WIDTHS))
    other_shapes_share = F.try_divide(
        slot_total - F.col("count"), n_events - n_shape_events
    )
    expected_share = F.greatest(
        other_shapes_share, F.col("slot.width") / _MINUTES_PER_DAY
    )
    slot_shares = (
        event_slots.groupBy("shape", "slot").count().withColumn("share", expected_share)
    )

    def filter_significant(
        df: DataFrame, group_cols: list[str], value_col: str, shares: DataFrame
    ) -> DataFrame:
        """Keep rows whose ``value_col`` value is significantly overrepresented in their group."""
        cell_keys = [*group_cols, value_col]
        observed = F.col("n_dates")
        expected = F.col("n_among") * F.col("share")
        significant_cells = (
            df.groupBy(*cell_keys)
            .agg(F.count_distinct(date_of("start_time")).alias("n_dates"))
            .filter(observed > 1)
            .join(
                event_shapes.groupBy(*group_cols).agg(F.count("*").alias("n_among")),
                group_cols,
            )
            .join(
                F.broadcast(shares),
                [name for name in cell_keys if name in shares.columns],
            )
            .withColumn(
                "surprise",
                round_for_comparison(
                    observed * F.log(observed / expected) - observed + expected
                ),
            )
            .filter(observed >= expected * min_lift)
            # By the Chernoff bound, such a count occurs by chance with probability below exp(-surprise).
            .filter(F.col("surprise") >= math.log(n_events / _FALSE_ALARM_RATE))
        )
        return df.join(significant_cells.select(*cell_keys, "surprise"), cell_keys)

    midpoint = F.col("slot.middle")
    time_label = F.format_string(
        "%s around %02d:%02d", "shape", F.floor(midpoint / 60), midpoint % 60
    )
    site_label = F.concat("shape", F.lit(" at "), "site")
    match_dfs = [
        filter_significant(event_slots, ["shape"], "slot", slot_shares).withColumn(
            "pattern", time_label
        ),
        filter_significant(
            event_slots, ["shape", "site"], "slot", slot_shares
        ).withColumn("pattern", time_label),
        filter_significant(event_shapes, ["site"], "shape", shape_shares).withColumn(
            "pattern", site_label
        ),
    ]
    matches = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), match_dfs
    )
    matches = matches.withColumn("width", F.col("slot.width")).drop("slot")
    return latest_per_key(
        matches, ["site", "start_time"], ["width", "surprise", "pattern"]
    )


def _time_slots() -> Column:
    """Return the ``width`` and ``middle`` minute of the day of each slot an event starts in."""
    minute = F.hour("start_time") * 60 + F.minute("start_time")

    def build_slot(width: int, offset: int) -> Column:
        midpoint = (floor_to_multiple(minute, width // 2) + offset) % _MINUTES_PER_DAY
        return F.struct(F.lit(width).alias("width"), midpoint.alias("middle"))

    return F.array(
        *(
            build_slot(width, offset)
            for width in _SLOT_WIDTHS
            for offset in (0, width // 2)
        )
    )


def _compute_event_shapes(events: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute each event's ``shape`` and each part's drop in level from the loudest part."""
    levels_df = readings.select("site", "ts", "laeq_db")
    bounds = ("start_time", "end_time")
    level_drops = {
        part: round_for_comparison(F.greatest(*_PARTS) - F.col(part)) for part in _PARTS
    }
    return (
        join_points_to_intervals(levels_df, events, "site", "ts", bounds, HOUR)
        .groupBy("site", *bounds, "duration_min", "laeq_peak")
        .agg(*(_level_of_part(index).alias(part) for index, part in enumerate(_PARTS)))
        .withColumns(level_drops)
        .withColumn(
            "shape",
            F.concat(*map(_level_category, _PARTS), F.lit("/"), _duration_band()),
        )
    )


def _level_of_part(index: int) -> Column:
    """Return a part's mean level, weighting each one-minute reading by its overlap with the part."""
    parts_per_minute = len(_PARTS) / F.col("duration_min")
    reading_start = micros_between("start_time", "ts") / MINUTE * parts_per_minute
    reading_end = reading_start + parts_per_minute
    overlap = clamp(reading_end, index, index + 1) - clamp(
        reading_start, index, index + 1
    )
    return F.try_divide(F.sum(overlap * F.col("laeq_db")), F.sum(overlap))


def _level_category(part: str) -> Column:
    drop_db = F.col(part)
    return (
        F.when(drop_db <= _HIGH_WITHIN_DB, "H")
        .when(drop_db <= _MIDDLE_WITHIN_DB, "M")
        .otherwise("L")
    )


def _duration_band() -> Column:
    """Return the label of the event's power-of-two duration band, such as ``4-7min``."""
    lower_bound = F.pow(F.lit(2), F.length(F.bin("duration_min")) - 1).cast("long")
    return F.format_string("%d-%dmin", lower_bound, lower_bound * 2 - 1)
