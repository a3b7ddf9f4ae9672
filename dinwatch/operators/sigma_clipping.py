"""The daily background level, found by removing loud readings until none stands out.

Equal levels stay or go together, so the work is done on each day's count of every level. Sums are
taken from the day's lowest level, which keeps the deviation of a constant day at exactly 0.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.levels import exceeds_threshold
from dinwatch.functions.names import alias_columns
from dinwatch.functions.times import date_of
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.percentiles import is_low_cardinality, split_by_cardinality
from dinwatch.plans.slices import cumulative_frame

# A day with fewer remaining values than this is not clipped further.
MIN_SAMPLES_TO_CLIP = 5

_BACKGROUND_COLUMNS = ("n_background", "background_mean", "background_max")


def sigma_clipped_background(
    usable: DataFrame,
    k_sigma: float = 2.0,
    columns: Columns = Columns(),
    few_values: bool | None = None,
) -> DataFrame:
    """Per site and date: remove levels above the mean plus ``k_sigma`` deviations until none is.

    ``n_rounds`` counts the removals. A day's counts usually fit in one row and are clipped in a
    single pass. ``few_values``, which is measured unless it is given, says that all do. The days
    whose counts do not fit stay distributed, and every removal from them is a job.
    """
    if few_values is None:
        few_values = is_low_cardinality(usable, columns.level)
    keys = [columns.site, "obs_date"]
    dated = usable.withColumns(
        {"obs_date": date_of(columns.time), "level": F.col(columns.level)}
    )
    histogram = dated.groupBy(*keys, "level").count()
    shown = [*keys, "n_samples", "n_rounds", *_BACKGROUND_COLUMNS]
    if few_values:
        return _clip_in_one_pass(histogram, keys, k_sigma).select(*shown)
    plain, varied = split_by_cardinality(checkpoint(histogram), keys)
    slowly = _clip_iteratively(varied, keys, k_sigma).select(*shown)
    return _clip_in_one_pass(plain, keys, k_sigma).select(*shown).union(slowly)


def _clip_in_one_pass(
    histogram: DataFrame, keys: Sequence[str], k_sigma: float
) -> DataFrame:
    """What remains is always the levels up to some top, so walk down the possible tops."""
    upwards = cumulative_frame(Window.partitionBy(*keys).orderBy("level"))
    top = F.struct(*_BACKGROUND_COLUMNS, "cutoff", F.lit(0).alias("n_rounds"))
    days = (
        histogram.withColumn("lowest", F.first("level").over(upwards))
        .withColumns(
            {name: total.over(upwards) for name, total in _moment_aggregates().items()}
        )
        .withColumns({**_mean_and_cutoff(k_sigma), "background_max": F.col("level")})
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("n_samples"),
            F.sort_array(F.collect_list(top), asc=False).alias("tops"),
        )
    )
    final = F.aggregate("tops", F.col("tops")[0], _clip_step)
    return days.select(*keys, "n_samples", F.inline(F.array(final)))


def _clip_step(current: Column, lower: Column) -> Column:
    """Move to the first lower top that a removal leaves in place."""
    removes = exceeds_threshold(current["background_max"], current["cutoff"])
    stays = ~exceeds_threshold(lower["background_max"], current["cutoff"])
    after_removal = lower.withField("n_rounds", current["n_rounds"] + 1)
    return F.when(removes & stays, after_removal).otherwise(current)


def _clip_iteratively(
    histogram: DataFrame, keys: Sequence[str], k_sigma: float
) -> DataFrame:
    histogram = checkpoint(histogram)
    days = histogram.groupBy(*keys).agg(
        F.sum("count").alias("n_samples"),
        F.min("level").alias("lowest"),
        F.max("level").alias("cutoff"),
    )
    removes = exceeds_threshold("background_max", "cutoff")
    finished = []
    while True:
        measured = checkpoint(
            histogram.join(days, list(keys))
            .filter(~exceeds_threshold("level", "cutoff"))
            .groupBy(*keys, "n_samples", "lowest")
            .agg(
                F.max("level").alias("background_max"),
                *alias_columns(_moment_aggregates()),
            )
            .withColumns(_mean_and_cutoff(k_sigma))
        )
        finished.append(
            measured.filter(~removes).withColumn("n_rounds", F.lit(len(finished)))
        )
        days = measured.filter(removes).select(*keys, "n_samples", "lowest", "cutoff")
        if days.isEmpty():
            return reduce(DataFrame.unionByName, finished)


def _moment_aggregates() -> dict[str, Column]:
    excess = F.col("level") - F.col("lowest")
    return {
        "n_background": F.sum("count"),
        "total": F.sum(F.col("count") * excess),
        "squares": F.sum(F.col("count") * excess * excess),
    }


def _mean_and_cutoff(k_sigma: float) -> dict[str, Column]:
    count = F.col("n_background")
    total = F.col("total")
    mean = F.col("lowest") + total / count
    spread = F.greatest(F.col("squares") - total * total / count, F.lit(0.0))
    cutoff = F.when(
        count >= MIN_SAMPLES_TO_CLIP, mean + F.sqrt(spread / (count - 1)) * k_sigma
    )
    return {"background_mean": mean, "cutoff": cutoff}
