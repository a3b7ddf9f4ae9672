"""Detection of false spikes within the valid range, trained on the meters' own OUTLIER flags."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.levels import clamp, flag_equals
from dinwatch.learning.linear import fit_logistic
from dinwatch.operators.faults import lag_lead_columns
from dinwatch.plans.blocks import block_series
from dinwatch.plans.lineage import checkpoint
from dinwatch.plans.slices import passthrough_columns

# Linear spline knots for each contrast, in whole dB: the lower bound, the interior breakpoints,
# and the upper bound.
_CONTRAST_KNOTS = {
    "above_adjacent": (-10, 5, 12, 30),
    "above_nearby": (-10, 8, 14, 30),
    "crest": (-10, 0, 3, 8, 15),
}


def predict_outlier_flags(readings: DataFrame, hold_out_one_in: int = 5) -> DataFrame:
    """Score the readings whose ID is divisible by ``hold_out_one_in``, training on the rest."""
    labelled_df = readings.withColumn("flagged", flag_equals("quality_flag", "OUTLIER"))
    features_df = with_spike_contrasts(labelled_df).select(
        "reading_id", "site", "ts", "flagged", *_CONTRAST_KNOTS
    )
    df = checkpoint(features_df)
    is_holdout = F.col("reading_id") % hold_out_one_in == 0
    return score_spikes(df.filter(~is_holdout), df.filter(is_holdout)).drop(
        *_CONTRAST_KNOTS
    )


def with_spike_contrasts(readings: DataFrame) -> DataFrame:
    """Add each reading's level difference from its neighbours, and its crest (LAmax minus LAeq)."""
    level = F.col("laeq_db")
    series = block_series(readings, "site", ["ts"], None, before=2, after=2)
    neighbours_df = series.with_columns(
        **lag_lead_columns(level, series.window, 2)
    ).own_rows("ts")
    side_minima = F.least("_before_1", "_before_2"), F.least("_after_1", "_after_2")
    differences = {
        "above_adjacent": F.coalesce(
            level - F.greatest("_before_1", "_after_1"), F.lit(0.0)
        ),
        "above_nearby": F.coalesce(level - F.greatest(*side_minima), F.lit(0.0)),
        "crest": F.col("lamax_db") - level,
    }
    contrasts = [
        clamp(F.rint(differences[name]), knots[0], knots[-1]).cast("int").alias(name)
        for name, knots in _CONTRAST_KNOTS.items()
    ]
    return neighbours_df.select(*passthrough_columns(readings), *contrasts)


def score_spikes(train_df: DataFrame, inference_df: DataFrame) -> DataFrame:
    """Train on the ``flagged`` label, and add ``score`` and ``predicted`` to ``inference_df``.

    Both inputs need the columns added by ``with_spike_contrasts``. These have low cardinality, so
    the regression is fitted on one weighted row per combination, regardless of input size.
    """
    features = _features()
    group_cols = [*_CONTRAST_KNOTS, "flagged"]
    # Sort this small aggregate into a single partition so that the optimizer is deterministic.
    counts = checkpoint(
        train_df.groupBy(*group_cols).count().orderBy(*group_cols).coalesce(1)
    )
    probability = fit_logistic(
        counts.withColumns(features), list(features), "flagged", "count"
    )
    scored_df = (
        inference_df.withColumns(features)
        .withColumn("score", probability)
        .drop(*features)
    )
    return scored_df.withColumn("predicted", F.col("score") >= 0.5)


def _features() -> dict[str, Column]:
    """Return one linear spline feature per contrast and knot interval, plus a missing-crest flag."""
    features = {"_no_crest": F.col("crest").isNull().cast("int")}
    for name, knots in _CONTRAST_KNOTS.items():
        for index, (low, high) in enumerate(pairwise(knots)):
            features[f"_{name}_{index}"] = clamp(F.coalesce(name, F.lit(0)), low, high)
    return features
