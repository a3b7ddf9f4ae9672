"""Sound source classification from level features, trained on listeners' labels."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.levels import round_for_comparison, energy_to_db, db_to_energy
from dinwatch.functions.times import DAY, MINUTE, micros_between
from dinwatch.plans.intervals import join_points_to_intervals
from dinwatch.plans.lineage import checkpoint

_INTERVAL_KEYS = ["site", "start_time", "end_time"]
_CONTEXT_MINUTES = 10
_BUCKET_WIDTH = 15 * MINUTE


def classify_sound_source(
    readings: DataFrame,
    labels: DataFrame,
    hold_out_one_in: int = 5,
    n_partitions: int = 8,
) -> DataFrame:
    """Predict the source class for labels that have none and for a holdout set.

    A label is held out if its ID is divisible by ``hold_out_one_in``. A random forest is trained on
    the remaining labels. Labels with no readings in their interval are dropped. For
    ``n_partitions``, see ``fit_source_model``.
    """
    # Deduplicate intervals so that one with multiple labels is joined to its readings only once.
    interval_features = extract_interval_features(
        readings, labels.select(*_INTERVAL_KEYS).distinct()
    )
    features = [
        name
        for name in interval_features.columns
        if name not in (*_INTERVAL_KEYS, "n_samples")
    ]
    output_cols = ["label_id", "n_samples", "source_class"]
    features_df = checkpoint(
        labels.join(interval_features, _INTERVAL_KEYS).select(*output_cols, *features)
    )

    is_training = F.col("source_class").isNotNull() & (
        F.col("label_id") % hold_out_one_in != 0
    )
    train_df = features_df.filter(is_training)
    inference_df = features_df.filter(~is_training)
    if train_df.isEmpty():
        return inference_df.select(
            *output_cols, F.lit(None).cast("string").alias("predicted_class")
        )
    model = fit_source_model(train_df, features, n_partitions)
    return model.transform(inference_df).select(*output_cols, "predicted_class")


def fit_source_model(
    train_df: DataFrame, features: list[str], n_partitions: int = 8
) -> PipelineModel:
    """Fit a model that adds ``predicted_class`` from interval features. It can be saved and loaded.

    Training rows are hash-partitioned by label ID into ``n_partitions``; allow about one partition
    per million rows. The forest samples per partition, so the partition count is effectively part
    of its random seed.
    """
    sorted_df = checkpoint(
        train_df.repartition(n_partitions, "label_id").sortWithinPartitions("label_id")
    )

    indexer = StringIndexer(inputCol="source_class", outputCol="label")
    indexer_model = indexer.setStringOrderType("alphabetAsc").fit(sorted_df)
    assembler = VectorAssembler(inputCols=features, outputCol="features")
    estimator = RandomForestClassifier(
        numTrees=24, maxDepth=9, minInstancesPerNode=2, seed=1
    )
    forest = estimator.fit(assembler.transform(indexer_model.transform(sorted_df)))
    label_converter = IndexToString(
        inputCol="prediction", outputCol="predicted_class", labels=indexer_model.labels
    )
    # Copy to drop the training summary, which references the session and cannot be serialized to tasks.
    return PipelineModel([assembler, forest.copy(), label_converter])


def extract_interval_features(readings: DataFrame, intervals: DataFrame) -> DataFrame:
    """Compute level profile features for each interval, relative to the surrounding minutes.

    ``intervals`` must have distinct rows of ``site``, ``start_time`` and ``end_time``. Intervals
    with no readings are dropped.
    """
    padded_intervals = _with_context_bounds(intervals, readings)
    in_interval = F.col("ts").between(F.col("start_time"), F.col("end_time"))
    level = F.col("laeq_db")
    joined_df = join_points_to_intervals(
        readings, padded_intervals, "site", "ts", ("since", "until"), _BUCKET_WIDTH
    )
    samples_df = joined_df.select(
        *_INTERVAL_KEYS,
        (micros_between("start_time", "end_time") / MINUTE).alias("minutes"),
        F.when(in_interval, micros_between("start_time", "ts") / MINUTE).alias(
            "elapsed"
        ),
        F.when(in_interval, level).alias("level"),
        F.when(in_interval, F.col("lamax_db") - level).alias("crest"),
        F.when(~in_interval, level).alias("around"),
    )
    features = [
        round_for_comparison(value).alias(name)
        for name, value in _shape_features().items()
    ]
    features_df = samples_df.groupBy(*_INTERVAL_KEYS).agg(
        F.count("level").alias("n_samples"), *features
    )
    return features_df.filter(F.col("n_samples") > 0).fillna(0.0)


def _with_context_bounds(intervals: DataFrame, readings: DataFrame) -> DataFrame:
    """Add ``since`` and ``until``, the padded time range used for each interval's features."""
    padding = F.make_dt_interval(mins=F.lit(_CONTEXT_MINUTES))
    padded_intervals = intervals.filter(
        F.col("start_time") <= F.col("end_time")
    ).withColumns(
        {"since": F.col("start_time") - padding, "until": F.col("end_time") + padding}
    )
    if padded_intervals.filter(micros_between("since", "until") > DAY).isEmpty():
        return padded_intervals
    # Clip to each site's data range so that very long intervals do not explode into empty join buckets.
    site_ranges = readings.groupBy("site").agg(
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    return padded_intervals.join(site_ranges, "site").withColumns(
        {"since": F.greatest("since", "first_ts"), "until": F.least("until", "last_ts")}
    )


def _shape_features() -> dict[str, Column]:
    # Inverse energy emphasizes quiet background readings, while energy emphasizes the sound itself.
    inverse_energy = db_to_energy(-F.col("around"))
    energy = db_to_energy("level")
    background = F.coalesce(-energy_to_db(F.avg(inverse_energy)), F.min("level"))

    def energy_weighted_mean(value: Column) -> Column:
        return F.try_divide(
            F.sum(value * energy), F.sum(F.when(value.isNotNull(), energy))
        )

    temporal_centroid = energy_weighted_mean(F.col("elapsed"))
    return {
        "length": F.max("minutes"),
        "mean_rise": F.avg("level") - background,
        "peak_rise": F.max("level") - background,
        "least_rise": F.min("level") - background,
        "scatter": F.stddev_pop("level"),
        "slope": F.regr_slope("level", "elapsed"),
        "mean_crest": F.avg("crest"),
        "peak_crest": F.max("crest"),
        "loud_crest": energy_weighted_mean(F.col("crest")),
        "build_up": temporal_centroid,
        "fade_out": F.max("elapsed") - temporal_centroid,
        "width": energy_weighted_mean(F.col("elapsed") ** 2) - temporal_centroid**2,
    }
