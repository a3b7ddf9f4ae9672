"""Tests for the ML models: holdout accuracy, data leakage and reproducibility."""

import math
import random

import numpy as np
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from dinwatch.learning import (
    clusters,
    forecast,
    kmeans,
    missing_hours,
    patterns,
    sound_sources,
    spike_flags,
    unusual_days,
)
from dinwatch.operators.detection import EVENT_SCHEMA
from dinwatch.queries import inputs, models
from dinwatch.queries.cleaning import USABLE_READINGS_SQL
from dinwatch.queries.detection import DETECT_EVENTS_SQL
from dinwatch.sources.tables import read_table
from tests.builders import at, make_minute_readings, reading, table
from tests.comparing import (
    assert_matches_sql,
    assert_rows,
    assert_same,
    data_dir,
    run_sql,
)

SITE_HOURS_SQL = f"""
SELECT site, date_trunc('hour', ts) AS ts, avg(laeq_db) AS actual_db, min(reading_id) AS lowest_id
FROM ({USABLE_READINGS_SQL}) GROUP BY ALL
"""


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def error_ratio(df, prediction_col):
    errors = [
        F.avg(F.abs(F.col(name) - F.col("actual_db")))
        for name in (prediction_col, "baseline_db")
    ]
    return df.agg(errors[0] / errors[1]).first()[0]


def override_hourly_levels(usable_df, hours_df):
    overrides_df = hours_df.select(
        "site", F.col("ts").alias("hour"), F.lit(99.0).alias("other_db")
    )
    df = usable_df.withColumn("hour", F.window("ts", "1 hour").start)
    df = df.join(overrides_df, ["site", "hour"], "left")
    return df.withColumn("laeq_db", F.coalesce("other_db", "laeq_db")).select(
        usable_df.columns
    )


def within_cluster_sum_of_squares(points, labels):
    return sum(
        points[labels == label].var(axis=0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_kmeans_initializes_from_all_points_and_collects_only_centroids(
    spark, monkeypatch
):
    df_class, collected = type(spark.range(1)), []

    def collect_spy(df, collect=df_class.collect):
        collected.append(collect(df))
        return collected[-1]

    monkeypatch.setattr(df_class, "collect", collect_spy)
    outliers = [(-1e5, 0.0), (0.0, 1e5)]
    inliers = np.random.default_rng(0).normal(size=(10_000, 2)).tolist()
    centroids = kmeans.fit_centroids(
        table(spark, inliers + outliers, "x double, y double"), ["x", "y"], 3
    )
    assert set(outliers) < set(map(tuple, centroids))
    assert max(map(len, collected)) <= 3 * 8


def test_kmeans_refines_centroids_over_all_points(spark):
    rng = np.random.default_rng(0)
    blobs = [
        rng.normal(mean, 0.5, (size, 2))
        for mean, size in ((-8, 300), (0, 2000), (8, 700))
    ]
    points_df = table(spark, np.vstack(blobs).tolist(), "x double, y double")
    centroids = kmeans.fit_centroids(points_df, ["x", "y"], 3)
    assert np.sort(centroids, axis=0) == pytest.approx(
        np.array([blob.mean(axis=0) for blob in blobs])
    )


def test_events_are_assigned_to_nearest_of_three_centroids(spark, folder):
    result = models.cluster_events(spark, folder)
    events_sql = (
        f"SELECT site, start_time, duration_min, laeq_peak FROM ({DETECT_EVENTS_SQL})"
    )
    assert_matches_sql(result.select(result.columns[:4]), events_sql, folder)
    pdf = result.toArrow().to_pandas()
    points = pdf[["duration_min", "laeq_peak"]].to_numpy()
    centroids = pdf.iloc[:, 4:].drop_duplicates().set_index("cluster_no").sort_index()
    assert (
        list(centroids.index) == [1, 2, 3]
        and centroids.centre_peak_db.is_monotonic_increasing
    )
    distances = (
        ((points[:, None] - centroids.to_numpy()) / points.std(axis=0)) ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) + 1 == pdf.cluster_no).all()
    assert distances.min(axis=1).mean() <= 1
    assert_same(
        clusters.cluster_events(inputs.events(spark, folder).repartition(5)), result
    )


@pytest.mark.parametrize("peaks", [[], [70], [70, 80, 70]])
def test_cluster_count_is_capped_by_distinct_events(spark, peaks):
    events_df = table(
        spark,
        [
            ("A", at(minute), at(minute), 3, peak, 60)
            for minute, peak in enumerate(peaks)
        ],
        EVENT_SCHEMA,
    )
    result = clusters.cluster_events(events_df).select(
        "cluster_no", "centre_duration_min", "centre_peak_db"
    )
    assert_rows(result, [(peak // 10 - 6, 3, peak) for peak in peaks])


def test_site_clusters_outperform_grouping_by_loudest_hour(spark, folder):
    sql = f"""
        SELECT site, avg(level) AS mean_db, arg_max(hour, level)::INT AS loudest_hour,
               list(level ORDER BY hour) AS levels
        FROM (SELECT site, hour(ts) AS hour, avg(laeq_db) AS level FROM ({USABLE_READINGS_SQL})
              GROUP BY ALL)
        GROUP BY site HAVING count(*) = 24"""
    result = models.cluster_site_profiles(spark, folder)
    assert_matches_sql(
        result.drop("cluster_no"), f"SELECT * EXCLUDE (levels) FROM ({sql})", folder
    )
    pdf = (
        run_sql(sql, folder)
        .to_pandas()
        .merge(result.select("site", "cluster_no").toPandas())
    )
    profiles = np.stack(pdf.levels) - pdf[["mean_db"]].to_numpy()
    assert set(pdf.cluster_no) == {1, 2, 3, 4}
    assert within_cluster_sum_of_squares(
        profiles, pdf.cluster_no
    ) <= within_cluster_sum_of_squares(profiles, pdf.loudest_hour // 6)


def test_forecast_outperforms_mean_baseline_without_leakage(spark, folder):
    sql = f"""
        SELECT site, ts, actual_db,
               avg(actual_db) FILTER (NOT held_out) OVER (PARTITION BY site) AS baseline_db
        FROM (SELECT *, max(ts) OVER w >= min(ts) OVER w + INTERVAL 47 HOUR
                        AND ts > max(ts) OVER w - INTERVAL 24 HOUR AS held_out
              FROM ({SITE_HOURS_SQL}) WINDOW w AS (PARTITION BY site))
        QUALIFY held_out"""
    result = models.forecast_hourly_level(spark, folder)
    assert_matches_sql(
        result.where("forecast_db BETWEEN 20 AND 110").drop("forecast_db"), sql, folder
    )
    assert error_ratio(result, "forecast_db") < 0.75
    perturbed_result = forecast.forecast_hourly_level(
        override_hourly_levels(inputs.usable(spark, folder), result)
    )
    assert_same(perturbed_result.drop("actual_db"), result.drop("actual_db"))


def test_imputation_outperforms_forward_fill_without_leakage(spark, folder):
    sql = f"""
        WITH measured AS (
            SELECT *, if(lowest_id % 10 <> 0, actual_db, NULL) AS visible FROM ({SITE_HOURS_SQL})
        ), hours AS (
            SELECT site, unnest(generate_series(min(ts), max(ts), INTERVAL 1 HOUR)) AS ts
            FROM measured GROUP BY site HAVING count(visible) > 0)
        SELECT site, ts, actual_db,
               coalesce(last_value(visible IGNORE NULLS) OVER (PARTITION BY site ORDER BY ts),
                        arg_min(visible, ts) OVER (PARTITION BY site)) AS baseline_db
        FROM hours LEFT JOIN measured USING (site, ts) QUALIFY visible IS NULL"""
    result = models.estimate_missing_hours(spark, folder)
    assert_matches_sql(
        result.where("estimate_db BETWEEN 20 AND 110").drop("estimate_db"), sql, folder
    )
    assert error_ratio(result, "estimate_db") < 0.85
    perturbed_result = missing_hours.estimate_missing_hours(
        override_hourly_levels(inputs.usable(spark, folder), result)
    )
    assert_same(perturbed_result.drop("actual_db"), result.drop("actual_db"))


def daily_cycle_level(hour):
    return (
        55 + 8 * math.sin(hour / 24 * 2 * math.pi) + random.Random(hour).gauss(0, 0.5)
    )


def test_long_outage_is_imputed_from_daily_cycle(spark):
    outage_hours = range(100, 160)
    rows = [
        reading(hour * 60, daily_cycle_level(hour))
        for hour in range(300)
        if hour not in outage_hours
    ]
    result = missing_hours.estimate_missing_hours(
        table(spark, rows, "readings"), hide_one_in=None
    )
    estimates = [row.estimate_db for row in result.orderBy("ts").collect()]
    assert estimates == pytest.approx(
        [daily_cycle_level(hour) for hour in outage_hours], abs=2
    )


def test_daily_profile_change_is_anomalous_but_constant_offset_is_not(spark):
    def simulate_level(hour):
        day, hour_of_day = divmod(hour, 24)
        return (
            daily_cycle_level(hour)
            + 10 * (day == 3)
            + {2: 15, 3: 20, 4: 15}.get(hour_of_day, 0) * (day == 8)
        )

    rows = [reading(hour * 60, simulate_level(hour)) for hour in range(24 * 12)] + [
        reading(0, 50, "new")
    ]
    days = {
        (row.site, row.obs_date.day - 1): row
        for row in unusual_days.unusual_day_scores(
            table(spark, rows, "readings")
        ).collect()
    }
    assert days.pop(("new", 0)).verdict == "unknown"
    assert [key for key, day in days.items() if day.verdict != "normal"] == [("A", 8)]
    assert days["A", 8].strangest_hour == 3
    assert days["A", 3].offset_db == pytest.approx(10, abs=0.5)


def test_every_date_is_scored(spark, awkward_dir):
    sql = f"""
        SELECT site, ts::DATE AS obs_date, count(*) AS n_hours FROM ({SITE_HOURS_SQL})
        GROUP BY ALL"""
    result = models.unusual_day_scores(spark, awkward_dir)
    scored_df = result.where(
        "score >= 0 AND NOT isnan(score) AND confidence BETWEEN 0 AND 1"
    )
    assert_matches_sql(scored_df.select(result.columns[:3]), sql, awkward_dir)


def test_site_without_history_is_scored_against_network_baseline(spark):
    rows = [reading(hour * 60, daily_cycle_level(hour)) for hour in range(24 * 20)]
    rows += [
        reading(hour * 60, daily_cycle_level(hour) + 20, "alike") for hour in range(24)
    ]
    rows += [
        reading(hour * 60, daily_cycle_level(hour + 12), "nightly")
        for hour in range(24)
    ]
    scores_df = unusual_days.unusual_day_scores(table(spark, rows, "readings"))
    scores_by_site = {row.site: row for row in scores_df.collect()}
    assert scores_by_site["nightly"].score > 3 * scores_by_site["alike"].score > 0
    assert [scores_by_site[site].confidence for site in ("A", "alike")] == [1, 0.5]


def test_sources_are_classified_without_label_leakage(spark, folder):
    sql = f"""
        SELECT label_id, count(*) AS n_samples, source_class
        FROM sound_labels JOIN ({USABLE_READINGS_SQL}) USING (site)
        WHERE ts BETWEEN start_time AND end_time AND (label_id % 5 = 0 OR source_class IS NULL)
        GROUP BY ALL"""
    result = models.classify_sound_source(spark, folder)
    assert_matches_sql(result.drop("predicted_class"), sql, folder)
    assert (
        result.selectExpr("avg(int(predicted_class = source_class))").first()[0] > 0.65
    )
    masked_class = F.expr("if(label_id % 5 = 0, 'masked', source_class)")
    labels_df = read_table(spark, folder, "sound_labels").withColumn(
        "source_class", masked_class
    )
    masked_result = sound_sources.classify_sound_source(
        inputs.usable(spark, folder), labels_df.repartition(3)
    )
    assert_same(masked_result.drop("source_class"), result.drop("source_class"))


@pytest.mark.parametrize(("known_class", "n_rows"), [(None, 2), ("truck", 1)])
def test_source_classifier_handles_zero_or_one_training_example(
    spark, known_class, n_rows
):
    # Once a session has used an Observation, it can no longer be serialized along with a model.
    spark.range(1).observe(Observation(), F.count("id")).collect()
    labels = [
        (1, "A", at(0), at(1), known_class, None, None),
        (5, "A", at(2), at(2), "siren", None, None),
    ]
    usable_df = table(spark, make_minute_readings([50, 60, 70]), "readings")
    result = sound_sources.classify_sound_source(
        usable_df, table(spark, labels, "sound_labels")
    )
    assert_rows(result.select("predicted_class"), [(known_class,)] * n_rows)


def test_outlier_predictions_are_accurate_and_deterministic(spark, folder):
    sql = f"""
        SELECT reading_id, site, ts, coalesce(upper(quality_flag) = 'OUTLIER', false) AS flagged
        FROM ({USABLE_READINGS_SQL}) WHERE reading_id % 5 = 0"""
    result = models.predict_outlier_flags(spark, folder)
    assert_matches_sql(
        result.where("score BETWEEN 0 AND 1").drop("score", "predicted"), sql, folder
    )
    f1_expr = "2 * count_if(flagged AND predicted) / (count_if(flagged) + count_if(predicted))"
    assert result.selectExpr(f1_expr).first()[0] > 0.8
    repartitioned_df = inputs.usable(spark, folder).repartition(3)
    assert_same(spike_flags.predict_outlier_flags(repartitioned_df), result)


def test_no_outliers_are_predicted_without_positive_labels(spark):
    rows = [
        reading(minute, 50 + 40 * (minute == 5), reading_id=minute)
        for minute in range(10)
    ]
    result = spike_flags.predict_outlier_flags(table(spark, rows, "readings"))
    assert_rows(
        result.select("reading_id", "score", "predicted"),
        [(0, 0, False), (5, 0, False)],
    )


def run_pattern_discovery(spark, sounds):
    """Return the recurring patterns and event rows for (site, start minute, levels) tuples."""
    readings = [
        row
        for site, start, levels in sounds
        for row in make_minute_readings(levels, site, start)
    ]
    events = [
        (site, at(start), at(start + len(levels) - 1), len(levels), max(levels), 0)
        for site, start, levels in sounds
    ]
    input_dfs = table(spark, events, EVENT_SCHEMA), table(spark, readings, "readings")
    return patterns.recurring_event_patterns(*input_dfs), events


def test_daily_delivery_is_detected_as_time_of_day_pattern(spark):
    sounds = [
        ("AB"[day % 2], day * 1440 + 360, [60 + day, 66 + day, 70 + day, 74 + day])
        for day in range(4)
    ]
    sounds += [("A", 700 + 60 * repeat, [80, 70, 60]) for repeat in range(3)]
    sounds += [("B", 900, [70] * 9)]
    result, events = run_pattern_discovery(spark, sounds)
    pattern_name = "LLMH/4-7min around 06:15"
    assert_rows(
        result, [(pattern_name, *event[:5], 0, 4, 2, 4, 6, 1) for event in events[:4]]
    )


def test_injected_patterns_are_detected_among_random_events(spark):
    rng = random.Random(0)

    def add_jitter(levels):
        return [level + rng.uniform(-0.3, 0.3) for level in levels]

    sounds = [
        (
            f"S{site}",
            hour * 60 + rng.randrange(15, 50),
            [rng.uniform(60, 72) for _ in range(4)],
        )
        for site in range(20)
        for hour in rng.sample(range(30 * 24), 200)
    ]
    delivery = [
        ("S3", day * 1440 + 360 + day % 7, add_jitter([60, 66, 70, 74]))
        for day in range(12)
    ]
    machine = [("S9", day * 1500, add_jitter([75, 60, 75])) for day in range(7, 29)]
    result, _ = run_pattern_discovery(spark, sounds + delivery + machine)
    assert_rows(
        result.select(F.substring_index("pattern", ":", 1), "site", "start_time"),
        [("LLMH/4-7min around 06", "S3", at(start)) for _, start, _ in delivery]
        + [("HLLH/2-3min at S9", "S9", at(start)) for _, start, _ in machine],
    )


def test_two_hourly_pattern_is_detected_at_permanent_station(spark):
    folder = data_dir("sf0.1")
    pdf = models.recurring_event_patterns(spark, folder).toArrow().to_pandas()
    assert not pdf.duplicated(["site", "start_time"]).any()
    assert (pdf.groupby("pattern").site.transform("size") == pdf.n_occurrences).all()
    is_on_schedule = (pdf.start_time.dt.hour % 2 == 1) & (
        pdf.start_time.dt.minute >= 58
    )
    assert len(pdf) > 100 and ((pdf.site == "P1") & is_on_schedule).mean() > 0.8
    assert pdf.punctuality.min() > 0.99 and pdf.misfit_db.mean() < 2
