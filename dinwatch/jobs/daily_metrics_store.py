"""Incrementally maintained table of daily metrics."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.functions.times import date_of
from dinwatch.operators.metrics import daily_metrics
from dinwatch.operators.screening import deduplicate_readings, parse_and_apply_rules
from dinwatch.plans.percentiles import is_low_cardinality
from dinwatch.sources.folders import join_path
from dinwatch.sources.loaded_table import IncrementalTable

_DAY_KEYS = ["site", "obs_date"]
_DAY_SCHEMA = "site string, obs_date date"
_READINGS_SCHEMA = f"{_DAY_SCHEMA}, ts timestamp_ntz, reading_id bigint, laeq_db double, lamax_db double"
_METRICS_SCHEMA = (
    f"{_DAY_SCHEMA}, n_readings bigint, laeq_mean double, laeq_p95 double, lamax_max double, "
    "n_samples bigint"
)


class DailyMetricsStore:
    """Incremental metrics per site and date that always match a full recomputation.

    A resent reading must retract its previous version from a maximum and a percentile, which cannot
    be done from aggregates. The screened readings are therefore stored too, with an index of the
    sites and dates in each load. A new load scans only earlier loads that share one of its keys.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rules: CleaningRules = CleaningRules(),
        compact_every: int = 100,
    ) -> None:
        self.rules = rules
        self.readings = IncrementalTable(
            spark, join_path(path, "screened"), _READINGS_SCHEMA
        )
        make_table = partial(IncrementalTable, spark, compact_every=compact_every)
        self.days = make_table(
            join_path(path, "days"), f"{_DAY_SCHEMA}, in_load bigint"
        )
        self.metrics = make_table(
            join_path(path, "metrics"), _METRICS_SCHEMA, tuple(_DAY_KEYS)
        )

    def load(self, readings: DataFrame, load_no: int) -> None:
        """Ingest raw readings, however late they arrive, and recompute the affected metrics.

        Load numbers must increase. A completed load is skipped, and an interrupted load must be
        retried before the next one.
        """
        if self.metrics.has_load(load_no):
            return
        if (last_started := self.readings.last_load()) not in (
            self.metrics.last_load(),
            load_no,
        ):
            raise ValueError(
                f"load {last_started} was stopped and must be run again first"
            )
        self.metrics.check_in_order(load_no)

        dated = parse_and_apply_rules(readings, self.rules).withColumn(
            "obs_date", date_of("ts")
        )
        self.readings.add_load(dated, load_no)
        batch = self.readings.load(load_no)
        self.days.add_load(
            batch.select(*_DAY_KEYS, F.lit(load_no).alias("in_load")).distinct(),
            load_no,
        )

        affected = batch.unionByName(self._earlier_readings(load_no))
        low_cardinality = is_low_cardinality(affected, "laeq_db")
        metrics = daily_metrics(
            deduplicate_readings(affected), few_values=low_cardinality
        )
        self.metrics.add_load(metrics, load_no)

    def finished_loads(self) -> list[int]:
        """Return the load numbers whose metrics are committed."""
        return self.metrics.finished_loads()

    def read(self) -> DataFrame:
        """Return the current metrics."""
        return self.metrics.read()

    def _earlier_readings(self, load_no: int) -> DataFrame:
        """Return readings from earlier loads that share a site and date with this load."""
        earlier_days = self.days.read().filter(F.col("in_load") < load_no)
        overlap = earlier_days.join(self.days.load(load_no), _DAY_KEYS, "left_semi")
        loads, dates = overlap.agg(
            F.collect_set("in_load"), F.collect_set("obs_date")
        ).first()
        candidates = self.readings.load(*loads).filter(F.col("obs_date").isin(dates))
        return candidates.join(overlap, _DAY_KEYS, "left_semi")
