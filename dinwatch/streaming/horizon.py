"""Live jobs that keep only the readings which can still matter, instead of whole micro-batches.

The horizon is the latest arrival minus the longest allowed delay: no reading before it can still
come in time. Unlike a watermark, it is known before the batch that moves it is worked on. So the
bulk of a large batch is settled at once, and never enters any state.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules
from dinwatch.functions.times import Width, from_micros, to_micros, duration_to_micros
from dinwatch.operators.grid import hourly_reading_stats
from dinwatch.plans.lineage import staged
from dinwatch.streaming.feed import (
    arrival_reject_reason,
    get_on_time_rows,
    get_rejected_arrivals,
)
from dinwatch.streaming.running import BatchStateStore

_MIN_WATERMARK_MICROS = -(2**62)


@dataclass(frozen=True)
class WatermarkedBatch:
    """One micro-batch, and the horizons before and after it in microseconds since 1970.

    ``kept`` are the readings that were left for it, and ``fault`` says why a row is untimely.
    """

    batch_no: int
    batch: DataFrame
    kept: DataFrame
    fault: Column
    rules: CleaningRules
    old_horizon: int
    horizon: int
    hand_over: BatchStateStore

    @property
    def readings(self) -> DataFrame:
        """The batch's timely readings and those that were kept for it, repeats included."""
        fresh = get_on_time_rows(self.batch, self.fault, self.rules).select(
            *self.kept.columns
        )
        return self.kept.union(fresh).filter(F.col("site").isNotNull())

    @property
    def untimely(self) -> DataFrame:
        """The batch's rows that came too early or too late."""
        return get_rejected_arrivals(self.batch, self.fault)

    def keep(self, readings: DataFrame) -> None:
        """Leave readings for the next batch. The horizon has its own row, as there may be none."""
        one_row = readings.sparkSession.range(1, numPartitions=1)
        mark = one_row.select(F.lit(self.horizon).alias("horizon"))
        self.hand_over.leave(
            readings.unionByName(mark, allowMissingColumns=True), self.batch_no
        )


@dataclass(frozen=True)
class ReadingBuffer:
    """The readings, with these ``levels``, that a job keeps under ``path`` between its batches."""

    path: str
    max_delay: Width
    rules: CleaningRules
    levels: tuple[str, ...] = ("laeq_db",)

    def advance(self, batch: DataFrame, batch_no: int) -> WatermarkedBatch:
        """Add a micro-batch of the feed to what the previous one kept."""
        levels = ", ".join(f"{name} double" for name in self.levels)
        schema = f"site string, ts timestamp_ntz, reading_id bigint, {levels}, horizon bigint"
        hand_over = BatchStateStore(batch.sparkSession, self.path, schema)
        earlier = hand_over.take(batch_no)
        old_horizon, horizon = self._horizons(earlier, batch)
        # A row behind the horizon can only come from a file that was delivered out of order.
        fault = arrival_reject_reason(self.max_delay).when(
            F.col("ts") < timestamp_literal(old_horizon), "TOO_LATE"
        )
        kept = earlier.drop("horizon")
        return WatermarkedBatch(
            batch_no, batch, kept, fault, self.rules, old_horizon, horizon, hand_over
        )

    @contextmanager
    def tallied(
        self, batch: DataFrame, batch_no: int
    ) -> Iterator[tuple[WatermarkedBatch, DataFrame]]:
        """Like ``advance``, plus the readings' ``hourly_tally`` from the same scan of the batch."""
        before = self.advance(batch.limit(0), batch_no)
        is_timely = F.col("ts").isNotNull() & before.fault.isNull()
        # The other rows move the horizon too, so they are tallied by arrival and without a site.
        arrivals = batch.select(
            F.when(is_timely, F.col("site")).alias("site"),
            F.when(is_timely, F.col("ts")).otherwise(F.col("received_at")).alias("ts"),
            "received_at",
        )
        rows = arrivals.unionByName(before.kept, allowMissingColumns=True)
        hours = hourly_reading_stats(rows, received_at=F.max("received_at"))
        after = Observation()
        horizon = self._moved(F.lit(before.horizon)).alias("horizon")
        with staged(hours.observe(after, horizon)) as tally:
            advance = replace(before, batch=batch, horizon=after.get["horizon"])
            yield advance, tally.filter(F.col("site").isNotNull())

    def _horizons(self, earlier: DataFrame, batch: DataFrame) -> tuple[int, int]:
        """The horizon before and after a batch."""
        both = earlier.unionByName(
            batch.select("received_at"), allowMissingColumns=True
        )
        before = F.coalesce(F.max("horizon"), F.lit(_MIN_WATERMARK_MICROS))
        return tuple(both.agg(before, self._moved(before)).first())

    def _moved(self, horizon: Column) -> Column:
        """An aggregate for where the rows' arrivals take a horizon."""
        return F.greatest(
            horizon,
            to_micros(F.max("received_at")) - duration_to_micros(self.max_delay),
        )


def timestamp_literal(micros: int) -> Column:
    """A constant time. Comparing with it is cheaper than turning each row's time into a number."""
    return from_micros(F.lit(micros))
