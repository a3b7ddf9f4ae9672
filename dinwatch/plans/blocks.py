"""Partition series into bounded, overlapping blocks for windows with fixed-size row frames.

Every row has a tick: its timestamp in a regular series, or its position otherwise. Consecutive rows
are one ``step`` apart. A block covers ``size`` steps and is identified by its first tick, so it
owns at most that many rows regardless of the series' length or density. Rows near a block boundary
are also replicated into the adjacent block as overlap, so a window over one block gives the same
values as a window over the whole series.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dinwatch.functions.times import Width, from_micros, to_micros, duration_to_micros
from dinwatch.plans.numbering import with_row_numbers
from dinwatch.plans.slices import with_positions

TICK = "_tick"
BLOCK = "_block"

# A block of this size, including its overlap, still fits in Spark's in-memory window buffer.
BLOCK_SIZE = 3600
BLOCK_PER_CONTEXT = 8


@dataclass(frozen=True)
class BlockedSeries:
    """A series whose rows have tick and block columns.

    ``time`` is the expression for a row's timestamp, and ``before`` is the number of overlap steps
    at the start of each block.
    """

    rows: DataFrame
    keys: tuple[str, ...]
    time: Column
    step: int
    size: int
    before: int = 0

    @property
    def span(self) -> int:
        """The number of ticks from the start of one block to the start of the next."""
        return self.step * self.size

    @property
    def group(self) -> list[str]:
        """The columns that identify a block."""
        return [BLOCK, *self.keys]

    @property
    def window(self) -> WindowSpec:
        """A window partitioned by block and ordered by tick, including overlap rows."""
        return Window.partitionBy(*self.group).orderBy(TICK)

    @property
    def is_own(self) -> Column:
        """False for overlap rows replicated from another block."""
        return (F.col(TICK) - F.col(BLOCK)).between(0, self.span - 1)

    def block_of(self, tick: Column) -> Column:
        """Return a tick's block ID. Ticks in one block are always a whole number of steps apart."""
        return tick - F.pmod(tick, F.lit(self.span)) + F.pmod(tick, F.lit(self.step))

    def blocks_between(self, first: Column, last: Column) -> Column:
        """Explode into one row per block, from the block of tick ``first`` to that of ``last``."""
        return F.explode(
            F.sequence(self.block_of(first), self.block_of(last), F.lit(self.span))
        )

    def with_rows(self, rows: DataFrame) -> BlockedSeries:
        """Return a copy with the same block layout and ``rows`` derived from the current ones."""
        return replace(self, rows=rows)

    def with_columns(self, **columns: Column) -> BlockedSeries:
        """Return a copy with columns added or replaced."""
        return self.with_rows(self.rows.withColumns(columns))

    def gathered(self, ranged: bool = False, tasks: int | None = None) -> BlockedSeries:
        """Repartition by block now, before intermediate columns increase the shuffle size.

        With ``ranged``, rows are range-partitioned by keys and block. Sorting within partitions
        then gives a global order, which avoids an extra shuffle for sorted output.
        ``tasks`` sets the number of partitions, which defaults to the session's setting.
        """
        partition_args = [tasks] if tasks else []
        if ranged:
            return self.with_rows(
                self.rows.repartitionByRange(*partition_args, *self.keys, BLOCK)
            )
        return self.with_rows(self.rows.repartition(*partition_args, *self.group))

    def own_rows(self, time: str) -> DataFrame:
        """Drop overlap rows and restore the timestamp in the column named by ``time``."""
        return self.rows.filter(self.is_own).withColumn(time, self.time)


def block_by_time(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    step: int,
    before: int = 0,
    after: int = 0,
    size: int | None = None,
) -> BlockedSeries:
    """Assign blocks by timestamp to series sampled every ``step`` microseconds, allowing gaps."""
    with_ticks = rows.withColumn(TICK, to_micros(time)).drop(time)
    series = BlockedSeries(
        with_ticks, tuple(keys), from_micros(TICK), step, size or BLOCK_SIZE
    )
    return _add_block_overlap(series, before, after)


def block_by_position(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    before: int = 0,
    after: int = 0,
) -> BlockedSeries:
    """Assign blocks by row position to series with any spacing.

    ``order_by`` is the time column followed by any tiebreakers.
    """
    if len(order_by) == 1:
        with_ticks = with_positions(rows, keys, order_by[0], TICK)
    else:
        with_ticks = with_row_numbers(rows, [*keys, *order_by], TICK)
    series = BlockedSeries(with_ticks, tuple(keys), F.col(order_by[0]), 1, BLOCK_SIZE)
    return _add_block_overlap(series, before, after)


def block_series(
    rows: DataFrame,
    key: str,
    order_by: Sequence[str],
    step: Width | None,
    before: int = 0,
    after: int = 0,
    ranged: bool = False,
) -> BlockedSeries:
    """Partition into blocks by time if ``step`` is known (saving a shuffle), else by position."""
    rows = rows.filter(F.col(key).isNotNull() & F.col(order_by[0]).isNotNull())
    if step is None:
        return block_by_position(rows, [key], order_by, before, after).gathered(ranged)
    return block_by_time(
        rows, [key], order_by[0], duration_to_micros(step), before, after
    ).gathered(ranged)


def _add_block_overlap(series: BlockedSeries, before: int, after: int) -> BlockedSeries:
    tick = F.col(TICK)
    size = max(series.size, BLOCK_PER_CONTEXT * (before + after))
    series = replace(series, size=size, before=before)
    blocks = series.blocks_between(
        tick - after * series.step, tick + before * series.step
    )
    return series.with_columns(**{BLOCK: blocks})
