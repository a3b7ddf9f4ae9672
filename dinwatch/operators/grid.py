"""The regular time grid of each site.

A site's grid runs from its first time, unrounded, up to its last. Readings between steps are
dropped and steps without a reading are gaps. The grid is joined to the readings block by block. A
reading can name its block from its own time, and one that lies between steps names a block that the
grid does not have. So no join or window is keyed by the site alone, and gap rows are only made for
results that show them. A meter that logs faster than the grid loses its surplus before the shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import CleaningRules, Columns
from dinwatch.functions.names import column, alias_columns
from dinwatch.functions.times import (
    HOUR,
    Width,
    floor_to_multiple,
    from_micros,
    bucket_start_time,
    to_micros,
    integer_divide,
    duration_to_micros,
)
from dinwatch.operators.screening import (
    classify_readings,
    label_quality,
    build_dedup_policy,
    parse_and_apply_rules,
)
from dinwatch.plans.blocks import BLOCK, TICK, BlockedSeries, block_by_time
from dinwatch.plans.intervals import explode_range
from dinwatch.plans.repeats import DedupPolicy
from dinwatch.plans.slices import SLICE, cumulative_frame

# A site is dense if it has this many more readings than its grid has steps.
DENSE_SURPLUS_THRESHOLD = 10_000

# This bounds a broadcast. Any further dense site loses the same readings, only after the shuffle.
_MAX_DENSE_SITES = 500_000


@dataclass(frozen=True)
class Grid:
    """Readings, the span of each site's grid, and the rule for repeated readings.

    ``level_bound`` is the largest magnitude of a level, if it is known.
    """

    readings: DataFrame
    spans: DataFrame
    repeats: DedupPolicy
    step: int
    columns: Columns
    level_bound: float | None

    @classmethod
    def over(
        cls,
        readings: DataFrame,
        rules: CleaningRules = CleaningRules(),
        columns: Columns = Columns(),
        unique: bool = False,
        tally: DataFrame | None = None,
    ) -> Grid:
        """The grid over typed readings to which the level rules have been applied.

        ``unique`` says that no site and time repeats, which saves looking for crowded hours.
        ``tally`` may give the readings' saved ``hourly_tally``, which saves scanning them twice for
        spans and crowded hours.
        """
        if tally is None:
            counted = readings
            latest = F.max(columns.time)
            size = F.count("*")
        else:
            counted = tally
            latest = F.max("_latest")
            size = F.sum("_readings")
        step = duration_to_micros(rules.step)
        first = to_micros(F.min(columns.time))
        last = first + floor_to_multiple(to_micros(latest) - first, step)
        spans = counted.groupBy(columns.site).agg(
            first.alias("_first"), last.alias("_last"), size.alias("_readings")
        )
        repeats = build_dedup_policy(readings, rules, columns)
        if not unique:
            # Without versions a repeat has to fail the job, also if it lies between steps.
            kept = (
                _drop_dense_off_grid_readings(readings, spans, step, columns)
                if repeats.version
                else readings
            )
            readings = repeats.thin_out(kept, counted, size).drop(SLICE)
        # Using the count keeps this aggregate equal to that for dense sites, so it runs only once.
        spans = spans.filter(F.col("_readings") > 0).drop("_readings")
        return cls(readings, spans, repeats, step, columns, rules.level_bound)

    def with_site_columns(self, sites: DataFrame, how: str = "left") -> Grid:
        """Give the rows of ``present`` the columns of a table with one row per site.

        They are joined to the spans and reach the readings with the blocks, free of skew.
        """
        return replace(self, spans=self.spans.join(sites, self.columns.site, how))

    def present(self, before: int = 0, after: int = 0) -> BlockedSeries:
        """The readings that lie on the grid, in blocks with that many steps of context."""
        series = self._blocked(before, after)
        current = self.repeats.drop(series.rows, series.group, TICK, series.time)
        blocks = self._blocks(series).drop("_first", "_last")
        # A hash join leaves the readings in the order that the next window needs.
        return series.with_rows(current.join(blocks.hint("shuffle_hash"), series.group))

    def count_steps(self) -> int:
        """The number of steps of all sites, gaps included. This runs a job."""
        steps = integer_divide(F.col("_last") - F.col("_first"), self.step) + 1
        return self.spans.agg(F.sum(steps)).first()[0] or 0

    def filled(
        self,
        before: int = 0,
        after: int = 0,
        ranged: bool = False,
        tasks: int | None = None,
    ) -> BlockedSeries:
        """Like ``present``, plus a row of nulls for every gap, told apart by ``is_gap``.

        Each block of the grid gets a gap row at either end, which a reading at that step replaces.
        Every row then stands for the steps up to the next one.
        """
        series = self._blocked(before, after)
        readings = series.rows.withColumn("is_gap", F.lit(False))
        rows = readings.unionByName(
            self._block_ends(series, after), allowMissingColumns=True
        )
        rows = self._one_row_per_step(series.with_rows(rows).gathered(ranged, tasks))

        stop = F.coalesce(F.col("_next") - self.step, TICK)
        steps = rows.withColumn(
            "_step", F.explode(F.sequence(TICK, stop, F.lit(self.step)))
        )
        own_step = F.col(TICK) == F.col("_step")
        carried = [
            name for name in series.rows.columns if name not in (*series.group, TICK)
        ]
        values = {name: F.when(own_step, column(name)) for name in carried}
        values |= {TICK: F.col("_step"), "is_gap": F.col("is_gap") | ~own_step}
        return series.with_rows(steps.withColumns(values).drop("_step", "_next"))

    def table(self, ordered: bool = False) -> DataFrame:
        """Every step of every site: the time, the readings' other columns, and ``is_gap``.

        ``ordered`` puts the rows in order of site and time, without a further shuffle.
        """
        time = self.columns.time
        others = [column(name) for name in self.readings.columns if name != time]
        rows = (
            self.filled(ranged=ordered).own_rows(time).select(time, *others, "is_gap")
        )
        return rows.sortWithinPartitions(self.columns.site, time) if ordered else rows

    def summarize(self, width: int, *measures: Column) -> DataFrame:
        """Aggregate the grid per site and clock interval, without making its gap rows.

        The time column holds the interval's start and ``n_rows`` its number of steps. The measures
        are null, counts too, where no step has a reading.
        """
        if width % self.step:
            raise ValueError("the interval must be a whole number of grid steps")
        series = self._blocked(0, 0, size=width // self.step)
        current = self.repeats.drop(series.rows, series.group, TICK, series.time)
        covered = F.least("_last", F.col(BLOCK) + (width - 1)) - F.greatest(
            "_first", BLOCK
        )
        return (
            self._blocks(series)
            .hint("shuffle_hash")
            .join(current.groupBy(*series.group).agg(*measures), series.group, "left")
            .withColumns(
                {
                    self.columns.time: from_micros(floor_to_multiple(BLOCK, width)),
                    "n_rows": integer_divide(covered, self.step) + 1,
                }
            )
            .drop(BLOCK, "_first", "_last")
        )

    def _blocked(
        self, before: int, after: int, size: int | None = None
    ) -> BlockedSeries:
        site, time = self.columns.site, self.columns.time
        return block_by_time(
            self.readings, [site], time, self.step, before, after, size
        )

    def _blocks(self, series: BlockedSeries) -> DataFrame:
        """One row for each block of the grid, with the columns of its site's span."""
        first = series.block_of(F.col("_first"))
        return explode_range(self.spans, first, F.col("_last"), series.span, BLOCK)

    def _block_ends(self, series: BlockedSeries, after: int) -> DataFrame:
        """Gap rows at the first and the last step of each block, its context included."""
        lowest = F.greatest("_first", F.col(BLOCK) - series.before * self.step)
        highest = F.least("_last", F.col(BLOCK) + (series.size - 1 + after) * self.step)
        ends = F.explode(F.array(lowest, highest)).alias(TICK)
        return self._blocks(series).select(
            *series.group, ends, F.lit(True).alias("is_gap")
        )

    def _one_row_per_step(self, series: BlockedSeries) -> DataFrame:
        """The rows that count, each with the ``_next`` tick, in blocks that open with a gap."""
        tick, following, is_gap = map(F.col, (TICK, "_next", "is_gap"))
        in_order = self.repeats.window(series.group, TICK, is_gap.desc())
        reading_counts = self.repeats.counts(tick, following, series.time)
        return (
            series.rows.withColumn("_next", F.lead(tick).over(in_order))
            .withColumn("_on_grid", F.first(is_gap).over(cumulative_frame(in_order)))
            .filter(
                F.when(is_gap, ~tick.eqNullSafe(following)).otherwise(reading_counts)
            )
            .filter("_on_grid")
            .drop("_on_grid")
        )


def hourly_reading_stats(
    readings: DataFrame, columns: Columns = Columns(), **extra: Column
) -> DataFrame:
    """Per site and hour: the first time, ``_latest``, ``_readings`` and ``extra`` aggregates."""
    time = columns.time
    measures = {
        time: F.min(time),
        "_latest": F.max(time),
        "_readings": F.count("*"),
        **extra,
    }
    hours = readings.groupBy(columns.site, bucket_start_time(time, HOUR).alias(SLICE))
    return hours.agg(*alias_columns(measures)).drop(SLICE)


def _drop_dense_off_grid_readings(
    readings: DataFrame, spans: DataFrame, step: int, columns: Columns
) -> DataFrame:
    """The readings without those of dense sites that lie between steps."""
    surplus = F.col("_readings") - integer_divide(
        F.col("_last") - F.col("_first"), step
    )
    dense = spans.filter(surplus > DENSE_SURPLUS_THRESHOLD).orderBy(
        surplus.desc(), columns.site
    )
    origins = dense.limit(_MAX_DENSE_SITES).select(
        F.col(columns.site).alias("_dense"), "_first"
    )
    is_between_steps = (to_micros(columns.time) - F.col("_first")) % step != 0
    is_surplus = (F.col(columns.site) == F.col("_dense")) & is_between_steps
    return readings.join(F.broadcast(origins), is_surplus, "left_anti")


def regularize_grid(
    readings: DataFrame, step: Width = "1min", columns: Columns = Columns()
) -> DataFrame:
    """Put the rows of any table with a site and a typed time on the grid, adding ``is_gap``."""
    placed = readings.filter(
        F.col(columns.site).isNotNull() & F.col(columns.time).isNotNull()
    )
    return Grid.over(placed, CleaningRules(step=step), columns).table()


def clean_grid(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> Grid:
    """The grid over raw readings after the cleaning rules, for operators to work on."""
    return Grid.over(parse_and_apply_rules(readings, rules, columns), rules, columns)


def screened_grid(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> Grid:
    """Like ``clean_grid``, with the ``verdict`` of each reading."""
    return Grid.over(classify_readings(readings, rules, columns), rules, columns)


def clean_table(grid: Grid, ordered: bool = False) -> DataFrame:
    """Every step of a cleaned grid, labelled with its ``data_quality``."""
    return label_quality(grid.table(ordered).drop("is_gap"), grid.columns)


def clean_readings(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
    ordered: bool = False,
) -> DataFrame:
    """Clean raw readings, given as text or typed, and put each site on its regular grid.

    The result has the time, the other input columns in their order, and ``data_quality``. A step
    without a reading has only its site and time. ``ordered`` sorts the rows by site and time, at
    less cost than sorting them afterwards.
    """
    return clean_table(clean_grid(readings, rules, columns), ordered)


def clean_and_mark_clipped(
    readings: DataFrame,
    rules: CleaningRules = CleaningRules(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Clean with the ``clip`` strategy, adding ``clipped`` to show where a level was changed."""
    table = clean_table(
        screened_grid(readings, replace(rules, outlier_strategy="clip"), columns)
    )
    return table.withColumn(
        "clipped", F.col("verdict").eqNullSafe("OUT_OF_RANGE")
    ).drop("verdict")
