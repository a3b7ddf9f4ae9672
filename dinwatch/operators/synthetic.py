"""Inject synthetic bursts and faults into readings to test cleaning rules and detector settings."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.draws import RandomSampler
from dinwatch.functions.names import column
from dinwatch.functions.times import (
    Width,
    from_micros,
    to_micros,
    integer_divide,
    duration_to_micros,
)


@dataclass(frozen=True)
class SimulationConfig:
    """Parameters for synthetic bursts and faults. Levels are in dB; tuples are sampling ranges."""

    bursts: int = 7
    bursts_by_site: Mapping[str, int] = field(default_factory=lambda: {"P1": 10})
    burst_rows: tuple[int, int] = (2, 7)
    burst_db: tuple[float, float] = (6.0, 18.0)
    burst_opening_share: float = 0.3

    spike_chance: float = 0.01
    spike_level_db: tuple[float, float] = (15.0, 30.0)
    spike_maximum_db: tuple[float, float] = (10.0, 20.0)
    dropout_chance: float = 0.01

    seed: int = 42


def plan_bursts(
    series: DataFrame,
    step: Width = "1min",
    config: SimulationConfig = SimulationConfig(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Generate the bursts ``inject_bursts`` adds: site, ``start_time``, ``n_rows``, ``height_db``.

    Bursts are truncated at the end of their series.
    """
    site = columns.site
    step_micros = duration_to_micros(step)
    first = to_micros(F.min(columns.time))
    last = to_micros(F.max(columns.time))
    placeholders = F.array_repeat(
        F.lit(0), _lookup_by_site(site, config.bursts_by_site, config.bursts)
    )
    bursts = (
        series.groupBy(site)
        .agg(
            first.alias("first"),
            (integer_divide(last - first, step_micros) + 1).alias("n_steps"),
        )
        .select("*", F.posexplode(placeholders).alias("burst_no", "_unused"))
    )
    sampler = RandomSampler(config.seed, (site, "burst_no"))
    start_index = F.floor(sampler.uniform("start", 0, F.col("n_steps")))
    min_rows, max_rows = config.burst_rows
    sampled_length = F.floor(sampler.uniform("length", min_rows, max_rows + 1))
    return bursts.select(
        site,
        from_micros(F.col("first") + start_index * step_micros).alias("start_time"),
        F.least(sampled_length, F.col("n_steps") - start_index).alias("n_rows"),
        sampler.uniform("height", *config.burst_db).alias("height_db"),
    )


def inject_bursts(
    series: DataFrame,
    step: Width = "1min",
    config: SimulationConfig = SimulationConfig(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Add linearly increasing bursts to both levels of a regular series. Overlaps are summed."""
    join_keys = [columns.time, columns.site]
    row_index = F.col("row")
    last_index = F.col("n_rows") - 1
    initial_fraction = config.burst_opening_share
    ramp_fraction = (
        row_index / F.greatest(last_index, F.lit(1)) * (1 - initial_fraction)
        + initial_fraction
    )
    boosts = (
        plan_bursts(series, step, config, columns)
        .withColumn("row", F.explode(F.sequence(F.lit(0), last_index)))
        .withColumn(
            columns.time,
            from_micros(to_micros("start_time") + row_index * duration_to_micros(step)),
        )
        .groupBy(*join_keys)
        .agg(F.sum(F.col("height_db") * ramp_fraction).alias("_boost"))
    )
    boost = F.coalesce("_boost", F.lit(0.0))
    boosted_cols = {
        name: F.col(name) + boost for name in (columns.level, columns.maximum)
    }
    boosted = series.join(boosts, join_keys, "left").withColumns(boosted_cols)
    return boosted.select(*map(column, series.columns))


def inject_faults(
    series: DataFrame,
    config: SimulationConfig = SimulationConfig(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Add spikes, flagged ``OUTLIER``, and independent dropouts, flagged ``MISSING``.

    A row with both gets null levels and is flagged ``OUTLIER``.
    """
    sampler = RandomSampler(config.seed, (columns.site, columns.time))
    is_spike = sampler.happens("spike", config.spike_chance)
    is_dropout = sampler.happens("dropout", config.dropout_chance)
    spike_offsets = {
        columns.level: sampler.uniform("level jump", *config.spike_level_db),
        columns.maximum: sampler.uniform("maximum jump", *config.spike_maximum_db),
    }
    faulty_cols = {
        name: F.when(is_dropout, None)
        .when(is_spike, F.col(name) + offset)
        .otherwise(F.col(name))
        for name, offset in spike_offsets.items()
    }
    flag = F.col(columns.flag) if columns.flag in series.columns else F.lit("OK")
    faulty_cols[columns.flag] = (
        F.when(is_spike, "OUTLIER").when(is_dropout, "MISSING").otherwise(flag)
    )
    return series.withColumns(faulty_cols)


def _lookup_by_site(site: str, values: Mapping[str, float], default: float) -> Column:
    overrides = [F.when(F.col(site) == name, value) for name, value in values.items()]
    return F.coalesce(*overrides, F.lit(default))
