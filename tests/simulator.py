"""Synthetic test readings: a daily cycle with noise, bursts and sensor faults."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.config import Columns
from dinwatch.functions.draws import RandomSampler
from dinwatch.functions.times import (
    Width,
    day_angle,
    from_micros,
    to_micros,
    duration_to_micros,
)
from dinwatch.operators.synthetic import (
    SimulationConfig,
    _lookup_by_site,
    inject_bursts,
    inject_faults,
)
from dinwatch.plans.intervals import explode_range

_PERIODS_PER_CHUNK = 1440


@dataclass(frozen=True)
class Simulation(SimulationConfig):
    """Extends the burst and fault configuration with baseline sound level settings."""

    base_db: float = 52.0
    offset_db_by_site: Mapping[str, float] = field(default_factory=lambda: {"P1": 3.0})
    swing_db: float = 6.0
    loudest_hour: float = 15.0
    noise_db: float = 1.5
    maximum_above_db: tuple[float, float] = (2.0, 8.0)


def generate_baseline_readings(
    sites: DataFrame,
    start: datetime = datetime(2026, 1, 1),
    periods: int = 1440,
    step: Width = "1min",
    config: Simulation = Simulation(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Generate ``periods`` readings per row of ``sites`` on a noisy daily cycle, all flagged OK."""
    site, time = columns.site, columns.time
    sampler = RandomSampler(config.seed, (site, time))
    base_level = _lookup_by_site(site, config.offset_db_by_site, 0.0) + config.base_db
    cycle = (
        F.cos(day_angle(time) - F.pi() * (config.loudest_hour / 12)) * config.swing_db
    )
    lamax_offset = sampler.uniform("maximum", *config.maximum_above_db)
    return (
        _build_time_grid(sites, start, periods, step, columns)
        .withColumn(
            columns.level, base_level + cycle + sampler.normal("noise", config.noise_db)
        )
        .withColumn(columns.maximum, F.col(columns.level) + lamax_offset)
        .withColumn(columns.flag, F.lit("OK"))
    )


def synthesize_readings(
    sites: DataFrame,
    start: datetime = datetime(2026, 1, 1),
    periods: int = 1440,
    step: Width = "1min",
    config: Simulation = Simulation(),
    columns: Columns = Columns(),
) -> DataFrame:
    """Generate raw readings for every site, with bursts and faults, rounded to 0.1 dB."""
    baseline = generate_baseline_readings(sites, start, periods, step, config, columns)
    with_faults = inject_faults(
        inject_bursts(baseline, step, config, columns), config, columns
    )
    return with_faults.withColumns(
        {
            name: F.rint(F.col(name) * 10) / 10
            for name in (columns.level, columns.maximum)
        }
    )


def _build_time_grid(
    sites: DataFrame, start: datetime, periods: int, step: Width, columns: Columns
) -> DataFrame:
    """Return one (timestamp, site) row per site and period."""
    if periods < 1:
        raise ValueError("periods must be at least 1")
    last_period = F.lit(periods - 1).cast("long")
    chunk_end = F.least(F.col("first") + (_PERIODS_PER_CHUNK - 1), last_period)
    start_micros = to_micros(F.lit(start.isoformat()).cast("timestamp_ntz"))
    timestamp = from_micros(start_micros + F.col("period") * duration_to_micros(step))
    num_partitions = int(sites.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Repartition the chunks before exploding them, so a single long series still uses every core.
    return (
        explode_range(
            sites.select(columns.site),
            F.lit(0),
            last_period,
            _PERIODS_PER_CHUNK,
            "first",
        )
        .repartition(num_partitions, columns.site, "first")
        .withColumn("period", F.explode(F.sequence("first", chunk_end)))
        .select(timestamp.alias(columns.time), columns.site)
    )
