"""Column names, cleaning rules and detector settings."""

from __future__ import annotations

import math
import re
from dataclasses import astuple, dataclass
from datetime import timedelta

from dinwatch.functions.text import TimeFormat
from dinwatch.functions.times import duration_to_micros

MIN_WINDOW_SIZE = 3


@dataclass(frozen=True)
class Columns:
    """Column names of a readings table.

    Rows are deduplicated by site and time, keeping the one with the highest ``version``. The
    ``flag`` and ``version`` columns are optional. Output column names are derived from the level
    columns without the unit suffix, so ``LAeq_dB`` gives ``LAeq_mean`` and ``value`` gives
    ``value_mean``.
    """

    time: str = "ts"
    site: str = "site"
    level: str = "laeq_db"
    maximum: str = "lamax_db"
    flag: str = "quality_flag"
    version: str = "reading_id"

    def __post_init__(self) -> None:
        for name in astuple(self):
            if "." in name or "`" in name:
                raise ValueError(
                    f"rename the column {name!r}: it must have no dot or backtick"
                )

    def of_level(self, metric: str) -> str:
        """Return the output column name for a metric of the level."""
        return f"{_strip_unit_suffix(self.level)}_{metric}"

    def of_maximum(self, metric: str) -> str:
        """Return the output column name for a metric of the maximum level."""
        return f"{_strip_unit_suffix(self.maximum)}_{metric}"

    def rolling(self, window: int) -> tuple[str, str]:
        """Return the rolling mean and standard deviation column names for ``window`` rows."""
        return self.of_level(f"roll_mean_{window}min"), self.of_level(
            f"roll_std_{window}min"
        )


# Column names used in CSV exports from sound-level meters.
METER_COLUMNS = Columns(
    time="timestamp", site="site", level="LAeq_dB", maximum="LAmax_dB"
)


@dataclass(frozen=True)
class CleaningRules:
    """Valid level ranges, outlier handling and the resampling interval.

    Ranges are inclusive and in dB(A). ``outlier_strategy`` is ``nan``, which nulls both levels
    when either is out of range, or ``clip``, which clamps each to its own range. With ``strict``,
    a duplicate (site, time) key fails the job. ``time_format`` handles timestamp strings that are
    not ISO 8601: pass a Spark datetime pattern, or a list of date formats such as ``DD/MM/YYYY``.
    With a list, timestamps may also have up to nine fractional digits and a UTC offset.
    """

    laeq_min: float = 20.0
    laeq_max: float = 110.0
    lamax_min: float = 20.0
    lamax_max: float = 120.0
    outlier_strategy: str = "nan"
    step: str | timedelta = "1min"
    strict: bool = False
    time_format: TimeFormat = None

    def __post_init__(self) -> None:
        if self.outlier_strategy.lower() not in ("nan", "clip"):
            raise ValueError(
                f"outlier_strategy must be nan or clip, not {self.outlier_strategy!r}"
            )
        for low, high in self.ranges:
            if not low <= high:
                raise ValueError(f"{low}..{high} is not a valid range")
        duration_to_micros(self.step)

    @property
    def ranges(self) -> tuple[tuple[float, float], tuple[float, float]]:
        """The valid ranges for the level and the maximum level."""
        return (self.laeq_min, self.laeq_max), (self.lamax_min, self.lamax_max)

    @property
    def clips(self) -> bool:
        """Whether outliers are clamped rather than set to null."""
        return self.outlier_strategy.lower() == "clip"

    @property
    def level_bound(self) -> float:
        """The largest possible absolute value of a cleaned level."""
        return max(abs(self.laeq_min), abs(self.laeq_max))


@dataclass(frozen=True)
class DetectorSettings:
    """Adaptive threshold parameters and the minimum event duration.

    A row is an exceedance when its level is above the mean plus ``k_sigma`` sample standard
    deviations over the last ``window`` rows, including the current row.
    """

    window: int = 15
    k_sigma: float = 2.0
    min_duration_min: float = 3

    def __post_init__(self) -> None:
        validate_window(self.window)
        if math.isnan(self.k_sigma) or math.isnan(self.min_duration_min):
            raise ValueError("k_sigma and min_duration_min must not be NaN")


def validate_window(window: int) -> None:
    """Raise ``ValueError`` if the rolling window is too small to compute statistics."""
    if window < MIN_WINDOW_SIZE:
        raise ValueError(
            f"the window must have at least {MIN_WINDOW_SIZE} rows, not {window}"
        )


def _strip_unit_suffix(name: str) -> str:
    return re.sub(r"_db$", "", name, flags=re.IGNORECASE)
