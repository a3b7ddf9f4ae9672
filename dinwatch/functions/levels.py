"""Column expressions for sound levels and meter quality flags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dinwatch.functions.names import column

# Treat levels within this tolerance as equal, so floating-point error cannot flip a comparison.
TOLERANCE = 1e-9

# Values of the data_quality column.
OK = "OK"
NOT_OK = "MISSING_OR_OUTLIER"

Bound = Column | float


def nan_to_null(value: Column | str) -> Column:
    """Replace NaN with null. Spark would otherwise count NaN and treat it as the largest number."""
    return F.nanvl(column(value), F.lit(None).cast("double"))


def is_finite(value: Column | str) -> Column:
    """Return whether a number is neither NaN nor infinite; null for null input."""
    return F.abs(column(value)) < float("inf")


def flag_equals(flag: Column | str, expected: str) -> Column:
    """Return whether a flag equals ``expected``, ignoring case; false for null input."""
    text = column(flag).cast("string")
    # A regex match guarded by a length check is cheaper than Spark's ICU-based upper().
    return F.coalesce(
        (F.length(text) == len(expected)) & text.rlike(f"(?iu){expected}"), F.lit(False)
    )


def outside(level: Column | str, low: Bound, high: Bound) -> Column:
    """Return whether a level is outside ``[low, high]``; false for null input."""
    return F.coalesce(~column(level).between(low, high), F.lit(False))


def clamp(level: Column | str, low: Bound, high: Bound) -> Column:
    """Clamp a level to ``[low, high]``, preserving nulls."""
    level = column(level)
    return F.when(level < low, low).when(level > high, high).otherwise(level)


def quality_label(level: Column | str) -> Column:
    """Return the ``data_quality`` label for a cleaned level."""
    return F.when(column(level).isNull(), NOT_OK).otherwise(OK)


def exceeds_threshold(level: Column | str, threshold: Column | str) -> Column:
    """Return whether a level exceeds a threshold by over ``TOLERANCE``; false if either is null."""
    return F.coalesce(
        nan_to_null(column(level) - column(threshold)) > TOLERANCE, F.lit(False)
    )


def db_to_energy(level: Column | str) -> Column:
    """Convert a level in decibels to relative sound energy."""
    return F.pow(F.lit(10.0), column(level) / 10)


def energy_to_db(relative_energy: Column | str) -> Column:
    """Convert relative sound energy to a level in decibels."""
    return 10 * F.log10(relative_energy)


def round_for_comparison(value: Column | str) -> Column:
    """Round to six decimal places so that summation order cannot break a tie."""
    return F.rint(column(value) * 1e6) / 1e6


def array_percentile(values: Column, quantile: float) -> Column:
    """Return the interpolated percentile of a small array without nulls; null if it is empty."""
    sorted_values = F.sort_array(values)
    position = (F.size(values) - 1) * quantile
    lower, upper = (
        F.get(sorted_values, round_fn(position).cast("int"))
        for round_fn in (F.floor, F.ceil)
    )
    return lower + (upper - lower) * (position % 1)


def array_median(values: Column) -> Column:
    """Return the median of a small array without nulls; null if it is empty."""
    return array_percentile(values, 0.5)
