"""Size-bounded sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.draws import RandomSampler


def class_sizes(df: DataFrame, label_col: str, max_classes: int) -> dict:
    """Return the row count for each non-null label, sorted by label."""
    counts = df.filter(F.col(label_col).isNotNull()).groupBy(label_col).count()
    rows = counts.orderBy(label_col).limit(max_classes + 1).collect()
    if len(rows) > max_classes:
        raise ValueError(f"{label_col} has more than {max_classes} different values")
    return dict(rows)


def stratified_sample(
    df: DataFrame,
    label_col: str,
    class_counts: Mapping,
    rows_per_class: int,
    key_cols: tuple[str, ...],
) -> DataFrame:
    """Sample about ``rows_per_class`` rows per class by hashing ``key_cols``. Keep smaller classes whole."""
    if not class_counts:
        return df.limit(0)
    fractions = [rows_per_class / count for count in class_counts.values()]
    fraction = F.try_element_at(
        F.map_from_arrays(F.lit(list(class_counts)), F.lit(fractions)), F.col(label_col)
    )
    return df.filter(RandomSampler(0, key_cols).uniform("training sample") < fraction)
