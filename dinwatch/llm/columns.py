"""Column expressions shared by the corpus operators."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinwatch.functions.names import alias_columns


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text"), F.lit(""))


def text_digest() -> Column:
    """Return a 16-byte digest to shuffle in place of the full text."""
    return F.unhex(F.substring(F.sha2(text_or_empty(), 256), 1, 32))


def make_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*alias_columns(fields))


def document_key() -> Column:
    """Build a non-null document key that sorts by ``doc_id`` (nulls last), then by text digest."""
    doc_id = F.col("doc_id").cast("long")
    return make_struct(unnamed=doc_id.isNull(), doc_id=doc_id, digest=text_digest())


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {name.lower() for name in df.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate it for every element in a higher-order function that uses it.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute an array's cumulative sum, or its inclusive scan with another associative function.

    Doubling the stride takes O(n log n) steps, whereas appending to an array would take O(n^2).
    """

    def scan_step(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(bound_values: Column) -> Column:
        exponents = F.sequence(
            F.lit(0), F.log2(F.greatest(F.size(bound_values), F.lit(1))).cast("int")
        )
        strides = F.transform(
            exponents, lambda exponent: F.pow(F.lit(2), exponent).cast("int")
        )
        return F.aggregate(strides, bound_values, scan_step)

    return bind(values, scan)
