"""Catalog for looking up the built-in queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from dinwatch.queries import (
    audits,
    charts,
    cleaning,
    detection,
    event_reports,
    metrics,
    models,
    neighbours,
    profiles,
    series,
    sketches,
    stores,
    synthetic,
)

_QUERY_MODULES = (
    cleaning,
    series,
    metrics,
    detection,
    charts,
    audits,
    profiles,
    event_reports,
    neighbours,
    stores,
    sketches,
    models,
    synthetic,
)


class Query(NamedTuple):
    """A query function and the optional reference SQL that defines its result."""

    run: Callable[[SparkSession, str], DataFrame]
    sql: str | None

    @property
    def purpose(self) -> str:
        """The first line of the query function's docstring."""
        return self.run.__doc__.splitlines()[0]


def all_queries() -> dict[str, Query]:
    """Return all public query functions by name, each with its ``<NAME>_SQL`` constant, if any."""
    return {
        name: Query(function, getattr(module, f"{name.upper()}_SQL", None))
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function) and function.__module__ == module.__name__
        if not name.startswith("_")
    }
