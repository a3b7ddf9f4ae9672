"""Fixtures shared by all tests."""

from __future__ import annotations

import pytest
from pyspark.sql import SparkSession

from dinwatch.plans import blocks, percentiles, repeats
from dinwatch.session import build_session
from tests.awkward_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark() -> SparkSession:
    """Create a session in a time zone with daylight saving, which must not affect any result."""
    conf = {
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "Europe/Madrid",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(spark, tmp_path_factory) -> str:
    """Return a temporary directory containing the edge-case tables."""
    dataset_dir = tmp_path_factory.mktemp("awkward")
    write_edge_case_tables(dataset_dir)
    return str(dataset_dir)


@pytest.fixture
def tiny_blocks(monkeypatch) -> None:
    """Lower the size thresholds so that small inputs exercise the code paths for large data."""
    monkeypatch.setattr(blocks, "BLOCK_SIZE", 7)
    monkeypatch.setattr(blocks, "BLOCK_PER_CONTEXT", 1)
    monkeypatch.setattr(repeats, "CROWDED_ROWS", 70)
    monkeypatch.setattr(percentiles, "FEW_VALUES", 50)
