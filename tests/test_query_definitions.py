"""Tests that every query with a SQL definition matches the result of that SQL."""

from pathlib import Path

import pytest

from dinwatch.queries.catalog import all_queries
from tests.comparing import assert_matches_sql, data_dir, run_sql

QUERIES_WITH_SQL = {name: query for name, query in all_queries().items() if query.sql}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_network_tables(spark, name):
    folder = data_dir("sf0.001")
    assert_matches_sql(
        QUERIES_WITH_SQL[name].run(spark, folder), QUERIES_WITH_SQL[name].sql, folder
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_sql_on_edge_cases_with_tiny_blocks(
    spark, awkward_dir, tiny_blocks, name
):
    query = QUERIES_WITH_SQL[name]
    assert run_sql(query.sql, awkward_dir).num_rows > 0
    assert_matches_sql(query.run(spark, awkward_dir), query.sql, awkward_dir)


def test_docs_list_every_query_with_its_purpose():
    docs_text = (Path(__file__).parents[1] / "docs" / "queries.md").read_text()
    for name, query in all_queries().items():
        assert f"| `{name}` | {query.purpose} |" in docs_text
