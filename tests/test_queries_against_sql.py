"""Test that every named query with a SQL equivalent matches the DuckDB result."""

import pytest

from tests.support import assert_matches_sql
from visadocket.plans.catalog import named_queries
from visadocket.plans.duckdb_sql import query_names, query_sql


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
@pytest.mark.parametrize("name", query_names())
def test_query_matches_reference_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    assert_matches_sql(
        named_queries()[name](spark, data_dir), data_dir, query_sql(name)
    )


@pytest.mark.parametrize(
    "name", [name for name in query_names() if name != "dashboard_report"]
)
def test_query_matches_reference_sql_on_empty_tables(spark, empty_dir, name):
    assert_matches_sql(
        named_queries()[name](spark, empty_dir), empty_dir, query_sql(name)
    )
