"""Tests that every query with reference SQL returns the same rows as DuckDB."""

import pytest

from barwright.registry import load_reference_sql, discover_queries
from tests.compare import assert_matches_sql

QUERIES = discover_queries()


@pytest.mark.parametrize("name", [name for name in QUERIES if load_reference_sql(name)])
def test_query_matches_reference_sql(spark, market, name):
    assert_matches_sql(QUERIES[name](spark, market), market, load_reference_sql(name))
