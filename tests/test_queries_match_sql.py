"""Check that each query with DuckDB reference SQL matches it in rows, columns and types."""

import pytest

from fleetgauge.plans.catalog import discover_queries, get_reference_sql
from tests.comparison import assert_matches_sql

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(spark, sample_dir, awkward_dir, empty_dir, name):
    *row_counts, _ = assert_matches_sql(
        spark, QUERIES[name], sample_dir, awkward_dir, empty_dir
    )
    assert all(row_counts)
