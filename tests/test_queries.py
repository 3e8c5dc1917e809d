"""Compare each built-in query with its independent DuckDB reference SQL."""

from importlib.resources import files

import pytest

from quayside.queries import get_all_queries, get_expected_sql, predictions
from quayside.session import run_concurrently
from tests.comparison import assert_matches_sql

QUERIES = get_all_queries()
QUERIES_WITH_SQL = sorted(
    path.name.removesuffix(".sql")
    for path in (files("quayside.queries") / "sql").glob("*.sql")
)

APPROX_QUERIES = {"approx_active_buyers", "approx_amount_quantiles", "approx_hot_keys"}
MODEL_QUERIES = {
    name for name, query in QUERIES.items() if query.__module__ == predictions.__name__
}


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_typical_edge_case_and_empty_tables(
    spark, name, small_tables, odd_tables, empty_tables
):
    def assert_matches_reference(tables):
        assert_matches_sql(QUERIES[name](spark, tables), get_expected_sql(name), tables)

    run_concurrently(
        spark, assert_matches_reference, [small_tables, odd_tables, empty_tables]
    )
