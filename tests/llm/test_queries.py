"""Test the built-in corpus queries against their DuckDB reference SQL and on edge-case and empty tables."""

import pytest

from quayside.llm import queries
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input
from tests.comparison import assert_matches_sql


@pytest.mark.parametrize(
    "name",
    [
        "exact_copies",
        "texts_without_boilerplate",
        "near_copies",
        "benchmark_overlap",
        "shard_assignment",
    ],
)
def test_query_matches_reference_sql(
    spark, name, medium_tables, odd_corpus, empty_corpus
):
    def check_query(input_dir):
        result_df = getattr(queries, name)(spark, input_dir).drop("text_crc32")
        assert_matches_sql(result_df, queries.expected_sql(name), input_dir)

    run_concurrently(spark, check_query, [medium_tables, odd_corpus, empty_corpus])


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("quality_scores", "documents"),
        ("url_verdicts", "pages"),
        ("license_findings", "documents"),
        ("personal_data", "documents"),
        ("packed_pieces", "documents"),
    ],
)
def test_query_returns_all_input_ids_for_edge_case_and_empty_tables(
    spark, name, table, odd_corpus, empty_corpus
):
    def check_query(input_dir):
        ids = {row[0] for row in getattr(queries, name)(spark, input_dir).collect()}
        assert ids == {row[0] for row in read_input(spark, input_dir, table).collect()}

    run_concurrently(spark, check_query, [odd_corpus, empty_corpus])
