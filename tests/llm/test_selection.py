from pyspark.sql.functions import col

from quayside.llm import selection
from quayside.llm.selection import filter_kept_documents, split_by_bloom_filter
from quayside.operators.joins import unique_column_name
from tests.llm.corpus import make_numbered_documents
from tests.rows import column


def test_bloom_filter_has_no_false_negatives(spark):
    candidates_df, unmatched_df = split_by_bloom_filter(
        spark.range(10_000), col("id"), spark.range(0, 10_000, 100)
    )
    candidate_ids = set(column(candidates_df, "id"))
    assert set(range(0, 10_000, 100)) <= candidate_ids
    assert (
        len(candidate_ids) < 105 and len(candidate_ids) + unmatched_df.count() == 10_000
    )


def test_saturated_bloom_filter_does_not_affect_results(spark, monkeypatch):
    monkeypatch.setattr(selection, "SIEVE_WORDS", 1)
    docs = make_numbered_documents(spark, ["text"] * 500)
    filtered_df = filter_kept_documents(
        docs,
        docs.selectExpr("doc_id AS id", "doc_id % 2 = 0 AS kept"),
        "doc_id",
        col("text"),
    )
    assert sorted(column(filtered_df, "doc_id")) == list(range(0, 500, 2))


def test_unique_column_name_avoids_case_insensitive_collisions(spark):
    assert unique_column_name(spark.sql("SELECT 1 AS _A, 2 AS _a_"), "_a") == "_a__"
