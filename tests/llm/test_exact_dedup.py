from quayside.llm import exact_dedup
from quayside.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from quayside.scratch import materialize
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    make_numbered_documents,
    get_preserved_columns,
    with_clashing_columns,
)
from tests.rows import column

EDGE_CASE_ROWS = [
    (5, "a  b"),
    (3, "a\nb"),
    (3, "a\nb"),
    (4, " a b"),
    (None, "a b"),
    (7, None),
    (6, ""),
    (8, "A b"),
]


def test_handles_whitespace_nulls_and_duplicate_rows(spark):
    expected = [
        (5, 3, 3, False),
        (3, 3, 3, True),
        (3, 3, 3, True),
        (4, 4, 1, True),
        (None, None, 1, True),
    ]
    expected += [(7, 6, 2, False), (6, 6, 2, True), (8, 8, 1, True)]
    result_df = find_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_rows(result_df.select("doc_id", "keep_id", "group_size", "kept"), expected)
    assert get_preserved_columns(result_df) == set(CLASHING_NAMES) - {"kept", "keep_id"}


def test_keeps_one_unmodified_row_per_duplicate_group(spark):
    deduped_df = drop_exact_duplicates(
        with_clashing_columns(documents(spark, EDGE_CASE_ROWS))
    )
    assert_rows(
        deduped_df.select("doc_id", "text"),
        [(3, "a\nb"), (4, " a b"), (None, "a b"), (6, ""), (8, "A b")],
    )
    assert get_preserved_columns(deduped_df) == set(CLASHING_NAMES)


def test_texts_sharing_an_id_are_deduplicated_independently(spark):
    deduped_df = drop_exact_duplicates(
        documents(spark, [(3, "a"), (8, "a"), (8, "b"), (8, "c d"), (8, "c  d")])
    )
    assert sorted((row.doc_id, row.text.split()) for row in deduped_df.collect()) == [
        (3, ["a"]),
        (8, ["b"]),
        (8, ["c", "d"]),
    ]


def test_computes_full_hash_only_when_length_and_prefix_match(spark, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        exact_dedup,
        "materialize",
        lambda df: materialized_dfs.append(materialize(df)) or materialized_dfs[-1],
    )
    body = "x" * 2_000_000
    result_df = find_exact_duplicates(
        make_numbered_documents(
            spark, [body + "a", body + "b", body + "a", "b" + body, body]
        )
    )
    assert column(result_df.orderBy("doc_id"), "keep_id") == [0, 1, 0, 3, 4]
    assert sorted(
        column(materialized_dfs[-1].filter("_digest IS NOT NULL"), "doc_id")
    ) == [0, 1, 2]


def test_handles_skewed_duplicate_group(spark, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", "if(id % 3 = 1, 'the same', string(id)) AS text"
    )
    group_sizes_df = find_exact_duplicates(docs).groupBy("group_size", "kept").count()
    assert_rows(
        group_sizes_df, [(1, True, 20_000), (10_000, True, 1), (10_000, False, 9_999)]
    )
