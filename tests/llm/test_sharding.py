import zlib
from itertools import groupby

import pytest

from quayside.llm.queries import shard_assignment
from quayside.llm.sharding import assign_shards, write_shards
from quayside.sources.inputs import read_input
from tests.comparison import assert_rows
from tests.llm.corpus import (
    CLASHING_NAMES,
    documents,
    make_numbered_documents,
    get_preserved_columns,
    with_clashing_columns,
)
from tests.rows import get_executed_plan


def test_skewed_input_is_sharded_evenly_without_window_function(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = (
        [(7, "é" * 5)] * 400
        + [(None, None)] * 50
        + [(doc_id, "x" * (doc_id % 20)) for doc_id in range(800)]
    )
    assigned_df = assign_shards(with_clashing_columns(documents(spark, rows)), 5)
    sorted_rows = assigned_df.orderBy("shard", "slot").collect()
    shards = [
        list(shard_rows)
        for _, shard_rows in groupby(sorted_rows, lambda row: row.shard)
    ]
    total_bytes = sum(len((text or "").encode()) + 1 for _, text in rows)
    assert len(shards) == 5
    assert all(
        abs(sum(row["size"] for row in shard) - total_bytes / 5) <= 20
        for shard in shards
    )
    assert all(
        [row.slot for row in shard] == list(range(len(shard))) for shard in shards
    )
    assert [row.doc_id for row in sorted_rows] == [None] * 50 + sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    )
    assert get_preserved_columns(assigned_df) == set(CLASHING_NAMES) - {
        "size",
        "shard",
        "slot",
    }
    assert "Window" not in get_executed_plan(assigned_df)


def test_document_exceeding_target_shard_size_leaves_empty_shards(spark):
    assigned_df = assign_shards(
        make_numbered_documents(spark, ["", "x" * 1_000_000, None]), 5
    )
    assert_rows(assigned_df, [(0, 1, 0, 0), (1, 1_000_001, 2, 0), (2, 1, 4, 0)])


def test_written_shards_match_assignment(spark, tmp_path):
    docs = documents(
        spark, [(None, "no id"), *((doc_id, "x" * doc_id) for doc_id in range(60))]
    )
    write_shards(docs, str(tmp_path / "shards"), 3)
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_rows(written_df.drop("shard"), docs.collect())
    assert_rows(
        written_df.drop("text"),
        assign_shards(docs, 3).select("doc_id", "shard").collect(),
    )


def test_checksum_is_crc32_of_utf8_text(spark, odd_corpus):
    for row in (
        shard_assignment(spark, odd_corpus)
        .join(read_input(spark, odd_corpus, "documents"), "doc_id")
        .collect()
    ):
        assert row.text_crc32 == zlib.crc32((row.text or "").encode())


def test_rejects_zero_shards(spark):
    with pytest.raises(ValueError, match="at least one"):
        assign_shards(make_numbered_documents(spark, []), 0)
