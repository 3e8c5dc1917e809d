"""Benchmark decontamination with suffix arrays of the training data.

Each task splits its documents into shards of a few megabytes, builds a suffix array per shard and searches
it for every suffix of every benchmark item. The corpus is scanned in place; only the results are shuffled.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    size,
    xxhash64,
)

from quayside.llm.selection import row_key, split_by_bloom_filter
from quayside.llm.suffix_array import Match, SuffixArray
from quayside.llm.tasks import prepare_for_python
from quayside.llm.words import ALPHANUMERIC, Words, blocks, split_words
from quayside.operators.joins import unique_column_name, union_all
from quayside.scratch import materialize

SHARD_BYTES = 2**22
BENCHMARK_PART_BYTES = 2**23

_SPANS = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))
_MATCHES = pa.list_(
    pa.struct(
        {
            "item_id": pa.string(),
            "length": pa.int64(),
            "start": pa.int64(),
            "item_start": pa.int64(),
        }
    )
)

_COVERED_WORDS = """aggregate(
    array_sort(flatten(collect_list(spans))),
    struct(0L AS words, 0L AS reach),
    (sum, span) -> struct(
        sum.words + greatest(span.end - greatest(span.start, sum.reach), 0) AS words,
        greatest(span.end, sum.reach) AS reach),
    sum -> sum.words)"""


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, `n_words`, `n_hit`, `matches` and `contaminated` flag for each document.

    `benchmark` must have `item_id` and `text` columns. `n_hit` counts the words covered by a run of `window`
    consecutive words shared with an item, or by a full match of a shorter item. Words are runs of digits,
    letters and non-ASCII characters, with A-Z lowercased. `matches` holds the longest match per item: its
    `item_id` as a string, its `length`, and its starting word offsets in the document and in the item.
    Ties go to the earliest match.

    Null and empty texts in either input have no words and never match. Texts are not truncated. Rows with
    the same id and text are deduplicated, and a null id is treated like any other id.
    """
    results_df = _search(docs, benchmark, window, id_column, text_column)
    return (
        results_df.groupBy("id", "row", "n_words")
        .agg(
            expr(_COVERED_WORDS).alias("n_hit"),
            array_sort(flatten(collect_list("matches"))).alias("matches"),
        )
        .select(
            col("id").alias(id_column),
            "n_words",
            "n_hit",
            "matches",
            expr("n_hit > 0").alias("contaminated"),
        )
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    window: int = 10,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Drop the rows that `find_contamination` flags, leaving all others unchanged, including duplicates."""
    key_column = unique_column_name(docs, "_row")
    row_key_expr = row_key(id_column, text_column)
    results_df = _search(docs, benchmark, window, id_column, text_column)
    flagged_keys_df = materialize(
        results_df.filter(size("spans") > 0)
        .select(col("row").alias(key_column))
        .distinct()
    )
    candidates_df, clean_df = split_by_bloom_filter(docs, row_key_expr, flagged_keys_df)
    return clean_df.unionByName(
        candidates_df.join(
            flagged_keys_df, row_key_expr == col(key_column), "left_anti"
        )
    )


def _search(
    docs: DataFrame, benchmark: DataFrame, window: int, id_column: str, text_column: str
) -> DataFrame:
    """Search the documents for benchmark matches, returning one row per document and benchmark part.

    Each part is small enough to broadcast and requires one pass over the corpus.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    texts = docs.select(col(id_column).alias("id"), col(text_column).alias("text"))
    texts = prepare_for_python(texts.withColumn("row", row_key("id", "text")))
    items_df = benchmark.select(col("item_id").cast("string"), "text")
    num_parts = math.ceil(
        (items_df.agg(F.sum(octet_length("text"))).first()[0] or 1)
        / BENCHMARK_PART_BYTES
    )
    result_dfs = []
    for part in range(num_parts):
        table = (
            items_df.filter(pmod(xxhash64("item_id", "text"), lit(num_parts)) == part)
            .distinct()
            .toArrow()
        )
        words = split_words(table["text"].combine_chunks(), ALPHANUMERIC)
        broadcast_items = docs.sparkSession.sparkContext.broadcast(
            (table["item_id"].to_pylist(), words)
        )
        result_dfs.append(_search_part(texts, broadcast_items, window))
    return union_all(result_dfs)


def _search_part(texts: DataFrame, items: Broadcast, window: int) -> DataFrame:
    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard_slice in blocks(batch["text"], SHARD_BYTES):
                yield _search_shard(batch[shard_slice], *items.value, window)

    schema = (
        f"id {texts.schema['id'].dataType.simpleString()}, row {texts.schema['row'].dataType.simpleString()}, "
        "n_words long, spans array<struct<start: long, end: long>>, "
        "matches array<struct<item_id: string, length: long, start: long, item_start: long>>"
    )
    return texts.mapInArrow(search_batches, schema)


def _search_shard(
    shard: pa.RecordBatch, item_ids: list[str], items: Words, window: int
) -> pa.RecordBatch:
    words = split_words(shard["text"], ALPHANUMERIC)
    matches_by_document = defaultdict(list)
    for match in sorted(SuffixArray(words).matches(items, window)):
        matches_by_document[match.document].append(match)
    matches_per_row = [
        matches_by_document.get(doc_index, ()) for doc_index in range(len(shard))
    ]
    longest_matches = [
        [
            (item_ids[match.item], match.length, match.start, match.item_start)
            for match in _longest_match_per_item(matches)
        ]
        for matches in matches_per_row
    ]
    columns = {
        "id": shard["id"],
        "row": shard["row"],
        "n_words": words.counts,
        "spans": pa.array(map(_merge_spans, matches_per_row), _SPANS),
        "matches": pa.array(longest_matches, _MATCHES),
    }
    return pa.record_batch(columns)


def _longest_match_per_item(matches: list[Match]) -> list[Match]:
    longest_by_item = {}
    for match in matches:
        if match.length > longest_by_item.setdefault(match.item, match).length:
            longest_by_item[match.item] = match
    return list(longest_by_item.values())


def _merge_spans(matches: list[Match]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent matches into `(start, end)` spans. `matches` must be sorted by start."""
    spans = []
    for match in matches:
        start, end = (
            spans.pop()
            if spans and match.start <= spans[-1][1]
            else (match.start, match.start)
        )
        spans.append((start, max(end, match.start + match.length)))
    return spans
