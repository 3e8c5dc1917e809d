"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash.

Each step processes only the remaining duplicate candidates. Text is never shuffled, and duplicate groups
of any size are partially aggregated within each task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    substring,
    unhex,
    when,
    xxhash64,
)

from quayside.llm.selection import filter_kept_documents, with_bloom_flag
from quayside.operators.joins import unique_column_name, lookup_join
from quayside.scratch import materialize

PREFIX_CHARS = 256


def normalise_text(text: Column | str) -> Column:
    """Collapse each run of ASCII whitespace to a single space, treating null as an empty string."""
    return regexp_replace(coalesce(text, lit("")), r"\s{2,}|[\x09-\x0D]", " ")


def find_exact_duplicates(
    docs: DataFrame,
    *,
    prefix_chars: int = PREFIX_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return every row of `docs` with the text column dropped and `keep_id`, `group_size` and `kept` added.

    Rows are grouped by the result of `normalise_text`, and the smallest id in each group is kept. Null and
    empty texts form one group. Texts of any length are compared in full; `prefix_chars` only affects
    performance. A row with a null id forms its own group. Repeated rows each count towards `group_size`
    and get the same result.
    """
    digest_column = unique_column_name(docs, "_digest")
    return _mark_duplicates(
        docs, digest_column, prefix_chars, id_column, text_column
    ).drop(digest_column)


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    prefix_chars: int = PREFIX_CHARS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one unchanged row per group, chosen from the rows that `find_exact_duplicates` marks as kept."""
    digest_column = unique_column_name(docs, "_digest")
    marked = _mark_duplicates(
        docs.select(id_column, text_column),
        digest_column,
        prefix_chars,
        id_column,
        text_column,
    )
    keep_flags = marked.select(
        col(id_column).alias("id"), col(digest_column).alias("content"), "kept"
    )
    return filter_kept_documents(docs, keep_flags, id_column, _full_hash(text_column))


def _mark_duplicates(
    docs: DataFrame,
    digest_column: str,
    prefix_chars: int,
    id_column: str,
    text_column: str,
) -> DataFrame:
    """Return the result of `find_exact_duplicates`, plus the full hash of each candidate row in `digest_column`."""
    doc_id = col(id_column)
    signatures = materialize(
        docs.select(
            doc_id.alias("id"), normalise_text(text_column).alias("text")
        ).select(
            "id",
            octet_length("text").alias("length"),
            xxhash64(octet_length("text"), substring("text", 1, prefix_chars)).alias(
                "prefix"
            ),
        )
    )
    candidate_ids = _filter_duplicate_keys(
        _filter_duplicate_keys(signatures, "length"), "prefix"
    ).select("id")

    flagged = with_bloom_flag(
        docs.drop("keep_id", "group_size", "kept"), doc_id, candidate_ids, digest_column
    )
    hashed = materialize(
        flagged.withColumn(
            digest_column, when(col(digest_column), _full_hash(text_column))
        ).drop(text_column)
    )

    candidates = hashed.filter(col(digest_column).isNotNull())
    groups = candidates.groupBy(digest_column).agg(
        F.min(doc_id).alias("keep_id"), count("*").alias("group_size")
    )
    singletons = hashed.filter(col(digest_column).isNull()).withColumns(
        {"keep_id": doc_id, "group_size": lit(1).cast("long")}
    )
    grouped = lookup_join(candidates, groups, digest_column).unionByName(singletons)
    return grouped.withColumn("kept", doc_id.eqNullSafe(col("keep_id")))


def _full_hash(text_column: str) -> Column:
    return unhex(sha2(normalise_text(text_column), 256))


def _filter_duplicate_keys(rows: DataFrame, key: str) -> DataFrame:
    return lookup_join(
        rows,
        rows.groupBy(key).count().filter("count > 1").select(key),
        key,
        "left_semi",
    )
