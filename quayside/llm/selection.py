"""Select a subset of documents without shuffling the text of the entire corpus.

Operators identify documents using compact digests. To fetch, update or drop those documents, a
fixed-size Bloom filter first excludes rows that cannot match, and only the remaining rows are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    struct,
    xxhash64,
)

from quayside.operators.joins import unique_column_name
from quayside.scratch import materialize

SIEVE_WORDS = 2**20


def row_key(*columns: Column | str) -> Column:
    """Return a 96-bit hash of `columns` to distinguish rows even when ids are null or duplicated."""
    return struct(xxhash64(*columns).alias("high"), F.hash(*columns).alias("low"))


def with_bloom_flag(
    rows: DataFrame, key: Column, keys_df: DataFrame, flag_column: str
) -> DataFrame:
    """Add `flag_column`, true for every row whose `key` is in the single-column `keys_df`, plus some false positives.

    At most `SIEVE_WORDS` 64-bit words are broadcast. Beyond roughly ten million keys, the false positive rate rises,
    which affects performance but not correctness. Null keys are never flagged.
    """
    word_column = unique_column_name(rows, "_word")
    bits_column = unique_column_name(rows, "_bits")
    build_word, build_mask = _bloom_position(keys_df[0])
    bitmap_df = keys_df.groupBy(build_word.alias(word_column)).agg(
        bit_or(build_mask).alias(bits_column)
    )
    probe_word, probe_mask = _bloom_position(key)
    is_set = coalesce(col(bits_column).bitwiseAND(probe_mask) != 0, lit(False))
    joined_df = rows.join(broadcast(bitmap_df), probe_word == col(word_column), "left")
    return joined_df.withColumn(flag_column, is_set & key.isNotNull()).drop(
        word_column, bits_column
    )


def split_by_bloom_filter(
    rows: DataFrame, key: Column, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `rows` into those whose key may be in `keys_df` and those whose key definitely is not."""
    flag_column = unique_column_name(rows, "_maybe")
    flagged_df = with_bloom_flag(rows, key, keys_df, flag_column)
    return flagged_df.filter(col(flag_column)).drop(flag_column), flagged_df.filter(
        ~col(flag_column)
    ).drop(flag_column)


def filter_kept_documents(
    docs: DataFrame, decisions_df: DataFrame, id_column: str, content: Column
) -> DataFrame:
    """Filter `docs` by `decisions_df`, which has `id`, `kept` and, if decisions can differ within an id, `content`.

    Kept rows are deduplicated by id and content. Rows with a null id are always retained.
    """
    content_column = unique_column_name(docs, "_content")
    join_keys = {
        key: name
        for key, name in {"id": id_column, "content": content_column}.items()
        if key in decisions_df.columns
    }
    affected_df = materialize(
        decisions_df.groupBy(*join_keys, "kept").count().filter("NOT kept OR count > 1")
    )
    candidates_df, unaffected_df = split_by_bloom_filter(
        docs, col(id_column), affected_df.select("id")
    )
    candidates_df = candidates_df.withColumn(content_column, content)
    dropped_df = affected_df.filter("NOT kept").select(*join_keys)
    retained_df = candidates_df.join(
        dropped_df.toDF(*join_keys.values()), list(join_keys.values()), "left_anti"
    )
    return unaffected_df.unionByName(
        retained_df.dropDuplicates([id_column, content_column]).drop(content_column)
    )


def _bloom_position(key: Column) -> tuple[Column, Column]:
    digest = xxhash64(key)
    bit_mask = call_function(
        "shiftleft", lit(1).cast("long"), digest.bitwiseAND(63).cast("int")
    )
    return pmod(shiftright(digest, 6), lit(SIEVE_WORDS)), bit_mask
