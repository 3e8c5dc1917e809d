"""Data profiling for raw rows before they are loaded. Nothing here deduplicates, validates or parses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, spark_partition_id
from pyspark.sql.types import FractionalType, IntegralType, StructField

from quayside.functions.sql_text import literal, join_identifiers, quoted
from quayside.operators.foreign_keys import ForeignKey, ParentKeys, check_parents
from quayside.operators.rules import REJECT_REASONS, rejected
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID
from quayside.session import repartition_to_cores

_SKETCH_GROUPS = 1_000


def profile_columns(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """Compute row, null and exact distinct counts, and the min and max value or string length, per file and column.

    All columns are profiled in one scan. Values are pre-aggregated before the shuffle, so a heavily
    skewed value is shuffled only once per task.
    """
    stack_args = ", ".join(map(_typed_value_sql, dataset.schema))
    is_null_sql = "whole IS NULL AND real IS NULL AND text IS NULL"
    measure_sql = "coalesce(double(whole), nanvl(real, NULL), length(text))"
    return (
        repartition_to_cores(raw)
        .selectExpr(
            FILE_ID,
            f"stack({len(dataset.columns)}, {stack_args}) AS (column_name, whole, real, text)",
        )
        .groupBy(FILE_ID, "column_name", "whole", "real", "text")
        .agg(count("*").alias("rows"))
        .groupBy(FILE_ID, "column_name")
        .agg(
            expr("sum(rows) AS row_count"),
            expr(f"sum(if({is_null_sql}, rows, 0)) AS null_count"),
            expr(f"count_if(NOT ({is_null_sql})) AS distinct_count"),
            expr(f"min({measure_sql}) AS min_value"),
            expr(f"max({measure_sql}) AS max_value"),
        )
    )


def _typed_value_sql(field: StructField) -> str:
    """Build SQL for a column's name and its value in one of three typed columns, so 64-bit ids keep full precision."""
    dtype = field.dataType
    target_type = (
        "bigint"
        if isinstance(dtype, IntegralType)
        else "double" if isinstance(dtype, FractionalType) else "string"
    )
    casts = [
        f"{sql_type}({quoted(field.name) if sql_type == target_type else 'NULL'})"
        for sql_type in ("bigint", "double", "string")
    ]
    return ", ".join([literal(field.name), *casts])


def find_duplicate_files(raw: DataFrame, dataset: Dataset) -> DataFrame:
    """For each file, count the rows seen in earlier files and identify the earliest file it duplicates, if any.

    Avoids pairwise comparison by computing a 128-bit fingerprint per file, independent of row order. A file
    is a duplicate if all its rows were seen before and an earlier file has the same row count and fingerprint.
    """
    # xxhash64 skips nulls, so add null flags to distinguish (1, null) from (null, 1).
    hash_args = ", ".join(
        [
            join_identifiers(dataset.columns),
            *(f"isnull({quoted(name)})" for name in dataset.columns),
            "_times",
        ]
    )
    file_stats = (
        raw.groupBy(*dataset.columns, FILE_ID)
        .agg(count("*").alias("_times"))
        .withColumn(
            "_first_file",
            F.min(FILE_ID).over(Window.partitionBy(*dataset.key, *dataset.columns)),
        )
        .groupBy(FILE_ID)
        .agg(
            expr("sum(_times) AS row_count"),
            expr(f"sum(if(_first_file < {FILE_ID}, _times, 0)) AS resent_rows"),
            expr(
                f"array(bit_xor(xxhash64(1, {hash_args})), bit_xor(xxhash64(2, {hash_args}))) AS fingerprint"
            ),
        )
    )
    return file_stats.withColumn(
        "original", F.min(FILE_ID).over(Window.partitionBy("row_count", "fingerprint"))
    ).selectExpr(
        FILE_ID,
        "row_count",
        "resent_rows",
        f"if(original < {FILE_ID} AND resent_rows = row_count, original, NULL) AS copy_of_file_id",
    )


def estimate_hot_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Estimate row counts for the most frequent values in each column, including null.

    Every value in at least `min_share` of the rows is reported, and none below half that threshold. A single
    scan builds a frequent-items sketch per column, with error below `min_share` / 8. The per-task
    sketches are merged in two stages so that no single task has to merge them all.
    """
    max_items_tracked = int(32 / min_share)
    top_k = int(2 / min_share)
    sketches = [
        expr(f"approx_top_k_accumulate({quoted(name)}, {max_items_tracked})").alias(
            name
        )
        for name in columns
    ]
    estimates = [
        f"""transform(approx_top_k_estimate(approx_top_k_combine({quoted(name)}, {max_items_tracked}), {top_k}),
                top -> struct(
                    {literal(name)} AS column_name,
                    coalesce(string(top.item), 'null') AS key_value,
                    top.count AS estimated_rows))"""
        for name in columns
    ]
    return (
        df.groupBy(spark_partition_id() % _SKETCH_GROUPS)
        .agg(count("*").alias("_rows"), *sketches)
        .groupBy(lit(True))
        .agg(
            expr("sum(_rows) AS total"),
            expr(f"concat({', '.join(estimates)}) AS estimates"),
        )
        .selectExpr("total", "inline(estimates)")
        .filter(col("estimated_rows") >= 0.75 * min_share * col("total"))
        .drop("total")
    )


def find_orphan_keys(
    child: DataFrame, foreign_key: ForeignKey, parent: DataFrame
) -> DataFrame:
    """Return the foreign key values in `child` that are missing from `parent`, each with its row `count`.

    Keys are checked against a bitmap of the parent keys. Unlike a Bloom filter, it has no false
    positives, and it is also smaller for sequential ids.
    """
    key_counts = (
        child.select(foreign_key.column).dropna().groupBy(foreign_key.column).count()
    )
    return rejected(
        check_parents(
            key_counts, {foreign_key: ParentKeys.of(parent, foreign_key.parent_column)}
        )
    ).drop(REJECT_REASONS)
