"""Queries that read, validate, load and archive small CSV uploads from affiliated shops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, concat_ws, count, expr, lit

from quayside.jobs.compaction import (
    TARGET_FILE_BYTES,
    compact,
    get_partition_file_stats,
)
from quayside.jobs.uploads import (
    store_uploads,
    ingest_uploads,
    redrive_uploads,
    read_stored_uploads,
)
from quayside.lakehouse import Lakehouse
from quayside.operators.joins import union_all
from quayside.plans.dataset import Dataset
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_DATASETS
from quayside.session import run_concurrently, records_to_df
from quayside.sources.inputs import csv_uploads
from quayside.sources.table import partition_values_sql
from quayside.sources.uploads import check_headers, find_malformed_lines, read_uploads

_COMPACTION_SCHEMA = (
    "table_name string, partition_name string, row_count bigint, min_key bigint, max_key bigint, "
    "files_before bigint, bytes_before bigint, files_after bigint"
)


def read_orders_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order uploads with the fixed schema; unparseable values become null."""
    return read_uploads(csv_uploads(spark, data_dir), ORDERS)


def read_products_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all product uploads with the fixed schema, preserving text values."""
    return read_uploads(csv_uploads(spark, data_dir), PRODUCTS)


def read_order_items_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all item uploads with the fixed schema; unparseable values become null."""
    return read_uploads(csv_uploads(spark, data_dir), ORDER_ITEMS)


def csv_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CSV lines with too few fields, too many fields, or a type mismatch."""
    return find_malformed_lines(csv_uploads(spark, data_dir), SHOP_DATASETS)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each upload's header for reordered, missing or extra columns."""
    return check_headers(csv_uploads(spark, data_dir), SHOP_DATASETS)


def ingest_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads into new tables and return row counts per upload."""
    return ingest_uploads(
        Lakehouse.scratch(spark), csv_uploads(spark, data_dir), "all"
    ).drop("object_key")


def redrive_failed_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads, redrive those that had every row rejected, and return the redrive's row counts."""
    lake = Lakehouse.scratch(spark)
    uploads_df = csv_uploads(spark, data_dir)
    ingest_uploads(lake, uploads_df, "all")
    return redrive_uploads(lake, uploads_df, "again").drop("object_key")


def archive_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all uploads, archive the successful ones, and list the stored objects."""
    lake = Lakehouse.scratch(spark)
    uploads_df = csv_uploads(spark, data_dir)
    store_uploads(lake, uploads_df, ingest_uploads(lake, uploads_df, "all"))
    return read_stored_uploads(lake).selectExpr(
        "object_key",
        "upload_id",
        "bigint(octet_length(content)) AS size_bytes",
        "sha2(content, 256) AS sha256",
    )


def compact_curated_tables(
    spark: SparkSession,
    data_dir: str,
    num_batches: int = 3,
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Load the uploads incrementally, compact the tables, and return row and file statistics per partition."""
    lake = Lakehouse.scratch(spark)
    uploads_df = csv_uploads(spark, data_dir)
    boundaries = uploads_df.approxQuantile(
        "upload_id", [i / num_batches for i in range(1, num_batches)], 0.01
    )
    batch_index_col = sum(
        ((col("upload_id") > boundary).cast("int") for boundary in boundaries), lit(0)
    )
    for batch_index in range(num_batches):
        ingest_uploads(
            lake,
            uploads_df.filter(batch_index_col == batch_index),
            f"increment-{batch_index}",
        )

    def compact_and_summarize(dataset: Dataset) -> DataFrame:
        table = lake.table(dataset)
        before_df = get_partition_file_stats(table.snapshot()).toDF(
            "partition", "files_before", "bytes_before"
        )
        compact(table, target_bytes)
        after_df = get_partition_file_stats(table.snapshot()).selectExpr(
            "partition", "files AS files_after"
        )
        partition_name = concat_ws(
            "/",
            *[concat(lit(f"{column}="), column) for column in dataset.partition_by]
            or [lit("all")],
        )
        stats_df = (
            table.read()
            .groupBy(*dataset.partition_by)
            .agg(count("*"), F.min(*dataset.key), F.max(*dataset.key))
        )
        partition = expr(partition_values_sql(dataset.partition_by)).alias("partition")
        summary_df = stats_df.select(
            partition, lit(dataset.name), partition_name, *stats_df.columns[-3:]
        )
        return (
            summary_df.join(before_df, "partition")
            .join(after_df, "partition")
            .drop("partition")
            .toDF(*empty_df.columns)
        )

    empty_df = records_to_df(spark, [], _COMPACTION_SCHEMA)
    return union_all(
        [
            empty_df,
            *run_concurrently(
                spark,
                compact_and_summarize,
                [dataset for dataset in SHOP_DATASETS if lake.table(dataset).exists()],
            ),
        ]
    )
