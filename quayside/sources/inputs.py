"""Schemas and readers for input tables stored in a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

LANDED_FILE_SCHEMA = (
    StructType()
    .add("file_id", "long")
    .add("object_key", "string")
    .add("arrived_at", "timestamp_ntz")
)

UPLOAD_SCHEMA = (
    StructType()
    .add("upload_id", "long")
    .add("object_key", "string")
    .add("arrived_at", "timestamp_ntz")
    .add("content", "string")
)

EVENT_SCHEMA = (
    StructType()
    .add("event_id", "string")
    .add("event_time", "timestamp_ntz")
    .add("event_type", "string")
    .add("bucket_name", "string")
    .add("object_key", "string")
    .add("size_bytes", "long")
)

NOTIFICATION_SCHEMA = StructType(
    [*StructType().add("delivery_id", "long"), *EVENT_SCHEMA[:-1]]
)

BULK_FILE_SCHEMA = StructType().add("bulk_id", "long").add("object_key", "string")

BULK_LINE_SCHEMA = (
    StructType().add("line_id", "long").add("bulk_id", "long").add("line", "string")
)


def read_input(
    spark: SparkSession, folder: str, name: str, schema: StructType | None = None
) -> DataFrame:
    """Read `<folder>/<name>.parquet`, which can be a single file or a folder of files."""
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per bulk file landed in the object store."""
    return read_input(spark, folder, "landed_files", LANDED_FILE_SCHEMA)


def csv_uploads(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per small CSV upload, including its full content."""
    return read_input(spark, folder, "csv_uploads", UPLOAD_SCHEMA)


def storage_events(spark: SparkSession, folder: str) -> DataFrame:
    """Return the object store's event notifications, which are delivered at least once."""
    return read_input(spark, folder, "storage_events", EVENT_SCHEMA)
