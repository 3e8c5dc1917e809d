"""Intermediate results in the shared folder that `spark.checkpoint.dir` names.

A step that is written there outlives any executor, costs no memory, is read back column by column
and has a known size, by which Spark picks the next join.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.storage import Storage, literal_path

# Parquet options for full rows. Dictionary encoding is off because it makes similar adjacent ids and timestamps compress worse.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.enable.dictionary": "false"}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def materialize(rows: DataFrame, dense: bool = False) -> DataFrame:
    """Write `rows` to shared storage and read them back, so later steps neither recompute nor lose the result.

    The result is kept until the enclosing `scratch_scope` exits or, without one, until the application ends.
    Setting `dense` roughly halves the size on disk. This suits full rows, but would make Spark underestimate
    the cost of broadcasting the lookup side of a join.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark)
    rows.write.options(**(COMPACT_PARQUET_OPTIONS if dense else {})).parquet(path)
    return spark.read.schema(rows.schema).parquet(literal_path(path))


def new_scratch_path(spark: SparkSession) -> str:
    """Return an unused scratch path with the same lifetime as a result of `materialize`."""
    return f"{_scope.get() or create_scratch_dir(spark)}/{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete data materialized inside the block on exit, so long-running jobs don't accumulate scratch files."""
    shared_dir = _get_shared_dir(spark)
    with Storage(spark, shared_dir).temporary_folder(shared_dir) as scope_dir:
        token = _scope.set(scope_dir)
        try:
            yield
        finally:
            _scope.reset(token)


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory that is accessible to all executors and kept until the application ends."""
    shared_dir = _get_shared_dir(spark)
    return Storage(spark, shared_dir).make_temporary_folder(shared_dir)


def _get_shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="quayside-"))
    return sc.getCheckpointDir()
