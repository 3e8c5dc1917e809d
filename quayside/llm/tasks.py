"""Distribute this package to executors and tune batch size and parallelism for Python UDFs."""

from __future__ import annotations

import io
import threading
import zipfile
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayside.scratch import create_scratch_dir
from quayside.session import SMALL_BYTES, estimated_bytes
from quayside.sources.storage import Storage

BATCH_BYTES = 2**22

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ONE_TASK_BYTES = 2**20

_ship_lock = threading.Lock()
_shipped_app_ids: set[str] = set()


def prepare_for_python(df: DataFrame) -> DataFrame:
    """Prepare a DataFrame of texts for expensive Python UDFs.

    Each Arrow batch is copied several times outside the JVM heap, so batches are capped at `BATCH_BYTES` unless
    the session already sets a limit. Inputs too small for one split per core are repartitioned across all cores.
    """
    spark = df.sparkSession
    ship_library(spark)
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    cores = spark.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if _ONE_TASK_BYTES < estimated_bytes(df) < cores * SMALL_BYTES
        else df
    )


def ship_library(spark: SparkSession) -> None:
    """Distribute the library as a zip via shared storage so executors can import it without installing it."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    with _ship_lock:
        if sc.applicationId in _shipped_app_ids or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        path = f"{create_scratch_dir(spark)}/{package_dir.name}-modules.zip"
        storage = Storage(spark, path)
        storage.publish(path, buffer.getvalue())
        sc.addPyFile(storage.qualified(path))
        _shipped_app_ids.add(sc.applicationId)
