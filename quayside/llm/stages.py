"""A checkpointed pipeline that a later application can resume from the last completed stage.

Each stage attempt writes Parquet to a new directory, then publishes a small manifest pointing to it:

    <checkpoint_dir>/near_dedup-<attempt>/part-*.parquet
    <checkpoint_dir>/near_dedup.json

An incomplete attempt has no manifest, so its files are never read. Nothing is overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.scratch import scratch_scope
from quayside.sources.inputs import read_input
from quayside.sources.storage import Storage, literal_path

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def run_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    checkpoint_dir: str,
) -> dict[str, DataFrame]:
    """Run the named stages in order on the `documents` table in `data_dir`, and return each stage's persisted output.

    Stages with a manifest in `checkpoint_dir` are skipped. Raises `ValueError` if a manifest records a different
    input, because `data_dir` or the stage order changed. Changes to the input data or to a stage's code are not
    detected, so use a new checkpoint directory after either.
    """
    storage = Storage(spark, checkpoint_dir)
    results = {}
    docs = read_input(spark, data_dir, "documents")
    source = Storage(spark, data_dir).qualified(data_dir)
    for name, stage in stages:
        manifest_path = f"{checkpoint_dir}/{name}.json"
        if not storage.exists(manifest_path):
            attempt_dir = f"{name}-{uuid.uuid4().hex}"
            with scratch_scope(spark):
                stage(spark, docs, data_dir).write.parquet(
                    f"{checkpoint_dir}/{attempt_dir}"
                )
            storage.publish_text(
                manifest_path, json.dumps({"input": source, "output": attempt_dir})
            )
        manifest = json.loads(storage.read_text(manifest_path))
        if manifest["input"] != source:
            raise ValueError(
                f"the stage {name} in {checkpoint_dir} was run on {manifest['input']}, not on {source}"
            )
        source = manifest["output"]
        docs = results[name] = spark.read.parquet(
            literal_path(f"{checkpoint_dir}/{source}")
        )
    return results
