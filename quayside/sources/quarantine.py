"""Quarantine table that stores rejected rows unmodified, with their reject reasons and batch ID."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from quayside.functions.sql_text import literal, quoted
from quayside.operators.rules import REJECT_REASONS, rejected
from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID
from quayside.session import records_to_df
from quayside.sources.journal import ARRIVAL, ARRIVAL_TYPE, BATCH_ID
from quayside.sources.table import Table

_DATASET = "_dataset"
_LOAD = "_load"


def get_rejects_with_batch_id(screened_df: DataFrame) -> DataFrame:
    """Return the rejected rows from multiple files, using each row's file ID as its batch ID."""
    return (
        rejected(screened_df)
        .withColumn(BATCH_ID, col(FILE_ID).cast("string"))
        .drop(FILE_ID)
    )


class Quarantine:
    """Rejected rows from one or more datasets. Columns are matched by name, and the schema evolves to add new ones.

    Each batch has its own partition, so rerunning a batch overwrites its rejects instead of
    duplicating them, and an append never reads or rewrites data from other batches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.table = Table(spark, path, partition_by=(_DATASET, _LOAD))

    def append(
        self, dataset: Dataset, rejected_df: DataFrame, load_id: str | None = None
    ) -> None:
        """Store rows with `reject_reasons`, `_batch_id` and optionally `_arrival`. The first rows create the table.

        If `load_id` is given, all rows are written to one partition without a shuffle, and the write is
        idempotent per load rather than per batch. Use this for a single batch or for many tiny batches.
        """
        load_expr = BATCH_ID if load_id is None else literal(load_id)
        partition_exprs = [
            f"{literal(dataset.name)} AS {_DATASET}",
            f"{load_expr} AS {_LOAD}",
        ]
        lineage_columns = (
            [BATCH_ID, ARRIVAL] if ARRIVAL in rejected_df.columns else [BATCH_ID]
        )
        output_df = rejected_df.selectExpr(
            *map(quoted, dataset.columns),
            REJECT_REASONS,
            *lineage_columns,
            *partition_exprs,
        )
        self.table.replace_partitions(output_df, shuffle=load_id is None)

    def read(self, *datasets: Dataset, with_arrival: bool = False) -> DataFrame:
        """Return the datasets' rejected rows with their schemas merged; empty if the table doesn't exist."""
        fields = {field.name: field for dataset in datasets for field in dataset.schema}
        schema = (
            StructType([*fields.values()])
            .add(REJECT_REASONS, "string")
            .add(BATCH_ID, "string")
        )
        if with_arrival:
            schema.add(ARRIVAL, ARRIVAL_TYPE)
        empty_df = records_to_df(self.table.spark, [], schema)
        snapshot = self.table.snapshot()
        if snapshot is None:
            return empty_df
        dataset_names = {dataset.name for dataset in datasets}
        stored_df = snapshot.read(
            partition for partition in snapshot.folders if partition[0] in dataset_names
        )
        return empty_df.unionByName(stored_df, allowMissingColumns=True).select(
            *schema.names
        )
