"""Append-only history of every row accepted into a table, with its batch ID and arrival order.

Upserts overwrite rows. The journal lets a later job determine, from storage alone, whether a stored row is
newer than a quarantined one, and which version of a row to restore when a batch is rolled back.
"""

from __future__ import annotations

import time
import uuid
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import StructType

from quayside.plans.dataset import Dataset
from quayside.plans.screening import FILE_ID, apply_conversions
from quayside.scratch import COMPACT_PARQUET_OPTIONS
from quayside.session import records_to_df
from quayside.sources.storage import Storage, literal_path
from quayside.sources.table import Table

BATCH_ID = "_batch_id"
ARRIVAL = "_arrival"
ARRIVAL_TYPE = StructType().add("loaded_ns", "long").add(FILE_ID, "long")


def build_lineage_columns(batch_id: Column | None = None) -> dict[str, Column]:
    """Build `_batch_id` (the file ID by default) and `_arrival`, which orders rows by load time, then file ID."""
    arrival = struct(
        lit(time.time_ns()).alias("loaded_ns"), col(FILE_ID).cast("long").alias(FILE_ID)
    )
    return {
        BATCH_ID: col(FILE_ID).cast("string") if batch_id is None else batch_id,
        ARRIVAL: arrival,
    }


class Journal:
    """Row history stored next to a table's data, one plain Parquet folder per load. Reruns append their rows again."""

    def __init__(self, table: Table, dataset: Dataset):
        self._spark = table.spark
        self._dataset = dataset
        self._path = f"{table.path}/journal"
        self._storage = Storage(self._spark, self._path)

    def append(self, df: DataFrame) -> None:
        """Append curated rows, which must include `_batch_id` and `_arrival`."""
        df.drop(FILE_ID).write.options(**COMPACT_PARQUET_OPTIONS).parquet(
            f"{self._path}/rows/{uuid.uuid4().hex}"
        )

    def read(self) -> DataFrame:
        """Return all rows, including those from withdrawn batches."""
        curated_schema = apply_conversions(
            records_to_df(self._spark, [], self._dataset.schema), self._dataset
        ).schema
        schema = (
            StructType([*curated_schema])
            .add(BATCH_ID, "string")
            .add(ARRIVAL, ARRIVAL_TYPE)
        )
        if not self._storage.exists(f"{self._path}/rows"):
            return records_to_df(self._spark, [], schema)
        return self._spark.read.schema(schema).parquet(
            literal_path(f"{self._path}/rows"), recursiveFileLookup=True
        )

    def withdraw(self, batch_id: str) -> None:
        """Write a tombstone that permanently marks a batch as withdrawn."""
        self._storage.publish_text(
            f"{self._path}/withdrawn/batch={quote(batch_id, safe='')}", ""
        )

    def stands(self) -> Column:
        """Return a predicate matching rows whose batch hasn't been withdrawn."""
        withdrawn_ids = [
            unquote(name.partition("=")[2])
            for name in self._storage.names(f"{self._path}/withdrawn")
        ]
        return ~col(BATCH_ID).isin(withdrawn_ids)
