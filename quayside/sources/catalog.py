"""Register stored tables in the Spark catalog so they can be queried with SQL.

A table's folders are registered as partitions of the external table `<name>_folders`. `<name>` is a view that
selects the partitions of one snapshot. A refresh adds new partitions first and then redefines the view in a single
statement, so queries always see a consistent snapshot. Filters on partition columns are pushed down.
"""

from __future__ import annotations

import threading
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import literal, join_identifiers, quoted
from quayside.session import records_to_df
from quayside.sources.storage import Storage
from quayside.sources.table import (
    WRITE_COLUMN,
    Partition,
    Snapshot,
    Table,
    partition_filter_sql,
)

# Keep replaced partitions registered for this many versions, since queries still being planned may need them.
GRACE_VERSIONS = 8

_PATH_PROPERTY = "quayside.path"
_VERSION_PROPERTY = "quayside.version"

_database_switch_lock = threading.Lock()


class Catalog:
    """A database of external tables. The catalog only references their locations and never manages the data."""

    def __init__(self, spark: SparkSession, database: str, location: str):
        self.spark = spark
        self.database = database
        self.location = location

    def qualified(self, name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.database)}.{quoted(name)}"

    def has(self, name: str) -> bool:
        """Return whether the table is registered."""
        return self.spark.catalog.tableExists(self.qualified(name))

    def refresh(self, name: str, table: Table) -> None:
        """Register a table or update its catalog entry. This operation is idempotent.

        The entry tracks its registered version, so only newer partitions are added and no directory listing
        is needed. The version is updated last, so an interrupted refresh is completed by the next one.
        """
        snapshot = table.snapshot()
        external_table = f"{name}_folders"
        if snapshot is None:
            return
        if not self.has(external_table):
            if self.has(name):
                raise ValueError(
                    f"{self.qualified(name)} is registered for something other than {table.path}"
                )
            self._create(external_table, table, snapshot)
        properties = dict(
            self.spark.sql(
                f"SHOW TBLPROPERTIES {self.qualified(external_table)}"
            ).collect()
        )
        if properties.get(_PATH_PROPERTY) != table.path:
            raise ValueError(
                f"{self.qualified(name)} is registered for something other than {table.path}"
            )
        registered_version = int(properties[_VERSION_PROPERTY])
        if registered_version == snapshot.version:
            return
        partition_columns = (*snapshot.partition_by, WRITE_COLUMN)
        current = _folders(snapshot)
        registered = _folders(table.snapshot(registered_version))
        if new_specs := [
            f"{_format_partition_spec(partition_columns, partition)} LOCATION {literal(current[partition])}"
            for partition in current
            if partition not in registered
        ]:
            self._alter(external_table, "ADD IF NOT EXISTS " + " ".join(new_specs))
        self.spark.sql(
            f"{'ALTER' if self.has(name) else 'CREATE'} VIEW {self.qualified(name)} AS "
            f"SELECT {join_identifiers(snapshot.schema.names)} FROM {self.qualified(external_table)} "
            f"WHERE {partition_filter_sql(partition_columns, current)}"
        )
        if registered_version and (
            expired := _find_expired_partitions(
                table, registered_version, snapshot.version
            )
        ):
            self._alter(
                external_table,
                "DROP IF EXISTS "
                + ", ".join(
                    _format_partition_spec(partition_columns, partition)
                    for partition in expired
                ),
            )
        self._alter(
            external_table,
            f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{snapshot.version}')",
        )

    def row_count(self, name: str) -> DataFrame:
        """Return one row with the table's `row_count` as an existence check; null if it isn't registered."""
        if not self.has(name):
            return self.spark.sql("SELECT cast(NULL AS bigint) AS row_count")
        return self.spark.sql(
            f"SELECT count(*) AS row_count FROM {self.qualified(name)}"
        )

    def partition_counts(self, name: str, partition_by: Sequence[str]) -> DataFrame:
        """Return the `row_count` of each non-empty partition. `partition_name` is 'all' for an unpartitioned table."""
        if not self.has(name):
            return records_to_df(
                self.spark, [], "partition_name string, row_count bigint"
            )
        name_exprs = [
            f"concat({literal(f'{column}=')}, {quoted(column)})"
            for column in partition_by
        ] or ["'all'"]
        counts_df = (
            self.spark.table(self.qualified(name))
            .groupBy(*partition_by)
            .count()
            .filter("count > 0")
        )
        return counts_df.selectExpr(
            f"concat_ws('/', {', '.join(name_exprs)}) AS partition_name",
            "count AS row_count",
        )

    def sql(self, statement: str, parameters: dict | None = None) -> DataFrame:
        """Run SQL with `:name` parameters, resolving unqualified table names against this database."""
        self._create_database()
        with _database_switch_lock:
            previous_database = self.spark.catalog.currentDatabase()
            self.spark.catalog.setCurrentDatabase(quoted(self.database))
            try:
                return self.spark.sql(statement, args=parameters)
            finally:
                self.spark.catalog.setCurrentDatabase(previous_database)

    def _create_database(self) -> None:
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.database)} LOCATION {literal(self.location)}"
        )

    def _create(self, name: str, table: Table, snapshot: Snapshot) -> None:
        self._create_database()
        # Each partition has an explicit location, so the table location stays empty and has no files to list.
        location = f"{table.path}/partitions"
        Storage(self.spark, location).make_folder(location)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {self.qualified(name)} ({snapshot.schema.toDDL()}, {WRITE_COLUMN} string) "
            f"USING parquet PARTITIONED BY ({join_identifiers([*snapshot.partition_by, WRITE_COLUMN])}) LOCATION {literal(location)} "
            f"TBLPROPERTIES ('{_PATH_PROPERTY}' = {literal(table.path)}, '{_VERSION_PROPERTY}' = '0')"
        )

    def _alter(self, name: str, clause: str) -> None:
        self.spark.sql(f"ALTER TABLE {self.qualified(name)} {clause}")


def _folders(snapshot: Snapshot | None) -> dict[Partition, str]:
    """Return the snapshot's folder locations, keyed by partition values and write ID."""
    return {
        (
            *partition,
            folder.partition("/")[0].partition("=")[2],
        ): f"{snapshot.data_path}/{folder}"
        for partition, folders in (snapshot.folders if snapshot else {}).items()
        for folder in folders
    }


def _find_expired_partitions(
    table: Table, registered_version: int, latest_version: int
) -> set[Partition]:
    """Return partitions whose grace period ends between the two versions. Removed folders are never re-added."""
    versions = range(
        max(registered_version - GRACE_VERSIONS, 1), latest_version - GRACE_VERSIONS + 1
    )
    partitions_per_version = [
        set(_folders(table.snapshot(version))) for version in versions
    ]
    return (
        set()
        .union(*partitions_per_version[:-1])
        .difference(*partitions_per_version[-1:])
    )


def _format_partition_spec(columns: Sequence[str], values: Partition) -> str:
    return f"PARTITION ({', '.join(f'{quoted(name)} = {literal(value)}' for name, value in zip(columns, values))})"
