"""Versioned Parquet tables with atomic commits and snapshot isolation.

Plain Parquet has no MERGE, and overwriting a directory in place exposes partial writes to readers
and restarted jobs. Each write therefore goes to a new directory and then commits a small manifest
that lists the directories for each partition:

    <path>/data/_write=<id>/date=2026-02-09/part-*.parquet
    <path>/versions/0000000007.json

Readers see either the old or the new version. A failed write leaves the table unchanged, and empty
partitions are omitted from the manifest. If two writers start from the same version, only the first
can commit. Files are never deleted; `unused_folders` lists what a retention policy can remove.
"""

from __future__ import annotations

import json
import math
import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, pmod, struct
from pyspark.sql.types import StructType

from quayside.functions.sql_text import literal, quoted
from quayside.operators.joins import filter_by_keys, union_all
from quayside.operators.upsert import has_complete_key, upsert, upsert_sorted
from quayside.scratch import COMPACT_PARQUET_OPTIONS, materialize, scratch_scope
from quayside.session import estimated_bytes, is_small, records_to_df
from quayside.sources.storage import Storage, literal_path

# Partition values as strings. An unpartitioned table has a single partition, the empty tuple.
Partition = tuple[str | None, ...]

WRITE_COLUMN = "_write"

_SMALL_WRITE_BYTES = 16 * 2**20
_LARGE_FILE_BYTES = 8 * 2**20
_SCAN_TASK_BYTES = 8 * 2**20
_MAX_SCANS = 32
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class WriteConflictError(RuntimeError):
    """A concurrent writer committed first. This write was not committed and can be retried."""


@dataclass(frozen=True)
class Snapshot:
    """An immutable table version that remains readable after later writes."""

    spark: SparkSession
    data_path: str
    version: int
    load_id: str | None
    schema: StructType
    partition_by: tuple[str, ...]
    folders: Mapping[Partition, tuple[str, ...]]

    def locations(self, partitions: Iterable[Partition] | None = None) -> list[str]:
        """Return the directory paths of the given partitions (all by default)."""
        selected = self.folders if partitions is None else partitions
        return [
            f"{self.data_path}/{folder}"
            for partition in selected
            for folder in self.folders.get(partition, ())
        ]

    def read(self, partitions: Iterable[Partition] | None = None) -> DataFrame:
        """Read the given partitions (all by default) without listing files in any others."""
        paths = list(map(literal_path, self.locations(partitions)))
        if not paths:
            return records_to_df(self.spark, [], self.schema)
        reader = self.spark.read.schema(
            StructType([*self.schema]).add(WRITE_COLUMN, "string")
        )
        return (
            reader.option("basePath", self.data_path)
            .parquet(*paths)
            .select(*self.schema.names)
        )

    def is_empty(self) -> bool:
        """Return whether the snapshot has no rows. Partitioned tables only track non-empty partitions."""
        return not self.folders if self.partition_by else self.read().isEmpty()

    def changed_since(self, previous: Snapshot | None) -> set[Partition]:
        """Return the partitions added, appended to, rewritten or emptied since `previous`."""
        old_folders = previous.folders if previous else {}
        return {
            p
            for p in {*old_folders, *self.folders}
            if old_folders.get(p) != self.folders.get(p)
        }


class Table:
    """A versioned Parquet table at `path`. `partition_by` only applies when the first write creates it."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self.spark = spark
        self._storage = Storage(spark, path)
        self.path = self._storage.qualified(path)
        self.partition_by = tuple(partition_by)

    def versions(self) -> list[int]:
        """Return the committed version numbers, oldest first."""
        return [
            int(name.removesuffix(".json"))
            for name in self._storage.names(f"{self.path}/versions")
        ]

    def version(self) -> int:
        """Return the latest version number, or 0 before the first write."""
        return max(self.versions(), default=0)

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self.version() > 0

    def snapshot(self, version: int | None = None) -> Snapshot | None:
        """Return the snapshot at `version` (latest by default), or None before the first write (version 1)."""
        version = self.version() if version is None else version
        if version == 0:
            return None
        manifest = json.loads(self._storage.read_text(self._version_path(version)))
        folders: dict[Partition, list[str]] = {}
        for folder, values in manifest["folders"].items():
            folders.setdefault(tuple(values), []).append(folder)
        return Snapshot(
            spark=self.spark,
            data_path=f"{self.path}/data",
            version=version,
            load_id=manifest["load_id"],
            schema=StructType.fromJson(manifest["schema"]),
            partition_by=tuple(manifest["partition_by"]),
            folders={partition: tuple(paths) for partition, paths in folders.items()},
        )

    def snapshot_before(self, load_id: str) -> Snapshot | None:
        """Return the snapshot preceding a load, skipping commits from interrupted attempts of that load."""
        snapshot = self.snapshot()
        while snapshot and snapshot.load_id == load_id:
            snapshot = self.snapshot(snapshot.version - 1)
        return snapshot

    def read(
        self,
        if_missing: StructType | str | None = None,
        partitions: Iterable[Partition] | None = None,
    ) -> DataFrame:
        """Read the latest version. If `if_missing` provides a schema, a missing table reads as empty."""
        if snapshot := self.snapshot():
            return snapshot.read(partitions)
        if if_missing is None:
            raise FileNotFoundError(f"no table at {self.path}")
        return records_to_df(self.spark, [], if_missing)

    def keys(self, *columns: str) -> DataFrame | None:
        """Return the distinct values of `columns`, or None if the table doesn't exist."""
        snapshot = self.snapshot()
        return snapshot.read().select(*columns).distinct() if snapshot else None

    def overwrite(
        self, rows: DataFrame, load_id: str | None = None, *, create_empty: bool = True
    ) -> None:
        """Overwrite the table with `rows`. `create_empty` controls whether empty input creates a missing table."""
        base = self.snapshot()
        publish = self._publish if create_empty else self._publish_unless_empty
        output_df = _repartition_for_write(rows, self._layout(base))
        publish(
            self._prepare(
                base, output_df, base.folders if base else (), rows.schema, load_id
            )
        )

    def replace_partitions(
        self,
        rows: DataFrame,
        load_id: str | None = None,
        dropping: Collection[Partition] = (),
        *,
        shuffle: bool = True,
    ) -> None:
        """Overwrite the partitions present in `rows`, merging any new columns into the table schema.

        Partitions in `dropping` are cleared even if `rows` has no data for them. Disable `shuffle`
        when the input spans only one or two partitions and each task has enough rows to fill a file.
        """
        base = self.snapshot()
        schema = _merge_schemas(base.schema, rows.schema) if base else rows.schema
        output_df = (
            _repartition_for_write(rows, self._layout(base)) if shuffle else rows
        )
        self._publish_unless_empty(
            self._prepare(base, output_df, dropping, schema, load_id)
        )

    def upsert(
        self,
        rows: DataFrame,
        key: Sequence[str],
        load_id: str | None = None,
        *,
        delete_flag: str | None = None,
        unique: bool = False,
    ) -> None:
        """Upsert `rows` by `key`, creating the table on the first non-empty write.

        Existing rows are matched on the key columns alone. Only partitions containing a match are
        rewritten, so a row whose partition value changes leaves no stale copy. Partitions that only
        receive inserts keep their existing files.

        Duplicate keys in `rows` raise an error; set `unique` to skip this check for deduplicated input.
        `delete_flag` names a boolean column that is not stored: rows where it is true are tombstones
        that delete their key. The input is read several times, so `materialize` it first if it is
        expensive to compute.
        """
        if not unique:
            _check_unique_keys(rows, key)
        updates_df = (
            rows.filter(~col(delete_flag)).drop(delete_flag) if delete_flag else rows
        )
        base = self.snapshot()
        if base is None:
            output_df = _repartition_for_write(updates_df, self.partition_by, key)
            self._publish_unless_empty(
                self._prepare(None, output_df, (), updates_df.schema, load_id)
            )
            return
        if _get_column_types(updates_df.schema) != _get_column_types(base.schema):
            raise ValueError(
                f"{self.path} holds {base.schema.simpleString()}, not {updates_df.schema.simpleString()}"
            )
        with scratch_scope(self.spark):
            target_df = base.read()
            partition_by = base.partition_by
            matched_df = materialize(
                filter_by_keys(
                    target_df.select(*dict.fromkeys([*key, *partition_by])),
                    rows.select(*key),
                )
            )
            if matched_partitions := _collect_partitions(
                matched_df.select(*partition_by)
            ):
                output_df = _merge_rows(
                    _filter_partitions(target_df, partition_by, matched_partitions),
                    updates_df,
                    matched_df,
                    key,
                    partition_by,
                    len(base.folders),
                )
            elif updates_df.isEmpty():
                return
            else:
                output_df = _repartition_for_write(updates_df, partition_by, key)
            self._publish(
                self._prepare(
                    base,
                    output_df,
                    matched_partitions,
                    base.schema,
                    load_id,
                    append=True,
                )
            )

    def rearrange(
        self,
        partitions: Collection[Partition],
        repartition_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite `partitions` with the file layout produced by `repartition_fn`, reusing the latest load ID."""
        base = self.snapshot()
        self._publish(
            self._prepare(
                base,
                repartition_fn(base.read(partitions)),
                partitions,
                base.schema,
                base.load_id,
            )
        )

    def unused_folders(self, keep_versions: int = 2) -> list[str]:
        """Return partition directories referenced only by versions older than the latest `keep_versions`."""
        if keep_versions < 1:
            raise ValueError("the newest version must be kept")
        snapshots = [self.snapshot(version) for version in self.versions()]
        referenced_paths = [set(snapshot.locations()) for snapshot in snapshots]
        return sorted(
            set()
            .union(*referenced_paths[:-keep_versions])
            .difference(*referenced_paths[-keep_versions:])
        )

    def _layout(self, base: Snapshot | None) -> tuple[str, ...]:
        return base.partition_by if base else self.partition_by

    def _prepare(
        self,
        base: Snapshot | None,
        rows: DataFrame,
        replaced_partitions: Collection[Partition],
        schema: StructType,
        load_id: str | None,
        append: bool = False,
    ) -> Snapshot:
        """Stage the data files for the version after `base`. They are invisible to readers until committed.

        Existing rows are dropped from `replaced_partitions` and, unless `append` is set, from all partitions in `rows`.
        """
        partition_by = self._layout(base)
        folders = {
            p: paths
            for p, paths in (base.folders if base else {}).items()
            if p not in replaced_partitions
        }
        for partition, folder in self._write(rows, partition_by).items():
            folders[partition] = (
                (*folders.get(partition, ()), folder) if append else (folder,)
            )
        version = base.version + 1 if base else 1
        return Snapshot(
            self.spark,
            f"{self.path}/data",
            version,
            load_id,
            schema.toNullable(),
            partition_by,
            folders,
        )

    def _write(
        self, rows: DataFrame, partition_by: Sequence[str]
    ) -> dict[Partition, str]:
        folder = f"{WRITE_COLUMN}={uuid.uuid4().hex}"
        rows.write.options(**COMPACT_PARQUET_OPTIONS).partitionBy(
            *partition_by
        ).parquet(f"{self.path}/data/{folder}")
        partition_folders: dict[Partition, str] = {(): folder}
        for _ in partition_by:
            partition_folders = {
                (*values, _parse_partition_value(name)): f"{parent}/{name}"
                for values, parent in partition_folders.items()
                for name in self._storage.names(f"{self.path}/data/{parent}")
            }
        return partition_folders

    def _publish_unless_empty(self, snapshot: Snapshot) -> None:
        """Commit the snapshot unless it would create an empty table. Emptying an existing table is allowed."""
        if snapshot.version > 1 or not snapshot.is_empty():
            self._publish(snapshot)

    def _publish(self, snapshot: Snapshot) -> None:
        manifest = {
            "load_id": snapshot.load_id,
            "schema": snapshot.schema.jsonValue(),
            "partition_by": snapshot.partition_by,
            "folders": {
                folder: values
                for values, folders in snapshot.folders.items()
                for folder in folders
            },
        }
        if not self._storage.publish_text(
            self._version_path(snapshot.version), json.dumps(manifest)
        ):
            raise WriteConflictError(
                f"another writer published version {snapshot.version} of {self.path}"
            )

    def _version_path(self, version: int) -> str:
        return f"{self.path}/versions/{version:010d}.json"


def _merge_rows(
    target_df: DataFrame,
    updates_df: DataFrame,
    matched_df: DataFrame,
    key: Sequence[str],
    partition_by: Sequence[str],
    partitions: int,
) -> DataFrame:
    """Remove matched rows from the target and add the updates. `partitions` is the table's partition count.

    Even large loads usually match few rows. Their keys can then be broadcast, so existing rows are
    rewritten without a shuffle; only rows from small files are shuffled, to compact them with the updates.
    No row is shuffled more than once, regardless of how many match.
    """
    keys_df = matched_df.select(*key)
    if not partition_by:
        return upsert(
            target_df,
            updates_df,
            key,
            broadcast(keys_df) if is_small(keys_df) else keys_df,
        )
    if is_small(keys_df):
        large_files_df, small_files_df = _split_by_file_size(target_df, partitions)
        merged_df = _repartition_for_write(
            upsert(small_files_df, updates_df, key, broadcast(keys_df)),
            partition_by,
            key,
        )
        return (
            merged_df
            if large_files_df is None
            else upsert(large_files_df, merged_df, key, broadcast(keys_df))
        )
    # Rows with null keys never match, and sorting by key would skew them into a single task.
    has_key = has_complete_key(key)
    partition_keys_df = matched_df.select(*dict.fromkeys([*partition_by, *key]))
    null_key_df = _repartition_for_write(
        target_df.unionByName(updates_df).filter(~has_key), partition_by
    )
    return upsert_sorted(
        target_df.filter(has_key), updates_df.filter(has_key), partition_keys_df
    ).unionByName(null_key_df)


def _check_unique_keys(rows: DataFrame, key: Sequence[str]) -> None:
    counts_df = (
        rows.filter(has_complete_key(key)).groupBy(struct(*key).alias("key")).count()
    )
    if duplicate := counts_df.filter("count > 1").first():
        raise ValueError(
            f"{duplicate['count']} rows have the key {duplicate.key.asDict()}"
        )


def _collect_partitions(df: DataFrame) -> set[Partition]:
    """Return the partitions in a DataFrame of partition columns. Only distinct values reach the driver."""
    if not df.columns:
        return set() if df.isEmpty() else {()}
    return {
        tuple(values)
        for (values,) in df.distinct()
        .selectExpr(partition_values_sql(df.columns))
        .collect()
    }


def _filter_partitions(
    df: DataFrame, partition_by: Sequence[str], partitions: Collection[Partition]
) -> DataFrame:
    return (
        df.filter(partition_filter_sql(partition_by, partitions))
        if partition_by
        else df
    )


def partition_filter_sql(
    partition_by: Sequence[str], partitions: Collection[Partition]
) -> str:
    """Build a SQL predicate that lets Spark prune partitions before opening any files."""
    literals = [
        [literal(value) if value else "string(NULL)" for value in partition]
        for partition in partitions
    ]
    in_list = ", ".join(f"array({', '.join(values)})" for values in literals)
    return (
        f"{partition_values_sql(partition_by)} IN ({in_list})"
        if partitions
        else "false"
    )


def partition_values_sql(partition_by: Sequence[str]) -> str:
    """Build SQL for a row's partition values as strings. Spark writes empty strings to the null partition."""
    values = [f"nullif(string({quoted(name)}), '')" for name in partition_by]
    return f"cast(array({', '.join(values)}) AS array<string>)"


def _repartition_for_write(
    rows: DataFrame, partition_by: Sequence[str], key: Sequence[str] = ()
) -> DataFrame:
    """Repartition so that small partitions get one file each and skewed partitions are split across tasks.

    Rebalancing only considers data size, so it would assign every file of a small write to a single task.
    Sorting by `key` improves compression and data skipping for key range queries.
    """
    if not partition_by:
        return rows
    if estimated_bytes(rows) <= _SMALL_WRITE_BYTES:
        repartitioned_df = rows.repartition(
            rows.sparkSession.sparkContext.defaultParallelism, *partition_by
        )
    else:
        repartitioned_df = rows.hint("rebalance", *partition_by)
    return (
        repartitioned_df.sortWithinPartitions(*partition_by, *key)
        if key
        else repartitioned_df
    )


def _split_by_file_size(
    df: DataFrame, partitions: int
) -> tuple[DataFrame | None, DataFrame]:
    """Return the rows from large files (None if no file can qualify) and the rows from small files.

    A file is large if it reaches `_LARGE_FILE_BYTES` or half an average partition, so compaction would gain little.
    """
    total_bytes = estimated_bytes(df)
    min_bytes = (
        _LARGE_FILE_BYTES
        if is_small(df)
        else min(_LARGE_FILE_BYTES, total_bytes // (2 * partitions))
    )
    is_large = col("_metadata.file_size") >= min_bytes
    return (
        (_split_into_scans(df.filter(is_large)), df.filter(~is_large))
        if total_bytes >= min_bytes
        else (None, df)
    )


def _split_into_scans(df: DataFrame) -> DataFrame:
    """Distribute files across scans. Each scan gets about one task per core, and each task sorts its whole output."""
    bytes_per_scan = df.sparkSession.sparkContext.defaultParallelism * _SCAN_TASK_BYTES
    num_scans = min(math.ceil(estimated_bytes(df) / bytes_per_scan), _MAX_SCANS)
    return union_all(
        df.filter(pmod(F.hash("_metadata.file_size"), num_scans) == i)
        for i in range(num_scans)
    )


def _parse_partition_value(folder_name: str) -> str | None:
    value = folder_name.partition("=")[2]
    return None if value == _NULL_PARTITION else unquote(value)


def _get_column_types(schema: StructType) -> dict[str, str]:
    return {column.name: column.dataType.simpleString() for column in schema}


def _merge_schemas(existing: StructType, incoming: StructType) -> StructType:
    existing_types = _get_column_types(existing)
    conflicts = [
        name
        for name, dtype in _get_column_types(incoming).items()
        if existing_types.get(name, dtype) != dtype
    ]
    if conflicts:
        raise ValueError(
            f"the stored table has another type for {', '.join(conflicts)}"
        )
    return StructType(
        [
            *existing,
            *(column for column in incoming if column.name not in existing_types),
        ]
    )
