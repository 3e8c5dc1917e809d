"""Manage incoming files in the raw zone and archive them after loading."""

from __future__ import annotations

import hashlib
import posixpath
import re
import time
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession

from quayside.functions.object_keys import ARCHIVE_ZONE, RAW_ZONE
from quayside.scratch import new_scratch_path
from quayside.session import records_to_df
from quayside.sources.csv_files import write_csv
from quayside.sources.storage import FileEntry, Storage, is_visible

_MAX_NAME_LENGTH = 255
_SUCCESS_MARKER = "_SUCCESS"
_TEMPORARY_DIR = "_temporary"
# Non-data files created by writers: success markers, checksums and in-progress output.
_METADATA_FILE_PATTERN = re.compile(
    rf"{_SUCCESS_MARKER}|{_TEMPORARY_DIR}|\..*\.crc|.*\._COPYING_", re.DOTALL
)

# Maps the path of each object written by this process to the modification time it was given.
_written_by_this_process: dict[str, int | None] = {}


@dataclass(frozen=True, order=True)
class RawObject:
    """An object version, identified by modification time and key. Instances sort in arrival order."""

    modified_ms: int
    key: str

    @property
    def batch_id(self) -> str:
        """The batch ID of this version. A new object under the same key is a separate batch."""
        return f"{self.modified_ms}-{hashlib.sha256(_to_storage_key(self.key).encode()).hexdigest()[:12]}"


class LandingZone:
    """Objects under `root`, addressed by key. An object is a single file or a folder of part files with `_SUCCESS`.

    Only objects landed by this process are moved out of the raw zone. Objects from other producers stay in
    place: they are copied to the archive and marked as processed in the run log, and their owner handles
    retention. When an object is overwritten, the previous version is kept under `superseded/`.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._storage = Storage(spark, root)
        self.root = self._storage.qualified(root)
        self._last_landing_ms = 0

    def path(self, key: str) -> str:
        """Return the storage path for a key. Keys can never resolve outside the root."""
        return f"{self.root}/{_to_storage_key(key)}"

    def readable_path(self, key: str) -> str:
        """Return a path Spark can read, copying the object to scratch if Spark would skip or reject its name."""
        path = self.path(key)
        name = posixpath.basename(path)
        # Hadoop parses the text before a colon as a URI scheme.
        if (
            is_visible(name)
            and ":" not in key
            and not _METADATA_FILE_PATTERN.fullmatch(name)
        ):
            return path
        scratch_path = new_scratch_path(self.spark)
        return self._copy(
            path, Storage(self.spark, scratch_path).qualified(scratch_path)
        )

    def holds(self, key: str) -> bool:
        """Return whether an object exists under this key."""
        return self.find(key) is not None

    def find(self, key: str) -> RawObject | None:
        """Return the object under this key, or None if it doesn't exist."""
        modified_ms = self._modified_ms(self.path(key))
        return None if modified_ms is None else RawObject(modified_ms, key)

    def names(self, prefix: str) -> list[str]:
        """List the names directly under a slash-terminated prefix."""
        return sorted(
            entry.name
            for entry in _filter_data_entries(
                self._storage.entries(self.path(prefix.removesuffix("/")))
            )
        )

    def raw_objects(self, *prefixes: str) -> list[RawObject]:
        """Recursively list objects under the given prefixes (the whole raw zone by default), oldest first."""
        folders = [prefix.removesuffix("/") for prefix in prefixes or [RAW_ZONE]]
        folders = [
            folder for folder in folders if self._storage.is_folder(self.path(folder))
        ]
        return sorted(
            raw_object
            for folder in folders
            for raw_object in self._objects_under(folder)
        )

    def export(self, df: DataFrame, file: str) -> dict[int, str]:
        """Stage one CSV object per file ID in the column named by `file`, in a single job, ready for `land`.

        Used to replay historical data into a zone, for example to backfill a new environment.
        """
        folder = self._new_path("_exports")
        write_csv(df, folder, file)
        export_paths = self._numbered(folder)
        for export_path in export_paths.values():
            self._storage.publish_text(f"{export_path}/{_SUCCESS_MARKER}", "")
        _written_by_this_process.update(dict.fromkeys(export_paths.values()))
        return export_paths

    def export_lines(
        self, lines_df: DataFrame, file: str, order_by: str
    ) -> dict[int, str]:
        """Like `export`, but take raw text from the `line` column and write a single file per file ID."""
        folder = self._new_path("_exports")
        sorted_df = (
            lines_df.repartition(file)
            .sortWithinPartitions(file, order_by)
            .select(file, "line")
        )
        sorted_df.write.partitionBy(file).option("maxRecordsPerFile", 0).text(folder)
        export_paths = {
            file_id: f"{path}/{self._storage.names(path)[0]}"
            for file_id, path in self._numbered(folder).items()
        }
        _written_by_this_process.update(dict.fromkeys(export_paths.values()))
        return export_paths

    def land(self, export_path: str, key: str) -> RawObject:
        """Publish an exported object under `key`, all parts at once, with a strictly increasing modification time."""
        if export_path not in _written_by_this_process:
            raise ValueError(f"{export_path} wasn't written by this process")
        self._last_landing_ms = max(time.time_ns() // 10**6, self._last_landing_ms + 1)
        timestamp_path = (
            f"{export_path}/{_SUCCESS_MARKER}"
            if self._storage.is_folder(export_path)
            else export_path
        )
        self._storage.set_modified(timestamp_path, self._last_landing_ms)
        return self._put(export_path, key)

    def land_text(self, text: str, key: str) -> RawObject:
        """Publish a small text file under `key`."""
        export_path = self._new_path("_exports")
        self._storage.publish_text(export_path, text)
        _written_by_this_process[export_path] = None
        return self.land(export_path, key)

    def archive(self, raw_object: RawObject, dataset: str) -> str:
        """Archive a loaded object in its dataset's flat archive folder and return the archive key.

        Objects written by this process are moved, which object stores implement as a copy followed by a delete.
        """
        archive_key = f"{ARCHIVE_ZONE}/{dataset}/{raw_object.key.rpartition('/')[2]}"
        source = self.path(raw_object.key)
        if self.find(raw_object.key) != raw_object:
            raise FileNotFoundError(
                f"{raw_object.key} was replaced or removed after it was read"
            )
        is_owned = _written_by_this_process.get(source) == raw_object.modified_ms
        self._put(
            source if is_owned else self._copy(source, self._new_path("_exports")),
            archive_key,
        )
        return archive_key

    def _put(self, source: str, key: str) -> RawObject:
        destination = self.path(key)
        if self.holds(key):
            self._storage.move(
                destination,
                f"{self._new_path('superseded')}/{posixpath.basename(destination)}",
            )
        self._storage.move(source, destination)
        stored_object = self.find(key)
        _written_by_this_process.pop(source, None)
        _written_by_this_process[destination] = stored_object.modified_ms
        return stored_object

    def _copy(self, source: str, destination: str) -> str:
        if self._storage.is_folder(source):
            path_mapping = {
                f"{source}/{name}": f"{destination}/{name}"
                for name in [*self._storage.names(source), _SUCCESS_MARKER]
            }
            Storage(self.spark, destination).make_folder(destination)
        else:
            path_mapping = {source: destination}
            Storage(self.spark, destination).make_folder(posixpath.dirname(destination))
        _copy_on_executors(self.spark, path_mapping)
        return destination

    def _modified_ms(self, path: str) -> int | None:
        """Return the modification time of a file or of a part folder's `_SUCCESS` marker; None for any other path."""
        entries = self._storage.entries(path)
        if self._storage.is_folder(path):
            entries = [
                entry
                for entry in entries
                if entry.name == _SUCCESS_MARKER
                and all(map(_is_part_file, _filter_data_entries(entries)))
            ]
        return entries[0].modified_ms if entries else None

    def _objects_under(self, folder: str) -> Iterator[RawObject]:
        entries = self._storage.entries(self.path(folder))
        is_being_written = any(entry.name == _TEMPORARY_DIR for entry in entries)
        for entry in _filter_data_entries(entries):
            key = f"{folder}/{entry.name}"
            if entry.is_folder:
                folder_object = folder != RAW_ZONE and self.find(key)
                yield from (
                    [folder_object] if folder_object else self._objects_under(key)
                )
            elif not (is_being_written and _is_part_file(entry)):
                yield RawObject(entry.modified_ms, key)

    def _numbered(self, folder: str) -> dict[int, str]:
        return dict(
            sorted(
                (int(name.partition("=")[2]), f"{folder}/{name}")
                for name in self._storage.names(folder)
            )
        )

    def _new_path(self, prefix: str) -> str:
        return f"{self.root}/{prefix}/{uuid.uuid4().hex}"


def _filter_data_entries(entries: list[FileEntry]) -> list[FileEntry]:
    return [
        entry for entry in entries if not _METADATA_FILE_PATTERN.fullmatch(entry.name)
    ]


def _is_part_file(entry: FileEntry) -> bool:
    return entry.name.startswith("part-") and not entry.is_folder


def _to_storage_key(key: str) -> str:
    """Sanitize a key by replacing each segment that isn't a valid file name with its SHA-256 hash."""

    def sanitize_segment(segment: str) -> str:
        is_valid = (
            0 < len(segment.encode()) <= _MAX_NAME_LENGTH
            and segment not in (".", "..")
            and "\0" not in segment
        )
        return segment if is_valid else hashlib.sha256(segment.encode()).hexdigest()

    return "/".join(map(sanitize_segment, key.split("/")))


def _copy_on_executors(spark: SparkSession, path_mapping: dict[str, str]) -> None:
    """Copy files byte for byte by streaming them on the executors. Task retries are idempotent."""

    def resolve_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
        scheme, _, rest = path.partition(":")
        if scheme == "file":
            return pyarrow.fs.LocalFileSystem(), rest
        authority, _, relative_path = rest.removeprefix("//").partition("/")
        fs, base_path = pyarrow.fs.FileSystem.from_uri(
            f"{'s3' if scheme == 's3a' else scheme}://{authority}"
        )
        return fs, f"{base_path}/{relative_path}"

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                (source_fs, source), (destination_fs, destination) = resolve_path(
                    row["source"]
                ), resolve_path(row["destination"])
                pyarrow.fs.copy_files(
                    source,
                    destination,
                    source_filesystem=source_fs,
                    destination_filesystem=destination_fs,
                )
            yield batch

    records = [
        {"source": source, "destination": destination}
        for source, destination in path_mapping.items()
    ]
    paths_df = records_to_df(spark, records, "source string, destination string")
    paths_df.mapInArrow(copy_files, paths_df.schema).write.format("noop").mode(
        "append"
    ).save()
