"""File metadata operations on any Hadoop-compatible file system. This module doesn't read or write table data."""

from __future__ import annotations

import posixpath
import re
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import SparkSession

_publish_lock = threading.Lock()


def literal_path(path: str) -> str:
    """Escape glob characters so Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def is_visible(name: str) -> bool:
    """Return whether a file with this name is visible to Spark's readers."""
    return (
        bool(name)
        and not name.startswith(".")
        and ("=" in name or not name.startswith("_"))
    )


@dataclass(frozen=True)
class FileEntry:
    """A file or folder in a directory listing."""

    name: str
    is_folder: bool
    modified_ms: int


class Storage:
    """Wrapper around the Hadoop FileSystem for `path`, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = partial(getattr, spark._jvm)
        self._path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    @cached_property
    def _bare_files(self):
        """The raw file system. Bypasses local checksum files, whose names are invalid for some valid data file names."""
        has_checksums = self._java(
            "org.apache.hadoop.fs.ChecksumFileSystem"
        )._java_lang_class.isInstance(self._files)
        return self._files.getRawFileSystem() if has_checksums else self._files

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._files.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the absolute path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toString()

    def names(self, folder: str) -> list[str]:
        """List the names in a folder, excluding those Spark treats as hidden; empty if the folder doesn't exist."""
        if not self.exists(folder):
            return []
        # Join the paths in the JVM to fetch the listing in one Py4J call instead of several per entry.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._path(folder))
        )
        listing = self._java("scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(filter(is_visible, map(posixpath.basename, listing.split("\0"))))

    def entries(self, path: str) -> list[FileEntry]:
        """List a folder's entries, including hidden ones, or a file's single entry; empty if the path doesn't exist."""
        statuses = (
            self._bare_files.listStatus(self._path(path)) if self.exists(path) else []
        )
        return [
            FileEntry(
                status.getPath().getName(),
                status.isDirectory(),
                status.getModificationTime(),
            )
            for status in statuses
        ]

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Encode text as UTF-8 and write it with `publish`."""
        return self.publish(path, text.encode())

    def publish(self, path: str, content: bytes) -> bool:
        """Atomically create a small file. Return False if the path already exists.

        Threads within an application are mutually exclusive on any file system. Exclusion across
        applications requires an atomic rename that fails if the destination exists, as on HDFS.
        """
        temp_path = self._path(f"{posixpath.dirname(path)}/.draft-{uuid.uuid4().hex}")
        stream = self._bare_files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _publish_lock:
            published = not self.exists(path) and self._bare_files.rename(
                temp_path, self._path(path)
            )
        if not published:
            self._files.delete(temp_path, False)
        return published

    def move(self, source: str, destination: str) -> None:
        """Rename a file or folder. The destination must not already exist."""
        if self.exists(destination):
            raise FileExistsError(destination)
        self.make_folder(posixpath.dirname(destination))
        if not self._bare_files.rename(self._path(source), self._path(destination)):
            raise OSError(f"could not move {source} to {destination}")

    def set_modified(self, path: str, modified_ms: int) -> None:
        self._files.setTimes(self._path(path), modified_ms, -1)

    def make_folder(self, folder: str) -> None:
        self._files.mkdirs(self._path(folder))

    def make_temporary_folder(self, parent: str) -> str:
        """Create a uniquely named folder in `parent` that is deleted when the application exits."""
        folder = f"{parent.rstrip('/')}/quayside-{uuid.uuid4().hex}"
        self.make_folder(folder)
        self._files.deleteOnExit(self._path(folder))
        return folder

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a uniquely named folder in `parent` and delete it when the context exits."""
        folder = self.make_temporary_folder(parent)
        try:
            yield folder
        finally:
            self._files.delete(self._path(folder), True)
            self._files.cancelDeleteOnExit(self._path(folder))
