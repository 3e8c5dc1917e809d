"""Derive the dataset, file name and archive location from an object key.

Keys are matched exactly: comparisons are case-sensitive, with no trimming or decoding.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, concat, lit, substring_index, when

RAW_ZONE = "raw"
ARCHIVE_ZONE = "archived"


def raw_prefix(dataset: str) -> str:
    """Return the raw zone prefix for a dataset's files."""
    return f"{RAW_ZONE}/{dataset}/"


def extract_dataset(key_col: str, datasets: Iterable[str]) -> Column:
    """Return the dataset whose raw prefix matches the key in `key_col`, or null if none does."""
    return coalesce(
        *[when(col(key_col).startswith(raw_prefix(name)), name) for name in datasets]
    )


def extract_file_name(key_col: str) -> Column:
    """Return the part of the key after the last slash, which is empty for a folder marker."""
    return substring_index(key_col, "/", -1)


def build_archive_key(key_col: str, dataset_col: str) -> Column:
    """Return a loaded object's archive key, in one flat folder per dataset, or null if the dataset is null."""
    return concat(
        lit(f"{ARCHIVE_ZONE}/"), dataset_col, lit("/"), extract_file_name(key_col)
    )
