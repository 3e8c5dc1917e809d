"""Log of each file's load outcome, used to find pending work after a restart."""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    desc,
    lit,
    regexp_extract,
    regexp_replace,
)

from quayside.session import records_to_df
from quayside.sources.storage import Storage, literal_path

LOADED = "loaded"
NO_ROWS = "no_rows"
NO_VALID_ROWS = "no_valid_rows"
UNKNOWN_DATASET = "unknown_dataset"
BAD_HEADER = "bad_header"
MALFORMED = "malformed"
MISSING_OBJECT = "missing_object"
ERROR = "error"

REPORT_SCHEMA = (
    "batch_id string, dataset string, status string, raw_rows bigint, rejected_rows bigint, accepted_rows bigint, "
    "unchecked_parents array<string>, object_key string, table_rows bigint, archive_key string, error string, "
    "bad_lines bigint, first_bad_line bigint, landed_ms bigint"
)

_ATTEMPT_PATTERN = r"-attempt-(\d+)$"


@dataclass(frozen=True)
class LoadReport:
    """The outcome of loading one file.

    Attributes:
        unchecked_parents: Parent tables whose foreign key check was skipped because they didn't exist yet.
        table_rows: The curated table's row count immediately after the load, if measured.
        archive_key: The file's key in the archive; None if a loaded file hasn't been archived yet.
        error: The error message if the file couldn't be read, stored or archived.
        bad_lines: For a `malformed` file, the number of lines that don't match the schema.
        first_bad_line: The 1-based line number of the first malformed line.
        landed_ms: The modification time of the object that was read.
    """

    batch_id: str
    dataset: str | None
    status: str
    raw_rows: int = 0
    rejected_rows: int = 0
    accepted_rows: int = 0
    unchecked_parents: tuple[str, ...] = ()
    object_key: str | None = None
    table_rows: int | None = None
    archive_key: str | None = None
    error: str | None = None
    bad_lines: int | None = None
    first_bad_line: int | None = None
    landed_ms: int | None = None

    @classmethod
    def from_counts(
        cls,
        batch_id: str,
        dataset: str,
        raw_rows: int,
        rejected_rows: int,
        unchecked_parents: Sequence[str] = (),
    ) -> LoadReport:
        """Build a report from row counts. A load succeeds only if at least one row is accepted."""
        accepted_rows = raw_rows - rejected_rows
        status = LOADED if accepted_rows else NO_VALID_ROWS if raw_rows else NO_ROWS
        return cls(
            batch_id,
            dataset,
            status,
            raw_rows,
            rejected_rows,
            accepted_rows,
            tuple(unchecked_parents),
        )

    @property
    def loaded(self) -> bool:
        return self.status == LOADED

    def __str__(self) -> str:
        details = [
            f"{self.raw_rows} read, {self.rejected_rows} rejected, {self.accepted_rows} upserted"
        ]
        details += [
            f"not checked against {parent}" for parent in self.unchecked_parents
        ]
        details += [self.error] if self.error else []
        return f"batch {self.batch_id} ({self.object_key or self.dataset}): {self.status}; {'; '.join(details)}"


def next_attempt_batch_id(batch_id: str) -> str:
    """Return the batch ID for retrying a failed file, so each attempt's rejected rows are stored separately."""
    first_batch_id, attempt, *_ = [*re.split(_ATTEMPT_PATTERN, batch_id), "1"]
    return f"{first_batch_id}-attempt-{int(attempt) + 1}"


def extract_first_batch_id(batch_id_column: str) -> Column:
    """Strip the retry suffix from a batch ID column to get the first attempt's ID."""
    return regexp_replace(batch_id_column, _ATTEMPT_PATTERN, "")


def extract_attempt_number(batch_id_column: str) -> Column:
    """Extract the 1-based attempt number from a batch ID column."""
    return coalesce(
        regexp_extract(batch_id_column, _ATTEMPT_PATTERN, 1).try_cast("int"), lit(1)
    )


def reports_to_df(spark: SparkSession, reports: Sequence[LoadReport]) -> DataFrame:
    """Convert load reports to a DataFrame with one row per report."""
    return records_to_df(spark, map(asdict, reports), REPORT_SCHEMA)


class RunLog:
    """A folder with one JSON Lines file per run, so each run is recorded atomically."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self._storage = Storage(spark, folder)

    def record(self, reports: Sequence[LoadReport]) -> None:
        """Append the reports of a completed run."""
        recorded_ns = time.time_ns()
        json_lines = "".join(
            json.dumps({**asdict(report), "recorded_ns": recorded_ns}) + "\n"
            for report in reports
        )
        if json_lines and not self._storage.publish_text(
            f"{self.folder}/{recorded_ns}-{uuid.uuid4().hex}.json", json_lines
        ):
            raise OSError(f"could not write to {self.folder}")

    def read(self) -> DataFrame:
        """Return all recorded reports with their `recorded_ns` timestamps."""
        schema = f"{REPORT_SCHEMA}, recorded_ns bigint"
        if not self._storage.exists(self.folder):
            return records_to_df(self.spark, [], schema)
        return self.spark.read.schema(schema).json(literal_path(self.folder))

    def latest(self) -> DataFrame:
        """Return the latest report for each batch."""
        return _get_latest_reports(self.read(), col("batch_id"))

    def failures(self) -> DataFrame:
        """Return one alert row per batch that failed to load or archive, with its object key and `cause`."""
        cause = concat_ws(": ", "status", "error").alias("cause")
        has_failed = (col("status") != LOADED) | col("error").isNotNull()
        return self.latest().filter(has_failed).select("batch_id", "object_key", cause)

    def last_attempts(
        self, batch_ids: Collection[str]
    ) -> dict[tuple[str | None, str], LoadReport]:
        """Return each given batch's latest report across retries, if any, keyed by dataset and first batch ID."""
        if not batch_ids or not self._storage.exists(self.folder):
            return {}
        batch_ids_df = records_to_df(
            self.spark, [{"first": batch_id} for batch_id in batch_ids], "first string"
        )
        attempts_df = (
            self.read()
            .withColumn("first", extract_first_batch_id("batch_id"))
            .join(batch_ids_df, "first", "left_semi")
        )
        reports = {}
        for row in (
            _get_latest_reports(attempts_df, col("first")).drop("recorded_ns").collect()
        ):
            fields = row.asDict() | {"unchecked_parents": tuple(row.unchecked_parents)}
            first_batch_id = fields.pop("first")
            reports[row.dataset, first_batch_id] = LoadReport(**fields)
        return reports


def _get_latest_reports(reports_df: DataFrame, batch_key: Column) -> DataFrame:
    row_number = F.row_number().over(
        Window.partitionBy("dataset", batch_key).orderBy(desc("recorded_ns"))
    )
    return reports_df.withColumn("_age", row_number).filter("_age = 1").drop("_age")
