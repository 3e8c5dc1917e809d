"""Derive the state of the curated tables from the raw history, without persisting any table."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from quayside.operators.foreign_keys import ForeignKey, ParentKeys
from quayside.operators.joins import union_all
from quayside.plans.dataset import Dataset
from quayside.plans.screening import (
    FILE_ID,
    Parents,
    accepted_rows,
    current_rows,
    raw_schema,
    validate_rows,
)
from quayside.plans.shop import SHOP_DATASETS
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input


class RawHistory:
    """The full ingestion history: a folder with a Parquet table `raw_<dataset>` for each dataset.

    Each table has the dataset's raw columns and the `file_id` of each row's source file.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        datasets: Sequence[Dataset] = SHOP_DATASETS,
    ):
        self.spark = spark
        self.folder = folder
        self.datasets = tuple(datasets)
        self._screened: dict[Dataset, DataFrame] = {}
        self._parents_on_arrival: dict[Dataset, Parents] = {}

    def raw(self, dataset: Dataset) -> DataFrame:
        """Read the raw rows from all of the dataset's files."""
        return read_input(
            self.spark, self.folder, f"raw_{dataset.name}", raw_schema(dataset)
        )

    def all_raw(self) -> dict[Dataset, DataFrame]:
        """Read the raw rows of every dataset."""
        return {dataset: self.raw(dataset) for dataset in self.datasets}

    def screened(self, dataset: Dataset) -> DataFrame:
        """Return every raw row with its validation result as of the time its file was loaded."""
        if dataset not in self._screened:
            self._screened[dataset] = validate_rows(
                self.raw(dataset), dataset, self.parents_on_arrival(dataset)
            )
        return self._screened[dataset]

    def accepted(self, dataset: Dataset) -> DataFrame:
        """Return every row that was ever upserted, in curated form, with its `file_id`."""
        return accepted_rows(self.screened(dataset), dataset)

    def curated(self, dataset: Dataset) -> DataFrame:
        """Return the curated table as of the latest file."""
        return current_rows(self.screened(dataset), dataset)

    def backlog_and_newest(self, dataset: Dataset) -> list[DataFrame]:
        """Return the curated table as two upsert batches: the state before the latest file, and that file's rows."""
        batches = self.split_off_newest(dataset, self.raw(dataset))
        return [
            current_rows(
                validate_rows(df, dataset, self.parents_on_arrival(dataset)), dataset
            )
            for df in batches
        ]

    def parents_on_arrival(self, dataset: Dataset) -> Parents:
        """Return the dataset's parent keys as of the arrival of each of its files."""
        if dataset not in self._parents_on_arrival:
            self._parents_on_arrival[dataset] = self._parents(
                dataset, partial(ParentKeys.arriving, file=FILE_ID)
            )
        return self._parents_on_arrival[dataset]

    def final_parents(self, dataset: Dataset) -> Parents:
        """Return the dataset's parent keys after all files are loaded. A parent with no accepted rows isn't checked."""
        return self._parents(dataset, ParentKeys.unless_empty)

    def file_range(self, dataset: Dataset) -> Row:
        """Return the dataset's `oldest` and `newest` file IDs; both are None if it has no rows."""
        return (
            self.raw(dataset)
            .agg(F.min(FILE_ID).alias("oldest"), F.max(FILE_ID).alias("newest"))
            .first()
        )

    def split_off_newest(
        self, dataset: Dataset, df: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        """Split `df` into rows from the dataset's earlier files and rows from its latest file."""
        is_latest = col(FILE_ID) == self.file_range(dataset).newest
        return df.filter(~is_latest), df.filter(is_latest)

    def dataset(self, name: str) -> Dataset:
        """Look up a dataset definition by name."""
        return {dataset.name: dataset for dataset in self.datasets}[name]

    def for_each_dataset(
        self, build_report: Callable[[Dataset], DataFrame]
    ) -> DataFrame:
        """Build a report for each dataset and union the results, with the dataset name as the first column."""
        return union_all(
            build_report(dataset).select(lit(dataset.name).alias("dataset"), "*")
            for dataset in self.datasets
        )

    def _parents(
        self,
        dataset: Dataset,
        build_keys: Callable[[DataFrame, str], ParentKeys | None],
    ) -> Parents:
        def get_parent_keys(fk: ForeignKey) -> ParentKeys | None:
            return build_keys(self.accepted(self.dataset(fk.parent)), fk.parent_column)

        return dict(
            zip(
                dataset.parents,
                run_concurrently(self.spark, get_parent_keys, dataset.parents),
            )
        )
