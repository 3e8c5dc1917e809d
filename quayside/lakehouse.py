"""Storage layout of the lakehouse and access to its tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.object_keys import raw_prefix
from quayside.operators.foreign_keys import ForeignKey, ParentKeys
from quayside.plans.dataset import Dataset
from quayside.plans.screening import Parents, apply_conversions
from quayside.plans.shop import SHOP_DATASETS
from quayside.scratch import create_scratch_dir
from quayside.session import run_concurrently, records_to_df
from quayside.sources.catalog import Catalog
from quayside.sources.csv_files import CsvFormat
from quayside.sources.journal import Journal
from quayside.sources.landing import LandingZone
from quayside.sources.quarantine import Quarantine
from quayside.sources.run_log import RunLog
from quayside.sources.table import Table

# Version numbers by table name.
TableVersions = Mapping[str, int]


@dataclass(frozen=True)
class LoadTarget:
    """The tables that a dataset's load writes to, and the parent tables it validates against, keyed by name."""

    dataset: Dataset
    table: Table
    quarantine: Quarantine
    parent_tables: Mapping[str, Table] = field(default_factory=dict)

    def __post_init__(self) -> None:
        missing = {fk.parent for fk in self.dataset.parents} - set(self.parent_tables)
        if missing:
            raise ValueError(
                f"{self.dataset.name} needs the location of {', '.join(sorted(missing))}"
            )

    @property
    def journal(self) -> Journal:
        """The journal of every row accepted into the table."""
        return Journal(self.table, self.dataset)

    def stored_parents(
        self, child_df: DataFrame, versions: TableVersions | None = None
    ) -> Parents:
        """Read the parent keys for `child_df` at the given or latest versions; a missing table maps to None."""

        def read_parent_keys(fk: ForeignKey) -> ParentKeys | None:
            snapshot = self.parent_tables[fk.parent].snapshot(
                (versions or {}).get(fk.parent)
            )
            return (
                ParentKeys.of(fk.needed_by(child_df, snapshot.read()), fk.parent_column)
                if snapshot
                else None
            )

        return dict(
            zip(
                self.dataset.parents,
                run_concurrently(
                    self.table.spark, read_parent_keys, self.dataset.parents
                ),
            )
        )


class Lakehouse:
    """A root directory, on any file system that Spark can access, and a catalog database.

        raw/<dataset>/        files waiting to be loaded
        archived/<dataset>/   files that were loaded
        curated/<dataset>/    the accepted rows, one per key, and the journal of all their versions
        rejected/<dataset>/   the rejected rows, with reasons and batch id
        runs/                 the run log, with the load result of each file
        derived/<name>/       reports and audit tables maintained by jobs
        progress/<name>/      streaming checkpoints

    `datasets` must list parents before their children.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        datasets: Sequence[Dataset] = SHOP_DATASETS,
        database: str = "shop",
        csv: CsvFormat = CsvFormat(),
    ):
        self.spark = spark
        self.zone = LandingZone(spark, root)
        self.root = self.zone.root
        self.datasets = tuple(datasets)
        self.csv = csv
        self.catalog = Catalog(spark, database, f"{self.root}/catalog")
        self.run_log = RunLog(spark, f"{self.root}/runs")
        for position, dataset in enumerate(self.datasets):
            if {fk.parent for fk in dataset.parents} & {
                later.name for later in self.datasets[position:]
            }:
                raise ValueError(f"{dataset.name} must be listed after its parents")

    @classmethod
    def scratch(
        cls,
        spark: SparkSession,
        datasets: Sequence[Dataset] = SHOP_DATASETS,
        csv: CsvFormat = CsvFormat(),
    ) -> Lakehouse:
        """Create an empty temporary lakehouse with its own database, for the lifetime of the application."""
        root = create_scratch_dir(spark)
        return cls(spark, root, datasets, f"shop_{root.rpartition('-')[2]}", csv)

    def route(self, key: str) -> Dataset | None:
        """Return the dataset whose raw prefix matches the object key, or None."""
        return next(
            (
                dataset
                for dataset in self.datasets
                if key.startswith(raw_prefix(dataset.name))
            ),
            None,
        )

    def table(self, dataset: Dataset) -> Table:
        """Return the dataset's curated table."""
        return Table(
            self.spark, f"{self.root}/curated/{dataset.name}", dataset.partition_by
        )

    def quarantine(self, dataset: Dataset) -> Quarantine:
        """Return the quarantine table for the dataset's rejected rows."""
        return Quarantine(self.spark, f"{self.root}/rejected/{dataset.name}")

    def derived(self, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a derived table maintained by a job."""
        return Table(self.spark, f"{self.root}/derived/{name}", partition_by)

    def target(self, dataset: Dataset) -> LoadTarget:
        """Return the tables that a load of the dataset reads and writes."""
        parents = {
            fk.parent: Table(self.spark, f"{self.root}/curated/{fk.parent}")
            for fk in dataset.parents
        }
        return LoadTarget(
            dataset, self.table(dataset), self.quarantine(dataset), parents
        )

    def curated(self, dataset: Dataset) -> DataFrame:
        """Read the curated table, or return an empty DataFrame if it doesn't exist yet."""
        snapshot = self.table(dataset).snapshot()
        return (
            snapshot.read()
            if snapshot
            else apply_conversions(
                records_to_df(self.spark, [], dataset.schema), dataset
            )
        )

    def rejected(self, dataset: Dataset) -> DataFrame:
        """Read the quarantine table, or return an empty DataFrame if it doesn't exist yet."""
        return self.quarantine(dataset).read(dataset)

    def refresh_catalog(self, *datasets: Dataset) -> None:
        """Register the current versions of the curated tables (by default all that exist) in the catalog."""
        for dataset in datasets or self.datasets:
            self.catalog.refresh(dataset.name, self.table(dataset))
