"""Declarative dataset definitions that drive the entire load."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import StructType

from quayside.operators.foreign_keys import ForeignKey
from quayside.operators.rules import Rule, not_null


@dataclass(frozen=True, eq=False)
class Dataset:
    """The load configuration for one type of source file.

    Attributes:
        name: The table name, and the folder under `raw/` where the files land.
        schema: The columns of a raw file, in order. To quarantine invalid values verbatim instead of
            parsing them to null, declare the column as a string and list it in `conversions`.
        key: The columns that identify a row.
        rules: Row validation rules, in the order in which failures are reported.
        precedence: The columns that rank duplicate keys within a file; the greatest row is kept. The
            remaining columns break ties.
        parents: Foreign keys, in the order in which they are checked.
        conversions: Curated columns as SQL expressions over an accepted raw row. Each replaces the raw
            column of the same name or is appended.
        partition_by: The partition columns of the curated table.
    """

    name: str
    schema: StructType
    key: tuple[str, ...]
    rules: tuple[Rule, ...] = ()
    precedence: tuple[str, ...] = ()
    parents: tuple[ForeignKey, ...] = ()
    conversions: Mapping[str, str] = field(default_factory=dict)
    partition_by: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if not self.key:
            raise ValueError(f"dataset {self.name} needs a key")
        raw_cols = set(self.columns)
        unknown_cols = {
            *self.key,
            *self.precedence,
            *(fk.column for fk in self.parents),
        } - raw_cols
        unknown_cols |= set(self.partition_by) - raw_cols - set(self.conversions)
        if unknown_cols:
            raise ValueError(
                f"dataset {self.name} has no column {', '.join(sorted(unknown_cols))}"
            )
        if set(self.key) & set(self.conversions):
            raise ValueError(
                f"dataset {self.name} converts a key column, which could make two keys equal"
            )

    @property
    def columns(self) -> list[str]:
        """The names of the raw columns."""
        return self.schema.fieldNames()

    @property
    def requires_key(self) -> bool:
        """Whether every key column has a not-null rule. If not, a row with a null key is always inserted."""
        return all(not_null(name) in self.rules for name in self.key)


def group_by_dependency_level(datasets: Iterable[Dataset]) -> Iterator[list[Dataset]]:
    """Yield groups of datasets that can be loaded concurrently, in topological order with parents first."""
    pending = list(datasets)
    while pending:
        pending_names = {dataset.name for dataset in pending}
        ready = [
            dataset
            for dataset in pending
            if not any(fk.parent in pending_names for fk in dataset.parents)
        ]
        if not ready:
            raise ValueError(
                f"the parents of {', '.join(sorted(pending_names))} form a circle"
            )
        yield ready
        pending = [dataset for dataset in pending if dataset not in ready]
