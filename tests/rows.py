"""Builders for synthetic rows and files. All values are valid unless a test overrides them."""

from __future__ import annotations

import itertools
import os
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.lakehouse import Lakehouse
from quayside.plans.dataset import Dataset
from quayside.session import records_to_df

NAN = float("nan")
INFINITY = float("inf")

_clock = itertools.count(1_800_000_000)


def product(product_id=1, department_id=4, department="Tea", name="Sieve") -> tuple:
    return product_id, department_id, department, name


def order(
    order_id=1,
    day="2026-02-09",
    amount=20.0,
    time="2026-02-09T18:04:51",
    user_id=7,
    number=1,
) -> tuple:
    return number, order_id, user_id, time, amount, day


def item(
    item_id=1,
    order_id=1,
    product_id=1,
    day="2026-02-09",
    time="2026-02-09T18:04:51",
    gap=3,
    position=1,
    reordered=0,
) -> tuple:
    return item_id, order_id, 7, gap, product_id, position, reordered, time, day


def make_df(
    spark: SparkSession, schema: StructType | str, rows: Iterable[tuple]
) -> DataFrame:
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return records_to_df(spark, [dict(zip(schema.names, row)) for row in rows], schema)


def to_csv_text(dataset: Dataset, rows: Iterable[tuple]) -> str:
    def format_cell(value) -> str:
        return "" if value is None else "NaN" if value is NAN else str(value)

    return "".join(
        ",".join(map(format_cell, row)) + "\n" for row in [dataset.columns, *rows]
    )


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def land_file(lake: Lakehouse, key: str, text: str) -> Path:
    """Simulate an external write to the lakehouse, with an mtime later than any previously landed file."""
    path = local(lake.root) / key
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text(text, encoding="utf-8")
    os.utime(path, (next(_clock),) * 2)
    return path


def column(df: DataFrame, name: str) -> list:
    return [row[name] for row in df.collect()]


def get_executed_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()
