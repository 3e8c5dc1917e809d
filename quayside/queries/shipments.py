"""A shipment lines dataset that reuses the shop's load pipeline with only a `Dataset` declaration."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from quayside.jobs.load import load_batch
from quayside.lakehouse import Lakehouse
from quayside.operators.foreign_keys import ForeignKey
from quayside.operators.rules import REJECT_REASONS, Rule, not_null
from quayside.plans.dataset import Dataset
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input

SHIPMENT_LINES = Dataset(
    name="lineitem",
    schema=StructType()
    .add("l_orderkey", "long")
    .add("l_linenumber", "integer")
    .add("l_partkey", "long")
    .add("l_quantity", "double")
    .add("l_shipdate", "timestamp_ntz"),
    key=("l_orderkey", "l_linenumber"),
    precedence=("l_shipdate",),
    rules=(
        not_null("l_linenumber"),
        not_null("l_partkey"),
        not_null("l_shipdate"),
        Rule("invalid_l_quantity", "l_quantity > 0"),
    ),
    parents=(
        ForeignKey("l_orderkey", parent="orders", parent_column="o_orderkey"),
        ForeignKey("l_partkey", parent="part", parent_column="p_partkey"),
    ),
    conversions={"ship_year": "year(l_shipdate)"},
    partition_by=("ship_year",),
)


def load_declared_dataset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the shipment lines as one batch and return the union of the curated and quarantined rows."""
    dataset = SHIPMENT_LINES
    lake = Lakehouse.scratch(spark, [dataset])
    target = lake.target(dataset)

    def write_parent_keys(fk: ForeignKey) -> None:
        target.parent_tables[fk.parent].overwrite(
            read_input(spark, data_dir, fk.parent).select(fk.parent_column)
        )

    run_concurrently(spark, write_parent_keys, dataset.parents)
    load_batch(target, read_input(spark, data_dir, dataset.name, dataset.schema), "1")
    stored_df = lake.curated(dataset).unionByName(
        lake.rejected(dataset), allowMissingColumns=True
    )
    return stored_df.select(*dataset.columns, REJECT_REASONS)
