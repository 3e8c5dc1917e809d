import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from quayside.plans.dataset import Dataset
from quayside.plans.shop import ORDERS, PRODUCTS
from quayside.sources.quarantine import Quarantine
from tests.comparison import assert_rows
from tests.rows import make_df, order, product


@pytest.fixture
def quarantine(spark, tmp_path):
    return Quarantine(spark, str(tmp_path / "rejected"))


def append(quarantine, dataset, batch_id, *rows):
    metadata_columns = {"reject_reasons": lit("bad"), "_batch_id": lit(batch_id)}
    quarantine.append(
        dataset,
        make_df(quarantine.table.spark, dataset.schema, rows).withColumns(
            metadata_columns
        ),
    )


def test_append_accumulates_batches_and_is_idempotent_per_batch(quarantine):
    for batch_id in ("run:1/a", "run 2", "run:1/a"):
        append(quarantine, PRODUCTS, batch_id, product(), product())
    assert_rows(
        quarantine.read(PRODUCTS),
        [(*product(), "bad", batch_id) for batch_id in ["run:1/a", "run 2"] * 2],
    )


def test_empty_append_does_not_create_table(quarantine):
    append(quarantine, PRODUCTS, "1")
    assert not quarantine.table.exists()
    assert quarantine.read(PRODUCTS).columns == [
        *PRODUCTS.columns,
        "reject_reasons",
        "_batch_id",
    ]


def test_schema_evolution_adds_columns_and_keeps_existing_rows_readable(quarantine):
    append(quarantine, PRODUCTS, "1", product())
    append(quarantine, ORDERS, "1", order())
    expected = [
        (*product(), *[None] * 6, "bad", "1"),
        (*[None] * 4, *order(), "bad", "1"),
    ]
    assert_rows(quarantine.read(PRODUCTS, ORDERS), expected)
    assert_rows(quarantine.read(ORDERS), [(*order(), "bad", "1")])


def test_column_type_change_raises(quarantine):
    append(quarantine, PRODUCTS, "1", product())
    with pytest.raises(ValueError, match="product_id"):
        append(
            quarantine,
            Dataset("codes", StructType().add("product_id", "string"), ("product_id",)),
            "2",
            ("x",),
        )
