from datetime import date

from quayside.reports.changes import compute_revenue_restatements
from quayside.reports.products import product_families
from tests.comparison import assert_rows
from tests.rows import NAN, make_df

MONDAY = date(2026, 2, 9)
TUESDAY = date(2026, 2, 10)


def test_restatements_retract_extreme_amounts_without_rounding_error(spark):
    versions = [
        (1, MONDAY, 1e300, 1),
        (2, MONDAY, 0.1, 1),
        (3, MONDAY, 1e-300, 1),
        (4, MONDAY, NAN, 1),
    ]
    versions += [
        (1, MONDAY, 0.2, 2),
        (1, TUESDAY, 0.0, 3),
        (2, TUESDAY, 0.0, 3),
        (3, MONDAY, 0.0, 4),
    ]
    orders_df = make_df(
        spark, "order_id long, date date, total_amount double, file_id long", versions
    )
    expected = [
        (2, MONDAY, 4, 4, 1e300, 0.3),
        (3, MONDAY, 4, 2, 0.3, 1e-300),
        (4, MONDAY, 2, 2, 1e-300, 0.0),
    ]
    assert_rows(compute_revenue_restatements(orders_df), expected)


def test_restatements_scale_to_thousands_of_files_per_date(spark):
    orders_df = spark.range(40_000).selectExpr(
        "id % 1000 AS order_id",
        f"date'{MONDAY}' AS date",
        "2.5d AS total_amount",
        "id div 10 AS file_id",
    )
    counts_df = (
        compute_revenue_restatements(orders_df)
        .filter("file_id >= 100")
        .groupBy("orders_after", "revenue_before")
        .count()
    )
    assert_rows(counts_df, [(1000, 2500.0, 3900)])


def test_large_shared_basket_forms_one_product_family_without_pair_explosion(spark):
    items_df = spark.range(3 * 100_000).selectExpr(
        "id % 3 AS order_id", "id div 3 AS product_id"
    )
    assert_rows(
        product_families(items_df).groupBy("group_id", "group_size").count(),
        [(0, 100_000, 100_000)],
    )
