"""Business reports over curated tables derived from the raw history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.history import RawHistory
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.reports import buyers, products, sales


def department_daily_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily demand per department, with totals per day, per department and overall."""
    history = RawHistory(spark, data_dir)
    return sales.demand_cube(
        history.curated(ORDER_ITEMS), history.curated(ORDERS), history.curated(PRODUCTS)
    )


def basket_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts and order value by number of line items."""
    history = RawHistory(spark, data_dir)
    return sales.orders_by_size(history.curated(ORDERS), history.curated(ORDER_ITEMS))


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue with its seven-day moving average, month-to-date total and prior-week comparison."""
    return sales.revenue_with_trend(RawHistory(spark, data_dir).curated(ORDERS))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of order value per day."""
    return sales.amount_quantiles(RawHistory(spark, data_dir).curated(ORDERS))


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order recency, frequency and monetary value (RFM) for each user."""
    return buyers.user_summary(RawHistory(spark, data_dir).curated(ORDERS))


def weekly_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly user retention, with cohorts defined by the week of the first order."""
    return buyers.cohort_retention(RawHistory(spark, data_dir).curated(ORDERS))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per day, trailing week and trailing four weeks."""
    return buyers.active_buyers(RawHistory(spark, data_dir).curated(ORDERS))


def top_products_per_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequently ordered products in each department."""
    history = RawHistory(spark, data_dir)
    return products.best_sellers(
        history.curated(ORDER_ITEMS), history.curated(PRODUCTS)
    )


def product_reorder_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's reorder rate and typical add-to-cart position."""
    history = RawHistory(spark, data_dir)
    return products.reorder_rates(
        history.curated(ORDER_ITEMS), history.curated(PRODUCTS)
    )


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs bought together in at least five orders, with confidence and lift."""
    return products.bought_together(RawHistory(spark, data_dir).curated(ORDER_ITEMS))


def frequent_product_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent itemsets of two to four products bought in the same order."""
    return products.bundle_candidates(RawHistory(spark, data_dir).curated(ORDER_ITEMS))


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the product co-purchase graph."""
    return products.product_families(RawHistory(spark, data_dir).curated(ORDER_ITEMS))
