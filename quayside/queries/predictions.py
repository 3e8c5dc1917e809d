"""Queries that train models on the raw history. Predictive models train only on data before `cutoff`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.models.batches import batch_metrics, detect_anomalous_batches
from quayside.models.demand import daily_demand, forecast_demand
from quayside.models.recommendations import recommend
from quayside.models.reorders import predict_reorders
from quayside.models.segments import segment_users
from quayside.plans.history import RawHistory
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.reports.buyers import user_summary

CUTOFF_DATE = date(2026, 3, 16)


def reorder_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return the predicted reorder probability and actual label for each item on or after `cutoff`."""
    return predict_reorders(RawHistory(spark, data_dir).curated(ORDER_ITEMS), cutoff)


def product_recommendations(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Recommend the ten products each user is most likely to buy on or after `cutoff`."""
    return recommend(RawHistory(spark, data_dir).curated(ORDER_ITEMS), cutoff)


def demand_forecast(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF_DATE
) -> DataFrame:
    """Return forecast and actual daily order lines per department for the two weeks starting at `cutoff`."""
    history = RawHistory(spark, data_dir)
    return forecast_demand(
        daily_demand(history.curated(ORDER_ITEMS), history.curated(PRODUCTS)), cutoff
    )


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each user to one of five segments by recency, frequency and revenue."""
    return segment_users(user_summary(RawHistory(spark, data_dir).curated(ORDERS)))


def unusual_batch_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag files whose volume, reject distribution or values are anomalous relative to earlier files."""
    history = RawHistory(spark, data_dir)
    return history.for_each_dataset(
        lambda dataset: detect_anomalous_batches(
            batch_metrics(history.screened(dataset), dataset)
        )
    )
