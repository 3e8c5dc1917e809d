"""Buyer activity and retention reports. Each user's orders are always pre-aggregated before a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_set,
    count,
    date_add,
    datediff,
    expr,
    hll_sketch_agg,
)

from quayside.functions.amounts import finite_sum
from quayside.functions.times import week_start

_TRAILING_DAYS = {"buyers_1_day": 1, "buyers_7_days": 7, "buyers_28_days": 28}


def user_summary(orders: DataFrame) -> DataFrame:
    """Return each user's order count, revenue, first and last order dates, recency in days and latest order id."""
    latest_date = orders.agg(F.max("date")).scalar()
    return (
        orders.groupBy("user_id")
        .agg(
            count("*").alias("orders"),
            finite_sum("total_amount").alias("revenue"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            expr("max(struct(order_timestamp, order_id)).order_id AS last_order_id"),
        )
        .withColumn("recency_days", datediff(latest_date, "last_date"))
        .select(
            "user_id",
            "orders",
            "revenue",
            "first_date",
            "last_date",
            "recency_days",
            "last_order_id",
        )
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention, with users grouped into cohorts by the week of their first order.

    The set collected per user is bounded by the number of calendar weeks, regardless of order count.
    """
    return (
        orders.groupBy("user_id")
        .agg(collect_set(week_start("date")).alias("weeks"))
        .selectExpr("array_min(weeks) AS cohort_week", "explode(weeks) AS week")
        .groupBy(
            "cohort_week", expr("int(datediff(week, cohort_week) DIV 7) AS weeks_since")
        )
        .agg(count("*").alias("active_users"))
        .withColumn(
            "cohort_users",
            F.max("active_users").over(Window.partitionBy("cohort_week")),
        )
        .withColumn("retention", expr("active_users / cohort_users"))
    )


def active_buyers(orders: DataFrame, precision: int = 14) -> DataFrame:
    """Estimate distinct buyers per day and over trailing 7-day and 28-day windows.

    A single scan builds one HyperLogLog sketch per day; longer windows merge the daily sketches. The
    standard error is 1.04 / sqrt(2 ** precision), or 0.8% by default.
    """
    estimates = [
        expr(
            f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days})) AS {name}"
        )
        for name, days in _TRAILING_DAYS.items()
    ]
    return (
        orders.groupBy("date")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg("user_id", precision).alias("sketch"),
        )
        .withColumn(
            "age", expr(f"explode(sequence(0, {max(_TRAILING_DAYS.values()) - 1}))")
        )
        .groupBy(date_add("date", "age").alias("date"))
        .agg(expr("sum(orders) FILTER (WHERE age = 0) AS orders"), *estimates)
        .filter("orders IS NOT NULL")
    )
