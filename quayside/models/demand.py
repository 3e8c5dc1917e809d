"""Forecast daily order lines per department.

    forecast = overall trend x weekday factor x department share

The trend and weekday seasonality are fitted on shop-wide totals because daily counts for a small department are
mostly noise. Weights decay exponentially with age, which also suppresses placeholder dates far in the past.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, datediff, expr, lit, weekday

from quayside.operators.joins import lookup_join
from quayside.scratch import materialize

# Ridge penalty added to the variance of the training days (in days squared), so a short history gives no steep trend.
_TREND_DAMPING = 10


def daily_demand(items: DataFrame, products: DataFrame) -> DataFrame:
    """Count order `lines` per department and item date."""
    daily_sales = items.groupBy("product_id", "date").count()
    with_department = lookup_join(
        daily_sales, products.select("product_id", "department_id"), "product_id"
    )
    return with_department.groupBy("department_id", "date").agg(
        F.sum("count").alias("lines")
    )


def forecast_demand(
    demand: DataFrame, start: date, horizon_days: int = 14, half_life_days: float = 56
) -> DataFrame:
    """Fit on `daily_demand` output before `start` and return `forecast_rows` and `actual_rows` from that date on."""
    demand = materialize(demand)
    history = (
        demand.withColumn("day", datediff("date", lit(start)))
        .filter("day < 0")
        .withColumn("weight", expr(f"greatest(pow(2, day / {half_life_days}), 1e-30)"))
    )
    totals = history.groupBy("day", "weight", weekday("date").alias("weekday")).agg(
        F.sum("lines").alias("lines")
    )
    weighted_mean = expr("sum(weight * lines) / sum(weight)")
    factors = totals.groupBy("weekday").agg(weighted_mean.alias("factor"))
    factors = factors.withColumn(
        "factor", col("factor") / totals.agg(weighted_mean).scalar()
    )
    trend = _fit_weighted_trend(
        totals.join(factors, "weekday").selectExpr(
            "weight", "day AS x", "lines / factor AS y"
        )
    )
    volume = expr("sum(weight * lines)")
    return (
        history.groupBy("department_id")
        .agg(volume.alias("volume"))
        .withColumns(
            {
                "share": col("volume") / history.agg(volume).scalar(),
                "trend": trend.scalar(),
            }
        )
        .withColumn("day", expr(f"explode(sequence(0, {horizon_days - 1}))"))
        .withColumn("date", date_add(lit(start), "day"))
        .withColumn("weekday", weekday("date"))
        .join(factors, "weekday", "left")
        .join(demand, ["department_id", "date"], "left")
        .selectExpr(
            "department_id",
            "date",
            "coalesce(lines, 0) AS actual_rows",
            "greatest(trend.level + trend.slope * day, 0) * coalesce(factor, 1) * share AS forecast_rows",
        )
    )


def _fit_weighted_trend(points: DataFrame) -> DataFrame:
    """Fit a weighted least-squares line and return one struct with its intercept (`level`) and `slope`."""
    terms = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    means = points.selectExpr(
        *[
            f"sum(weight * {term}) / sum(weight) AS {name}"
            for name, term in terms.items()
        ]
    )
    with_slope = means.withColumn(
        "slope", expr(f"(xy - x * y) / (xx - x * x + {_TREND_DAMPING})")
    )
    return with_slope.selectExpr("struct(y - slope * x AS level, slope)")
