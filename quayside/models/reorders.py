"""Predict the probability that an order line is a repeat purchase.

A few coarse features carry nearly all of the signal, so the model is a lookup table of observed rates, one per
feature combination. Training is a single aggregation, and the model can be stored and read like any other
table. Rates estimated from few lines are smoothed towards the rate for their base features.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, expr, lit, struct

from quayside.operators.joins import lookup_join
from quayside.scratch import materialize

BASE_FEATURES = ["history", "first_order"]
DETAIL_FEATURES = ["popularity", "cart_position"]

_PRIOR_LINES = 20
_MAX_CART_POSITION = 8


def predict_reorders(items: DataFrame, cutoff: date) -> DataFrame:
    """Train on items dated before `cutoff` and predict a reorder `probability` for items on or after it."""
    lines = build_line_features(materialize(items.drop("order_id")), cutoff)
    rates = fit_rates(lines.filter(col("date") < cutoff))
    return score_lines(lines.filter(col("date") >= cutoff), rates).select(
        "id", "reordered", "probability"
    )


def build_line_features(items: DataFrame, cutoff: date) -> DataFrame:
    """Build features for each order line without leakage from labels or later purchases.

    `history` indicates whether the user bought the product before, and `popularity` is the
    log-scale bucket of the product's line count before `cutoff`.
    """
    keyed = items.withColumn("purchase", struct("user_id", "product_id"))
    first_purchases = keyed.groupBy("purchase").agg(
        F.min("order_timestamp").alias("first_bought")
    )
    sales = (
        items.filter(col("date") < cutoff)
        .groupBy("product_id")
        .agg(count("*").alias("sold"))
    )
    return lookup_join(
        lookup_join(keyed, first_purchases, "purchase"), sales, "product_id", "left"
    ).selectExpr(
        "id",
        "date",
        "reordered",
        """CASE WHEN user_id IS NULL THEN 'unknown'
                WHEN first_bought < order_timestamp THEN 'bought_before'
                ELSE 'new' END AS history""",
        "days_since_prior_order IS NULL AS first_order",
        "int(log(4, 1 + coalesce(sold, 0))) AS popularity",
        f"least(add_to_cart_order, {_MAX_CART_POSITION}) AS cart_position",
    )


def fit_rates(lines: DataFrame) -> DataFrame:
    """Compute a smoothed `rate` per feature combination and a fallback `situation_rate` from its base features."""
    base_window = Window.partitionBy(*BASE_FEATURES)
    return (
        lines.groupBy(*BASE_FEATURES, *DETAIL_FEATURES)
        .agg(count("*").alias("lines"), F.sum("reordered").alias("repeats"))
        .withColumn(
            "situation_rate",
            (F.sum("repeats").over(base_window) + 1)
            / (F.sum("lines").over(base_window) + 2),
        )
        .withColumn(
            "rate",
            expr(
                f"(repeats + {_PRIOR_LINES} * situation_rate) / (lines + {_PRIOR_LINES})"
            ),
        )
    )


def score_lines(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Add a `probability` column, strictly between 0 and 1.

    The model is safe to broadcast: there are at most 3 x 2 x 32 x 8 feature combinations, regardless of data size.
    """
    fallback_rates = rates.select(*BASE_FEATURES, "situation_rate").distinct()
    return (
        lines.join(
            broadcast(rates.select(*BASE_FEATURES, *DETAIL_FEATURES, "rate")),
            [*BASE_FEATURES, *DETAIL_FEATURES],
            "left",
        )
        .join(broadcast(fallback_rates), BASE_FEATURES, "left")
        .select(
            *lines.columns,
            coalesce("rate", "situation_rate", lit(0.5)).alias("probability"),
        )
    )
