"""Recommend the products each user is most likely to buy next.

Users mostly repeat earlier purchases and otherwise buy popular products. A product's score is the user's
recency-weighted order line count plus a popularity prior: a pseudo-count proportional to the product's share
of all lines. A product the user never bought can only rank highly as a best seller, so the candidates are
limited to the user's past purchases and the best sellers. This gives an exact ranking without a cross join
of users and products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    desc,
    isnotnull,
    lit,
    row_number,
)

from quayside.operators.joins import lookup_join
from quayside.scratch import materialize


def recommend(
    items: DataFrame,
    cutoff: date,
    top_k: int = 10,
    half_life_days: float = 90,
    prior_weight: float = 40,
) -> DataFrame:
    """Return the `top_k` products for each user with a purchase before `cutoff`. `position` 1 is the best."""
    age_days = datediff(lit(cutoff), "date")
    affinities = materialize(
        items.filter(isnotnull("user_id") & (age_days > 0))
        .groupBy("user_id", "product_id")
        .agg(
            F.sum(F.pow(0.5, age_days / half_life_days)).alias("habit"),
            count("*").alias("lines"),
        )
    )
    total_lines = affinities.agg(F.sum("lines")).scalar()
    shares = (
        affinities.groupBy("product_id")
        .agg(F.sum("lines").alias("lines"))
        .select("product_id", (col("lines") / total_lines).alias("share"))
    )
    best_sellers = (
        shares.orderBy(desc("share"), "product_id")
        .limit(top_k)
        .agg(collect_list("product_id"))
        .scalar()
    )
    user_best_sellers = (
        affinities.select("user_id").distinct().withColumn("best_sellers", best_sellers)
    )
    candidates = (
        affinities.drop("lines")
        .union(user_best_sellers.selectExpr("user_id", "explode(best_sellers)", "0d"))
        .groupBy("user_id", "product_id")
        .agg(F.max("habit").alias("habit"))
    )
    # Round so that floating-point summation order doesn't affect tie-breaking.
    score = F.round(col("habit") + prior_weight * col("share"), 9)
    position = row_number().over(
        Window.partitionBy("user_id").orderBy(score.desc(), "product_id")
    )
    return (
        lookup_join(candidates, shares, "product_id")
        .select("user_id", position.alias("position"), "product_id")
        .filter(col("position") <= top_k)
    )
