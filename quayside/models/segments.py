"""Segment users by recency, frequency and monetary value (RFM)."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, log1p

from quayside.scratch import materialize

RFM_COLUMNS = ["recency_days", "orders", "revenue"]


def segment_users(
    summary: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Assign a `segment` to each user in `user_summary` using k-means.

    Features are log-transformed and standardized first, so that neither the currency unit nor one
    very large account dominates the clustering.
    """
    users = materialize(summary.select("user_id", *RFM_COLUMNS))
    if users.isEmpty():
        return users.withColumn("segment", lit(0))
    log_columns = {f"log_{name}": log1p(name) for name in RFM_COLUMNS}
    stages = [
        VectorAssembler(inputCols=list(log_columns), outputCol="logs"),
        StandardScaler(inputCol="logs", outputCol="point", withMean=True),
        KMeans(
            featuresCol="point",
            predictionCol="segment",
            k=num_segments,
            seed=seed,
            maxIter=50,
            tol=0.01,
        ),
    ]
    features = users.withColumns(log_columns)
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*users.columns, "segment")
    )
