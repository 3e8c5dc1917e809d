"""Queries over object store event notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.shop import LANDING_BUCKET, SHOP_DATASETS
from quayside.reports.arrivals import (
    hourly_arrivals,
    find_remaining_objects,
    route_events,
)
from quayside.sources.inputs import storage_events


def route_storage_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one routing decision per landed object, with its archive location."""
    return route_events(storage_events(spark, data_dir), LANDING_BUCKET, SHOP_DATASETS)


def hourly_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count landed files and bytes per dataset and hour, recomputed from all notifications."""
    return hourly_arrivals(
        storage_events(spark, data_dir), LANDING_BUCKET, SHOP_DATASETS
    )


def raw_objects_left(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files that remain in the raw zone pending a redrive."""
    return find_remaining_objects(
        storage_events(spark, data_dir), LANDING_BUCKET, SHOP_DATASETS
    )
