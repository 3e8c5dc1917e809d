"""Evaluate the models on a holdout period and against simple baselines."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql.functions import expr

from quayside.models.batches import batch_metrics, detect_anomalous_batches
from quayside.models.demand import forecast_demand
from quayside.models.recommendations import recommend
from quayside.models.reorders import predict_reorders
from quayside.models.segments import segment_users
from quayside.plans.history import RawHistory
from quayside.plans.screening import raw_schema, validate_rows
from quayside.plans.shop import ORDER_ITEMS, ORDERS
from quayside.queries import get_expected_sql, predictions
from quayside.queries.predictions import CUTOFF_DATE
from tests.comparison import assert_matches_sql, assert_rows, fetch_expected_rows
from tests.rows import column, make_df, order

PAST = f"date < DATE '{CUTOFF_DATE}'"
FUTURE = f"date >= DATE '{CUTOFF_DATE}'"


def log_loss(scored_rows):
    return -sum(
        math.log(prob if label else 1 - prob) for label, prob in scored_rows
    ) / len(scored_rows)


def test_reorder_prediction_beats_base_rate(spark, medium_tables):
    ((base_rate,),) = fetch_expected_rows(
        f"SELECT avg(reordered) FROM curated_items WHERE {PAST}", medium_tables
    )
    scored_rows = (
        predictions.reorder_prediction(spark, medium_tables)
        .select("reordered", "probability")
        .collect()
    )
    assert log_loss(scored_rows) <= 0.8 * log_loss(
        [(label, base_rate) for label, _ in scored_rows]
    )


def test_reorder_prediction_scores_all_holdout_rows_without_label_leakage(
    spark, odd_tables
):
    items_df = RawHistory(spark, odd_tables).curated(ORDER_ITEMS)
    scored_df = predict_reorders(items_df, CUTOFF_DATE)
    holdout_rows = fetch_expected_rows(
        f"SELECT id, reordered FROM curated_items WHERE {FUTURE}", odd_tables
    )
    assert holdout_rows
    assert_rows(scored_df.select("id", "reordered"), holdout_rows)
    assert all(0 < prob < 1 for prob in column(scored_df, "probability"))
    flipped_df = items_df.withColumn(
        "reordered", expr(f"if({FUTURE}, 1 - reordered, reordered)")
    )
    assert_rows(
        predict_reorders(flipped_df, CUTOFF_DATE).drop("reordered"),
        scored_df.drop("reordered").collect(),
    )


def test_recommendations_beat_popularity_baseline(spark, medium_tables):
    query = (
        "SELECT user_id, product_id FROM curated_items WHERE user_id IS NOT NULL AND "
    )
    train = fetch_expected_rows(query + PAST, medium_tables)
    holdout = set(fetch_expected_rows(query + FUTURE, medium_tables))
    sales = Counter(product for _, product in train)
    best_sellers = sorted(sales, key=lambda product: (-sales[product], product))[:10]
    baseline = {(user, product) for user, _ in train for product in best_sellers}
    recommended = (
        predictions.product_recommendations(spark, medium_tables)
        .select("user_id", "product_id")
        .collect()
    )
    assert len(set(recommended)) == len(recommended) == len(baseline)
    assert len(holdout & set(map(tuple, recommended))) >= 1.2 * len(holdout & baseline)


def test_recommendations_rank_user_purchases_first_and_ignore_holdout(spark):
    train_date = CUTOFF_DATE - timedelta(days=1)
    rows = [
        (1, 10, train_date),
        (2, 20, train_date),
        (None, 30, train_date),
        (1, 40, CUTOFF_DATE),
        (3, 10, CUTOFF_DATE),
    ]
    recommendations_df = recommend(
        make_df(spark, "user_id long, product_id long, date date", rows), CUTOFF_DATE
    )
    assert_rows(recommendations_df, [(1, 1, 10), (1, 2, 20), (2, 1, 20), (2, 2, 10)])


def test_forecast_beats_daily_mean_baseline(spark, medium_tables):
    query = "SELECT department_id, date, count(*) FROM curated_items JOIN curated_products USING (product_id)"
    demand = {
        (department, day): n
        for department, day, n in fetch_expected_rows(
            f"{query} GROUP BY ALL", medium_tables
        )
    }
    train_days = {day for _, day in demand if day < CUTOFF_DATE}
    totals = Counter()
    for (department, day), count in demand.items():
        totals[department] += count if day < CUTOFF_DATE else 0
    keys = [
        (department, CUTOFF_DATE + timedelta(days=offset))
        for department in +totals
        for offset in range(14)
    ]

    forecast = predictions.demand_forecast(spark, medium_tables).collect()

    assert sorted(row[:3] for row in forecast) == sorted(
        (*key, demand.get(key, 0)) for key in keys
    )
    baseline_error = sum(
        abs(totals[row.department_id] / len(train_days) - row.actual_rows)
        for row in forecast
    )
    assert (
        sum(abs(row.forecast_rows - row.actual_rows) for row in forecast)
        <= 0.9 * baseline_error
    )


def test_forecast_captures_weekly_seasonality_and_ignores_holdout(spark):
    days = [CUTOFF_DATE + timedelta(days=offset) for offset in range(-70, 14)]
    seasonal_demand = {day: 300 if day.weekday() > 4 else 100 for day in days}
    demand = [
        (1, day, seasonal_demand[day] if day < CUTOFF_DATE else 9_999) for day in days
    ]
    forecast_df = forecast_demand(
        make_df(spark, "department_id long, date date, lines long", demand), CUTOFF_DATE
    )
    for row in forecast_df.collect():
        assert row.forecast_rows == pytest.approx(seasonal_demand[row.date], rel=0.01)


def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, medium_tables
):
    segments_df = predictions.user_segments(spark, medium_tables)
    features_sql = f"SELECT user_id, recency_days, orders, revenue FROM ({get_expected_sql('user_order_summary')})"
    assert_matches_sql(segments_df.drop("segment"), features_sql, medium_tables)
    users = np.array(segments_df.drop("user_id").collect())
    features, segments = np.log1p(users[:, :3]), users[:, 3].astype(int)
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), segments].sum()
        <= 0.35 * (features**2).sum()
    )


def test_identical_users_share_segment_with_fewer_distinct_points_than_clusters(spark):
    users = [(user, 3, 1 + user % 2, 0.0) for user in range(6)]
    summary_df = make_df(
        spark, "user_id long, recency_days int, orders long, revenue double", users
    )
    segments_by_order_count = defaultdict(set)
    for row in segment_users(summary_df).collect():
        segments_by_order_count[row.orders].add(row.segment)
    assert [len(segments) for segments in segments_by_order_count.values()] == [1, 1]


def test_anomaly_detection_flags_low_volume_high_reject_rate_and_amounts_in_cents(
    spark,
):
    def make_batch(file_id, size=200, scale=1, invalid_count=0):
        days = ["soon"] * invalid_count + ["2026-02-09"] * (size - invalid_count)
        return [
            (*order(key, day, scale * (20.0 + key % 7)), file_id)
            for key, day in enumerate(days)
        ]

    normal_rows = [
        row
        for file_id in (1, 2, 3, 4, 8)
        for row in make_batch(file_id, size=195 + 3 * file_id)
    ]
    raw_df = make_df(
        spark,
        raw_schema(ORDERS),
        [
            *normal_rows,
            *make_batch(5, size=8),
            *make_batch(6, scale=100),
            *make_batch(7, invalid_count=120),
        ],
    )
    scored_df = detect_anomalous_batches(
        batch_metrics(validate_rows(raw_df, ORDERS, {}), ORDERS)
    )
    assert_rows(
        scored_df.filter("unusual").select("file_id", "findings"),
        [
            (5, "volume:low"),
            (6, "level_of_total_amount:high"),
            (7, "invalid_date:high"),
        ],
    )
    assert sorted(column(scored_df.filter("score IS NULL"), "file_id")) == [1, 2]


def test_anomaly_detection_adapts_to_volume_shift_but_keeps_flagging_invalid_data(
    spark,
):
    history = {"volume": [9.0] * 6 + [5.0] * 3, "invalid_date": [0.0] * 6 + [5.0] * 3}
    rows = [
        (file_id, name, value, 0.25)
        for name, values in history.items()
        for file_id, value in enumerate(values)
    ]
    scored_df = detect_anomalous_batches(
        make_df(spark, "file_id long, metric string, value double, noise double", rows)
    )
    both_findings = "invalid_date:high,volume:low"
    assert column(scored_df.filter("unusual").orderBy("file_id"), "findings") == [
        both_findings,
        both_findings,
        "invalid_date:high",
    ]


def test_anomaly_detection_uses_full_history_unless_lookback_is_set(spark):
    volumes = [5.0] * 2 + [9.0] * 50 + [5.0]
    rows = [(file_id, "volume", value, 0.25) for file_id, value in enumerate(volumes)]
    metrics_df = make_df(
        spark, "file_id long, metric string, value double, noise double", rows
    )
    for lookback, expected in ((None, (52, False)), (30, (30, True))):
        latest_df = detect_anomalous_batches(metrics_df, lookback).filter(
            "file_id = 52"
        )
        assert_rows(latest_df.select("earlier_files", "unusual"), [expected])


@pytest.mark.parametrize(
    "model",
    [
        "demand_forecast",
        "product_recommendations",
        "reorder_prediction",
        "unusual_batch_detection",
        "user_segments",
    ],
)
def test_model_handles_edge_case_and_empty_tables(
    spark, model, odd_tables, empty_tables
):
    rows = getattr(predictions, model)(spark, odd_tables).collect()
    assert rows and all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert getattr(predictions, model)(spark, empty_tables).collect() == []
