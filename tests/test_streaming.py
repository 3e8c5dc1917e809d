import time
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import StreamingQueryException

from quayside.jobs import ingest
from quayside.jobs.load import load_batch
from quayside.jobs.uploads import upload_log
from quayside.lakehouse import Lakehouse
from quayside.plans.history import RawHistory
from quayside.plans.screening import raw_schema
from quayside.plans.shop import LANDING_BUCKET, ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.queries import get_expected_sql, prepend_shared_ctes
from quayside.reports.operations import get_run_summaries
from quayside.sources.csv_files import CsvFormat
from quayside.sources.inputs import (
    EVENT_SCHEMA,
    NOTIFICATION_SCHEMA,
    UPLOAD_SCHEMA,
    csv_uploads,
    storage_events,
)
from quayside.sources.run_log import RunLog
from quayside.sources.table import Table
from quayside.streaming.loads import stream_files, stream_uploads
from quayside.streaming.monitors import (
    read_arrival_counts,
    read_rule_failure_counts,
    stream_arrivals,
    stream_rule_failures,
)
from quayside.streaming.notifications import (
    get_notification_outcomes,
    stream_notified_files,
)
from quayside.streaming.revenue import read_revenue_report, stream_revenue
from quayside.streaming.waiting_room import PendingItemBuffer
from tests.comparison import assert_matches_sql, assert_rows
from tests.failures import stopping
from tests.rows import (
    NAN,
    column,
    to_csv_text,
    land_file,
    make_df,
    item,
    order,
    product,
)

MONDAY = date(2026, 2, 9)
TUESDAY = date(2026, 2, 10)


class StreamSource:
    """Parquet-backed streaming source that tests can append rows to."""

    def __init__(self, spark, folder, schema):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = spark.readStream.schema(schema).parquet(self.folder)

    def add(self, df):
        df.write.mode("append").parquet(self.folder)


def run_until_injected_failure(start_query, *failure_point):
    with stopping(*failure_point), pytest.raises(
        StreamingQueryException, match="stopped in"
    ):
        start_query().awaitTermination()


def land(lake, file_number, *orders):
    return lake.zone.land_text(
        to_csv_text(ORDERS, orders), f"raw/orders/{file_number}.csv"
    )


def test_micro_batch_deduplicates_per_file_and_archives_only_loaded_files(lake):
    land(lake, 9, order(1, amount=9.0), order(2))
    land(lake, 10, order(1, amount=1.0))
    failed_file = land(lake, 11, order(None))
    stream_files(lake, ORDERS).awaitTermination()
    assert_rows(
        lake.curated(ORDERS).select("order_id", "total_amount"), [(1, 1.0), (2, 20.0)]
    )
    assert column(lake.rejected(ORDERS), "_batch_id") == [failed_file.batch_id]
    assert (lake.zone.names("raw/orders/"), lake.zone.names("archived/orders/")) == (
        ["11.csv"],
        ["10.csv", "9.csv"],
    )


def test_stream_handles_arbitrary_file_names_reused_keys_and_malformed_files(spark):
    lake = Lakehouse.scratch(spark, csv=CsvFormat(strict=True))
    alerts = []
    land_file(lake, "raw/orders/orders.csv", to_csv_text(ORDERS, [order(9)]) + "1,2")
    land_file(
        lake,
        "raw/orders/2026/März export.CSV",
        to_csv_text(ORDERS, [order(1), order(None)]),
    )
    land_file(lake, "raw/refunds/orders.csv", "")
    stream_files(lake, alert=alerts.append).awaitTermination()
    land_file(lake, "raw/orders/orders.csv", to_csv_text(ORDERS, [order(2)]))
    land_file(
        lake,
        "raw/orders/2026/März export.CSV",
        to_csv_text(ORDERS, [order(1, amount=1.0), order(3)]),
    )
    land_file(lake, "raw/products/no extension", to_csv_text(PRODUCTS, [product()]))
    for _ in range(2):
        stream_files(lake, alert=alerts.append).awaitTermination()
    assert_rows(
        lake.catalog.sql("SELECT order_id, total_amount FROM orders"),
        [(1, 1.0), (2, 20.0), (3, 20.0)],
    )
    assert [(alert.object_key, alert.first_bad_line) for alert in alerts] == [
        ("raw/orders/orders.csv", 3)
    ]
    summaries_df = (
        get_run_summaries(lake)
        .orderBy("batch_id")
        .select("status", "table_rows", "quarantined_rows", "alerts")
    )
    expected_loaded = [
        ("loaded", 1, 1, 0),
        ("loaded", 2, 0, 0),
        ("loaded", 3, 0, 0),
        ("loaded", 1, 0, 0),
    ]
    assert summaries_df.collect() == [("malformed", None, 0, 1), *expected_loaded]


@pytest.mark.parametrize(
    "step",
    [(Table, "upsert"), (RunLog, "record"), (ingest, "archive_loaded")],
    ids=["upsert", "record", "archive"],
)
def test_failed_micro_batch_is_retried_without_duplicates(lake, step):
    land(lake, 1, order(1), order(None))
    run_until_injected_failure(lambda: stream_files(lake, ORDERS), *step)
    land(lake, 2, order(2))
    stream_files(lake, ORDERS).awaitTermination()
    assert sorted(column(lake.curated(ORDERS), "order_id")) == [1, 2]
    assert lake.rejected(ORDERS).count() == 1
    assert lake.zone.raw_objects() == []


def test_running_stream_validates_items_against_latest_parent_snapshot(spark, lake):
    query = stream_files(lake, ORDER_ITEMS, interval="200 milliseconds")
    try:
        for batch_number in (1, 2):
            load_batch(
                lake.target(ORDERS),
                make_df(spark, ORDERS.schema, [order(batch_number)]),
                f"orders-{batch_number}",
            )
            text = to_csv_text(ORDER_ITEMS, [item(batch_number, order_id=2)])
            lake.zone.land_text(text, f"raw/order_items/{batch_number}.csv")
            deadline = time.monotonic() + 120
            while lake.run_log.latest().count() < batch_number:
                assert not query.awaitTermination(1) and time.monotonic() < deadline
    finally:
        query.stop()
    assert (
        column(lake.rejected(ORDER_ITEMS), "id"),
        column(lake.curated(ORDER_ITEMS), "id"),
    ) == ([1], [2])


def test_revenue_report_retracts_values_replaced_by_corrections(lake):
    land(
        lake,
        1,
        order(1, str(MONDAY), 5.0),
        order(2, str(TUESDAY), NAN),
        order(3, "2026-03-01", 1.0),
    )
    stream_revenue(lake).awaitTermination()
    assert_rows(
        read_revenue_report(lake),
        [(MONDAY, 1, 5.0), (TUESDAY, 1, NAN), (date(2026, 3, 1), 1, 1.0)],
    )
    land(lake, 2, order(1, str(TUESDAY), 6.0), order(2, str(TUESDAY), 2.0))
    run_until_injected_failure(lambda: stream_revenue(lake), Table, "overwrite")
    stream_revenue(lake).awaitTermination()
    assert_rows(
        read_revenue_report(lake), [(TUESDAY, 2, 8.0), (date(2026, 3, 1), 1, 1.0)]
    )


def test_streamed_uploads_match_batch_after_failure_between_parent_and_child_writes(
    spark, lake, tmp_path, odd_tables
):
    source = StreamSource(spark, tmp_path / "uploads", UPLOAD_SCHEMA)
    uploads_df = csv_uploads(spark, odd_tables)
    source.add(uploads_df.filter("upload_id < 60"))
    stream_uploads(lake, source.stream).awaitTermination()
    source.add(uploads_df.filter("upload_id >= 60"))
    run_until_injected_failure(
        lambda: stream_uploads(lake, source.stream),
        Table,
        "upsert",
        "curated/order_items",
    )
    stream_uploads(lake, source.stream).awaitTermination()
    expected_items_sql = prepend_shared_ctes(
        "-- source: uploads\nSELECT * FROM curated_items"
    )
    assert_matches_sql(lake.curated(ORDER_ITEMS), expected_items_sql, odd_tables)
    upload_log_df = upload_log(lake).read().drop("object_key", "load_id")
    assert_matches_sql(
        upload_log_df, get_expected_sql("ingest_csv_uploads"), odd_tables
    )
    assert sum(lake.rejected(dataset).count() for dataset in lake.datasets) == sum(
        column(upload_log_df, "rejected_rows")
    )


def test_redelivered_notification_triggers_only_one_run(spark, lake, tmp_path):
    source = StreamSource(spark, tmp_path / "events", EVENT_SCHEMA)
    land_file(lake, "raw/products/new items.csv", to_csv_text(PRODUCTS, [product()]))
    keys = ["raw/products/new items.csv", "raw/products/", "archived/products/old.csv"]
    events = [
        (key, datetime(2026, 2, 9), "Object Created", LANDING_BUCKET, key, 1)
        for key in keys
    ]
    for _ in range(2):
        source.add(make_df(spark, EVENT_SCHEMA, events * 2))
        stream_notified_files(lake, source.stream, LANDING_BUCKET).awaitTermination()
    assert_rows(
        lake.run_log.latest().select("status", "archive_key"),
        [("loaded", "archived/products/new items.csv")],
    )
    assert lake.table(PRODUCTS).version() == 1


def test_events_are_processed_in_delivery_order_and_restart_skips_completed_events(
    spark, lake, tmp_path
):
    source = StreamSource(spark, tmp_path / "events", NOTIFICATION_SCHEMA)
    alerts = []
    for file_number in (1, 2):
        land(lake, file_number, order(1, amount=float(file_number)))
    deliveries = enumerate([("a", 2), ("b", 1), ("c", 2), ("d", 3), ("a", 2)])
    common_fields = (datetime(2026, 2, 9), "Object Created", LANDING_BUCKET)
    events = [
        (seq, event_id, *common_fields, f"raw/orders/{file_number}.csv")
        for seq, (event_id, file_number) in deliveries
    ]
    source.add(make_df(spark, NOTIFICATION_SCHEMA, events))
    run_until_injected_failure(
        lambda: stream_notified_files(lake, source.stream, LANDING_BUCKET),
        Table,
        "upsert",
    )
    stream_notified_files(
        lake, source.stream, LANDING_BUCKET, alert=alerts.append
    ).awaitTermination()
    statuses = column(get_notification_outcomes(lake).orderBy("event_id"), "status")
    assert statuses == ["loaded", "loaded", "already_handled", "missing_object"]
    assert column(lake.curated(ORDERS), "total_amount") == [1.0]
    assert_rows(lake.run_log.failures(), [("d", "raw/orders/3.csv", "missing_object")])
    assert len(alerts) == 1


def test_rule_failure_counts_accumulate_across_micro_batches_and_restarts(
    spark, lake, tmp_path, odd_tables
):
    source = StreamSource(spark, tmp_path / "items", raw_schema(ORDER_ITEMS))
    raw_df = RawHistory(spark, odd_tables).raw(ORDER_ITEMS)
    source.add(raw_df.filter("reordered <=> 1"))
    stream_rule_failures(lake, ORDER_ITEMS, source.stream).awaitTermination()
    source.add(raw_df.filter("NOT reordered <=> 1"))
    run_until_injected_failure(
        lambda: stream_rule_failures(lake, ORDER_ITEMS, source.stream),
        Table,
        "_publish",
    )
    stream_rule_failures(lake, ORDER_ITEMS, source.stream).awaitTermination()
    assert_matches_sql(
        read_rule_failure_counts(lake, ORDER_ITEMS),
        get_expected_sql("rule_failure_rates"),
        odd_tables,
    )


def test_monitor_sets_state_partitions_without_changing_session_config(
    spark, lake, tmp_path
):
    source = StreamSource(spark, tmp_path / "items", raw_schema(ORDER_ITEMS))
    source.add(make_df(spark, raw_schema(ORDER_ITEMS), [(*item(), 1)]))
    query = stream_rule_failures(lake, ORDER_ITEMS, source.stream, partitions=3)
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
    query.awaitTermination()
    assert query.lastProgress.stateOperators[0].numShufflePartitions == 3


def test_late_and_duplicate_notifications_are_counted_once(
    spark, lake, tmp_path, odd_tables
):
    source = StreamSource(spark, tmp_path / "events", EVENT_SCHEMA)
    events_df = storage_events(spark, odd_tables)
    for batch_df in (events_df.filter("hour(event_time) > 2"), events_df):
        source.add(batch_df)
        stream_arrivals(lake, source.stream, LANDING_BUCKET).awaitTermination()
    assert_matches_sql(
        read_arrival_counts(lake), get_expected_sql("hourly_arrival_counts"), odd_tables
    )


def test_early_items_are_buffered_until_order_arrival_or_expiry(spark, lake, tmp_path):
    orders, items = (
        StreamSource(spark, tmp_path / dataset.name, raw_schema(dataset))
        for dataset in (ORDERS, ORDER_ITEMS)
    )
    delays = {
        1: timedelta(0),
        2: timedelta(days=15),
        3: timedelta(days=15, microseconds=1),
        4: timedelta(days=40),
    }
    arrivals = [
        (file_id, datetime(2026, 3, 1) + delay) for file_id, delay in delays.items()
    ]
    files_df = make_df(spark, "file_id long, arrived_at timestamp_ntz", arrivals)

    def start_query():
        return PendingItemBuffer(lake).start(orders.stream, items.stream, files_df)

    def ingest_order_and_get_outcomes(order_id, file_id, inject_failure=False):
        orders.add(make_df(spark, raw_schema(ORDERS), [(*order(order_id), file_id)]))
        if inject_failure:
            run_until_injected_failure(
                start_query, Table, "replace_partitions", "item_waits"
            )
        start_query().awaitTermination()
        return column(PendingItemBuffer(lake).outcomes().orderBy("id"), "outcome")

    early_items = [(*item(key, order_id=key), 1) for key in (1, 2, 2, 3)]
    items.add(
        make_df(
            spark,
            raw_schema(ORDER_ITEMS),
            [*early_items, (*item(4, order_id=4), 4), (*item(5), 99)],
        )
    )
    assert ingest_order_and_get_outcomes(1, file_id=1) == [
        "immediate",
        "waiting",
        "waiting",
        "waiting",
    ]
    assert ingest_order_and_get_outcomes(2, file_id=2, inject_failure=True) == [
        "immediate",
        "released",
        "waiting",
        "waiting",
    ]
    assert ingest_order_and_get_outcomes(3, file_id=3) == [
        "immediate",
        "released",
        "expired",
        "waiting",
    ]
    assert_rows(
        PendingItemBuffer(lake)
        .outcomes(closed=True)
        .select("id", "outcome", "wait_seconds"),
        [
            (1, "immediate", 0),
            (2, "released", 15 * 86400),
            (3, "expired", None),
            (4, "expired", None),
        ],
    )


def test_items_are_buffered_when_no_orders_have_arrived(spark, lake, tmp_path):
    orders, items = (
        StreamSource(spark, tmp_path / dataset.name, raw_schema(dataset))
        for dataset in (ORDERS, ORDER_ITEMS)
    )
    files_df = make_df(
        spark, "file_id long, arrived_at timestamp_ntz", [(1, datetime(2026, 3, 1))]
    )
    items.add(make_df(spark, raw_schema(ORDER_ITEMS), [(*item(), 1)]))
    PendingItemBuffer(lake).start(
        orders.stream, items.stream, files_df
    ).awaitTermination()
    assert column(PendingItemBuffer(lake).outcomes(), "outcome") == ["waiting"]
