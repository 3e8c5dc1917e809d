from datetime import datetime

import pytest

from quayside import cli
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.sources.inputs import EVENT_SCHEMA, UPLOAD_SCHEMA
from tests.rows import to_csv_text, land_file, make_df, item, order, product


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: (cli.main([str(arg) for arg in args]), capsys.readouterr().out)


def test_end_to_end_from_landed_files_to_report(lake, run):
    lake_args = ["--root", lake.root, "--database", lake.catalog.database]
    land_file(lake, "raw/products/a.csv", to_csv_text(PRODUCTS, [product()]))
    land_file(lake, "raw/orders/a.csv", to_csv_text(ORDERS, [order(1)]))
    land_file(
        lake,
        "raw/order_items/a.csv",
        to_csv_text(ORDER_ITEMS, [item(1), item(2, order_id=2)]),
    )
    exit_code, stdout = run("sweep", *lake_args)
    assert (exit_code, stdout.count(": loaded;")) == (0, 3)
    assert "unknown_order_id" in run("rejects", "order_items", *lake_args)[1]
    assert "|curated   |2026-02-09" in run("census", "order_items", *lake_args)[1]
    assert "|accepted " in run("outcomes", "order_items", *lake_args)[1]

    land_file(lake, "raw/orders/2.csv", to_csv_text(ORDERS, [order(2)]))
    assert run("stream", "orders", *lake_args)[0] == 0
    assert "merged" in run("redrive-orphans", *lake_args)[1]
    assert (
        "|2  |"
        in run(
            "sql",
            "SELECT count(*) AS n FROM order_items JOIN orders USING (order_id)",
            *lake_args,
        )[1]
    )
    assert "Sieve" in run("report", "best_sellers", *lake_args)[1]
    assert (
        "|7      |1       |1 "
        in run("predict", "recommendations", "--cutoff", "2026-03-01", *lake_args)[1]
    )
    assert "|orders     |1 " in run("compact", *lake_args)[1]
    assert "curated/orders/data" in run("unused", "--keep", 1, *lake_args)[1]
    assert run("raw", *lake_args)[1].count("|archived|") == 4
    assert (
        "|removed|1 "
        in run(
            "rollback",
            "orders",
            lake.zone.find("raw/orders/2.csv").batch_id,
            *lake_args,
        )[1]
    )
    assert run("ingest", "raw/returns/a.csv", *lake_args)[0] == 1
    assert "unknown_dataset" in run("runs", *lake_args)[1]


def test_notifications_and_uploads_load_into_same_tables(spark, lake, run, tmp_path):
    lake_args = ["--root", lake.root, "--database", lake.catalog.database]
    key = "raw/orders/a.csv"
    now = datetime.now()
    land_file(lake, key, to_csv_text(ORDERS, [order(1)]))
    make_df(
        spark, EVENT_SCHEMA, [("1", now, "Object Created", "mine", key, 1)]
    ).write.parquet(f"{tmp_path}/events")
    make_df(
        spark, UPLOAD_SCHEMA, [(1, key, now, to_csv_text(ORDERS, [order(2)]))]
    ).write.parquet(f"{tmp_path}/uploads")
    assert run("listen", tmp_path / "events", "--bucket", "mine", *lake_args)[0] == 0
    assert "|orders |loaded|1 " in run("uploads", tmp_path / "uploads", *lake_args)[1]
    assert "loaded" not in run("redrive-uploads", tmp_path / "uploads", *lake_args)[1]
    assert lake.curated(ORDERS).count() == 2


def test_sweep_skips_manually_ingested_files(lake, run):
    lake_args = ["--root", lake.root, "--database", lake.catalog.database]
    land_file(lake, "raw/products/a.csv", "")
    assert [
        "-attempt-2" in run("ingest", "raw/products/a.csv", *lake_args)[1]
        for _ in range(2)
    ] == [False, True]
    assert run("sweep", *lake_args) == (0, "")


def test_failed_load_exits_with_code_one(lake, run, tmp_path):
    path = land_file(lake, "a.csv", to_csv_text(PRODUCTS, [product(None)]))
    exit_code, stdout = run(
        "load",
        "products",
        path,
        "--table",
        tmp_path / "t",
        "--quarantine",
        tmp_path / "q",
    )
    assert exit_code == 1
    assert "no_valid_rows; 1 read, 1 rejected, 0 upserted" in stdout


def test_query_writes_full_result(spark, run, tmp_path, small_tables):
    assert run(
        "query",
        "validate_orders",
        "--history",
        small_tables,
        "--output",
        tmp_path / "out",
    ) == (0, "")
    raw_df = spark.read.parquet(f"{small_tables}/raw_orders.parquet")
    assert spark.read.parquet(str(tmp_path / "out")).count() == raw_df.count()
