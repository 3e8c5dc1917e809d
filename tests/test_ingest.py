import pytest

from quayside.jobs.ingest import ingest_file, ingest_together
from quayside.jobs.sweep import ingest_side_by_side, sweep_raw_zone
from quayside.lakehouse import Lakehouse
from quayside.plans.screening import raw_schema
from quayside.plans.shop import ORDER_ITEMS, ORDERS, PRODUCTS
from quayside.reports.operations import get_raw_zone_states
from quayside.sources.catalog import Catalog
from quayside.sources.csv_files import CsvFormat
from quayside.sources.landing import LandingZone
from tests.comparison import assert_rows
from tests.failures import stopping
from tests.rows import (
    column,
    to_csv_text,
    land_file,
    make_df,
    item,
    local,
    order,
    product,
)

PRODUCTS_CSV = to_csv_text(PRODUCTS, [product(1), product(2)])


def test_ingest_registers_table_counts_rows_and_archives_file(lake):
    lake.zone.land_text(PRODUCTS_CSV, "raw/products/2026/catalog.csv")
    report = ingest_file(lake, "raw/products/2026/catalog.csv", "1")
    assert (report.status, report.table_rows, report.archive_key) == (
        "loaded",
        2,
        "archived/products/catalog.csv",
    )
    assert lake.catalog.sql("SELECT * FROM products").count() == 2
    assert local(lake.zone.path(report.archive_key)).read_text() == PRODUCTS_CSV
    assert lake.zone.raw_objects() == []
    assert column(lake.run_log.latest(), "archive_key") == [report.archive_key]


def test_external_file_is_copied_to_archive_and_not_reloaded(lake):
    source_path = land_file(lake, "raw/products/März 100% [1].csv", PRODUCTS_CSV)
    (report,) = sweep_raw_zone(lake)
    assert (
        local(lake.zone.path(report.archive_key)).read_bytes()
        == source_path.read_bytes()
    )
    assert sweep_raw_zone(lake, retry_failed=True) == []
    land_file(lake, "raw/products/empty.csv", "")
    sweep_raw_zone(lake)
    land_file(lake, "raw/products/next.csv", PRODUCTS_CSV)
    assert column(get_raw_zone_states(lake).orderBy("object_key"), "state") == [
        "archived",
        "no_rows",
        "new",
    ]


def test_owned_file_is_removed_from_raw_zone_unless_replaced_externally(spark, lake):
    for name in ("own.csv", "replaced.csv"):
        lake.zone.land_text(PRODUCTS_CSV, f"raw/products/{name}")
    land_file(lake, "raw/products/replaced.csv", to_csv_text(PRODUCTS, [product(3)]))
    sweep_raw_zone(Lakehouse(spark, lake.root, database=lake.catalog.database))
    assert lake.zone.names("raw/products/") == ["replaced.csv"]
    assert lake.zone.names("archived/products/") == ["own.csv", "replaced.csv"]


@pytest.mark.parametrize(
    "csv", [CsvFormat(), CsvFormat(multiline=True)], ids=["by line", "multiline"]
)
def test_files_with_edge_case_names_are_loaded_and_archived(spark, csv):
    lake = Lakehouse.scratch(spark, csv=csv)
    names = [
        "2026-02-09T10:00:00.csv",
        "n" * 241,
        "n" * 255,
        "_b.csv",
        ".hidden",
        "dt=1/part-00000",
        "_a:b/c.csv",
    ]
    for product_id, name in enumerate(names):
        land_file(
            lake, f"raw/products/{name}", to_csv_text(PRODUCTS, [product(product_id)])
        )
    land_file(lake, "raw/products/half.csv._COPYING_", PRODUCTS_CSV)
    reports = sweep_raw_zone(lake)
    assert [(report.status, report.error) for report in reports] == [
        ("loaded", None)
    ] * len(names)
    assert [report.table_rows for report in reports] == list(range(1, len(names) + 1))
    assert lake.zone.names("archived/products/") == sorted(
        name.rpartition("/")[2] for name in names
    )


def test_part_files_are_ingested_as_one_batch_once_success_marker_exists(lake):
    for part in ("part-0.csv", "part-1.csv", "_temporary/part-2.csv"):
        land_file(
            lake, f"raw/products/export/{part}", to_csv_text(PRODUCTS, [product(1)])
        )
    assert sweep_raw_zone(lake) == []
    land_file(lake, "raw/products/export/_SUCCESS", "")
    (report,) = sweep_raw_zone(lake)
    assert (report.raw_rows, report.rejected_rows) == (2, 1)
    assert lake.zone.names("archived/products/export/") == ["part-0.csv", "part-1.csv"]


def test_archive_name_collision_moves_previous_copy_to_superseded(lake):
    newer_csv = to_csv_text(PRODUCTS, [product(3)])
    for text in (PRODUCTS_CSV, newer_csv):
        land_file(lake, "raw/products/catalog.csv", text)
        assert len(sweep_raw_zone(lake)) == 1
    assert (
        local(lake.zone.path("archived/products/catalog.csv")).read_text() == newer_csv
    )
    assert [
        path.read_text() for path in local(lake.root).glob("superseded/*/catalog.csv")
    ] == [PRODUCTS_CSV]


@pytest.mark.parametrize(
    ("key", "text", "status"),
    [
        ("raw/Products/a.csv", PRODUCTS_CSV, "unknown_dataset"),
        ("raw/products/a.csv", "", "no_rows"),
        ("raw/products/a.csv", to_csv_text(PRODUCTS, []), "no_rows"),
        ("raw/products/a.csv", to_csv_text(PRODUCTS, [product(None)]), "no_valid_rows"),
    ],
)
def test_failed_file_stays_in_raw_zone_and_triggers_alert(lake, key, text, status):
    lake.zone.land_text(text, key)
    alerts = []
    ingest_file(lake, key, "run-7", alerts.append)
    assert [(alert.batch_id, alert.object_key, alert.status) for alert in alerts] == [
        ("run-7", key, status)
    ]
    assert lake.zone.holds(key)


def test_alert_delivery_failure_does_not_block_ingestion(lake, caplog):
    def raise_connection_error(report):
        raise ConnectionError

    land_file(lake, "raw/products/empty.csv", "")
    land_file(lake, "raw/products/good.csv", PRODUCTS_CSV)
    assert [
        report.status for report in sweep_raw_zone(lake, alert=raise_connection_error)
    ] == ["no_rows", "loaded"]
    assert "raw/products/empty.csv" in caplog.text


def test_directory_marker_does_not_load_directory_contents(lake):
    land_file(lake, "raw/products/a.csv", PRODUCTS_CSV)
    assert ingest_file(lake, "raw/products/", "1").status == "no_rows"


@pytest.mark.parametrize(
    ("multiline", "statuses"),
    [(False, ["bad_header", "malformed"]), (True, ["error", "error"])],
)
def test_strict_mode_fails_file_on_schema_mismatch(spark, multiline, statuses):
    lake = Lakehouse.scratch(spark, csv=CsvFormat(strict=True, multiline=multiline))
    land_file(
        lake,
        "raw/products/swapped.csv",
        PRODUCTS_CSV.replace("department_id,department", "department,department_id"),
    )
    land_file(lake, "raw/products/short.csv", PRODUCTS_CSV + "x")
    land_file(lake, "raw/products/good.csv", to_csv_text(PRODUCTS, [product(3)]))
    assert [report.status for report in sweep_raw_zone(lake)] == [*statuses, "loaded"]
    assert (
        column(lake.curated(PRODUCTS), "product_id"),
        lake.rejected(PRODUCTS).count(),
    ) == ([3], 0)


def test_catalog_refresh_failure_is_logged_and_does_not_block_archiving(lake, caplog):
    lake.zone.land_text(PRODUCTS_CSV, "raw/products/a.csv")
    with stopping(Catalog, "refresh"):
        report = ingest_file(lake, "raw/products/a.csv", "1")
    assert (report.status, report.table_rows, report.archive_key) == (
        "loaded",
        None,
        "archived/products/a.csv",
    )
    assert "can't be queried" in caplog.text


def test_failed_archive_is_retried_without_overwriting_newer_rows(lake):
    lake.zone.land_text(PRODUCTS_CSV, "raw/products/a.csv")
    alerts = []
    with stopping(LandingZone, "archive"):
        (report,) = sweep_raw_zone(lake, alert=alerts.append)
    assert (alerts, lake.run_log.failures().count()) == ([report], 1)
    assert (report.archive_key, report.error) == (None, "Stopped: stopped in archive")
    lake.zone.land_text(
        to_csv_text(PRODUCTS, [product(1, name="Newer")]), "raw/products/b.csv"
    )
    ingest_file(lake, "raw/products/b.csv", "newer")
    assert [(retry.archive_key, retry.error) for retry in sweep_raw_zone(lake)] == [
        ("archived/products/a.csv", None)
    ]
    assert sweep_raw_zone(lake, retry_failed=True) == []
    assert_rows(lake.curated(PRODUCTS), [product(1, name="Newer"), product(2)])


def test_archive_fails_if_object_was_replaced_after_load(lake):
    original_object = lake.zone.land_text(PRODUCTS_CSV, "raw/products/a.csv")
    replacement_object = lake.zone.land_text(PRODUCTS_CSV, "raw/products/a.csv")
    with pytest.raises(FileNotFoundError, match="replaced"):
        lake.zone.archive(original_object, "products")
    assert lake.zone.raw_objects() == [replacement_object]


def test_landing_zone_prevents_path_traversal(lake):
    for key in ("raw/orders/../../../x", "/etc/x", "raw/orders/s3:bucket"):
        assert (
            local(lake.zone.path(key))
            .resolve()
            .is_relative_to(local(lake.root).resolve())
        )


def test_landing_zone_moves_only_files_it_wrote(spark, lake):
    with pytest.raises(ValueError, match="wasn't written"):
        lake.zone.land(
            str(land_file(lake, "elsewhere/a.csv", PRODUCTS_CSV)), "raw/products/a.csv"
        )
    exports = lake.zone.export(
        make_df(spark, raw_schema(PRODUCTS), [(*product(1), 5), (*product(2), 10)]),
        "file_id",
    )
    assert list(exports) == [5, 10]
    lake.zone.land(exports[10], "raw/products/a.csv")
    sweep_raw_zone(lake)
    assert_rows(lake.curated(PRODUCTS), [product(2)])


@pytest.mark.parametrize(
    ("ingest", "size_after_failure"),
    [(ingest_side_by_side, None), (ingest_together, 1)],
)
def test_item_foreign_keys_are_checked_against_earlier_parent_files_only(
    lake, ingest, size_after_failure
):
    files = {
        "raw/orders/1.csv": to_csv_text(ORDERS, [order(1)]),
        "raw/products/1.csv": PRODUCTS_CSV,
        "raw/order_items/1.csv": to_csv_text(ORDER_ITEMS, [item(1, order_id=1)]),
        "raw/order_items/2.csv": to_csv_text(ORDER_ITEMS, [item(2, order_id=2)]),
        "raw/returns/1.csv": "",
        "raw/orders/2.csv": to_csv_text(ORDERS, [order(2)]),
        "raw/order_items/3.csv": to_csv_text(ORDER_ITEMS, [item(3, order_id=2)]),
    }
    for key, text in files.items():
        lake.zone.land_text(text, key)
    reports = ingest(lake, {str(batch_id): key for batch_id, key in enumerate(files)})
    assert [report.object_key for report in reports] == list(files)
    assert [report.table_rows for report in reports] == [
        1,
        2,
        1,
        size_after_failure,
        None,
        2,
        2,
    ]
    assert sorted(column(lake.curated(ORDER_ITEMS), "id")) == [1, 3]
