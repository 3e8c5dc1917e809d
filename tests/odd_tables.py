"""Small input tables of edge-case rows. All rows and corrupted text are synthetic test data."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.plans.screening import raw_schema
from quayside.plans.shop import SHOP_DATASETS
from quayside.queries.shipments import SHIPMENT_LINES
from quayside.sources import inputs

SCHEMAS = {
    **{f"raw_{dataset.name}": raw_schema(dataset) for dataset in SHOP_DATASETS},
    "landed_files": inputs.LANDED_FILE_SCHEMA,
    "csv_uploads": inputs.UPLOAD_SCHEMA,
    "storage_events": inputs.EVENT_SCHEMA,
    "file_notifications": inputs.NOTIFICATION_SCHEMA,
    "bulk_files": inputs.BULK_FILE_SCHEMA,
    "bulk_lines": inputs.BULK_LINE_SCHEMA,
    "lineitem": SHIPMENT_LINES.schema,
    "orders": StructType().add("o_orderkey", "long"),
    "part": StructType().add("p_partkey", "long"),
}

# Daylight saving time starts in New York on this day: clocks skip from 02:00 to 03:00.
START = datetime(2026, 3, 8, 1, 30)
DAYS = [
    "2026-02-02",
    "2026-02-08",
    "2026-02-09",
    "2026-02-28",
    "2026-03-01",
    "2026-03-08",
    "2026-03-17",
]
EDGE_CASE_DAYS = [
    None,
    "",
    "2026-02-30",
    "2026-2-3",
    " 2026-02-02",
    "2026-02-02\n",
    "2000-01-01",
    "1500-03-01",
    "2024-02-29",
]
EDGE_CASE_TIMES = [
    None,
    "pending",
    "2026-02-02T24:00:00",
    "2026-02-02T10:00:60",
    "2026-02-02 10:00:00",
    "2026-02-02T10:00",
]
EDGE_CASE_AMOUNTS = [
    None,
    -1.0,
    0.0,
    -0.0,
    float("nan"),
    float("inf"),
    float("-inf"),
    1e15,
]
EDGE_CASE_TEXTS = [
    None,
    "",
    "  ",
    "\t",
    "\xa0",
    " Tea",
    "TEA",
    "Té",
    "\U0001f33f",
    "\uffee",
]
EDGE_CASE_TEXTS += ['a "b", c', "a\nb", "a\\", "NULL"]
EDGE_CASE_CELLS = [
    "",
    '""',
    "7.0",
    " 7",
    "+7",
    '"7"',
    "NULL",
    "$9.50",
    "1e2",
    "NaN",
    "\u0667",
]
EDGE_CASE_CELLS += ["2147483648", "9" * 20, '"a,\\"b"']
EDGE_CASE_FILE_NAMES = [
    "",
    "a.csv",
    "x/a.csv",
    "é [1]*.csv",
    "_a.csv",
    "../a.csv",
    "a:b%20.csv",
    "k=v/" + "n" * 300,
]


def write_tables(output_dir: Path, tables: Mapping[str, Sequence[tuple]]) -> str:
    """Write every input table as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        records = [dict(zip(schema.names, row)) for row in tables.get(name, [])]
        pq.write_table(
            pa.Table.from_pylist(records, to_arrow_schema(schema)),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


class EdgeCaseShopGenerator:
    """Generates rows with low-cardinality keys so that duplicates, ties, updates and orphans are common."""

    def __init__(self, seed: int):
        self.random = random.Random(seed)

    def pick(self, typical_values: Sequence, edge_cases: Sequence = (None,)):
        return self.random.choice(
            edge_cases if self.random.random() < 0.08 else typical_values
        )

    def products(self) -> tuple:
        texts = [
            self.random.choice(["Tea", "Bath", self.random.choice(EDGE_CASE_TEXTS)])
            for _ in range(2)
        ]
        return self.pick(range(-1, 14)), self.pick(range(3)), *texts

    def orders(self) -> tuple:
        time, day = self._time_and_day()
        amount = self.random.choice(
            [
                1.5,
                20.25,
                self.random.randrange(9999) / 100,
                self.random.choice(EDGE_CASE_AMOUNTS),
            ]
        )
        return (
            self.pick([1, 2]),
            self.pick(range(-3, 50)),
            self.pick(range(9)),
            time,
            amount,
            day,
        )

    def order_items(self) -> tuple:
        ids = (
            self.pick(range(2**62, 2**62 + 900)),
            self.pick(range(-3, 55)),
            self.pick(range(9)),
        )
        cart_fields = self.pick(range(1, 5), [None, 0]), self.pick([0, 1], [None, 2])
        return (
            *ids,
            self.pick([None, 0, 7], [-1]),
            self.pick(range(-1, 16)),
            *cart_fields,
            *self._time_and_day(),
        )

    def _time_and_day(self) -> tuple:
        day = self.random.choice(DAYS)
        return self.pick(
            [f"{day}T02:30:00", f"{day}T23:59:59"], EDGE_CASE_TIMES
        ), self.pick([day], EDGE_CASE_DAYS)

    def tables(self) -> dict[str, list[tuple]]:
        # File 6 appears in two tables, file 12 is missing from landed_files, and file 13 duplicates file 4.
        file_ids = {
            "products": [3, 6, 10],
            "orders": [2, 4, 8, 12],
            "order_items": [1, 5, 6, 9, 11],
        }
        rows_per_file = {"products": 14, "orders": 45, "order_items": 260}
        tables = {
            f"raw_{name}": [
                (*getattr(self, name)(), file_id)
                for file_id in ids
                for _ in range(rows_per_file[name])
            ]
            for name, ids in file_ids.items()
        }
        for rows in tables.values():
            rows += self.random.sample(rows, 12)
        tables["raw_orders"] += [
            (*row[:-1], 13) for row in tables["raw_orders"] if row[-1] == 4
        ]
        tables["raw_orders"] += [
            (1, 70, 1, "2026-03-01T10:00:00", 5.0, "2026-03-01", 8),
            (None,) * 6 + (14,),
        ]
        tables["raw_products"] += [(70, 1, "Tea", "Sieve", 10)]
        tables["raw_order_items"] += [
            (1, 70, 1, None, 70, 1, 0, "2026-03-01T10:00:00", "2026-03-01", 7)
        ]
        dataset_by_file = {
            file_id: name for name, ids in file_ids.items() for file_id in ids
        } | {7: "order_items", 13: "orders"}
        tables["landed_files"] = [
            (
                file_id,
                f"raw/{dataset_by_file.get(file_id, 'orders')}/{self.random.choice(EDGE_CASE_FILE_NAMES)}",
                START + timedelta(5 * file_id),
            )
            for file_id in [*range(1, 12), 13, 14, 15]
        ]
        edge_case_keys = [
            "raw/Orders/a.csv",
            "raw/orders",
            "raw/orders/x",
            "raw/orders/x/y",
            "curated/orders",
            "",
        ]
        tables["landed_files"] += [
            (file_id, key, START + timedelta(90))
            for file_id, key in enumerate(edge_case_keys, 16)
        ]
        tables["csv_uploads"] = [self._upload(3 * index) for index in range(70)]
        events = [self._event(index) for index in range(150)]
        tables["storage_events"] = events + self.random.sample(events, 30)
        tables["lineitem"] = [self._shipment_line() for _ in range(150)]
        tables["orders"] = [(key,) for key in range(25)]
        tables["part"] = [(key,) for key in range(4)]
        tables["file_notifications"] = self._notifications(tables["landed_files"])
        bulk_uploads = [
            self._tidy_upload(file_id) if file_id % 2 else self._upload(file_id)
            for file_id in range(24)
        ]
        tables["bulk_files"] = [(file_id, key) for file_id, key, _, _ in bulk_uploads]
        lines = [
            (file_id, line)
            for file_id, _, _, text in bulk_uploads
            for line in text.lstrip("\ufeff").splitlines()
        ]
        tables["bulk_lines"] = [(3 * index, *line) for index, line in enumerate(lines)][
            ::-1
        ]
        return tables

    def _notifications(self, landed_files: Sequence[tuple]) -> list[tuple]:
        events = [
            (
                f"event-{index}",
                time + timedelta(self.pick([0], [-1])),
                "Object Created",
                bucket,
                key,
            )
            for index, (_, key, time) in enumerate(
                [*landed_files, *landed_files[:4], (0, "raw/orders/absent.csv", START)]
            )
            for bucket in [self.pick(["shop-landing"], ["other"])]
        ]
        deliveries = (
            self.random.sample(events, 4) + events + self.random.sample(events, 8)
        )
        return [(2 * index, *event) for index, event in enumerate(deliveries)]

    def _tidy_upload(self, upload_id: int) -> tuple:
        dataset = self.random.choice(SHOP_DATASETS)
        rows = [
            [
                "" if value is None else str(value)
                for value in getattr(self, dataset.name)()
            ]
            for _ in range(12)
        ]
        lines = [
            ",".join(row)
            for row in [dataset.columns, *rows]
            if not re.search('[",\n]|nan|inf', "".join(row))
        ]
        return upload_id, self._key(dataset.name), START, "\n".join(lines)

    def _key(self, dataset_name: str) -> str:
        prefix = self.pick(
            [f"raw/{dataset_name}/"],
            [f"archived/{dataset_name}/", f"raw/{dataset_name}", "raw/returns/", ""],
        )
        return prefix + self.random.choice(EDGE_CASE_FILE_NAMES)

    def _upload(self, upload_id: int) -> tuple:
        dataset = self.random.choice(SHOP_DATASETS)
        columns = dataset.columns
        quoted_upper_columns = [f'"{name.upper()}"' for name in columns]
        header = self.random.choice(
            [
                columns,
                columns,
                columns[::-1],
                columns[1:],
                [*columns, ""],
                quoted_upper_columns,
            ]
        )
        lines = [",".join(header)] + [
            self._line(dataset.name) for _ in range(self.random.choice([0, 1, 8, 20]))
        ]
        newline = self.random.choice(["\n", "\r\n"])
        prefix = self.random.choice(
            ["", "", "", "\ufeff", f"  {newline}{newline}", f"\ufeff{newline}"]
        )
        content = self.pick(
            [prefix + newline.join(lines) + self.random.choice(["", newline])],
            ["", " ", "\ufeff", "\n"],
        )
        return (
            upload_id,
            self._key(dataset.name),
            START + timedelta(hours=9 * upload_id),
            content,
        )

    def _line(self, dataset_name: str) -> str:
        cells = [
            "" if value is None else str(value)
            for value in getattr(self, dataset_name)()
        ]
        cells = [
            (
                self.pick([cell], EDGE_CASE_CELLS)
                if not set(cell) & set('"\n')
                else '"x, y"'
            )
            for cell in cells
        ]
        return ",".join(
            self.pick([cells], [cells[:-2], [*cells, "x"], [], ["  "], ["\t"]])
        )

    def _event(self, index: int) -> tuple:
        time = START + timedelta(
            minutes=20 * self.random.randrange(9),
            microseconds=self.pick([0], [999_999]),
        )
        event_type = self.random.choice(
            ["Object Created", "Object Created", "Object Deleted", "Object Tags Added"]
        )
        key = self._key(self.random.choice(SHOP_DATASETS).name)
        return (
            f"event-{index}",
            time,
            event_type,
            self.pick(["shop-landing"], ["other"]),
            key,
            self.pick(range(99)),
        )

    def _shipment_line(self) -> tuple:
        quantity = self.pick([1.0, 2.0], [None, 0.0, float("nan")])
        ship_date = self.pick([START, START.replace(year=2025)])
        return (
            self.random.randrange(30),
            self.pick(range(3)),
            self.pick(range(5)),
            quantity,
            ship_date,
        )
