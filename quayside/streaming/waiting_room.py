"""Buffer order items that arrive before their order instead of rejecting them immediately.

Orders never expire and a watermark would drop late rows, so a stream-stream join could never evict
its state. A very large order would also skew a single state partition. State is therefore stored in
tables, and each micro-batch joins only the new and pending items to the orders.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, greatest, lit, when
from pyspark.sql.streaming import StreamingQuery

from quayside.functions.times import seconds_between
from quayside.lakehouse import Lakehouse
from quayside.operators.joins import lookup_join, prefilter_if_large
from quayside.operators.rules import all_rules_pass_sql
from quayside.plans.screening import FILE_ID
from quayside.plans.shop import ORDER_ITEMS, ORDERS
from quayside.scratch import materialize, scratch_scope
from quayside.streaming.triggers import start_stream

IMMEDIATE = "immediate"
RELEASED = "released"
EXPIRED = "expired"
WAITING = "waiting"

_ITEM_COLUMNS = [FILE_ID, "id", "order_id"]
_OUTCOME_SCHEMA = (
    "file_id bigint, id bigint, order_id bigint, outcome string, wait_seconds bigint"
)


class PendingItemBuffer:
    """Matches valid items to valid orders, buffering unmatched items for up to `max_wait`."""

    def __init__(self, lake: Lakehouse, max_wait: timedelta = timedelta(days=15)):
        self.lake = lake
        self.patience = max_wait
        self._orders = lake.derived("order_arrivals", partition_by=["load_id"])
        self._items = lake.derived("item_waits", partition_by=["settled_by"])
        self._clock = lake.derived("newest_order_arrival")

    def start(
        self,
        orders_df: DataFrame,
        items_df: DataFrame,
        files_df: DataFrame,
        interval: str | None = None,
    ) -> StreamingQuery:
        """Start matching the raw order and item streams, using each file's `arrived_at` in `files_df` as event time.

        Orders must arrive in event-time order. Either stream may run ahead of the other, because an
        item expires only after the latest order timestamp passes its deadline.
        """
        valid_orders_df = orders_df.filter(all_rules_pass_sql(ORDERS.rules)).select(
            FILE_ID, "order_id"
        )
        valid_items_df = items_df.filter(all_rules_pass_sql(ORDER_ITEMS.rules)).select(
            *_ITEM_COLUMNS
        )
        combined_df = valid_items_df.unionByName(
            valid_orders_df, allowMissingColumns=True
        )
        timestamped_df = combined_df.join(
            files_df.select(FILE_ID, "arrived_at"), FILE_ID
        )
        return start_stream(
            self.lake, "waiting_room", timestamped_df, self._settle, interval
        )

    def outcomes(self, closed: bool = False) -> DataFrame:
        """Return each item with its `outcome` and `wait_seconds`. If `closed`, report pending items as expired."""
        # A file can contain duplicate items, which may arrive in different micro-batches.
        items_df = (
            self._items.read(if_missing=_OUTCOME_SCHEMA)
            .select(*_ITEM_COLUMNS, "outcome", "wait_seconds")
            .distinct()
        )
        return items_df.replace(WAITING, EXPIRED, "outcome") if closed else items_df

    def _settle(self, batch_df: DataFrame, load_id: str) -> None:
        with scratch_scope(self.lake.spark):
            batch_df = materialize(batch_df)
            new_orders_df = (
                batch_df.filter("id IS NULL")
                .selectExpr("order_id", "arrived_at AS ordered_at")
                .distinct()
            )
            self._orders.replace_partitions(
                new_orders_df.withColumn("load_id", lit(load_id)),
                load_id,
                shuffle=False,
            )
            order_times_df = self._clock.read(
                if_missing="ordered_at timestamp_ntz"
            ).union(new_orders_df.select("ordered_at"))
            self._clock.overwrite(
                order_times_df.agg(F.max("ordered_at").alias("ordered_at"))
            )
            items_df = batch_df.filter("id IS NOT NULL").select(
                *_ITEM_COLUMNS, "arrived_at"
            )
            if previous_snapshot := self._items.snapshot_before(load_id):
                items_df = items_df.unionByName(
                    previous_snapshot.read([(WAITING,)]).select(*items_df.columns)
                )
            outcomes_df = self._decide(
                items_df, self._orders.read(if_missing=new_orders_df.schema)
            )
            output_df = outcomes_df.withColumn(
                "settled_by",
                when(col("outcome") == WAITING, WAITING).otherwise(load_id),
            )
            self._items.replace_partitions(
                output_df, load_id, dropping=[(WAITING,)], shuffle=False
            )

    def _decide(self, items_df: DataFrame, orders_df: DataFrame) -> DataFrame:
        max_wait_seconds = self.patience.total_seconds()
        wait_seconds = seconds_between(col("arrived_at"), col("ordered_at"))
        age_seconds = seconds_between(col("arrived_at"), self._clock.read().scalar())
        outcome = (
            when(wait_seconds <= 0, IMMEDIATE)
            .when(wait_seconds <= max_wait_seconds, RELEASED)
            .when(age_seconds > max_wait_seconds, EXPIRED)
        )
        candidate_orders_df = prefilter_if_large(orders_df, items_df.select("order_id"))
        first_arrivals_df = candidate_orders_df.groupBy("order_id").agg(
            F.min("ordered_at").alias("ordered_at")
        )
        return lookup_join(items_df, first_arrivals_df, "order_id", "left").select(
            *items_df.columns,
            outcome.otherwise(WAITING).alias("outcome"),
            when(
                wait_seconds <= max_wait_seconds,
                greatest(floor(wait_seconds).cast("long"), lit(0)),
            ).alias("wait_seconds"),
        )
