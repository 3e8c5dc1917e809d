"""Dataset definitions for the online shop: products, orders and order items."""

from __future__ import annotations

from pyspark.sql.types import StructType

from quayside.operators.foreign_keys import ForeignKey
from quayside.operators.rules import (
    Rule,
    not_blank,
    not_null,
    valid_date,
    valid_timestamp,
)
from quayside.plans.dataset import Dataset

LANDING_BUCKET = "shop-landing"

_PARSED_TIMES = {
    "order_timestamp": "try_cast(order_timestamp AS timestamp_ntz)",
    "date": "try_cast(date AS date)",
}

PRODUCTS = Dataset(
    name="products",
    schema=StructType()
    .add("product_id", "long")
    .add("department_id", "long")
    .add("department", "string")
    .add("product_name", "string"),
    key=("product_id",),
    rules=(
        not_null("product_id"),
        not_null("department_id"),
        not_blank("department"),
        not_blank("product_name"),
    ),
)

ORDERS = Dataset(
    name="orders",
    schema=StructType()
    .add("order_num", "integer")
    .add("order_id", "long")
    .add("user_id", "long")
    .add("order_timestamp", "string")
    .add("total_amount", "double")
    .add("date", "string"),
    key=("order_id",),
    precedence=("order_timestamp",),
    rules=(
        not_null("order_id"),
        not_null("user_id"),
        valid_timestamp("order_timestamp"),
        valid_date("date"),
        Rule("negative_total_amount", "total_amount >= 0"),
    ),
    conversions=_PARSED_TIMES,
    partition_by=("date",),
)

ITEM_ORDER_FK = ForeignKey("order_id", parent="orders", parent_column="order_id")
ITEM_PRODUCT_FK = ForeignKey(
    "product_id", parent="products", parent_column="product_id"
)

ORDER_ITEMS = Dataset(
    name="order_items",
    schema=StructType()
    .add("id", "long")
    .add("order_id", "long")
    .add("user_id", "long")
    .add("days_since_prior_order", "integer")
    .add("product_id", "long")
    .add("add_to_cart_order", "integer")
    .add("reordered", "integer")
    .add("order_timestamp", "string")
    .add("date", "string"),
    key=("id",),
    precedence=("order_timestamp",),
    rules=(
        not_null("id"),
        not_null("order_id"),
        not_null("product_id"),
        valid_timestamp("order_timestamp"),
        valid_date("date"),
        Rule("invalid_add_to_cart_order", "add_to_cart_order > 0"),
        Rule("invalid_reordered", "reordered IN (0, 1)"),
        Rule(
            "negative_days_since_prior_order",
            "days_since_prior_order IS NULL OR days_since_prior_order >= 0",
        ),
    ),
    parents=(ITEM_ORDER_FK, ITEM_PRODUCT_FK),
    conversions=_PARSED_TIMES,
    partition_by=("date",),
)

# Dependency order: parent datasets come before their children.
SHOP_DATASETS = (PRODUCTS, ORDERS, ORDER_ITEMS)
