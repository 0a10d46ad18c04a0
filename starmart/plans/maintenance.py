"""Incremental maintenance of warehouse tables: fact upserts, late delivery
updates, customer history and key-stable product merges."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators.merge import merge_by_key, open_history, scd2_merge
from starmart.plans.dimensions import DEFAULT_AS_OF, customer_rows, zip_centroids
from starmart.plans.facts import attach_order_data
from starmart.plans.orders import MISSING_ORDER_DEFAULTS, order_delivery_metrics, order_header
from starmart.sources.raw import RawTables

ITEM_KEY = ["order_id", "order_item_id"]

NATURAL_FACT_COLUMNS = [
    "order_id",
    "order_item_id",
    "customer_id",
    "product_id",
    "seller_id",
    "order_status",
    "purchase_date_key",
    "delivery_date_key",
    "price",
    "freight_value",
    "review_score_avg",
    "delivery_time_days",
    "is_late_delivery",
]

CUSTOMER_TRACKED = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def natural_item_fact(raw: RawTables) -> DataFrame:
    """Item fact with natural ids in place of surrogate keys, one row per item key.

    An id is kept only where the dimension has a row for it, as a surrogate
    key would be; copies of an item row collapse to one row.
    """
    header = order_header(raw.orders).join(
        raw.customers.select("customer_id").withColumn("_known_customer", F.lit(True)), "customer_id", "left"
    )
    rows = attach_order_data(raw.items, header, raw.payments, raw.reviews)
    rows = rows.join(raw.products.select("product_id").withColumn("_known_product", F.lit(True)), "product_id", "left")
    rows = rows.join(raw.sellers.select("seller_id").withColumn("_known_seller", F.lit(True)), "seller_id", "left")
    resolved = rows.withColumns(
        {
            "customer_id": F.when(F.col("_known_customer"), F.col("customer_id")),
            "product_id": F.when(F.col("_known_product"), F.col("product_id")),
            "seller_id": F.when(F.col("_known_seller"), F.col("seller_id")),
        }
    )
    return resolved.select(*NATURAL_FACT_COLUMNS).dropDuplicates(ITEM_KEY)


def upsert_item_fact(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """Merge a later batch of fact rows into the fact by item key."""
    return merge_by_key(existing, batch, ITEM_KEY)


DELIVERY_COLUMNS = ["order_id", "order_item_id", "order_status", "delivery_date_key", "delivery_time_days", "is_late_delivery"]


def delivery_view(raw: RawTables) -> DataFrame:
    """Per item key: order status and the delivery columns of its order."""
    m = order_delivery_metrics(raw.orders).join(raw.orders.select("order_id", "order_status"), "order_id")
    items = raw.items.select(*ITEM_KEY).dropDuplicates(ITEM_KEY)
    j = items.join(m, "order_id", "left")
    return j.select(
        *ITEM_KEY,
        "order_status",
        F.coalesce(F.col("delivery_date_key"), F.lit(MISSING_ORDER_DEFAULTS["delivery_date_key"])).alias("delivery_date_key"),
        "delivery_time_days",
        F.coalesce(F.col("is_late_delivery"), F.lit(False)).alias("is_late_delivery"),
    )


def apply_delivery_updates(fact: DataFrame, updated_orders: DataFrame) -> DataFrame:
    """Update status and delivery columns of fact rows in place from newer order rows.

    Every item of an updated order takes the order's new status, delivery
    date key, delivery days and late flag; other rows are unchanged.
    """
    m = order_delivery_metrics(updated_orders).join(updated_orders.select("order_id", "order_status"), "order_id")
    new = m.select(
        "order_id",
        F.col("order_status").alias("_status"),
        F.col("delivery_date_key").alias("_dkey"),
        F.col("delivery_time_days").alias("_days"),
        F.col("is_late_delivery").alias("_late"),
        F.lit(True).alias("_updated"),
    )
    j = fact.join(new, "order_id", "left")
    hit = F.col("_updated").isNotNull()
    return j.select(
        *[
            F.when(hit, F.col(src)).otherwise(F.col(c)).alias(c) if src else F.col(c)
            for c, src in [
                ("order_id", None),
                ("order_item_id", None),
                ("order_status", "_status"),
                ("delivery_date_key", "_dkey"),
                ("delivery_time_days", "_days"),
                ("is_late_delivery", "_late"),
            ]
        ]
    )


def customer_snapshot(customers: DataFrame, geolocation: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned customer attributes tracked by the history (zip, city, state)."""
    rows = customer_rows(customers, zip_centroids(geolocation), as_of)
    return rows.select("customer_id", *CUSTOMER_TRACKED)


def start_customer_history(snapshot: DataFrame, as_of: _dt.date) -> DataFrame:
    """History holding version 1 of every customer of the first snapshot."""
    return open_history(snapshot, "customer_id", CUSTOMER_TRACKED, as_of)


def merge_customer_snapshot(history: DataFrame, snapshot: DataFrame, as_of: _dt.date) -> DataFrame:
    """Merge a later customer snapshot into the history as of ``as_of``."""
    return scd2_merge(history, snapshot, "customer_id", CUSTOMER_TRACKED, as_of)
