"""Order-grain rollups: parsed timeline, dominant payment and review average.

Everything the sales fact attaches to an item that depends only on its order
id is computed here once per order. Payments and reviews are reduced to one
row per order before any join, so items never multiply. The three
order-grain tables come out of their aggregations partitioned by
``order_id``, so joining all three to the items shuffles the item table once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    UNKNOWN_DATE_KEY,
    coerce_int,
    date_key,
    elapsed_days,
    normalize_token,
    parse_stamp,
    round_half_even,
    sentinel_to_null,
)

# Raw stamp columns and the names of their parsed forms, in table order.
ORDER_STAMPS = {
    "purchased_at": "order_purchase_timestamp",
    "approved_at": "order_approved_at",
    "carrier_at": "order_delivered_carrier_date",
    "delivered_at": "order_delivered_customer_date",
    "estimated_at": "order_estimated_delivery_date",
}


def late_flag(delivered: F.Column, due: F.Column) -> F.Column:
    """True when delivered strictly after the due stamp; false if either is missing."""
    return F.coalesce(delivered > due, F.lit(False))


def order_timeline(orders: DataFrame) -> DataFrame:
    """Orders with their five stamps parsed leniently (bad text gives NULL)."""
    return orders.select(
        "order_id",
        "customer_id",
        "order_status",
        *[parse_stamp(F.col(raw)).alias(name) for name, raw in ORDER_STAMPS.items()],
    )


def order_delivery_metrics(orders: DataFrame) -> DataFrame:
    """Per order: parsed stamps, purchase and delivery date keys, delivery days, lateness."""
    t = order_timeline(orders)
    return t.select(
        "order_id",
        *ORDER_STAMPS,
        date_key(F.col("purchased_at")).alias("purchase_date_key"),
        date_key(F.col("delivered_at")).alias("delivery_date_key"),
        elapsed_days(F.col("purchased_at"), F.col("delivered_at")).alias("delivery_time_days"),
        late_flag(F.col("delivered_at"), F.col("estimated_at")).alias("is_late_delivery"),
    )


def order_payment_mode(payments: DataFrame, normalize_payments: bool = False) -> DataFrame:
    """Dominant raw payment type and, independently, dominant installments per order.

    Every payment row counts (copies included) and value does not weigh.
    Types compare exactly; ties go to the smallest value; installments are
    read as truncated numbers with junk as 1 before the vote. With
    ``normalize_payments`` the types are normalised (trimmed, lower-cased,
    'not_defined' as NULL) before the vote, as the payment dimension is, so
    untidy spellings still find their dimension row.
    """
    kind = F.col("payment_type")
    if normalize_payments:
        kind = sentinel_to_null(normalize_token(kind), "not_defined")
    return payments.groupBy("order_id").agg(
        F.mode(kind, deterministic=True).alias("payment_type"),
        F.mode(coerce_int(F.col("payment_installments")), deterministic=True)
        .cast("bigint")
        .alias("payment_installments"),
    )


def order_review_average(reviews: DataFrame) -> DataFrame:
    """Mean review score per order, rounded half to even at one place, and row count."""
    return reviews.groupBy("order_id").agg(
        round_half_even(F.avg("review_score"), 1).alias("review_score_avg"),
        F.count(F.lit(1)).alias("review_count"),
    )


def order_header(orders: DataFrame) -> DataFrame:
    """One row per order with everything the item fact takes from the order row.

    Columns: order_id, customer_id, order_status, purchased_at, delivered_at,
    five date keys, delivery_time_days and is_late_delivery.
    """
    t = order_timeline(orders)
    return t.select(
        "order_id",
        "customer_id",
        "order_status",
        "purchased_at",
        "delivered_at",
        date_key(F.col("purchased_at")).alias("purchase_date_key"),
        date_key(F.col("approved_at")).alias("approved_date_key"),
        date_key(F.col("carrier_at")).alias("carrier_date_key"),
        date_key(F.col("delivered_at")).alias("delivery_date_key"),
        date_key(F.col("estimated_at")).alias("estimated_date_key"),
        elapsed_days(F.col("purchased_at"), F.col("delivered_at")).alias("delivery_time_days"),
        late_flag(F.col("delivered_at"), F.col("estimated_at")).alias("is_late_delivery"),
    )


MISSING_ORDER_DEFAULTS = {
    "purchase_date_key": UNKNOWN_DATE_KEY,
    "approved_date_key": UNKNOWN_DATE_KEY,
    "carrier_date_key": UNKNOWN_DATE_KEY,
    "delivery_date_key": UNKNOWN_DATE_KEY,
    "estimated_date_key": UNKNOWN_DATE_KEY,
    "is_late_delivery": False,
}
