"""The item-grain sales fact.

``sales_items`` is the fact with natural ids: every raw item row (copies
kept) with its order's header attached. ``fact_order`` resolves the natural
ids to the dimensions' surrogate keys and numbers the rows.

Plan shape: order-grain work (timeline, payment mode, review average and
the customer key) happens on order-sized tables; the items are then
shuffled once by ``order_id`` to meet them. Payment, product and seller keys
are lookups: Spark broadcasts a dimension when its bytes allow; otherwise the
join shuffles, and adaptive execution splits the partition of a hot seller,
product or payment pair. Items are numbered before they meet anything else,
so only their few raw columns are sorted and stored for it, and the fact itself is
written once, when it is published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import cents
from starmart.operators import lookup_join, null_safe_pair_join, with_dense_key
from starmart.plans.orders import (
    MISSING_ORDER_DEFAULTS,
    order_header,
    order_payment_mode,
    order_review_average,
)

FACT_COLUMNS = [
    "sales_key",
    "order_id",
    "order_item_id",
    "product_key",
    "seller_key",
    "customer_key",
    "payment_key",
    "purchase_date_key",
    "approved_date_key",
    "carrier_date_key",
    "delivery_date_key",
    "estimated_date_key",
    "order_status",
    "price",
    "freight_value",
    "review_score_avg",
    "delivery_time_days",
    "is_late_delivery",
]

# Columns of the natural-id fact, in order.
SALES_ITEM_COLUMNS = [
    "order_id",
    "order_item_id",
    "product_id",
    "seller_id",
    "customer_id",
    "payment_type",
    "payment_installments",
    "purchase_date_key",
    "approved_date_key",
    "carrier_date_key",
    "delivery_date_key",
    "estimated_date_key",
    "order_status",
    "price",
    "freight_value",
    "review_score_avg",
    "delivery_time_days",
    "is_late_delivery",
    "purchased_at",
    "delivered_at",
]


def attach_order_data(
    items: DataFrame,
    header: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    normalize_payments: bool = False,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Left-join each item to its order row, payment mode and review average.

    All three are keyed by the item's ``order_id``; an item whose order row is
    missing still gets the payment mode and review average of its order id.
    Missing date keys become the unknown key and a missing late flag false.
    ``keep`` names further item columns to carry along.
    """
    return attach_order_rows(items, header, order_payment_mode(payments, normalize_payments), order_review_average(reviews), keep)


def attach_order_rows(items: DataFrame, header: DataFrame, mode: DataFrame, score: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """As :func:`attach_order_data`, with the payment mode and review average of each order worked out already."""
    score = score.select("order_id", "review_score_avg")
    joined = items.join(header, "order_id", "left").join(mode, "order_id", "left").join(score, "order_id", "left")
    out = []
    for name in [*header.columns, "payment_type", "payment_installments", "review_score_avg"]:
        if name == "order_id":
            continue
        c = F.col(name)
        if name in MISSING_ORDER_DEFAULTS:
            c = F.coalesce(c, F.lit(MISSING_ORDER_DEFAULTS[name]))
        out.append(c.alias(name))
    return joined.select(
        *keep,
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        cents(F.col("price")).alias("price"),
        cents(F.col("freight_value")).alias("freight_value"),
        *out,
    )


def sales_items(items: DataFrame, orders: DataFrame, payments: DataFrame, reviews: DataFrame) -> DataFrame:
    """The fact with natural ids: one row per raw item row, copies kept."""
    return attach_order_data(items, order_header(orders), payments, reviews).select(*SALES_ITEM_COLUMNS)


class KeyedDimensions:
    """Dimension tables carrying surrogate keys, as published.

    Attributes: customer, seller, product, location, date, payment.
    """

    customer: DataFrame
    seller: DataFrame
    product: DataFrame
    location: DataFrame
    date: DataFrame
    payment: DataFrame


def number_items(items: DataFrame) -> DataFrame:
    """Items with ``sales_key`` 1..N by order and item number; copies take consecutive keys."""
    return with_dense_key(items, "sales_key", [F.col("order_id").asc(), F.col("order_item_id").asc()])


def keyed_fact(
    numbered_items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    dims: KeyedDimensions,
    normalize_payments: bool = False,
) -> DataFrame:
    """The sales fact of items that already have their ``sales_key``, with every surrogate key resolved.

    ``normalize_payments`` votes on normalised payment types, so untidy
    spellings find their payment dimension row instead of a NULL key.
    """
    header = order_header(orders)
    header = lookup_join(header, dims.customer.select("customer_id", "customer_key"), "customer_id")
    rows = attach_order_data(numbered_items, header, payments, reviews, normalize_payments, keep=("sales_key",))
    rows = null_safe_pair_join(
        rows,
        dims.payment.select("payment_type", "payment_installments", "payment_key"),
        ("payment_type", "payment_installments"),
        "left",
    )
    rows = lookup_join(rows, dims.product.select("product_id", "product_key"), "product_id")
    rows = lookup_join(rows, dims.seller.select("seller_id", "seller_key"), "seller_id")
    return rows.select(*FACT_COLUMNS)


def fact_order(
    items: DataFrame,
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    dims: KeyedDimensions,
    normalize_payments: bool = False,
) -> DataFrame:
    """The published sales fact: surrogate keys, date keys, measures; sales_key by item."""
    return keyed_fact(number_items(items), orders, payments, reviews, dims, normalize_payments)
