"""The eight dashboard reports.

Each takes a :class:`~starmart.plans.star.Star` and returns a small,
ordered DataFrame. Joins to dimensions are inner joins, so facts whose key
is unknown drop out, as on the dashboard. Groups are aggregated partially
before the shuffle, so a seller or state holding a large share of the items
costs one partial row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import half_up_ratio
from starmart.plans.measures import (
    days_mean,
    days_parts,
    item_count,
    late_count,
    money,
    order_count,
    review_mean,
    review_parts,
    revenue_sum,
)
from starmart.plans.star import Star


def kpi_overview(star: Star) -> DataFrame:
    """One row of headline figures over every fact row, all statuses included."""
    totals = star.fact.agg(
        revenue_sum(),
        order_count("total_orders"),
        item_count("total_items_sold"),
        *review_parts(),
        *days_parts(),
        late_count(),
    )
    return totals.select(
        money("_revenue").alias("total_revenue"),
        "total_orders",
        "total_items_sold",
        half_up_ratio(F.col("_revenue"), F.col("total_orders"), 2, num_scale=2).alias("average_order_value"),
        review_mean(2).alias("average_review_score"),
        days_mean(1).alias("average_delivery_time_days"),
        half_up_ratio(F.col("_late"), F.col("total_items_sold"), 4).alias("late_delivery_rate"),
    )


def revenue_by_time(star: Star) -> DataFrame:
    """Revenue per (year, month) of the purchase day."""
    f = star.with_calendar(star.fact, "purchase_date_key", "year", "month")
    return (
        f.groupBy("year", "month")
        .agg(revenue_sum())
        .select("year", "month", money("_revenue").alias("revenue"))
        .orderBy("year", "month")
    )


def top_product_categories(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` prettified categories with the highest revenue.

    The fact is summed per product before the product join, then per category.
    """
    per_product = star.rollup("product", [revenue_sum(), item_count(), *review_parts()], "product_category_name")
    g = per_product.groupBy("product_category_name").agg(*_resum("_revenue", "items_sold", "_review_tenths", "_review_n"))
    return (
        g.orderBy(F.col("_revenue").desc_nulls_first(), F.col("product_category_name").asc_nulls_last())
        .limit(k)
        .select(
            "product_category_name",
            money("_revenue").alias("revenue"),
            "items_sold",
            review_mean(2).alias("avg_review_score"),
        )
    )


def _resum(*names: str) -> list:
    """Re-aggregate per-member partial results by summing them."""
    return [F.sum(n).alias(n) for n in names]


def revenue_by_state(star: Star) -> DataFrame:
    """Revenue and distinct orders per customer state.

    Summed per customer first; an order has exactly one customer, so distinct
    orders per customer add up to distinct orders per state.
    """
    per_customer = star.rollup("customer", [revenue_sum(), order_count()], "customer_state")
    g = per_customer.groupBy("customer_state").agg(*_resum("_revenue", "orders_count"))
    return g.orderBy(F.col("_revenue").desc_nulls_first(), F.col("customer_state").asc_nulls_last()).select(
        "customer_state", money("_revenue").alias("revenue"), "orders_count"
    )


def payment_distribution(star: Star) -> DataFrame:
    """Revenue, orders and revenue share per dominant payment type.

    The share divides by the total over the kept groups; the window runs over
    the aggregated groups, one row per payment type.
    """
    f = star.with_payment(star.fact, "payment_type")
    g = f.groupBy("payment_type").agg(revenue_sum(), order_count())
    everything = Window.partitionBy()
    share = half_up_ratio(F.col("_revenue"), F.sum("_revenue").over(everything), 4, num_scale=2, den_scale=2) * 100
    return g.orderBy(F.col("_revenue").desc_nulls_first(), F.col("payment_type").asc_nulls_last()).select(
        "payment_type",
        money("_revenue").alias("revenue"),
        "orders_count",
        share.cast("decimal(38,2)").alias("revenue_percentage"),
    )


def top_sellers(star: Star, k: int = 10) -> DataFrame:
    """The ``k`` sellers with the highest revenue, with city, state and reviews.

    Aggregated per seller before the seller join, so a seller holding a large
    share of the items is reduced map-side and ranks by its full total.
    """
    g = star.rollup("seller", [revenue_sum(), item_count(), *review_parts()], "seller_id", "seller_city", "seller_state")
    return (
        g.orderBy(F.col("_revenue").desc_nulls_first(), F.col("seller_id").asc_nulls_last())
        .limit(k)
        .select(
            "seller_id",
            "seller_city",
            "seller_state",
            money("_revenue").alias("revenue"),
            "items_sold",
            review_mean(2).alias("avg_review_score"),
        )
    )


def delivery_performance(star: Star) -> DataFrame:
    """Delivered items, late items and on-time rate per month of customer delivery."""
    f = star.with_calendar(star.fact, "delivery_date_key", "year", "month")
    g = f.groupBy("year", "month").agg(item_count("total_orders"), late_count("late_orders"))
    on_time = half_up_ratio((F.col("total_orders") - F.col("late_orders")) * 100, F.col("total_orders"), 2)
    return g.select("year", "month", "total_orders", "late_orders", on_time.alias("on_time_delivery_rate")).orderBy(
        "year", "month"
    )


def order_status_breakdown(star: Star) -> DataFrame:
    """Revenue, distinct orders and items per order status (NULL for items without an order)."""
    g = star.fact.groupBy("order_status").agg(revenue_sum(), order_count(), item_count())
    return g.orderBy(F.col("_revenue").desc_nulls_first(), F.col("order_status").asc_nulls_last()).select(
        "order_status", money("_revenue").alias("revenue"), "orders_count", "items_sold"
    )


DASHBOARD_REPORTS = {
    "kpi_overview": kpi_overview,
    "revenue_by_time": revenue_by_time,
    "top_product_categories": top_product_categories,
    "revenue_by_state": revenue_by_state,
    "payment_distribution": payment_distribution,
    "top_sellers": top_sellers,
    "delivery_performance": delivery_performance,
    "order_status_breakdown": order_status_breakdown,
}
