"""Analyses beyond the dashboard: state, seller, category and time breakdowns,
delivery and review behaviour, cohorts, and approximate counts for large data.

All are grouped aggregations over the star or over order-grain rollups.
Windows run only over already-aggregated rows (months, days or groups of one
state), never over raw facts.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import elapsed_micros, floor_div, half_up_ratio, parse_stamp
from starmart.functions.stamps import elapsed_days
from starmart.plans.dimensions import payment_rows, product_rows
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
from starmart.plans.orders import order_delivery_metrics, order_review_average
from starmart.plans.star import Star
from starmart.sources.raw import RawTables

EARTH_RADIUS_KM = 6371.0
DISTANCE_BAND_KM = 250
MICROS_PER_HOUR = 3_600_000_000


def revenue_by_seller_state(star: Star) -> DataFrame:
    """Revenue, items, active sellers and distinct orders per seller state."""
    f = star.with_seller(star.fact, "seller_id", "seller_state")
    g = f.groupBy("seller_state").agg(
        revenue_sum(), item_count(), F.count_distinct("seller_id").alias("sellers"), order_count()
    )
    return g.orderBy(F.col("_revenue").desc_nulls_first(), F.col("seller_state").asc_nulls_last()).select(
        "seller_state", money("_revenue").alias("revenue"), "items_sold", "sellers", "orders_count"
    )


def delivery_performance_by_state(star: Star) -> DataFrame:
    """Delivered items, late items, on-time rate and mean delivery days per customer state."""
    delivered = replace(star, fact=star.fact.where(F.col("delivery_time_days").isNotNull()))
    per_customer = delivered.rollup(
        "customer", [item_count("delivered_items"), late_count("late_items"), *days_parts()], "customer_state"
    )
    g = per_customer.groupBy("customer_state").agg(
        *[F.sum(c).alias(c) for c in ("delivered_items", "late_items", "_days_sum", "_days_n")]
    )
    on_time = half_up_ratio((F.col("delivered_items") - F.col("late_items")) * 100, F.col("delivered_items"), 2)
    return g.select(
        "customer_state",
        "delivered_items",
        "late_items",
        on_time.alias("on_time_rate"),
        days_mean(1).alias("avg_delivery_days"),
    )


def seller_scorecard(star: Star) -> DataFrame:
    """One row per seller with sales, lateness, delivery days and reviews, aggregated before the seller join."""
    g = star.rollup(
        "seller",
        [revenue_sum(), item_count(), order_count(), late_count(), *days_parts(), *review_parts()],
        "seller_id",
        "seller_state",
    )
    return g.select(
        "seller_id",
        "seller_state",
        money("_revenue").alias("revenue"),
        "items_sold",
        "orders_count",
        half_up_ratio(F.col("_late"), F.col("items_sold"), 4).alias("late_rate"),
        days_mean(1).alias("avg_delivery_days"),
        review_mean(2).alias("avg_review_score"),
    )


def review_score_by_lateness(orders: DataFrame, reviews: DataFrame) -> DataFrame:
    """Order-grain review scores of late versus on-time deliveries, per purchase year."""
    metrics = order_delivery_metrics(orders).where(F.col("purchased_at").isNotNull())
    scores = order_review_average(reviews).where(F.col("review_score_avg").isNotNull())
    joined = metrics.join(scores, "order_id")
    tenths = F.rint(F.col("review_score_avg") * 10).cast("bigint")
    g = joined.groupBy(F.year("purchased_at").cast("int").alias("year"), F.col("is_late_delivery").alias("is_late")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum(tenths).alias("_tenths"),
        F.count_if(F.col("review_score_avg") <= 2).alias("_low"),
    )
    return g.select(
        "year",
        "is_late",
        "orders",
        half_up_ratio(F.col("_tenths"), F.col("orders") * 10, 2).alias("avg_score"),
        half_up_ratio(F.col("_low"), F.col("orders"), 4).alias("low_score_share"),
    )


def top_categories_per_state(star: Star, k: int = 3) -> DataFrame:
    """Each customer state's ``k`` categories with the highest revenue, ranked 1..k."""
    f = star.with_product(star.with_customer(star.fact, "customer_state"), "product_category_name")
    g = f.groupBy("customer_state", "product_category_name").agg(revenue_sum())
    w = Window.partitionBy("customer_state").orderBy(
        F.col("_revenue").desc_nulls_last(), F.col("product_category_name").asc_nulls_last()
    )
    ranked = g.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= k)
    return ranked.select("customer_state", "rank", "product_category_name", money("_revenue").alias("revenue"))


def repeat_customers(raw: RawTables) -> DataFrame:
    """People (customer_unique_id) with two or more orders, their purchase span and spend.

    Item revenue is summed per order first, so the join to people happens at
    order grain.
    """
    people = raw.customers.select("customer_id", "customer_unique_id")
    orders = raw.orders.select(
        "order_id", "customer_id", parse_stamp(F.col("order_purchase_timestamp")).alias("purchased_at")
    ).join(people, "customer_id")
    spend = raw.items.groupBy("order_id").agg(
        F.sum(F.col("price").cast("decimal(12,2)") + F.col("freight_value").cast("decimal(12,2)")).alias("_spend")
    )
    g = orders.join(spend, "order_id", "left").groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.min("purchased_at").alias("first_purchase"),
        F.max("purchased_at").alias("last_purchase"),
        F.sum("_spend").alias("_spend"),
    )
    return g.where(F.col("orders") >= 2).select(
        "customer_unique_id", "orders", "first_purchase", "last_purchase", money("_spend").alias("spend")
    )


def _monthly_revenue(star: Star) -> DataFrame:
    f = star.with_calendar(star.fact, "purchase_date_key", "year", "month")
    return f.groupBy("year", "month").agg(revenue_sum())


def monthly_revenue_growth(star: Star) -> DataFrame:
    """Each month's revenue beside the previous calendar month's, and the change in percent."""
    months = _monthly_revenue(star).withColumn("_m", F.col("year") * 12 + F.col("month") - 1)
    w = Window.orderBy("_m")
    prev = F.when(F.lag("_m").over(w) == F.col("_m") - 1, F.lag("_revenue").over(w))
    m = months.withColumn("_prev", prev)
    growth = half_up_ratio((F.col("_revenue") - F.col("_prev")) * 100, F.col("_prev"), 2, num_scale=2, den_scale=2)
    return m.select(
        "year",
        "month",
        money("_revenue").alias("revenue"),
        money("_prev").alias("previous_revenue"),
        growth.alias("growth_pct"),
    ).orderBy("year", "month")


def running_revenue_total(star: Star) -> DataFrame:
    """Revenue per calendar day (0 on days without sales) and its running total."""
    daily = star.fact.groupBy("purchase_date_key").agg(revenue_sum("_day"))
    days = star.calendar.select("date_key", "full_date").join(
        daily, F.col("date_key") == F.col("purchase_date_key"), "left"
    )
    day_revenue = F.coalesce(F.col("_day"), F.lit(0)).cast("decimal(38,2)")
    running = F.sum("day_revenue").over(Window.orderBy("full_date").rowsBetween(Window.unboundedPreceding, 0))
    return (
        days.select("full_date", day_revenue.alias("day_revenue"))
        .withColumn("cumulative_revenue", running.cast("decimal(38,2)"))
        .orderBy("full_date")
    )


def installments_profile(payments: DataFrame) -> DataFrame:
    """Payment rows, orders and value per normalised (type, installments)."""
    p = payment_rows(payments)
    g = p.groupBy("payment_type", "payment_installments").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        F.sum(F.col("payment_value").cast("decimal(12,2)")).alias("_value"),
    )
    return g.select(
        "payment_type",
        "payment_installments",
        "payment_rows",
        "orders",
        money("_value").alias("total_value"),
        half_up_ratio(F.col("_value"), F.col("payment_rows"), 2, num_scale=2).alias("avg_value"),
    )


def seller_customer_state_flows(star: Star) -> DataFrame:
    """Items, revenue, freight and delivery days per (seller state, customer state) lane."""
    f = star.with_customer(star.with_seller(star.fact, "seller_state"), "customer_state")
    g = f.groupBy("seller_state", "customer_state").agg(
        item_count("items"), revenue_sum(), F.sum("freight_value").alias("_freight"), *days_parts()
    )
    return g.select(
        "seller_state",
        "customer_state",
        "items",
        money("_revenue").alias("revenue"),
        money("_freight").alias("freight"),
        days_mean(1).alias("avg_delivery_days"),
    )


def basket_size_distribution(items: DataFrame) -> DataFrame:
    """Orders and revenue per basket size (item rows per order, copies included)."""
    rev = F.col("price").cast("decimal(12,2)") + F.col("freight_value").cast("decimal(12,2)")
    baskets = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("items_in_order"), F.sum(rev).alias("_rev"))
    g = baskets.groupBy("items_in_order").agg(F.count(F.lit(1)).alias("orders"), F.sum("_rev").alias("_rev"))
    return g.select("items_in_order", "orders", money("_rev").alias("revenue")).orderBy("items_in_order")


def freight_share_by_category(items: DataFrame, products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Freight as a share of item value per prettified category.

    Items are summed per product first, so a popular product is reduced
    map-side and the category join is product-sized.
    """
    cats = product_rows(products, category_names).select("product_id", "product_category_name")
    per_product = (
        items.where(F.col("freight_value").isNotNull())
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("items"),
            F.sum(F.col("price").cast("decimal(12,2)")).alias("_price"),
            F.sum(F.col("freight_value").cast("decimal(12,2)")).alias("_freight"),
        )
    )
    f = per_product.join(cats, "product_id")
    g = f.groupBy("product_category_name").agg(
        F.sum("items").alias("items"), F.sum("_price").alias("_price"), F.sum("_freight").alias("_freight")
    )
    share = half_up_ratio(F.col("_freight"), F.col("_price") + F.col("_freight"), 4, num_scale=2, den_scale=2)
    return g.select(
        "product_category_name",
        "items",
        money("_price").alias("price_total"),
        money("_freight").alias("freight_total"),
        share.alias("freight_share"),
    )


def weekend_purchase_share(star: Star) -> DataFrame:
    """Orders, items and revenue per purchase month, weekend versus weekday."""
    f = star.with_calendar(star.fact, "purchase_date_key", "year", "month", "is_weekend")
    g = f.groupBy("year", "month", "is_weekend").agg(order_count(), item_count(), revenue_sum())
    return g.select(
        "year", "month", "is_weekend", "orders_count", "items_sold", money("_revenue").alias("revenue")
    ).orderBy("year", "month", "is_weekend")


def estimate_accuracy(orders: DataFrame) -> DataFrame:
    """Histogram of whole days between the promised and the actual delivery."""
    m = order_delivery_metrics(orders).where(F.col("delivered_at").isNotNull() & F.col("estimated_at").isNotNull())
    days = elapsed_days(F.col("estimated_at"), F.col("delivered_at")).alias("days_vs_estimate")
    return (
        m.groupBy(days)
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("is_late_delivery")).alias("late_orders"))
        .orderBy("days_vs_estimate")
    )


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Per creation month: distinct reviews, answered ones, mean and longest answer delay in hours."""
    r = reviews.distinct().select(
        parse_stamp(F.col("review_creation_date")).alias("created"),
        parse_stamp(F.col("review_answer_timestamp")).alias("answered"),
    )
    r = r.where(F.col("created").isNotNull()).withColumn("_delay", elapsed_micros(F.col("created"), F.col("answered")))
    g = r.groupBy(F.year("created").cast("int").alias("year"), F.month("created").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("answered").alias("answered"),
        F.sum("_delay").alias("_delay_sum"),
        F.max("_delay").alias("_delay_max"),
    )
    return g.select(
        "year",
        "month",
        "reviews",
        "answered",
        half_up_ratio(F.col("_delay_sum"), F.col("answered") * MICROS_PER_HOUR, 1).alias("avg_hours"),
        floor_div(F.col("_delay_max"), MICROS_PER_HOUR).alias("max_hours"),
    ).orderBy("year", "month")


def great_circle_km(lat1, lng1, lat2, lng2) -> F.Column:
    """Haversine distance in km on a sphere of radius 6371 km."""
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dp, dl = F.radians(lat2 - lat1), F.radians(lng2 - lng1)
    a = F.pow(F.sin(dp / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dl / 2), 2)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(a, F.lit(1.0))))


def delivery_distance_bands(star: Star) -> DataFrame:
    """Delivery days and lateness per 250 km band of seller-to-customer distance."""
    sellers = star.sellers.select(
        "seller_key" if star.keyed else "seller_id", F.col("lat").alias("_s_lat"), F.col("lng").alias("_s_lng")
    )
    customers = star.customers.select(
        "customer_key" if star.keyed else "customer_id", F.col("lat").alias("_c_lat"), F.col("lng").alias("_c_lng")
    )
    f = star.fact.join(sellers, sellers.columns[0]).join(customers, customers.columns[0])
    f = f.where(F.col("_s_lat").isNotNull() & F.col("_s_lng").isNotNull() & F.col("_c_lat").isNotNull() & F.col("_c_lng").isNotNull())
    distance = great_circle_km(F.col("_s_lat"), F.col("_s_lng"), F.col("_c_lat"), F.col("_c_lng"))
    band = (F.floor(distance / DISTANCE_BAND_KM) * DISTANCE_BAND_KM).cast("int")
    g = f.groupBy(band.alias("band_km")).agg(item_count("items"), *days_parts(), late_count())
    return g.select(
        "band_km",
        "items",
        days_mean(1).alias("avg_delivery_days"),
        half_up_ratio(F.col("_late"), F.col("items"), 4).alias("late_rate"),
    ).orderBy("band_km")


def _buyer_orders(raw: RawTables) -> DataFrame:
    """Orders with a parseable purchase stamp and a known customer, with the person id."""
    people = raw.customers.select("customer_id", "customer_unique_id")
    orders = raw.orders.select(
        "order_id", "customer_id", parse_stamp(F.col("order_purchase_timestamp")).alias("purchased_at")
    ).where(F.col("purchased_at").isNotNull())
    return orders.join(people, "customer_id")


def customer_cohort_retention(raw: RawTables) -> DataFrame:
    """Buyers per (first-purchase month, months since) with the cohort's size."""
    active = (
        _buyer_orders(raw)
        .select("customer_unique_id", F.trunc("purchased_at", "month").alias("month"))
        .distinct()
    )
    first = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort_month"))
    j = active.join(first, "customer_unique_id")
    after = F.months_between("month", "cohort_month").cast("int").alias("months_after")
    g = j.groupBy("cohort_month", after).agg(F.count(F.lit(1)).alias("buyers"))
    size = F.max(F.when(F.col("months_after") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_month"))
    return g.select(
        F.col("cohort_month").cast("date").alias("cohort_month"), "months_after", "buyers", size.alias("cohort_size")
    ).orderBy("cohort_month", "months_after")


# Relative standard deviation of the distinct-count sketches: 1% keeps each
# estimate well inside 5% of the exact count.
APPROX_RSD = 0.01


def approx_orders_by_state(star: Star) -> DataFrame:
    """Approximate distinct orders and buyers per customer state, with exact item rows."""
    f = star.with_customer(star.fact, "customer_state", "customer_unique_id")
    return f.groupBy("customer_state").agg(
        F.approx_count_distinct("order_id", APPROX_RSD).alias("approx_orders"),
        F.approx_count_distinct("customer_unique_id", APPROX_RSD).alias("approx_buyers"),
        F.count(F.lit(1)).alias("items"),
    )


def delivery_time_quantiles(star: Star) -> DataFrame:
    """Approximate median, 90th and 99th percentile of delivery days per purchase month."""
    f = star.with_calendar(star.fact.where(F.col("delivery_time_days").isNotNull()), "purchase_date_key", "year", "month")
    q = F.percentile_approx("delivery_time_days", [0.5, 0.9, 0.99], 10000)
    g = f.groupBy("year", "month").agg(F.count(F.lit(1)).alias("items"), q.alias("_q"))
    return g.select(
        "year",
        "month",
        "items",
        F.col("_q")[0].cast("bigint").alias("p50"),
        F.col("_q")[1].cast("bigint").alias("p90"),
        F.col("_q")[2].cast("bigint").alias("p99"),
    ).orderBy("year", "month")


def approx_distinct_buyers_by_month(raw: RawTables) -> DataFrame:
    """Orders and approximate distinct buyers per purchase month."""
    o = _buyer_orders(raw)
    return (
        o.groupBy(F.year("purchased_at").cast("int").alias("year"), F.month("purchased_at").cast("int").alias("month"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.approx_count_distinct("customer_unique_id", APPROX_RSD).alias("approx_buyers"),
        )
        .orderBy("year", "month")
    )


def revenue_by_state_month(star: Star) -> DataFrame:
    """Revenue, distinct orders and items per customer state and purchase month."""
    f = star.with_calendar(star.with_customer(star.fact, "customer_state"), "purchase_date_key", "year", "month")
    g = f.groupBy("customer_state", "year", "month").agg(revenue_sum(), order_count(), item_count())
    return g.select(
        "customer_state", "year", "month", money("_revenue").alias("revenue"), "orders_count", "items_sold"
    )


def category_revenue_by_month(star: Star) -> DataFrame:
    """Revenue, items and distinct orders per prettified category and purchase month."""
    f = star.with_calendar(star.with_product(star.fact, "product_category_name"), "purchase_date_key", "year", "month")
    g = f.groupBy("product_category_name", "year", "month").agg(revenue_sum(), item_count(), order_count())
    return g.select(
        "product_category_name", "year", "month", money("_revenue").alias("revenue"), "items_sold", "orders_count"
    )




def category_review_trend(star: Star) -> DataFrame:
    """Monthly item-weighted review score per prettified category, by purchase month."""
    f = star.with_product(star.with_calendar(star.fact, "purchase_date_key", "year", "month"), "product_category_name")
    g = f.groupBy("product_category_name", "year", "month").agg(item_count(), *review_parts())
    return g.select(
        "product_category_name",
        "year",
        "month",
        "items_sold",
        F.col("_review_n").alias("reviewed_items"),
        review_mean(2).alias("avg_review_score"),
    )


def seller_on_time_trend(star: Star) -> DataFrame:
    """Delivered and late items and on-time rate per seller state and delivery month."""
    delivered = star.fact.where(F.col("delivery_time_days").isNotNull())
    f = star.with_seller(star.with_calendar(delivered, "delivery_date_key", "year", "month"), "seller_state")
    g = f.groupBy("seller_state", "year", "month").agg(item_count("delivered_items"), late_count("late_items"))
    on_time = half_up_ratio((F.col("delivered_items") - F.col("late_items")) * 100, F.col("delivered_items"), 2)
    return g.select("seller_state", "year", "month", "delivered_items", "late_items", on_time.alias("on_time_rate"))


def customer_lifetime_value(raw: RawTables) -> DataFrame:
    """Per buyer (customer_unique_id): orders, spend, first and last purchase month, active months.

    Orders with an unknown customer or an unparseable purchase stamp are
    ignored. Item revenue is summed per order before the join to buyers.
    """
    orders = _buyer_orders(raw).select(
        "order_id", "customer_unique_id", F.trunc("purchased_at", "month").alias("month")
    )
    spend = raw.items.groupBy("order_id").agg(
        F.sum(F.col("price").cast("decimal(12,2)") + F.col("freight_value").cast("decimal(12,2)")).alias("_spend")
    )
    g = orders.join(spend, "order_id", "left").groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.sum("_spend").alias("_spend"),
        F.min("month").alias("first_month"),
        F.max("month").alias("last_month"),
        F.count_distinct("month").alias("active_months"),
    )
    return g.select(
        "customer_unique_id",
        "orders",
        money("_spend").alias("spend"),
        F.col("first_month").cast("date").alias("first_month"),
        F.col("last_month").cast("date").alias("last_month"),
        "active_months",
    )


__all__ = [
    "approx_distinct_buyers_by_month",
    "approx_orders_by_state",
    "basket_size_distribution",
    "category_revenue_by_month",
    "category_review_trend",
    "customer_cohort_retention",
    "customer_lifetime_value",
    "delivery_distance_bands",
    "delivery_performance_by_state",
    "delivery_time_quantiles",
    "estimate_accuracy",
    "freight_share_by_category",
    "installments_profile",
    "monthly_revenue_growth",
    "repeat_customers",
    "revenue_by_seller_state",
    "revenue_by_state_month",
    "review_response_time",
    "review_score_by_lateness",
    "running_revenue_total",
    "seller_customer_state_flows",
    "seller_on_time_trend",
    "seller_scorecard",
    "top_categories_per_state",
    "weekend_purchase_share",
]
