"""Aggregate measures shared by the reports.

Money sums are exact decimals; means and rates keep exact numerators and
denominators and are rounded once, half away from zero, at the end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions import half_up_ratio, to_decimal_places


def revenue() -> Column:
    """Item revenue, price + freight; NULL when either term is NULL."""
    return F.col("price") + F.col("freight_value")


def revenue_sum(alias: str = "_revenue") -> Column:
    """Exact sum of item revenue, skipping items with a NULL term."""
    return F.sum(revenue()).alias(alias)


def money(c: Column | str, places: int = 2) -> Column:
    """An exact decimal rounded half away from zero, as ``decimal(38, places)``."""
    return to_decimal_places(F.col(c) if isinstance(c, str) else c, places)


def review_parts(prefix: str = "_review") -> list[Column]:
    """Numerator (in tenths) and count of non-null review averages."""
    tenths = F.rint(F.col("review_score_avg") * 10).cast("bigint")
    return [F.sum(tenths).alias(f"{prefix}_tenths"), F.count("review_score_avg").alias(f"{prefix}_n")]


def review_mean(places: int = 2, prefix: str = "_review") -> Column:
    """Item-weighted mean of review averages from :func:`review_parts`."""
    return half_up_ratio(F.col(f"{prefix}_tenths"), F.col(f"{prefix}_n") * 10, places)


def days_parts(prefix: str = "_days") -> list[Column]:
    """Sum and count of non-null delivery days."""
    return [F.sum("delivery_time_days").alias(f"{prefix}_sum"), F.count("delivery_time_days").alias(f"{prefix}_n")]


def days_mean(places: int = 1, prefix: str = "_days") -> Column:
    """Mean delivery days from :func:`days_parts`."""
    return half_up_ratio(F.col(f"{prefix}_sum"), F.col(f"{prefix}_n"), places)


def late_count(alias: str = "_late") -> Column:
    """Items flagged late."""
    return F.count_if(F.col("is_late_delivery")).alias(alias)


def item_count(alias: str = "items_sold") -> Column:
    """Item rows."""
    return F.count(F.lit(1)).alias(alias)


def order_count(alias: str = "orders_count") -> Column:
    """Distinct orders, exactly."""
    return F.count_distinct("order_id").alias(alias)
