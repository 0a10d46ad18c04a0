"""Payments set against what was bought: orders that don't add up, and payments spread over items.

Re-sent lines (same order and line number) count once. Both tables are dealt by order
first, so the lines of an order are freed of copies, summed and joined where they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import half_up_ratio
from starmart.plans.dimensions import payment_rows

MONEY_SUM = "decimal(38,2)"


def cents_of(amount: Column) -> Column:
    """A two-decimal amount as a whole number of cents."""
    return (amount.cast("decimal(12,2)") * 100).cast("decimal(18,0)")


def item_lines(items: DataFrame) -> DataFrame:
    """Each item of an order once, with its worth in cents; an item without freight is worth nothing."""
    worth = F.coalesce(cents_of(F.col("price")) + cents_of(F.col("freight_value")), F.lit(0)).cast("decimal(18,0)")
    lines = items.select("order_id", "order_item_id", worth.alias("worth")).repartition("order_id")
    return lines.dropDuplicates(["order_id", "order_item_id"])


def payment_lines(payments: DataFrame) -> DataFrame:
    """Each payment of an order once, with its value in cents."""
    lines = payments.select("order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value")
    once = lines.repartition("order_id").dropDuplicates(["order_id", "payment_sequential"])
    return once.withColumn("value", cents_of(F.col("payment_value")))


def payment_reconciliation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Orders whose payments differ from the value of their items, with both totals."""
    bought = item_lines(items).groupBy("order_id").agg(F.sum("worth").alias("bought"))
    paid = payment_lines(payments).groupBy("order_id").agg(F.sum("value").alias("paid"))
    both = bought.join(paid, "order_id", "full_outer").na.fill(0, ["bought", "paid"])
    money = lambda c: (c * F.lit(1).cast("decimal(2,0)") / 100).cast(MONEY_SUM)
    return both.where("bought <> paid").select(
        "order_id",
        money(F.col("bought")).alias("items_total"),
        money(F.col("paid")).alias("paid_total"),
        money(F.col("paid") - F.col("bought")).alias("difference"),
    )


def payment_allocation(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Each payment spread over the items of its order in proportion to their worth, to the cent.

    The shares are differences of a rounded running total, so they add up to the payment.
    A payment of an order without items stays whole, without an item; if the items are worth
    nothing, the first takes it all.
    """
    order = Window.partitionBy("order_id")
    upto = order.orderBy("order_item_id")
    lines = item_lines(items).select(
        "order_id",
        "order_item_id",
        F.sum("worth").over(upto).cast("decimal(19,0)").alias("upto"),
        (F.sum("worth").over(upto) - F.col("worth")).cast("decimal(19,0)").alias("before"),
        F.sum("worth").over(order).cast("decimal(19,0)").alias("total"),
        (F.row_number().over(upto) == 1).alias("first"),
    )
    paid = payment_lines(payments)
    kinds = payment_rows(paid.withColumn("payment_value", F.struct("payment_sequential", "value"))).select("order_id", "payment_type", "payment_value.*")
    spread = kinds.join(lines, "order_id", "left")
    value = F.col("value")
    until = lambda part: half_up_ratio(value * F.col(part), F.col("total"), 0)
    share = (
        F.when(F.col("total").isNull() | ((F.col("total") == 0) & F.col("first")), value)
        .when(F.col("total") == 0, F.lit(0))
        .otherwise(until("upto") - until("before"))
    )
    return spread.select("order_id", "payment_sequential", "order_item_id", "payment_type", (share.cast("decimal(30,0)") / 100).cast(MONEY_SUM).alias("allocated_value"))
