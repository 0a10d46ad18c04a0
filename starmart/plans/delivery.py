"""Orders under way: how many were open each day, why items came late, and which orders will."""

from __future__ import annotations

import datetime as _dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import parse_stamp
from starmart.plans.dimensions import dim_date
from starmart.plans.orders import late_flag, order_timeline
from starmart.session import materialize

#: Orders in these states without a delivery stamp are over.
CLOSED_STATES = ("canceled", "unavailable", "delivered")


def open_orders_by_day(orders: DataFrame) -> DataFrame:
    """Orders under way, and those past their promised date, at the end of each calendar day.

    An order counts from its purchase day to the day before its delivery. Each one adds one on
    its first day and takes it away on its last, so orders are never joined to days:
    these changes are summed by day, and a running total over the calendar gives the count.
    """
    t = order_timeline(orders)
    bought, delivered, due = F.to_date("purchased_at"), F.to_date("delivered_at"), F.to_date("estimated_at")
    running = t.where(F.col("delivered_at").isNotNull() | ~F.col("order_status").isin(*CLOSED_STATES))
    spans = running.select(bought.alias("first"), F.greatest(bought, due).alias("late"), due.alias("due"), delivered.alias("end"))
    change = lambda day, opened, overdue: F.struct(day.alias("day"), F.lit(opened).alias("opened"), F.lit(overdue).alias("overdue"))
    lasts = lambda start: F.col("end").isNull() | (F.col("end") > start)
    nothing = F.array().cast("array<struct<day: date, opened: int, overdue: int>>")
    changes = F.concat(
        F.when(lasts(F.col("first")), F.array(change(F.col("first"), 1, 0), change(F.col("end"), -1, 0))).otherwise(nothing),
        F.when(F.col("due").isNotNull() & lasts(F.col("late")), F.array(change(F.col("late"), 0, 1), change(F.col("end"), 0, -1))).otherwise(nothing),
    )
    by_day = spans.select(F.inline(changes)).where("day IS NOT NULL").groupBy("day").agg(F.sum("opened").alias("opened"), F.sum("overdue").alias("overdue"))
    calendar = dim_date(orders).select("full_date")
    so_far = Window.orderBy("full_date")  # over days, not orders
    total = lambda name: F.coalesce(F.sum(name).over(so_far), F.lit(0)).cast("bigint")
    return calendar.join(by_day, F.col("full_date") == F.col("day"), "left").select(
        "full_date", total("opened").alias("open_orders"), total("overdue").alias("overdue_orders")
    )


def late_delivery_causes(items: DataFrame, orders: DataFrame) -> DataFrame:
    """Late items per purchase month, by whether the seller handed them over too late or the carrier delayed them."""
    late = order_timeline(orders).where(late_flag(F.col("delivered_at"), F.col("estimated_at")) & F.col("purchased_at").isNotNull())
    limit = parse_stamp(F.col("shipping_limit_date"))
    joined = items.select("order_id", limit.alias("limit")).join(late.select("order_id", "purchased_at", "carrier_at"), "order_id")
    return joined.groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month")).agg(
        F.count(F.lit(1)).alias("late_items"),
        F.count_if(F.col("carrier_at") > F.col("limit")).alias("late_handover"),
        F.count_if(F.col("carrier_at") <= F.col("limit")).alias("late_transport"),
        F.count_if(F.col("carrier_at").isNull() | F.col("limit").isNull()).alias("unknown_cause"),
    )


#: A seller's or route's late share counts as if this many average orders came with it.
PRIOR_ORDERS = 50
FEATURES = ["promised", "promised_squared", "no_promise", "n_items", "same_state", "seller_late", "route_late"]


def purchase_facts(orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame) -> DataFrame:
    """What is known of each order at purchase, and whether it came late (NULL if it has not come)."""
    t = order_timeline(orders)
    promised = F.timestamp_diff("HOUR", "purchased_at", "estimated_at") / 24
    known = t.select(
        "order_id",
        "purchased_at",
        F.coalesce(promised, F.lit(0.0)).alias("promised"),
        F.coalesce(promised * promised, F.lit(0.0)).alias("promised_squared"),
        promised.isNull().cast("double").alias("no_promise"),
        "customer_id",
        F.when(F.col("delivered_at").isNotNull(), late_flag(F.col("delivered_at"), F.col("estimated_at")).cast("double")).alias("late"),
    )
    baskets = items.groupBy("order_id").agg(F.count_distinct("order_item_id").cast("double").alias("n_items"), F.min("seller_id").alias("seller_id"))
    buyers = customers.select("customer_id", F.upper("customer_state").alias("to_state"))
    shops = sellers.select("seller_id", F.upper("seller_state").alias("from_state"))
    joined = known.join(baskets, "order_id", "left").join(buyers, "customer_id", "left").join(shops, "seller_id", "left")
    return joined.withColumns(
        {
            "n_items": F.coalesce("n_items", F.lit(0.0)),
            "same_state": F.coalesce(F.col("from_state") == F.col("to_state"), F.lit(False)).cast("double"),
        }
    )


def late_delivery_risk(
    orders: DataFrame, items: DataFrame, customers: DataFrame, sellers: DataFrame, cutoff: _dt.date = _dt.date(2023, 6, 1)
) -> DataFrame:
    """Probability that each order purchased from ``cutoff`` on arrives late, from what earlier orders show.

    A logistic regression over the promised time, the basket, and how often the seller and the
    route between the two states were late before. It learns from orders purchased before ``cutoff`` that
    have arrived; an order of these doesn't count in the late shares it is described by. Without
    any, each probability is one half.

    The facts are written once, as every step reads them. So are the late shares: they are small
    beside the orders, which their size as files lets Spark see when it joins them.
    """
    facts = materialize(purchase_facts(orders, items, customers, sellers).drop("customer_id"), "purchase-facts")
    day = F.lit(_dt.datetime.combine(cutoff, _dt.time())).cast("timestamp_ntz")
    past = facts.where((F.col("purchased_at") < day) & F.col("late").isNotNull())
    coming = facts.where(F.col("purchased_at") >= day)
    mean = past.agg(F.avg("late")).first()[0]
    if mean is None:
        return coming.select("order_id", F.lit(0.5).alias("late_probability"))

    histories = {
        name: (keys, materialize(past.groupBy(*keys).agg(F.sum("late").alias("_late"), F.count("late").alias("_count")), name.replace("_", "-")))
        for name, keys in {"seller_late": ["seller_id"], "route_late": ["from_state", "to_state"]}.items()
    }

    def described(rows: DataFrame, own: float) -> DataFrame:
        """Add late shares; ``own`` is 1 for rows that are part of the history themselves."""
        late, count = F.coalesce(F.col("late"), F.lit(0.0)) * own, own
        for name, (keys, history) in histories.items():
            share = (F.coalesce("_late", late) - late + mean * PRIOR_ORDERS) / (F.coalesce("_count", F.lit(count)) - count + PRIOR_ORDERS)
            rows = rows.join(history, keys, "left").withColumn(name, share).drop("_late", "_count")
        return VectorAssembler(inputCols=FEATURES, outputCol="features").transform(rows)

    model = LogisticRegression(labelCol="late", maxIter=50, regParam=1e-4).fit(described(past, 1.0).select("features", "late"))
    scored = model.transform(described(coming, 0.0).select("order_id", "features"))
    return scored.select("order_id", vector_to_array("probability")[1].alias("late_probability"))
