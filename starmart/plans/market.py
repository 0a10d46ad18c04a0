"""What is bought with what, what reviews say, every subtotal of the sales, and what will be bought."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import half_up_ratio, item_revenue, pad_zip, parse_stamp, prettify_label
from starmart.operators import null_safe_pair_join
from starmart.plans.dimensions import payment_methods
from starmart.plans.measures import money
from starmart.plans.orders import order_payment_mode
from starmart.session import materialize
from starmart.sources.raw import RawTables


def product_categories(products: DataFrame) -> DataFrame:
    """Each product with its prettified category name."""
    return products.select("product_id", prettify_label(F.col("product_category_name")).alias("product_category_name"))


def purchase_months(orders: DataFrame) -> DataFrame:
    """Each order with the first day of its purchase month (NULL for an unreadable stamp)."""
    return orders.select("order_id", "customer_id", F.trunc(F.to_date(parse_stamp(F.col("order_purchase_timestamp"))), "month").alias("purchase_month"))


def categories_bought_together(items: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs of categories found in one order, with how much more often than by chance (lift).

    Pairs are formed inside each order from its distinct categories, of which there are few. A
    category paired with itself counts its orders, and the empty pair counts all of them.
    """
    known = items.select("order_id", "product_id").join(product_categories(products), "product_id").where("product_category_name IS NOT NULL")
    baskets = known.groupBy("order_id").agg(F.collect_set("product_category_name").alias("names"))
    pair = lambda a, b: F.struct(a.alias("category_a"), b.alias("category_b"))
    pairs = F.flatten(F.transform("names", lambda a: F.transform(F.filter("names", lambda b: a <= b), lambda b: pair(a, b))))
    all_orders = F.array(pair(F.lit(None).cast("string"), F.lit(None).cast("string")))
    counts = baskets.select(F.inline(F.concat(pairs, all_orders))).groupBy("category_a", "category_b").agg(F.count(F.lit(1)).alias("orders"))
    single = lambda name: counts.where("category_a = category_b").select(F.col("category_a").alias(f"category_{name}"), F.col("orders").alias(f"orders_{name}"))
    total = F.max(F.when(F.col("category_a").isNull(), F.col("orders"))).over(Window.partitionBy(F.lit(0)))  # over pairs of categories
    both = counts.withColumn("total", total).where("category_a < category_b").withColumnRenamed("orders", "orders_both")
    lift = F.col("orders_both") * F.col("total") / (F.col("orders_a") * F.col("orders_b"))
    return both.join(single("a"), "category_a").join(single("b"), "category_b").select(
        "category_a", "category_b", "orders_both", "orders_a", "orders_b", lift.cast("double").alias("lift")
    )


def review_word_scores(reviews: DataFrame) -> DataFrame:
    """For each word of the reviews, how many hold it and their mean score; a word counts once in a review."""
    scored = reviews.where("review_score IS NOT NULL").dropDuplicates(["order_id", "review_id"])
    words = lambda name: F.regexp_extract_all(F.coalesce(F.col(name), F.lit("")), F.lit(r"\p{L}+"), 0)
    found = F.concat(words("review_comment_title"), words("review_comment_message"))
    once = scored.select("review_score", F.explode(F.array_distinct(F.transform(found, F.lower))).alias("word"))
    index = once.groupBy("word").agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("_scores"))
    return index.select("word", "reviews", half_up_ratio(F.col("_scores"), F.col("reviews"), 2).alias("avg_score"))


CUBE = ("purchase_month", "customer_state", "product_category_name", "payment_type")


def sales_cube(raw: RawTables) -> DataFrame:
    """Revenue, items and orders for every combination of month, state, category and payment type, and every subtotal.

    Orders are counted without a distinct count: an order has one month, state and payment
    type, so it is one row of the order rollup, and one row for each category of its items. Both rollups are
    added up to cells first, and only the cells meet the 16 groupings. ``grouped_by`` names
    a row's dimensions.
    """
    pair = ("payment_type", "payment_installments")
    methods = payment_methods(raw.payments).withColumn("_type", F.col("payment_type"))
    paid = null_safe_pair_join(order_payment_mode(raw.payments), methods, pair).select("order_id", F.col("_type").alias("payment_type"))
    states = raw.customers.select("customer_id", F.upper("customer_state").alias("customer_state"))
    header = purchase_months(raw.orders).join(states, "customer_id", "left").select("order_id", "purchase_month", "customer_state")
    lines = raw.items.join(product_categories(raw.products), "product_id", "left")
    sums = lambda *more: [F.sum(c).alias(c) for c in ("revenue", "items_sold", *more)]
    by_category = lines.select("order_id", "product_category_name", item_revenue(F.col("price"), F.col("freight_value")).alias("revenue"), F.lit(1).alias("items_sold"))
    by_category = by_category.groupBy("order_id", "product_category_name").agg(*sums())
    cells = by_category.join(header, "order_id", "left").join(paid, "order_id", "left").withColumn("orders_count", F.lit(1))
    fine = cells.groupBy(*CUBE).agg(*sums("orders_count"))
    others = [c for c in CUBE if c != "product_category_name"]
    per_order = cells.groupBy("order_id", *others).agg(*sums()).withColumn("orders_count", F.lit(1))
    coarse = per_order.groupBy(*others).agg(*sums("orders_count")).withColumn("product_category_name", F.lit(None).cast("string"))

    def subtotals(table: DataFrame, with_category: bool) -> DataFrame:
        subsets = [[c for at, c in enumerate(CUBE) if bits >> at & 1] for bits in range(16)]
        chosen = [[F.col(c) for c in subset] for subset in subsets if ("product_category_name" in subset) == with_category]
        name = F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in CUBE])
        return table.groupingSets(chosen, *CUBE).agg(name.alias("grouped_by"), *sums("orders_count"))

    cube = subtotals(fine, True).unionByName(subtotals(coarse, False))
    return cube.select("grouped_by", *CUBE, money("revenue").alias("revenue"), "items_sold", "orders_count")


def anonymised_sales(raw: RawTables, k: int = 10) -> DataFrame:
    """Items without any id, each with an area and month that at least ``k`` people share.

    A zip and month with too few people is judged again with the others of its first three
    characters, then of its first; what is left has neither area nor month. People are counted
    over one row for each zip, month and person, and items only look their area up. Items and people
    are written once, without the ids that are no longer needed, as each step reads what the one before left.
    """
    people = raw.customers.select("customer_id", "customer_unique_id", pad_zip(F.col("customer_zip_code_prefix")).alias("zip"))
    bought = purchase_months(raw.orders).join(people, "customer_id").drop("customer_id")
    lines = raw.items.select("order_id", "product_id", "price", "freight_value").join(bought, "order_id").drop("order_id")
    lines = materialize(lines.join(product_categories(raw.products), "product_id", "left").drop("product_id"), "placed-items")
    left = lines.where("purchase_month IS NOT NULL").select("zip", "purchase_month", "customer_unique_id").distinct()
    shown = None
    for length in (None, 3, 1):
        left = materialize(left, "unplaced-people")
        area = F.col("zip") if length is None else F.substring("zip", 1, length)
        count = F.count if length is None else F.count_distinct  # people are distinct within a whole zip
        sizes = left.groupBy(area.alias("area"), "purchase_month").agg(count("customer_unique_id").alias("people"))
        enough = materialize(sizes.where(F.col("people") >= k).select("area", "purchase_month", F.lit(True).alias("fits")), "shown-areas")
        judged = left.withColumn("area", area).join(enough, ["area", "purchase_month"], "left")
        found = judged.where("fits").select("zip", "purchase_month", "area").distinct()
        shown = found if shown is None else shown.unionByName(found)
        left = judged.where("fits IS NULL").select("zip", "purchase_month", "customer_unique_id")
    placed = lines.join(materialize(shown, "shown-zips"), ["zip", "purchase_month"], "left")
    amount = lambda c: F.col(c).cast("decimal(12,2)").alias(c)
    month = F.when(F.col("area").isNotNull(), F.col("purchase_month"))
    return placed.select("area", month.alias("purchase_month"), "product_category_name", amount("price"), amount("freight_value"))


#: Months of history that the forecast rests on.
HISTORY_MONTHS = 12


def demand_forecast(raw: RawTables, cutoff: _dt.date = _dt.date(2023, 6, 1), months: int = 3) -> DataFrame:
    """Items of each category expected in each of the ``months`` from ``cutoff`` (the first of a month) on.

    The market as a whole follows the straight line through its last HISTORY_MONTHS months, and a category
    keeps the share it had over them. Single months of a category are too few items to follow.
    """
    begin = F.lit(cutoff)
    past = purchase_months(raw.orders).where(F.col("purchase_month") < begin).select("order_id", "purchase_month")
    known = raw.items.select("order_id", "product_id").join(past, "order_id").join(product_categories(raw.products), "product_id")
    ago = F.months_between("purchase_month", begin).cast("int")  # -1 for the last month before
    demand = known.groupBy("product_category_name", ago.alias("month")).agg(F.count(F.lit(1)).alias("items"))
    recent: Column = F.when(F.col("month") >= -HISTORY_MONTHS, F.col("items")).otherwise(0)
    categories = demand.groupBy("product_category_name").agg(F.sum(recent).alias("items"))
    market = demand.where(F.col("month") >= -HISTORY_MONTHS).groupBy("month").agg(F.sum("items").alias("items"))
    line = market.agg(
        F.sum("items").alias("total"),
        F.avg("items").alias("level"),
        F.avg("month").alias("middle"),
        F.coalesce(F.regr_slope("items", "month"), F.lit(0.0)).alias("slope"),
    ).first()
    ahead = F.col("ahead")
    market_items = F.greatest(F.lit(0.0), F.lit(line.level or 0.0) + F.lit(line.slope) * (ahead - F.lit(line.middle or 0.0)))
    day = F.add_months(begin, ahead)
    rows = categories.select("*", F.explode(F.sequence(F.lit(0), F.lit(months - 1))).alias("ahead"))
    return rows.select(
        "product_category_name",
        F.year(day).alias("year"),
        F.month(day).alias("month"),
        (market_items * F.col("items") / F.lit(line.total or 1)).alias("expected_items"),
    )
