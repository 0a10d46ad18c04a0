"""Predictions are judged on orders that the models have not seen, and ignore what is only known later."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest
from pyspark.sql import functions as F

from starmart.plans import delivery, market
from starmart.sources.raw import read_raw_tables, tables_from_frames
from tests.compare import counted

RISK_DAY, DEMAND_DAY = dt.date(2023, 6, 1), dt.date(2023, 6, 1)


@pytest.fixture(scope="module")
def large(spark):
    return read_raw_tables(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.1")


def risks(raw, orders=None):
    return delivery.late_delivery_risk(orders or raw.orders, raw.items, raw.customers, raw.sellers, RISK_DAY)


def test_late_orders_are_foreseen(spark, large):
    stamps = large.orders.select("order_id", F.col("order_delivered_customer_date").alias("d"), F.col("order_estimated_delivery_date").alias("e"))
    rows = risks(large).join(stamps, "order_id").toPandas()
    assert rows.late_probability.between(0, 1).all() and rows.order_id.is_unique
    rows = rows[rows.d.str.fullmatch(r"\d{4}(-\d\d){2} \d\d(:\d\d){2}", na=False)]
    late = rows.d > rows.e
    ranks = rows.late_probability.rank()
    positive = late.sum()
    area = (ranks[late].sum() - positive * (positive + 1) / 2) / (positive * (~late).sum())
    assert positive >= 100 and area >= 0.8
    assert abs(rows.late_probability.mean() - late.mean()) <= 0.05


def test_risk_ignores_what_comes_after_the_purchase(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    new = F.col("order_purchase_timestamp") >= str(RISK_DAY)
    later = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_status"]
    changed = raw.orders.withColumns({c: F.when(new, F.lit("x")).otherwise(F.col(c)) for c in later})
    found = lambda df: {r.order_id: round(r.late_probability, 9) for r in df.collect()}
    assert found(risks(raw)) == found(risks(raw, changed))
    assert {r.late_probability for r in risks(raw, raw.orders.where(new)).collect()} == {0.5}


def test_orders_are_joined_once_for_all_steps(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    orders, read = counted(raw.orders)
    risks(raw, orders).collect()
    assert read.value == raw.orders.count()


def test_demand_beats_repeating_the_last_month(spark, large):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    bought = duckdb.sql(f"""SELECT product_category_name AS name, CAST(order_purchase_timestamp[6:7] AS INT) AS month, count(*) AS items
      FROM '{folder}/shop_order_items.parquet' JOIN '{folder}/shop_orders.parquet' USING (order_id) JOIN '{folder}/shop_products.parquet' USING (product_id)
      WHERE order_purchase_timestamp[:4] = '2023' GROUP BY 1, 2""").fetchall()
    bought = {(name and name.replace("_", " ").title(), month): items for name, month, items in bought}
    found = {(r.product_category_name, r.month): r.expected_items for r in market.demand_forecast(large, DEMAND_DAY).collect()}
    assert {month for _, month in found} == {6, 7, 8} and min(found.values()) >= 0
    error = sum(abs(value - bought.get(key, 0)) for key, value in found.items())
    repeated = sum(abs(bought.get((name, 5), 0) - bought.get((name, month), 0)) for name, month in found)
    assert error <= 0.9 * repeated


def test_demand_rests_on_earlier_orders_only(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    early = tables_from_frames(spark, [("shop_orders", raw.orders.where(F.col("order_purchase_timestamp") < str(DEMAND_DAY))), ("shop_order_items", raw.items), ("shop_products", raw.products)])
    found = lambda source: sorted((tuple(r) for r in market.demand_forecast(source, DEMAND_DAY).collect()), key=repr)
    assert found(raw) == found(early) and found(raw)
    assert market.demand_forecast(raw, dt.date(2000, 1, 1)).count() == 0


def test_sales_are_joined_once_for_all_areas(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    orders, read = counted(raw.orders)
    names = ["shop_order_items", "shop_customers", "shop_products"]
    sales = market.anonymised_sales(tables_from_frames(spark, [("shop_orders", orders), *[(name, raw[name]) for name in names]]))
    assert sales.count() == raw.items.join(raw.orders, "order_id").join(raw.customers, "customer_id").count()
    assert read.value == raw.orders.count()
