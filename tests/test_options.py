"""Optional corrections: wider calendar, normalised category lookup, normalised payment vote."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.plans.dimensions import dim_date, product_rows
from starmart.plans.orders import order_payment_mode
from starmart.schemas import RAW_SCHEMAS


def test_calendar_can_span_deliveries(spark):
    orders = spark.createDataFrame(
        [("o1", "c1", "delivered", "2017-01-01 10:00:00", None, None, "2017-01-09 10:00:00", "2017-01-05 00:00:00"),
         ("o2", "c1", "delivered", "2017-01-03 10:00:00", None, None, "bad", "2017-01-08 00:00:00")],
        RAW_SCHEMAS["shop_orders"],
    )
    assert dim_date(orders).count() == 3
    wide = dim_date(orders, span_columns=("order_delivered_customer_date",))
    assert tuple(wide.agg(F.min("full_date"), F.max("full_date")).first()) == (dt.date(2017, 1, 1), dt.date(2017, 1, 9))


def test_category_lookup_can_be_normalised(spark):
    products = spark.createDataFrame([("p1", "cama_mesa_banho", *[None] * 7)], RAW_SCHEMAS["shop_products"])
    names = spark.createDataFrame([("cama_mesa_banho", "bed_bath_table")], RAW_SCHEMAS["shop_category_names"])
    assert product_rows(products, names).first().category_name_english == "Cama Mesa Banho"
    assert product_rows(products, names, normalize_lookup=True).first().category_name_english == "bed_bath_table"


def test_payment_vote_can_be_normalised(spark):
    payments = spark.createDataFrame(
        [("o1", 1, " Credit_Card ", "1", 1.0), ("o1", 2, "credit_card", "1", 1.0), ("o1", 3, "boleto", "1", 1.0),
         ("o1", 4, "boleto", "1", 1.0)],
        RAW_SCHEMAS["shop_order_payments"],
    )
    assert order_payment_mode(payments).first().payment_type == "boleto"
    assert order_payment_mode(payments, normalize_payments=True).first().payment_type == "boleto"
    payments2 = payments.union(spark.createDataFrame([("o1", 5, "CREDIT_CARD", "1", 1.0)], RAW_SCHEMAS["shop_order_payments"]))
    assert order_payment_mode(payments2).first().payment_type == "boleto"
    assert order_payment_mode(payments2, normalize_payments=True).first().payment_type == "credit_card"
