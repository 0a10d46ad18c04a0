"""A five-item marketplace with hand-worked warehouse and report values.

The rows are made up for the test. They hold the awkward cases: a tie in the
payment vote, an undefined payment type, a product without category or
measures, a zip without geolocation, an unparseable approval stamp, an
undelivered order, a delivery after the last purchase day and a review mean
ending in .25.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from starmart import jobs
from starmart.schemas import RAW_SCHEMAS

ROWS = {
    "shop_customers": [
        ("c1", "u1", 1037, "sao paulo", "sp"),
        ("c2", "u2", 13450, "santa barbara d'oeste", "SP"),
        ("c3", "u1", 99999, "embu-guacu", "rj"),
    ],
    "shop_sellers": [("s1", 1037, "sao paulo", "sp"), ("s2", 20000, "rio de janeiro", "RJ")],
    "shop_geolocation": [
        (1037, -23.25, -46.75, "são paulo", "SP"),
        (1037, -23.5, -46.5, "sao paulo", "SP"),
        (13450, -22.75, -47.5, None, None),
    ],
    "shop_products": [
        ("p1", "cama_mesa_banho", 40.0, 287.0, 1.0, 225.0, 16.0, 10.0, 14.0),
        ("p2", None, None, None, None, None, None, None, None),
        ("p3", "pc_gamer", 50.0, 100.0, 2.0, 1000.0, 30.0, 20.0, 10.0),
    ],
    "shop_category_names": [("cama_mesa_banho", "bed_bath_table")],
    "shop_orders": [
        ("o1", "c1", "delivered", "2017-01-01 23:00:00", "2017-01-02 08:00:00", "2017-01-03 09:00:00", "2017-01-05 01:00:00", "2017-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2017-01-20 10:00:00", "2017-01-20 11:00:00", "2017-01-25 10:00:00", "2017-02-03 12:00:00", "2017-02-03 00:00:00"),
        ("o3", "c3", "shipped", "2017-02-05 09:00:00", "bad", "2017-02-06 09:00:00", None, "2017-02-20 00:00:00"),
        ("o4", "c1", "delivered", "2017-02-10 12:00:00", "2017-02-10 13:00:00", "2017-02-11 12:00:00", "2017-02-15 12:00:00", "2017-02-25 00:00:00"),
    ],
    "shop_order_items": [
        ("o1", 1, "p1", "s1", "2017-01-03 00:00:00", 100.0, 10.0),
        ("o1", 2, "p3", "s2", "2017-01-03 00:00:00", 50.0, 5.0),
        ("o2", 1, "p1", "s1", "2017-01-22 00:00:00", 200.0, 20.0),
        ("o3", 1, "p2", "s2", "2017-02-07 00:00:00", 30.0, 3.0),
        ("o4", 1, "p3", "s1", "2017-02-12 00:00:00", 70.0, 12.0),
    ],
    "shop_order_payments": [
        ("o1", 1, "credit_card", "3", 80.0),
        ("o1", 2, "voucher", "1", 85.0),
        ("o2", 1, "boleto", "1", 220.0),
        ("o3", 1, "not_defined", "1", 33.0),
        ("o4", 1, "credit_card", "3", 82.0),
    ],
    "shop_order_reviews": [
        ("r1", "o1", 5, None, None, "2017-01-06 00:00:00", "2017-01-07 10:00:00"),
        ("r2", "o1", 4, None, None, "2017-01-06 00:00:00", None),
        ("r3", "o1", 4, None, None, "2017-01-06 00:00:00", None),
        ("r4", "o1", 4, None, None, "2017-01-06 00:00:00", None),
        ("r5", "o2", 1, None, None, "2017-02-04 00:00:00", None),
        ("r6", "o4", 5, None, None, "2017-02-16 00:00:00", None),
    ],
}


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("golden"))
    for name, rows in ROWS.items():
        spark.createDataFrame(rows, RAW_SCHEMAS[name]).coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df):
    return [tuple(r) for r in df.collect()]


def D(text):
    return Decimal(text)


def test_kpi_overview(spark, golden_dir):
    assert rows(jobs.kpi_overview(spark, golden_dir)) == [
        (D("500.00"), 4, 5, D("125.00"), D("3.60"), D("6.3"), D("0.2000"))
    ]


def test_monthly_and_state_reports(spark, golden_dir):
    assert rows(jobs.revenue_by_time(spark, golden_dir)) == [(2017, 1, D("385.00")), (2017, 2, D("115.00"))]
    assert rows(jobs.revenue_by_state(spark, golden_dir)) == [("SP", D("467.00"), 3), ("RJ", D("33.00"), 1)]


def test_categories_and_sellers(spark, golden_dir):
    assert rows(jobs.top_product_categories(spark, golden_dir)) == [
        ("Cama Mesa Banho", D("330.00"), 2, D("2.60")),
        ("Pc Gamer", D("137.00"), 2, D("4.60")),
        (None, D("33.00"), 1, None),
    ]
    assert rows(jobs.top_sellers(spark, golden_dir)) == [
        ("s1", "Sao Paulo", "SP", D("412.00"), 3, D("3.40")),
        ("s2", "Rio De Janeiro", "RJ", D("88.00"), 2, D("4.20")),
    ]


def test_payments_delivery_status(spark, golden_dir):
    assert rows(jobs.payment_distribution(spark, golden_dir)) == [
        ("boleto", D("220.00"), 1, D("72.85")),
        ("credit_card", D("82.00"), 1, D("27.15")),
    ]
    assert rows(jobs.delivery_performance(spark, golden_dir)) == [
        (2017, 1, 2, 0, D("100.00")),
        (2017, 2, 1, 1, D("0.00")),
    ]
    assert rows(jobs.order_status_breakdown(spark, golden_dir)) == [
        ("delivered", D("467.00"), 3, 4),
        ("shipped", D("33.00"), 1, 1),
    ]


def test_dimensions(spark, golden_dir):
    customers = rows(jobs.build_dim_customer(spark, golden_dir).orderBy("customer_key"))
    assert [(r[0], r[3], r[4], r[5], r[6], r[7]) for r in customers] == [
        (1, "01037", "Sao Paulo", "SP", -23.375, -46.625),
        (2, "13450", "Santa Barbara D'Oeste", "SP", -22.75, -47.5),
        (3, "99999", "Embu-Guacu", "RJ", None, None),
    ]
    assert {r[8:] for r in customers} == {("01/01/2025", "30/12/2034", True)}
    assert rows(jobs.build_dim_location(spark, golden_dir).orderBy("location_key")) == [
        (1, "01037", "sao paulo", "SP", -23.375, -46.625),
        (2, "13450", "Unknown", "Unknown", -22.75, -47.5),
    ]
    assert rows(jobs.build_dim_payment(spark, golden_dir).orderBy("payment_key")) == [
        (1, "boleto", 1),
        (2, "credit_card", 3),
        (3, "voucher", 1),
        (4, None, 1),
    ]
    calendar = jobs.build_dim_date(spark, golden_dir).orderBy("full_date")
    first = calendar.first()
    assert calendar.count() == 41
    assert (first.date_key, first.year, first.quarter, first.week_of_year, first.day_of_week, first.is_weekend) == (
        1012017, 2017, 1, 52, "Sunday", True
    )


def test_fact(spark, golden_dir):
    fact = jobs.build_fact_order(spark, golden_dir).orderBy("sales_key")
    got = [
        (r.sales_key, r.order_id, r.product_key, r.seller_key, r.customer_key, r.payment_key,
         r.purchase_date_key, r.approved_date_key, r.delivery_date_key, r.review_score_avg,
         r.delivery_time_days, r.is_late_delivery)
        for r in fact.collect()
    ]
    assert got == [
        (1, "o1", 1, 1, 1, None, 1012017, 2012017, 5012017, 4.2, 3, False),
        (2, "o1", 3, 2, 1, None, 1012017, 2012017, 5012017, 4.2, 3, False),
        (3, "o2", 1, 1, 2, 1, 20012017, 20012017, 3022017, 1.0, 14, True),
        (4, "o3", 2, 2, 3, None, 5022017, 19000101, 19000101, None, None, False),
        (5, "o4", 3, 1, 1, 2, 10022017, 10022017, 15022017, 5.0, 5, False),
    ]
