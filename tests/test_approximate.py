"""Approximate counts and quantiles stay within their stated error of exact answers."""

from __future__ import annotations

import bisect

from pyspark.sql import functions as F

from starmart import jobs
from starmart.plans.star import star_from_raw
from starmart.sources.raw import read_raw_tables


def within(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= (2 if exact < 40 else 0.05 * exact)


def test_approx_orders_by_state(spark, small_dir):
    got = {r.customer_state: r for r in jobs.approx_orders_by_state(spark, small_dir).collect()}
    star = star_from_raw(read_raw_tables(spark, small_dir))
    exact = (
        star.with_customer(star.fact, "customer_state", "customer_unique_id")
        .groupBy("customer_state")
        .agg(F.count_distinct("order_id").alias("o"), F.count_distinct("customer_unique_id").alias("b"), F.count(F.lit(1)).alias("n"))
        .collect()
    )
    assert set(got) == {r.customer_state for r in exact}
    for r in exact:
        g = got[r.customer_state]
        assert within(g.approx_orders, r.o) and within(g.approx_buyers, r.b) and g.items == r.n


def test_approx_distinct_buyers_by_month(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    got = {(r.year, r.month): r for r in jobs.approx_distinct_buyers_by_month(spark, small_dir).collect()}
    purchased = F.to_timestamp("order_purchase_timestamp", "yyyy-MM-dd HH:mm:ss")
    exact = (
        raw.orders.join(raw.customers, "customer_id")
        .where(purchased.isNotNull())
        .groupBy(F.year(purchased).alias("y"), F.month(purchased).alias("m"))
        .agg(F.count(F.lit(1)).alias("n"), F.count_distinct("customer_unique_id").alias("b"))
        .collect()
    )
    assert set(got) == {(r.y, r.m) for r in exact}
    for r in exact:
        assert got[(r.y, r.m)].orders == r.n and within(got[(r.y, r.m)].approx_buyers, r.b)


def test_delivery_time_quantiles_rank_error(spark, small_dir):
    got = jobs.delivery_time_quantiles(spark, small_dir).collect()
    star = star_from_raw(read_raw_tables(spark, small_dir))
    f = star.with_calendar(star.fact.where(F.col("delivery_time_days").isNotNull()), "purchase_date_key", "year", "month")
    values: dict[tuple[int, int], list[int]] = {}
    for r in f.select("year", "month", "delivery_time_days").collect():
        values.setdefault((r.year, r.month), []).append(r.delivery_time_days)
    assert {(r.year, r.month) for r in got} == set(values)
    for r in got:
        sorted_values = sorted(values[(r.year, r.month)])
        n = len(sorted_values)
        assert r.items == n
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in sorted_values
            lo = bisect.bisect_left(sorted_values, v) + 1
            hi = bisect.bisect_right(sorted_values, v)
            assert lo - 1 <= (q + 0.01) * n and hi + 1 >= (q - 0.01) * n, (q, v, lo, hi, n)
