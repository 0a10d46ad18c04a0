"""Streams resume from their checkpoints and end equal to the batch results."""

from __future__ import annotations

from pyspark.sql import functions as F

from starmart import jobs
from starmart import streaming as S
from starmart.plans.facts import fact_order
from starmart.plans.warehouse import keyed_dimensions
from starmart.sources.raw import read_raw_tables
from starmart.sources.warehouse import TableStore


def land(df, folder, part, parts=2):
    df.where(F.pmod(F.xxhash64(*df.columns), F.lit(parts)) == part).write.mode("append").parquet(folder)


def sorted_rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_order_ingest_exactly_once_across_restarts(spark, small_dir, scratch):
    orders = read_raw_tables(spark, small_dir).orders
    for part in range(2):
        land(orders, f"{scratch}/in", part)
        S.run_order_ingest(spark, f"{scratch}/in", f"{scratch}/staging", f"{scratch}/ck")
    S.run_order_ingest(spark, f"{scratch}/in", f"{scratch}/staging", f"{scratch}/ck")
    assert sorted_rows(spark.read.parquet(f"{scratch}/staging")) == sorted_rows(orders)


def test_monthly_revenue_stream_equals_batch_report(spark, small_dir, scratch):
    raw = read_raw_tables(spark, small_dir)
    results = TableStore(spark, f"{scratch}/results")
    for part in range(2):
        land(raw.items, f"{scratch}/in", part)
        S.run_revenue_by_month(spark, f"{scratch}/in", raw.orders, results, f"{scratch}/ck")
    assert sorted_rows(results.read("revenue_by_month")) == sorted_rows(jobs.revenue_by_time(spark, small_dir))


def test_review_scores_stream_equals_batch(spark, small_dir, scratch):
    raw = read_raw_tables(spark, small_dir)
    for part in range(3):
        land(raw.reviews, f"{scratch}/in", part, parts=3)
        S.run_review_scores(spark, f"{scratch}/in", f"{scratch}/results", f"{scratch}/ck")
    expected = sorted_rows(jobs.order_review_average(spark, small_dir))
    assert sorted_rows(S.read_review_scores(spark, f"{scratch}/results")) == expected
    # A batch that is written again after a failure changes nothing.
    stored = spark.read.parquet(f"{scratch}/results")
    stored.where("batch_id = 1").write.parquet(f"{scratch}/again")
    spark.read.parquet(f"{scratch}/again").write.mode("append").parquet(f"{scratch}/results")
    assert sorted_rows(S.read_review_scores(spark, f"{scratch}/results")) == expected


def test_fact_stream_equals_batch_fact(spark, small_dir, scratch):
    raw = read_raw_tables(spark, small_dir)
    dims = keyed_dimensions(raw)
    for part in range(2):
        land(raw.items, f"{scratch}/in", part)
        S.run_fact_append(spark, f"{scratch}/in", raw.orders, raw.payments, raw.reviews, dims, f"{scratch}/fact", f"{scratch}/ck")
    expected = fact_order(raw.items, raw.orders, raw.payments, raw.reviews, dims).drop("sales_key")
    assert sorted_rows(S.read_fact_stream_output(spark, f"{scratch}/fact")) == sorted_rows(expected)
