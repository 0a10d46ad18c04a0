"""Dense keys equal a global row_number, whatever the partitioning."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import with_dense_key


def test_dense_key_matches_row_number(spark):
    rng = random.Random(3)
    rows = [(f"id{rng.randint(0, 500):04d}", rng.randint(1, 3)) for _ in range(3000)]
    rows += [("id0001", 1)] * 5 + [(None, 2)]  # copies and a NULL id
    df = spark.createDataFrame(rows, "id string, n int").repartition(7)
    order = [F.col("id").asc_nulls_last(), F.col("n").asc()]
    keyed = with_dense_key(df, "k", order, partitions=5)
    got = sorted(((r.k, r.id, r.n) for r in keyed.collect()), key=lambda t: t[0])
    want_df = df.select(F.row_number().over(Window.orderBy(*order)).alias("k"), "id", "n")
    want = sorted(((r.k, r.id, r.n) for r in want_df.collect()), key=lambda t: t[0])
    # Rows that tie on the order are identical, so the numbering must agree exactly.
    assert got == want


def test_dense_key_start_offset(spark):
    df = spark.createDataFrame([("b",), ("a",), ("c",)], "id string")
    keyed = with_dense_key(df, "k", [F.col("id").asc()], start=11)
    assert sorted((r.id, r.k) for r in keyed.collect()) == [("a", 11), ("b", 12), ("c", 13)]


def test_empty_input(spark):
    df = spark.createDataFrame([], "id string")
    assert with_dense_key(df, "k", [F.col("id").asc()]).count() == 0


def test_dense_key_with_session_partitioning(spark):
    # Default partitioning: adaptive execution may merge adjacent ranges.
    df = spark.range(0, 20000).select((F.col("id") * 7919 % 20011).cast("string").alias("id")).repartition(6)
    keyed = with_dense_key(df, "k", [F.col("id").asc()])
    got = sorted(tuple(r) for r in keyed.select("k", "id").collect())
    want = sorted(tuple(r) for r in df.select(F.row_number().over(Window.orderBy("id")).alias("k"), "id").collect())
    assert got == want


def test_reading_keys_reads_the_rows_once(spark):
    keyed = with_dense_key(spark.range(50).repartition(3), "k", [F.col("id").asc()], partitions=4)
    assert keyed._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert sorted(map(tuple, keyed.collect())) == [(n + 1, n) for n in range(50)]
