"""Merges into existing tables, checked on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from starmart.operators.merge import continue_keys, merge_by_key, merge_dimension_keys, open_history, scd2_merge
from tests.compare import counted


def rows(df, *cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_merge_by_key_replaces_inserts_and_collapses_copies(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 1, "keep")], "k string, n int, v string")
    updates = spark.createDataFrame([("a", 1, "new"), ("c", 1, "ins"), ("c", 1, "ins")], "k string, n int, v string")
    merged = merge_by_key(target, updates, ["k", "n"])
    assert rows(merged, "k", "n", "v") == [("a", 1, "new"), ("b", 1, "keep"), ("c", 1, "ins")]


def test_scd2_merge_closes_changes_and_reopens(spark):
    day1, day2, day3 = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)
    snap1 = spark.createDataFrame([("x", "A"), ("y", "B"), ("z", "C")], "id string, attr string")
    history = open_history(snap1, "id", ["attr"], day1)
    snap2 = spark.createDataFrame([("x", "A"), ("y", "B2"), ("w", None)], "id string, attr string")
    history = scd2_merge(history, snap2, "id", ["attr"], day2)
    snap3 = spark.createDataFrame([("x", "A"), ("y", "B2"), ("w", None), ("z", "C")], "id string, attr string")
    history = scd2_merge(history, snap3, "id", ["attr"], day3)
    got = rows(history, "id", "version", "attr", "effective_date", "end_date", "is_current")
    assert got == [
        ("w", 1, None, "01/02/2025", "30/01/2035", True),
        ("x", 1, "A", "01/01/2025", "30/12/2034", True),
        ("y", 1, "B", "01/01/2025", "01/02/2025", False),
        ("y", 2, "B2", "01/02/2025", "30/01/2035", True),
        ("z", 1, "C", "01/01/2025", "01/02/2025", False),
        ("z", 2, "C", "01/03/2025", "27/02/2035", True),
    ]


def test_merge_dimension_keys_keeps_existing_keys(spark):
    existing = spark.createDataFrame([(1, "b", "old"), (2, "d", "old")], "key bigint, id string, v string")
    incoming = spark.createDataFrame([("a", "n1"), ("b", "n2"), ("c", "n3"), ("d", "n4")], "id string, v string")
    merged = merge_dimension_keys(existing, incoming, "id", "key")
    assert rows(merged, "key", "id", "v") == [(1, "b", "n2"), (2, "d", "n4"), (3, "a", "n1"), (4, "c", "n3")]


def test_new_rows_continue_the_keys_and_rows_are_read_once(spark):
    existing = spark.createDataFrame([(1, "b"), (4, "d")], "key bigint, id string")
    matched, read = counted(spark.createDataFrame([(None, "c"), (1, "b"), (None, "a")], "key bigint, id string"))
    assert rows(continue_keys(matched, "key", [F.col("id").asc()], existing), "key", "id") == [(1, "b"), (5, "a"), (6, "c")]
    assert read.value == 3
