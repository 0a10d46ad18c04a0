"""Refresh, publication and CSV hand-off behave as a warehouse load must."""

from __future__ import annotations

import csv
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.plans import pipeline as P
from starmart.schemas import RAW_SCHEMAS, WAREHOUSE_TABLES
from starmart.sources import records
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.folder import ingest_folder
from starmart.sources.untyped import read_untyped_csv
from starmart.sources.warehouse import TableStore


def counts(df):
    return dict((r.table_name, r.row_count) for r in df.collect())


def test_a_stopped_publication_changes_nothing(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.names() == []
    store.publish({"t": spark.range(3), "u": spark.range(1)})
    broken = spark.range(2).withColumn("id", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        store.publish({"t": spark.range(9), "u": broken})
    assert store.read("t").count() == 3 and store.read("u").count() == 1
    TableStore(spark, scratch).publish({"t": spark.range(9), "u": spark.range(2)})
    assert store.read("t").count() == 9 and store.read("u").count() == 2


def test_old_copies_are_deleted_by_the_store_that_wrote_them(spark, scratch):
    TableStore(spark, scratch).publish({"t": spark.range(1), "u": spark.range(1)})
    store = TableStore(spark, scratch)
    store.replace("t", spark.range(2))
    store.replace("t", spark.range(3))
    left = store.drop_old_copies("t")
    assert len(left) == 1 and spark.read.parquet(left[0]).count() == 1
    assert store.drop_old_copies("t") == left
    assert store.read("t").count() == 3 and store.read("u").count() == 1


def test_replace_changes_schema_whole(spark, scratch):
    store = TableStore(spark, scratch)
    store.replace("t", spark.createDataFrame([(1, "a")], "x int, y string"))
    store.replace("t", spark.createDataFrame([(2.5,)], "z double"))
    assert store.read("t").columns == ["z"] and store.read("t").count() == 1


def test_refresh_twice_gives_identical_tables(spark, small_dir, scratch):
    first = counts(P.full_refresh(spark, small_dir, f"{scratch}/a"))
    second = counts(P.full_refresh(spark, small_dir, f"{scratch}/a"))
    assert first == second and set(first) == set(WAREHOUSE_TABLES)
    store = P.warehouse_store(spark, f"{scratch}/a")
    assert store.publications().count() == 2
    fact = store.read("fact_order")
    keys = sorted(r.sales_key for r in fact.select("sales_key").collect())
    assert keys == list(range(1, fact.count() + 1))


def test_csv_round_trip_keeps_odd_text(spark, scratch):
    # Made-up review text with quotes, CRLF, commas, accents, emoji and spaces.
    rows = [("r1", "o1", 5, "  Ótimo, \"bom\" ", "linha 1\r\nlinha 2 😀", "2022-01-01 00:00:00", None)]
    df = spark.createDataFrame(rows, RAW_SCHEMAS["shop_order_reviews"])
    write_csv(df, f"{scratch}/csv")
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/csv", df.schema).collect()] == rows


def test_folder_ingest_takes_only_direct_csv_files(spark, scratch):
    landing = f"{scratch}/in"
    os.makedirs(f"{landing}/sub")
    for name in ["A.csv", "b.CSV", "c.txt", "sub/d.csv"]:
        with open(f"{landing}/{name}", "w", encoding="utf-8") as fh:
            fh.write("x,y\n1,2\n")
    got = counts(ingest_folder(spark, landing, TableStore(spark, f"{scratch}/staging")))
    assert got == {"a": 1}


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_large_files_are_read_by_many_tasks(spark, scratch, monkeypatch, end):
    # Made-up reviews, some with line breaks, quotes and commas, and one longer than a stretch of the file.
    texts = ["plain", 'says "good", twice', 'one\ntwo\r\n"three"\n', '"', ',"\n",', "a,\n\nb"]
    reviews = [(n, texts[n * n % 7 % 6] if n != 200 else "long\n" * 900) for n in range(400)]
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/Notes.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=end).writerows([("id", "note"), *reviews])
    with open(f"{scratch}/in/Stray.csv", "w", encoding="utf-8") as file:
        file.write("id,size\n" + '1,5" pipe\n2,"two\nlines"\n' * 300)
    monkeypatch.setattr(records, "LARGE_FILE", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        folder = records.split_records(spark, f"{scratch}/in/Notes.csv")
        assert len(spark.read.text(folder).inputFiles()) > 5
        assert records.split_records(spark, f"{scratch}/in/Stray.csv") is None
        store = TableStore(spark, f"{scratch}/staging")
        assert counts(ingest_folder(spark, f"{scratch}/in", store)) == {"notes": 400, "stray": 600}
        assert sorted(map(tuple, store.read("notes").collect())) == sorted(map(tuple, read_untyped_csv(spark, f"{scratch}/in/Notes.csv")[0].collect()))
        assert end == "\r\n" or sorted(map(tuple, store.read("notes").collect())) == reviews
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_large_files_without_line_breaks_in_values_are_not_copied(spark, scratch, monkeypatch):
    # Made-up notes with quotes, commas, spaces and empty values, and empty lines between them.
    notes = [(n, ["plain", 'says "good", twice', '"', " a ", None][n % 5]) for n in range(400)]
    quoted = lambda note: '"' + note.replace('"', '""') + '"' if note and '"' in note else note or ""
    os.makedirs(f"{scratch}/in")
    with open(f"{scratch}/in/Notes.csv", "w", encoding="utf-8") as file:
        file.write("\nid,note\n" + "".join(f"{n},{quoted(note)}\n" + "\n" * (n % 9 == 0) for n, note in notes))
    # A line of spaces is a value here, which only the other way to read keeps.
    with open(f"{scratch}/in/Spaces.csv", "w", encoding="utf-8") as file:
        file.write("note\n" + "a\n  \n" * 300)
    monkeypatch.setattr(records, "LARGE_FILE", 1000)
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        path = f"{scratch}/in/Notes.csv"
        assert records.split_records(spark, path) == path
        found = read_untyped_csv(spark, path, path)[0]
        assert found.rdd.getNumPartitions() > 3 and sorted(map(tuple, found.collect())) == notes
        typed = read_csv(spark, path, StructType.fromDDL("note STRING, id BIGINT"), path)
        assert sorted((row.id, row.note) for row in typed.collect()) == notes
        store = TableStore(spark, f"{scratch}/staging")
        assert counts(ingest_folder(spark, f"{scratch}/in", store)) == {"notes": 400, "spaces": 600}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_tables_read_together_come_from_one_publication(spark, scratch):
    store = TableStore(spark, scratch)
    store.publish({"t": spark.range(1), "u": spark.range(1)})
    tables = store.read_all(["t", "u"])
    store.publish({"t": spark.range(2), "u": spark.range(2)})
    assert [df.count() for df in tables.values()] == [1, 1]


def test_bad_purchase_stamp_stops_the_refresh_and_keeps_the_warehouse(spark, small_dir, scratch):
    from starmart.plans.quality import BadPurchaseStamps
    from starmart.schemas import RAW_TABLES

    before = counts(P.full_refresh(spark, small_dir, f"{scratch}/w"))
    for name in RAW_TABLES:
        df = spark.read.parquet(f"{small_dir}/{name}.parquet")
        if name == "shop_orders":  # a stamp corrupted for this test
            df = df.withColumn("order_purchase_timestamp", F.lit("2022-01-01 00:00:00\n"))
        df.write.parquet(f"{scratch}/raw/{name}.parquet")
    with pytest.raises(BadPurchaseStamps):
        P.full_refresh(spark, f"{scratch}/raw", f"{scratch}/w")
    store = P.warehouse_store(spark, f"{scratch}/w")
    assert {name: store.read(name).count() for name in WAREHOUSE_TABLES} == before


def test_csv_columns_are_matched_by_name(spark, scratch):
    write_csv(spark.createDataFrame([("x", 1)], "b string, a int"), f"{scratch}/csv")
    wanted = spark.createDataFrame([], "a int, b string").schema
    assert [tuple(r) for r in read_csv(spark, f"{scratch}/csv", wanted).collect()] == [(1, "x")]
    with pytest.raises(ValueError):
        read_csv(spark, f"{scratch}/csv", spark.createDataFrame([], "a int, c string").schema)
