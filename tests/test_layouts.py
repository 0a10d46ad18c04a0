"""Exports with changing columns become one table; lines that don't fit are kept as they were."""

from __future__ import annotations

import os

import pytest

from starmart.schemas import columns
from starmart.sources.layouts import stage_changing_csv
from starmart.sources.warehouse import TableStore

SCHEMA = columns("Id BIGINT, name STRING, price DOUBLE")


def write(folder: str, files: dict[str, str]) -> None:
    for name, text in files.items():
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "w", encoding="utf-8", newline="") as out:
            out.write(text)


def rows(df):
    return sorted((tuple(row) for row in df.collect()), key=repr)


def test_values_follow_header_names(spark, scratch):
    # Made-up exports; the damaged lines are deliberate.
    write(
        f"{scratch}/in",
        {
            "2016/a.csv": 'id,name,price\n1,"Ana, ""A""",2.5\n2,Bo,\n2,Bo,\n3,Cy,error\n4,Di\n5,Ed,1,2\nx,"Fy, F",1\n',
            "2017/b c%.csv": "PRICE,NAME,ID\r\n7.25,Gil,6\r\n7.25,Gil\r\n",
            "c.csv": "id,Channel,_metadata,damaged_line\n7,web,m,d\n",
            "d.csv": "id,name,price\n",
            "e.csv": "",
        },
    )
    staging = TableStore(spark, f"{scratch}/staging")
    staged = stage_changing_csv(spark, f"{scratch}/in", SCHEMA, staging, "things")
    assert staged.columns == ["Id", "name", "price", "channel", "_metadata", "damaged_line"]
    assert dict(staged.dtypes)["Id"] == "bigint" and dict(staged.dtypes)["price"] == "double"
    assert rows(staged) == sorted(
        [
            (1, 'Ana, "A"', 2.5, None, None, None),
            (2, "Bo", None, None, None, None),
            (2, "Bo", None, None, None, None),
            (6, "Gil", 7.25, None, None, None),
            (7, None, None, "web", "m", "d"),
        ],
        key=repr,
    )
    damaged = {(row.file_path.rpartition("/in/")[2], row.line) for row in staging.read("things_damaged").collect()}
    first = {("2016/a.csv", line) for line in ("3,Cy,error", "4,Di", "5,Ed,1,2", 'x,"Fy, F",1')}
    assert damaged == first | {("2017/b%20c%25.csv", "7.25,Gil")}


def test_later_exports_replace_earlier_ones(spark, scratch):
    staging = TableStore(spark, f"{scratch}/staging")
    write(f"{scratch}/in", {"a.csv": "id\n1\nx\n"})
    assert rows(stage_changing_csv(spark, f"{scratch}/in", SCHEMA, staging, "things")) == [(1, None, None)]
    assert stage_changing_csv(spark, f"{scratch}/nothing", SCHEMA, staging, "things").columns == ["Id", "name", "price"]
    assert staging.read("things").count() == staging.read("things_damaged").count() == 0


def test_a_column_named_twice_fails(spark, scratch):
    write(f"{scratch}/in", {"a.csv": "id,ID\n1,2\n"})
    with pytest.raises(ValueError, match="names a column twice"):
        stage_changing_csv(spark, f"{scratch}/in", SCHEMA, TableStore(spark, f"{scratch}/staging"), "things")
