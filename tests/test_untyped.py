"""Columns of CSV exports without a schema get the one type that all of their values fit."""

from __future__ import annotations

import os

from starmart.sources.untyped import stage_untyped_csv
from starmart.sources.warehouse import TableStore


def test_types_come_from_all_values(spark, scratch):
    # Made-up exports: a late value of another type, missing values of several spellings, line breaks in quotes.
    parts = [
        'whole,big,mixed,flag,words,empty,odd name.x,stamp\n1,9223372036854775807,1,true,NA,,5,2022-01-01 00:00:00\n007,9223372036854775808,2.5e3,False,"a\nb",NaN,n/a,\n',
        "whole,big,mixed,flag,words,empty,odd name.x,stamp\n-3,1,NULL,TRUE,12,None,x,NA\n",
    ]
    os.makedirs(f"{scratch}/in/things")
    for at, text in enumerate(parts):
        with open(f"{scratch}/in/things/{at}.csv", "w", encoding="utf-8") as out:
            out.write(text)
    staging = TableStore(spark, f"{scratch}/staging")
    report = [tuple(row) for row in stage_untyped_csv(spark, f"{scratch}/in", staging).collect()]
    assert report == [
        ("things", "whole", "bigint", 3), ("things", "big", "double", 3), ("things", "mixed", "double", 2), ("things", "flag", "boolean", 3),
        ("things", "words", "string", 2), ("things", "empty", "double", 0), ("things", "odd name.x", "string", 2), ("things", "stamp", "string", 1),
    ]
    rows = sorted((tuple(row) for row in staging.read("things").collect()), key=repr)
    assert rows == sorted(
        [
            (1, 2.0**63, 1.0, True, None, None, "5", "2022-01-01 00:00:00"),
            (7, 2.0**63, 2500.0, False, "a\nb", None, None, None),
            (-3, 1.0, None, True, "12", None, "x", None),
        ],
        key=repr,
    )
    assert stage_untyped_csv(spark, f"{scratch}/nothing", staging).count() == 0
