"""Compare a Spark result with DuckDB expected-result SQL over the same raw tables."""

from __future__ import annotations

import math
from decimal import Decimal

import duckdb
import pandas as pd
from pyspark import Accumulator
from pyspark.sql import DataFrame

from starmart.schemas import RAW_TABLES


def counted(df: DataFrame) -> tuple[DataFrame, Accumulator]:
    """The same rows, and a counter of how many of them have been read."""
    read = df.sparkSession.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    return df.mapInArrow(count, df.schema), read


def duckdb_result(raw_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in RAW_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{raw_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = rel.columns
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    return v


def _key(row):
    return tuple((x is None, "" if x is None else str(type(x)), x if x is not None else 0) for x in row)


def compare(df: DataFrame, raw_dir: str, sql: str, ordered: bool = False) -> str | None:
    """Return None when equal, else a short description of the first difference."""
    spark_rows = [tuple(_norm(v) for v in r) for r in df.collect()]
    cols, duck_rows = duckdb_result(raw_dir, sql)
    duck_rows = [tuple(_norm(v) for v in r) for r in duck_rows]
    if list(cols) != list(df.columns):
        return f"columns differ: spark {df.columns} duckdb {cols}"
    if len(spark_rows) != len(duck_rows):
        return f"row count differs: spark {len(spark_rows)} duckdb {len(duck_rows)}"
    a = spark_rows if ordered else sorted(spark_rows, key=_key)
    b = duck_rows if ordered else sorted(duck_rows, key=_key)
    for i, (x, y) in enumerate(zip(a, b)):
        if x != y:
            return f"row {i} differs:\n  spark  {x}\n  duckdb {y}"
    return None
