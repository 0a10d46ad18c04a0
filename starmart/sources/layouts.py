"""CSV exports whose columns changed over the years, staged as one table.

Files are grouped by their header, and each group is read by its own layout. Values
belong to columns by header name, never by position. Lines that fit neither their header
nor the columns' types are set aside as they are, for someone to mend and load again.
"""

from __future__ import annotations

import csv
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmart.sources.csv import READ_OPTIONS
from starmart.sources.files import exists
from starmart.sources.warehouse import TableStore

LINE_OPTIONS = READ_OPTIONS | {
    "multiLine": "false",
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "damaged_line",
    "columnPruning": "false",  # else only the columns that a query needs would be checked
    "recursiveFileLookup": "true",
}
DAMAGED = "file_path STRING, line STRING, filled_fields INT"


def file_layouts(spark: SparkSession, folder: str) -> dict[tuple[str, ...], list[str]]:
    """Paths of the CSV files in ``folder`` and below it by their header's names in lower case.

    One row for each file reaches the driver, as with any listing of files. Empty files are left out.
    """
    if not exists(spark, folder):
        return {}
    lines = spark.read.option("recursiveFileLookup", "true").text(folder)
    placed = lines.select("value", "_metadata.file_path", "_metadata.file_block_start", F.monotonically_increasing_id().alias("at"))
    filled = placed.where((F.col("file_block_start") == 0) & (F.trim("value") != ""))
    found: dict[tuple[str, ...], list[str]] = {}
    for row in filled.groupBy("file_path").agg(F.min_by("value", "at").alias("header")).orderBy("file_path").collect():
        names = tuple(name.lower() for name in next(csv.reader([row.header])))
        if len(set(names)) < len(names):
            raise ValueError(f"{row.file_path} names a column twice: {row.header}")
        found.setdefault(names, []).append(unquote(row.file_path))
    return found


def read_layouts(spark: SparkSession, folder: str, schema: StructType) -> tuple[DataFrame, DataFrame]:
    """Good rows and damaged lines of all CSV files in ``folder`` and below it.

    Good rows have the columns of ``schema``, then those that only files name, as text. A column that a
    file lacks is NULL, as is an empty field. A line is damaged if it has more or fewer fields
    than its header or a value that doesn't fit its column's type; it is returned unchanged with its
    file's path and the number of fields that could be read. Lines end records, so that many tasks can read one large file: a
    value with a line break makes damaged lines.
    """
    layouts = file_layouts(spark, folder)
    known = {field.name.lower(): field for field in schema}
    for names in layouts:
        known |= {name: StructField(name, StringType()) for name in names if name not in known}
    good = [spark.createDataFrame([], StructType(list(known.values())))]
    damaged = [spark.createDataFrame([], DAMAGED)]
    for names, paths in layouts.items():
        # Columns are read by position, since a header may use any name.
        fields = [StructField(f"_{at}", known[name].dataType) for at, name in enumerate(names)]
        rows = spark.read.schema(StructType([*fields, StructField("damaged_line", StringType())])).options(**LINE_OPTIONS).csv(paths)
        place = {name: F.col(f"_{at}") for at, name in enumerate(names)}
        values = [place.get(name, F.lit(None)).cast(field.dataType).alias(field.name) for name, field in known.items()]
        good.append(rows.where("damaged_line is null").select(*values))
        # Spark reads damaged lines only together with other columns; the count also shows how much of a line is usable.
        filled = reduce(Column.__add__, [value.isNotNull().cast("int") for value in place.values()])
        damaged.append(rows.where("damaged_line is not null").select("_metadata.file_path", F.col("damaged_line").alias("line"), filled.alias("filled_fields")))
    return reduce(DataFrame.union, good), reduce(DataFrame.union, damaged)


def stage_changing_csv(spark: SparkSession, folder: str, schema: StructType, staging: TableStore, table: str) -> DataFrame:
    """Replace the staging table ``table`` by the good rows of a folder's CSV files, and ``{table}_damaged`` by the other lines.

    Both are published together. Returns the staged table.
    """
    good, damaged = read_layouts(spark, folder, schema)
    staging.publish({table: good, f"{table}_damaged": damaged})
    return staging.read(table)
