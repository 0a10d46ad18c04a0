"""Stage a landing folder of CSV files, one table per file.

Only files directly inside the folder whose names end in exactly ``.csv``
are staged (``.CSV``, other suffixes and subfolders are skipped). A file
named after a known raw table is read under that table's declared schema;
any other file gets column types worked out from all of its values. Large
files are first cut at the ends of records, so that many tasks read them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmart.schemas import RAW_SCHEMAS
from starmart.session import intermediate_tables
from starmart.sources.csv import read_csv
from starmart.sources.files import list_folder
from starmart.sources.records import split_records
from starmart.sources.untyped import read_untyped_csv
from starmart.sources.warehouse import TableStore

SUFFIX = ".csv"


def landing_files(spark: SparkSession, folder: str) -> dict[str, str]:
    """Table name (lower-cased file stem) to file path, for the CSV files of ``folder``."""
    out = {}
    for entry in list_folder(spark, folder):
        if not entry.is_dir and entry.name.endswith(SUFFIX):
            out[entry.name[: -len(SUFFIX)].lower()] = entry.path
    return out


def read_landing_file(spark: SparkSession, name: str, path: str) -> DataFrame:
    records = split_records(spark, path)
    if name in RAW_SCHEMAS:
        return read_csv(spark, path, RAW_SCHEMAS[name], records)
    return read_untyped_csv(spark, path, records)[0]


def ingest_folder(spark: SparkSession, folder: str, staging: TableStore) -> DataFrame:
    """Replace one staging table per landing file; returns rows per staged table."""
    files = landing_files(spark, folder)
    for name, path in sorted(files.items()):
        with intermediate_tables(spark):
            staging.replace(name, read_landing_file(spark, name, path))
    return staging.row_counts(sorted(files))
