"""Headed UTF-8 CSV folders: the processed hand-off format between build and load.

Writing keeps leading and trailing spaces, writes NULL as an empty field and
quotes values holding the delimiter, quotes or line breaks (quotes are
doubled). Reading uses a declared schema, never inference, and ``multiLine``
so that quoted line breaks stay inside their value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

WRITE_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "lineSep": "\n",
}

READ_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "quote": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "dateFormat": "yyyy-MM-dd",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "mode": "FAILFAST",
}

#: For files that hold only records, and for a headed file whose every line is a record; see :func:`starmart.sources.records.split_records`.
RECORD_OPTIONS = {"header": "false", "lineSep": "\n"}
LINE_OPTIONS = {"multiLine": "false", "lineSep": "\n"}


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with ``df`` as a headed CSV folder (one file per task)."""
    df.write.mode("overwrite").options(**WRITE_OPTIONS).csv(path)


def record_options(path: str, records: str) -> dict[str, str]:
    """Options to read ``records``, where many tasks find the records of the headed CSV file ``path``."""
    return READ_OPTIONS | (LINE_OPTIONS if records == path else RECORD_OPTIONS)


def read_csv(spark: SparkSession, path: str, schema: StructType, records: str | None = None) -> DataFrame:
    """Read a headed CSV file or folder under a declared schema; bad rows fail the read.

    Columns are matched by the header's names, in whatever order it has them. A
    missing or unknown column fails, as does a file whose header differs from the
    others of its folder. If ``records`` is given, the rows come from there, see :func:`record_options`.
    """
    header = spark.read.options(**READ_OPTIONS).csv(path).columns
    if header and sorted(header) != sorted(schema.names):
        raise ValueError(f"{path} has columns {', '.join(header)}; expected {', '.join(schema.names)}")
    found = StructType([schema[name] for name in header]) if header else schema
    options = record_options(path, records) if records else READ_OPTIONS
    return spark.read.schema(found).options(**options, enforceSchema="false").csv(records or path).select(schema.names)
