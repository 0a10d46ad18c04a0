"""CSV exports of unknown layout: the type of each column worked out from all of its values.

One pass counts, for every column at once, how many values are missing and how many fit each
type; the counts of tasks add up, so no sample decides. A second pass reads the file again and casts. A
file is read by one task, since values may hold line breaks: large exports should come in many files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.sources.csv import READ_OPTIONS, record_options
from starmart.sources.files import list_folder
from starmart.sources.warehouse import TableStore

#: Texts that stand for a missing value.
MISSING = (
    "", "#N/A N/A", "#N/A", "#NA", "N/A", "n/a", "NA", "<NA>", "NULL", "null", "NaN", "-NaN", "nan", "-nan", "None",
    "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)
WHOLE = r"^[+-]?[0-9]+\z"
DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
REPORT = "table_name STRING, column_name STRING, column_type STRING, filled_rows BIGINT"


def present(value: Column) -> Column:
    """The value, or NULL if it stands for a missing one."""
    return F.when(~value.isin(*MISSING), value)


def column_types(texts: DataFrame) -> list[tuple[str, int]]:
    """Type and number of values of each text column: bigint, double, boolean or string, whichever comes first that fits all.

    A column without values is double.
    """
    if not texts.columns:
        return []
    values = [present(F.col(name)) for name in texts.columns]
    fits = {
        "bigint": lambda v: v.rlike(WHOLE) & v.try_cast("bigint").isNotNull(),
        "double": lambda v: v.rlike(DECIMAL),
        "boolean": lambda v: F.lower(v).isin("true", "false"),
    }
    counts = [F.struct(F.count(v).alias("filled"), *[F.count_if(fit(v)).alias(name) for name, fit in fits.items()]) for v in values]
    found = texts.agg(*[c.alias(str(at)) for at, c in enumerate(counts)]).first()
    return [
        ("double" if not c.filled else next((name for name in fits if c[name] == c.filled), "string"), c.filled) for c in found
    ]


def read_untyped_csv(spark: SparkSession, path: str, records: str | None = None) -> tuple[DataFrame, list[tuple[str, str, int]]]:
    """Read a headed CSV file or folder with typed columns; also returns name, type and value count of each.

    Files of one folder must share their header. Column names are kept as they are. If ``records`` is given, the
    rows come from there, see :func:`starmart.sources.csv.record_options`.
    """
    texts = spark.read.options(**READ_OPTIONS, enforceSchema="false").csv(path)
    if records:
        texts = spark.read.schema(texts.schema).options(**record_options(path, records)).csv(records)
    names, plain = texts.columns, texts.toDF(*[f"_{at}" for at in range(len(texts.columns))])
    types = column_types(plain)
    typed = [present(F.col(column)).cast(kind).alias(name) for column, name, (kind, _) in zip(plain.columns, names, types)]
    return plain.select(*typed), [(name, *found) for name, found in zip(names, types)]


def stage_untyped_csv(spark: SparkSession, folder: str, staging: TableStore) -> DataFrame:
    """Replace one typed staging table for each folder of CSV files in ``folder``; returns the columns found.

    All tables are published together. The result has table_name, column_name, column_type and filled_rows.
    """
    tables, report = {}, []
    for entry in sorted(list_folder(spark, folder), key=lambda entry: entry.name):
        if entry.is_dir:
            tables[entry.name], columns = read_untyped_csv(spark, entry.path)
            report += [(entry.name, *column) for column in columns]
    if tables:
        staging.publish(tables)
    return spark.createDataFrame(report, REPORT)
