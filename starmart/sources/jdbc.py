"""Publish warehouse tables into a relational database over JDBC.

Each table is written with ``mode("overwrite")``: Spark drops (or truncates)
and recreates the table, then inserts from every task in parallel. Spark's
JDBC writer commits per task, so a database reader may briefly see a partly
loaded table; where that matters, load into a staging table name and rename
it inside the database in one statement.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def publish_jdbc(tables: dict[str, DataFrame], url: str, properties: dict[str, str], batch_size: int = 10_000) -> None:
    """Replace each table ``name`` in the database at ``url`` with its DataFrame."""
    for name, df in tables.items():
        df.write.mode("overwrite").option("batchsize", batch_size).option("truncate", "false").jdbc(
            url, name, properties=properties
        )


def read_jdbc_table(spark: SparkSession, url: str, table: str, properties: dict[str, str]) -> DataFrame:
    """A whole database table as a DataFrame."""
    return spark.read.jdbc(url, table, properties=properties)


def read_jdbc_query(spark: SparkSession, url: str, query: str, properties: dict[str, str]) -> DataFrame:
    """The result of ``query`` run inside the database, so its projection happens at the source."""
    return spark.read.format("jdbc").options(url=url, query=query, **properties).load()
