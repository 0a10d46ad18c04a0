"""Read the raw marketplace tables under their declared schemas.

Each raw table is one Parquet dataset named after the table inside a folder.
Reading selects exactly the declared columns, cast to the declared types, so
extra columns are ignored and a missing column fails the read. Column
selection is pushed into the Parquet scan by the optimizer.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmart.schemas import RAW_SCHEMAS


class MissingColumnError(ValueError):
    """A raw table lacks a column its declared schema requires."""


def conform(df: DataFrame, schema: StructType, table: str) -> DataFrame:
    """Select the declared columns, cast to the declared types, in declared order."""
    present = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in present]
    if missing:
        raise MissingColumnError(f"{table} lacks declared columns: {', '.join(missing)}")
    return df.select(
        *[
            F.col(f.name) if df.schema[f.name].dataType == f.dataType else F.col(f.name).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )


def read_raw_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One raw table from ``folder/name.parquet`` under its declared schema."""
    df = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return conform(df, RAW_SCHEMAS[name], name)


@dataclass
class RawTables:
    """Lazily opened raw tables of one export folder."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_raw_table(self.spark, self.folder, name)
        return self._cache[name]

    @property
    def orders(self) -> DataFrame:
        return self["shop_orders"]

    @property
    def items(self) -> DataFrame:
        return self["shop_order_items"]

    @property
    def payments(self) -> DataFrame:
        return self["shop_order_payments"]

    @property
    def reviews(self) -> DataFrame:
        return self["shop_order_reviews"]

    @property
    def customers(self) -> DataFrame:
        return self["shop_customers"]

    @property
    def sellers(self) -> DataFrame:
        return self["shop_sellers"]

    @property
    def geolocation(self) -> DataFrame:
        return self["shop_geolocation"]

    @property
    def products(self) -> DataFrame:
        return self["shop_products"]

    @property
    def category_names(self) -> DataFrame:
        return self["shop_category_names"]


def read_raw_tables(spark: SparkSession, folder: str) -> RawTables:
    """Open the raw tables of ``folder``; each is read on first use."""
    return RawTables(spark, folder)


def tables_from_frames(spark: SparkSession, frames: Iterable[tuple[str, DataFrame]]) -> RawTables:
    """Wrap already-built DataFrames (for example staged tables) as raw tables."""
    raw = RawTables(spark, "")
    for name, df in frames:
        raw._cache[name] = conform(df, RAW_SCHEMAS[name], name)
    return raw
