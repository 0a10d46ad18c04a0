"""Build the seven warehouse tables from raw tables.

The dimensions are keyed first (each key numbering materialises its table
once in the checkpoint folder) and the fact then looks up their keys. All
seven DataFrames are returned lazily; publishing them is the caller's step.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators import with_dense_key
from starmart.plans import dimensions as D
from starmart.plans.facts import KeyedDimensions, keyed_fact, number_items
from starmart.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starmart.session import materialize
from starmart.sources.raw import RawTables


def conform_to_warehouse(name: str, df: DataFrame) -> DataFrame:
    """Select a warehouse table's columns in order with their published types."""
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in WAREHOUSE_SCHEMAS[name].fields])


class LazyDimensions(KeyedDimensions):
    """Keyed dimensions built from raw tables on first use, each at most once."""

    def __init__(self, raw: RawTables, as_of: _dt.date):
        self._raw = raw
        self._as_of = as_of
        self._built: dict[str, DataFrame] = {}

    def number(self, name: str, rows: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
        """Give the members of a dimension their surrogate keys."""
        return with_dense_key(rows, key, order_by)

    def _keyed(self, name: str, rows: Callable[[], DataFrame], *order_by: Column) -> DataFrame:
        if name not in self._built:
            key = WAREHOUSE_SCHEMAS[name].names[0]
            self._built[name] = conform_to_warehouse(name, self.number(name, rows(), key, order_by))
        return self._built[name]

    @cached_property
    def _centroids(self) -> DataFrame:
        # Stored, as customers and sellers would each read all points for them.
        return materialize(D.zip_centroids(self._raw.geolocation), "centroids")

    @property
    def customer(self) -> DataFrame:
        rows = lambda: D.customer_rows(self._raw.customers, self._centroids, self._as_of)
        return self._keyed("dim_customer", rows, F.col("customer_id").asc())

    @property
    def seller(self) -> DataFrame:
        rows = lambda: D.seller_rows(self._raw.sellers, self._centroids, self._as_of)
        return self._keyed("dim_seller", rows, F.col("seller_id").asc())

    @property
    def product(self) -> DataFrame:
        rows = lambda: D.product_rows(self._raw.products, self._raw.category_names)
        return self._keyed("dim_product", rows, F.col("product_id").asc())

    @property
    def location(self) -> DataFrame:
        return self._keyed("dim_location", lambda: D.location_members(self._raw.geolocation), F.col("zip").asc())

    @property
    def payment(self) -> DataFrame:
        rows = lambda: D.payment_methods(self._raw.payments)
        return self._keyed("dim_payment", rows, F.col("payment_type").asc_nulls_last(), F.col("payment_installments").asc())

    @cached_property
    def date(self) -> DataFrame:
        return conform_to_warehouse("dim_date", D.dim_date(self._raw.orders))


def keyed_dimensions(raw: RawTables, as_of: _dt.date = D.DEFAULT_AS_OF) -> KeyedDimensions:
    """The six dimensions with surrogate keys, each numbered when first used."""
    return LazyDimensions(raw, as_of)


def warehouse_tables(
    raw: RawTables,
    as_of: _dt.date = D.DEFAULT_AS_OF,
    names: tuple[str, ...] = WAREHOUSE_TABLES,
) -> dict[str, DataFrame]:
    """The requested warehouse tables, in publication order; only those are built."""
    return tables_of(raw, keyed_dimensions(raw, as_of), number_items, names)


def tables_of(
    raw: RawTables, dims: KeyedDimensions, number: Callable[[DataFrame], DataFrame], names: tuple[str, ...] = WAREHOUSE_TABLES
) -> dict[str, DataFrame]:
    """Warehouse tables over given dimensions; ``number`` gives items their ``sales_key``.

    It stores the items, so it gets them without the one column that the fact has no use for.
    """
    builders = {
        "dim_customer": lambda: dims.customer,
        "dim_seller": lambda: dims.seller,
        "dim_product": lambda: dims.product,
        "dim_location": lambda: dims.location,
        "dim_date": lambda: dims.date,
        "dim_payment": lambda: dims.payment,
        "fact_order": lambda: conform_to_warehouse(
            "fact_order", keyed_fact(number(raw.items.drop("shipping_limit_date")), raw.orders, raw.payments, raw.reviews, dims)
        ),
    }
    return {name: builders[name]() for name in WAREHOUSE_TABLES if name in names}
