"""A star: the sales fact with the dimensions it references.

Reports are written once against a ``Star`` and work in two settings:

* over a published warehouse, where the fact holds surrogate keys and the
  reports join dimensions on them;
* straight from raw tables, where the fact keeps natural ids and joins the
  keyless dimension rows on those ids. This skips the dense key numbering,
  which needs a full materialisation of every table, and gives the same
  rows, because every surrogate key stands for exactly one natural id.
"""

from __future__ import annotations

import datetime as _dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.operators import bounded_broadcast, null_safe_pair_join
from starmart.plans import dimensions as D
from starmart.plans.facts import sales_items
from starmart.sources.raw import RawTables


@dataclass
class Star:
    fact: DataFrame
    customers: DataFrame
    sellers: DataFrame
    products: DataFrame
    calendar: DataFrame
    payments: DataFrame
    keyed: bool

    def _key(self, dim: str) -> str:
        return f"{dim}_key" if self.keyed else f"{dim}_id"

    def _attach(self, dim: str, table: DataFrame, fact: DataFrame, cols: tuple[str, ...]) -> DataFrame:
        key = self._key(dim)
        lookup = table.select(key, *[c for c in cols if c != key])
        return fact.join(lookup, key)

    def with_customer(self, fact: DataFrame, *cols: str) -> DataFrame:
        """Inner-join customer attributes ``cols``; items without a known customer drop out."""
        return self._attach("customer", self.customers, fact, cols)

    def with_seller(self, fact: DataFrame, *cols: str) -> DataFrame:
        """Inner-join seller attributes ``cols``; unknown sellers drop out."""
        return self._attach("seller", self.sellers, fact, cols)

    def with_product(self, fact: DataFrame, *cols: str) -> DataFrame:
        """Inner-join product attributes ``cols``; unknown products drop out."""
        return self._attach("product", self.products, fact, cols)

    def with_payment(self, fact: DataFrame, *cols: str) -> DataFrame:
        """Inner-join payment attributes; orders whose dominant pair has no row drop out."""
        if self.keyed:
            return fact.join(self.payments.select("payment_key", *cols), "payment_key")
        pair = ("payment_type", "payment_installments")
        return null_safe_pair_join(fact, self.payments.select(*pair), pair, "inner")

    def rollup(self, dim: str, measures: list, *cols: str) -> DataFrame:
        """Aggregate the fact per member of ``dim`` first, then attach the member's ``cols``.

        ``dim`` is 'customer', 'seller' or 'product'. Aggregating before the
        join turns the join into one between two member-sized tables, and the
        partial aggregation before the shuffle collapses a member that holds
        a large share of the items into one row per task. Only use measures
        that can be re-aggregated over members (sums, counts, and distinct
        orders per customer, since an order has exactly one customer).
        Facts whose member is unknown drop out, as with the inner join.
        """
        key = self._key(dim)
        per_member = self.fact.where(F.col(key).isNotNull()).groupBy(key).agg(*measures)
        join = {"customer": self.with_customer, "seller": self.with_seller, "product": self.with_product}[dim]
        return join(per_member, *cols)

    def with_calendar(self, fact: DataFrame, date_key_col: str, *cols: str) -> DataFrame:
        """Inner-join calendar attributes on one of the fact's date keys."""
        # The calendar has one row per day between two purchase dates.
        cal = bounded_broadcast(self.calendar.select(F.col("date_key").alias("_date_key"), *cols))
        return fact.join(cal, fact[date_key_col] == cal["_date_key"]).drop("_date_key")


def star_from_raw(raw: RawTables, as_of: _dt.date = D.DEFAULT_AS_OF) -> Star:
    """A natural-id star computed from the raw tables."""
    centroids = D.zip_centroids(raw.geolocation)
    return Star(
        fact=sales_items(raw.items, raw.orders, raw.payments, raw.reviews),
        customers=D.customer_rows(raw.customers, centroids, as_of),
        sellers=D.seller_rows(raw.sellers, centroids, as_of),
        products=D.product_rows(raw.products, raw.category_names),
        calendar=D.dim_date(raw.orders),
        payments=D.payment_methods(raw.payments),
        keyed=False,
    )


def star_from_warehouse(tables: dict[str, DataFrame]) -> Star:
    """A surrogate-key star over published warehouse tables."""
    return Star(
        fact=tables["fact_order"],
        customers=tables["dim_customer"],
        sellers=tables["dim_seller"],
        products=tables["dim_product"],
        calendar=tables["dim_date"],
        payments=tables["dim_payment"],
        keyed=True,
    )
