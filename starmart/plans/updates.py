"""Changes to a stored warehouse: updates from a later export, and the erasure of people.

An update builds all seven tables from the new export as a full refresh does, but rows that
the stored warehouse already has keep their surrogate keys, so that whatever
refers to these keys stays valid. New rows are numbered after the largest key in use.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.merge import continue_keys
from starmart.plans.dimensions import DEFAULT_AS_OF
from starmart.plans.quality import require_purchase_stamps, row_digests
from starmart.plans.warehouse import LazyDimensions, tables_of
from starmart.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starmart.session import intermediate_tables
from starmart.sources.raw import RawTables
from starmart.sources.warehouse import TableStore

#: What identifies the members of each keyed dimension.
MEMBER_IDS = {
    "dim_customer": ["customer_id"],
    "dim_seller": ["seller_id"],
    "dim_product": ["product_id"],
    "dim_location": ["zip_code_prefix"],
    "dim_payment": ["payment_type", "payment_installments"],
}
ITEM_ORDER = ["order_id", "order_item_id"]

#: Columns of the customer dimension that tell who or where a person is.
PERSONAL = ("customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "lat", "lng")


class UpdatedDimensions(LazyDimensions):
    """Dimensions of a new export whose members keep the keys of a stored warehouse."""

    def __init__(self, raw: RawTables, as_of: _dt.date, stored: dict[str, DataFrame]):
        super().__init__(raw, as_of)
        self._stored = stored

    def number(self, name: str, rows: DataFrame, key: str, order_by: Sequence[Column]) -> DataFrame:
        ids = MEMBER_IDS[name]
        known = self._stored[name].select(key, *[F.col(c).alias(f"_known_{c}") for c in ids])
        same = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"_known_{c}")) for c in ids])
        matched = rows.join(known, same, "left").drop(*[f"_known_{c}" for c in ids])
        return continue_keys(matched, key, order_by, self._stored[name])


def keep_item_keys(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Items with the ``sales_key`` that the stored fact has for them, copies matched one to one."""
    used = fact.groupBy(*ITEM_ORDER).agg(F.sort_array(F.collect_list("sales_key")).alias("_keys"))
    others = [c for c in items.columns if c not in ITEM_ORDER]
    copy = F.row_number().over(Window.partitionBy(*ITEM_ORDER).orderBy(*others)) - 1
    matched = items.withColumn("_copy", copy).join(used, ITEM_ORDER, "left")
    matched = matched.select(F.get("_keys", F.col("_copy")).alias("sales_key"), *items.columns)
    return continue_keys(matched, "sales_key", [F.col(c).asc() for c in ITEM_ORDER], fact)


def table_changes(name: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """One row that counts a table's rows before, those added or changed since, and those after.

    Rows meet as their key and two 64-bit digests, never whole. A row counts as changed if these differ.
    """
    key = WAREHOUSE_SCHEMAS[name].names[0]
    digests = F.struct(*row_digests(before.columns))
    old = before.select(F.col(key).alias("key"), digests.alias("old"))
    new = after.select(F.col(key).alias("key"), digests.alias("new"))
    stayed = F.col("old").isNotNull() & F.col("new").isNotNull()
    return old.join(new, "key", "full_outer").agg(
        F.lit(name).alias("table_name"),
        F.count("old").alias("rows_before"),
        F.count_if(F.col("old").isNull()).alias("rows_added"),
        F.count_if(stayed & ~F.col("old").eqNullSafe(F.col("new"))).alias("rows_changed"),
        F.count("new").alias("rows_after"),
    )


def update_warehouse(raw: RawTables, warehouse: TableStore, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Bring all seven tables of a stored warehouse up to date from a later export.

    The tables get the rows that a full refresh over ``raw`` gives. Members and items that
    are already stored keep their keys; new ones continue after the largest, in the order of a
    full refresh. Rows that the export no longer has go. Readers switch to all seven tables at
    once. Returns for each table the rows before, added, changed and after; running
    the same update again adds and changes nothing.
    """
    require_purchase_stamps(raw.orders)
    stored = warehouse.read_all(WAREHOUSE_TABLES)
    with intermediate_tables(warehouse.spark):
        tables = tables_of(raw, UpdatedDimensions(raw, as_of, stored), partial(keep_item_keys, stored["fact_order"]))
        warehouse.publish(tables, WAREHOUSE_SCHEMAS)
    current = warehouse.read_all(WAREHOUSE_TABLES)
    return reduce(DataFrame.unionByName, [table_changes(name, stored[name], current[name]) for name in WAREHOUSE_TABLES])


def erase_customers(warehouse: TableStore, people: DataFrame) -> list[str]:
    """Erase the personal data of ``people`` (customer_unique_id) from the stored customer dimension.

    Their rows keep key, state and validity, so no report changes; all other personal columns
    become NULL. Earlier copies of the table are deleted if ``warehouse`` wrote them. Returns the
    folders of copies that other runs wrote and that are still to be deleted. Raw exports and
    staged tables are not touched. Erasing the same people again changes nothing.
    """
    customers = warehouse.read("dim_customer")
    asked = people.select(F.col("customer_unique_id").alias("_asked")).distinct()
    named = F.col("customer_unique_id") == F.col("_asked")
    if not customers.join(asked, named, "left_semi").isEmpty():
        kept = lambda c: F.when(F.col("_asked").isNull(), F.col(c)).alias(c) if c in PERSONAL else F.col(c)
        erased = customers.join(asked, named, "left").select(*[kept(c) for c in customers.columns])
        warehouse.replace("dim_customer", erased, WAREHOUSE_SCHEMAS["dim_customer"])
    return warehouse.drop_old_copies("dim_customer")
