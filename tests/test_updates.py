"""Updates of a stored warehouse keep keys and end equal to a full refresh; erasure leaves no copy."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starmart.plans import pipeline as P
from starmart.plans import reports as R
from starmart.plans.star import star_from_warehouse
from starmart.plans.updates import PERSONAL, erase_customers, update_warehouse
from starmart.schemas import WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starmart.sources.raw import read_raw_tables, tables_from_frames

#: What identifies a row without surrogate keys.
IDS = {
    "dim_customer": ["customer_id"], "dim_seller": ["seller_id"], "dim_product": ["product_id"], "dim_location": ["zip_code_prefix"],
    "dim_date": ["full_date"], "dim_payment": ["payment_type", "payment_installments"],
}


def half_of(raw, share="01234567"):
    """An earlier export: orders and members whose ids begin with some digits, orders not yet delivered."""
    early = lambda df, column: df.where(F.substring(column, 1, 1).isin(*share))
    orders = early(raw.orders, "order_id").withColumn("order_delivered_customer_date", F.lit(None).cast("string"))
    return tables_from_frames(
        raw.spark,
        [
            ("shop_orders", orders),
            ("shop_order_items", early(raw.items, "order_id")),
            ("shop_order_payments", early(raw.payments, "order_id")),
            ("shop_order_reviews", early(raw.reviews, "order_id")),
            ("shop_customers", early(raw.customers, "customer_id")),
            ("shop_sellers", early(raw.sellers, "seller_id")),
            ("shop_products", early(raw.products, "product_id")),
            ("shop_geolocation", raw.geolocation.where("geolocation_zip_code_prefix % 2 = 0")),
            ("shop_category_names", raw.category_names),
        ],
    )


def content(store):
    """Every table as {row without its own key, with ids for the keys it refers to: sorted own keys}."""
    tables = {name: store.read(name).collect() for name in WAREHOUSE_TABLES}
    names = {name: {row[0]: tuple(row[c] for c in ids) for row in tables[name]} for name, ids in IDS.items()}
    refers = {"customer_key": "dim_customer", "seller_key": "dim_seller", "product_key": "dim_product", "payment_key": "dim_payment"}
    out = {}
    for name, rows in tables.items():
        out[name] = found = {}
        for row in rows:
            values = row.asDict()
            own = values.pop(WAREHOUSE_SCHEMAS[name].names[0])
            if name == "fact_order":
                values |= {key: values[key] and names[dim][values[key]] for key, dim in refers.items()}
            found.setdefault(tuple(values.values()), []).append(own)
    return {name: {row: sorted(keys) for row, keys in found.items()} for name, found in out.items()}


def by_id(table, name):
    at = [WAREHOUSE_SCHEMAS[name].names[1:].index(c) for c in IDS.get(name, ["order_id", "order_item_id"])]
    out = {}
    for row, keys in table.items():
        out.setdefault(tuple(row[i] for i in at), []).extend((key, row) for key in keys)
    return {one: sorted(rows) if len(rows) > 1 else rows for one, rows in out.items()}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_update_equals_full_refresh_and_keeps_keys(spark, request, scratch, folder):
    raw = read_raw_tables(spark, request.getfixturevalue(folder))
    store, fresh = P.warehouse_store(spark, f"{scratch}/a"), P.warehouse_store(spark, f"{scratch}/b")
    P.refresh_warehouse(half_of(raw), P.staging_store(spark, f"{scratch}/a"), store)
    before = content(store)
    report = {row.table_name: row for row in update_warehouse(raw, store).collect()}
    after = content(store)
    P.refresh_warehouse(raw, P.staging_store(spark, f"{scratch}/b"), fresh)
    wanted = content(fresh)
    for name in WAREHOUSE_TABLES:
        assert {row: len(keys) for row, keys in after[name].items()} == {row: len(keys) for row, keys in wanted[name].items()}, name
        old, new = by_id(before[name], name), by_id(after[name], name)
        size = lambda table: sum(map(len, table.values()))
        added = changed = 0
        for one, rows in new.items():
            known = old.get(one, [])
            assert [key for key, _ in rows[: len(known)]] == [key for key, _ in known[: len(rows)]], (name, one)
            added += max(0, len(rows) - len(known))
            changed += sum(a[1] != b[1] for a, b in zip(known, rows))
        assert tuple(report[name]) == (name, size(old), added, changed, size(new))
        largest = max((key for rows in old.values() for key, _ in rows), default=0)
        if name != "dim_date":
            fresh_keys = sorted(key for one, rows in new.items() for key, _ in rows if key > largest)
            assert fresh_keys == list(range(largest + 1, largest + 1 + added)), name
    again = update_warehouse(raw, store).collect()
    assert all((row.rows_added, row.rows_changed) == (0, 0) and row.rows_before == row.rows_after for row in again)
    assert content(store) == after


def test_erased_people_leave_no_trace_and_reports_stay(spark, small_dir, scratch):
    raw, store = read_raw_tables(spark, small_dir), P.warehouse_store(spark, scratch)
    P.refresh_warehouse(raw, P.staging_store(spark, scratch), store)
    reports = lambda: {name: build(star_from_warehouse(store.read_all(WAREHOUSE_TABLES))).collect() for name, build in R.DASHBOARD_REPORTS.items()}
    before, customers = reports(), {row.customer_key: row for row in store.read("dim_customer").collect()}
    people = raw.customers.where(F.col("customer_unique_id").startswith("a"))
    assert erase_customers(store, people) == []
    for row in store.read("dim_customer").collect():
        was = customers.pop(row.customer_key)
        gone = was.customer_unique_id.startswith("a")
        assert row == (type(was)(**{k: None if k in PERSONAL else v for k, v in was.asDict().items()}) if gone else was)
    assert not customers and reports() == before
    stored = spark.read.option("recursiveFileLookup", "true").parquet(scratch + "/warehouse/*/dim_customer")
    assert stored.where(F.col("customer_unique_id").startswith("a")).isEmpty()
    count = store.publications().count()
    assert erase_customers(store, people) == [] and store.publications().count() == count
