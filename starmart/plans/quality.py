"""Checks on the raw tables: what the refresh relies on and what falls out of it.

Each function returns a small DataFrame of findings. Existence tests are
semi or anti joins on ids; copies are found by grouping rows on digests of all
columns, so that no text is shuffled for it.
"""

from __future__ import annotations

import unicodedata
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.functions import normalize_token, pad_zip, parse_stamp, sentinel_to_null
from starmart.functions.text import EDGE_SPACE
from starmart.operators import bounded_broadcast
from starmart.plans.dimensions import product_rows
from starmart.plans.orders import ORDER_STAMPS, order_payment_mode
from starmart.schemas import RAW_TABLES
from starmart.sources.raw import RawTables

# Payment types the jobs expect, spelled exactly.
CLEAN_PAYMENT_TYPES = ("credit_card", "boleto", "voucher", "debit_card")


def _exists(ids: DataFrame, column: str, flag: str) -> DataFrame:
    """Distinct ids with a marker column, for left joins that test existence."""
    return ids.select(F.col(column)).distinct().withColumn(flag, F.lit(True))


def row_digests(columns: list[str]) -> tuple[Column, Column]:
    """Two 64-bit digests of a row's ``columns``; rows in which NULLs stand elsewhere differ."""
    # Hashes skip NULLs, so which columns are NULL is hashed as well.
    values = [*[F.col(name) for name in columns], *[F.isnull(name) for name in columns]]
    return F.xxhash64(*values), F.xxhash64(F.lit("second"), *values)


def copies(df: DataFrame) -> DataFrame:
    """One row per distinct row of ``df``: how many rows (``_n``) equal it in all columns, and whether its first column is NULL.

    NULL equals NULL. Rows count as equal if two 64-bit digests agree; among 10^12 distinct rows the
    chance that any two do so is about 10^-15.
    """
    first, second = row_digests(df.columns)
    keyed = df.select(first.alias("_first"), second.alias("_second"), F.isnull(df.columns[0]).alias("_null"))
    return keyed.groupBy("_first", "_second", "_null").agg(F.count(F.lit(1)).alias("_n"))


class BadPurchaseStamps(ValueError):
    """Staged orders have purchase stamps that no calendar can be built from."""


def require_purchase_stamps(orders: DataFrame) -> None:
    """Fail if any order's purchase stamp does not parse."""
    bad = orders.where(parse_stamp(F.col("order_purchase_timestamp")).isNull()).count()
    if bad:
        raise BadPurchaseStamps(f"{bad} orders without a readable purchase stamp")


def staging_quality_report(raw: RawTables) -> DataFrame:
    """Violations per (table, check); a check that finds nothing reports 0."""
    parts: list[DataFrame] = []

    def add(table: str, df: DataFrame, checks: dict[str, Column]) -> None:
        row = df.agg(*[c.cast("bigint").alias(name) for name, c in checks.items()])
        stack = ", ".join(f"'{name}', `{name}`" for name in checks)
        parts.append(
            row.selectExpr(f"stack({len(checks)}, {stack}) AS (check_name, violations)").select(
                F.lit(table).alias("table_name"), "check_name", "violations"
            )
        )

    for name in RAW_TABLES:
        df = raw[name]
        # One grouped pass gives both generic checks: copies and NULL first columns.
        groups = copies(df)
        add(
            name,
            groups,
            {
                "null_first_column": F.coalesce(F.sum(F.when(F.col("_null"), F.col("_n"))), F.lit(0)),
                "repeated_rows": F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)),
            },
        )

    orders = raw.orders
    other_bad = reduce(
        lambda a, b: a | b,
        [F.col(c).isNotNull() & parse_stamp(F.col(c)).isNull() for c in list(ORDER_STAMPS.values())[1:]],
    )
    add(
        "shop_orders",
        orders,
        {
            "duplicate_order_id": F.count(F.lit(1)) - F.count_distinct("order_id"),
            "bad_purchase_stamp": F.count_if(parse_stamp(F.col("order_purchase_timestamp")).isNull()),
            "bad_other_stamp": F.count_if(other_bad),
        },
    )
    known_customers = _exists(raw.customers, "customer_id", "_known")
    add(
        "shop_orders",
        orders.join(known_customers, "customer_id", "left"),
        {"unknown_customer": F.count_if(F.col("_known").isNull())},
    )
    items = (
        raw.items.join(_exists(orders, "order_id", "_o"), "order_id", "left")
        .join(_exists(raw.products, "product_id", "_p"), "product_id", "left")
        .join(_exists(raw.sellers, "seller_id", "_s"), "seller_id", "left")
    )
    add(
        "shop_order_items",
        items,
        {
            "orphan_order": F.count_if(F.col("_o").isNull()),
            "unknown_product": F.count_if(F.col("_p").isNull()),
            "unknown_seller": F.count_if(F.col("_s").isNull()),
        },
    )
    pay = raw.payments
    add(
        "shop_order_payments",
        pay,
        {
            "untidy_type": F.count_if(
                F.col("payment_type").isNotNull() & ~F.col("payment_type").isin(*CLEAN_PAYMENT_TYPES)
            ),
            "bad_installments": F.count_if(
                F.col("payment_installments").isNull() | ~F.col("payment_installments").rlike(r"^[0-9]+\z")
            ),
        },
    )
    keys = _exists(raw.category_names, "product_category_name", "_t")
    add(
        "shop_products",
        raw.products.join(keys, "product_category_name", "left"),
        {"untranslated_category": F.count_if(F.col("product_category_name").isNotNull() & F.col("_t").isNull())},
    )
    out = reduce(DataFrame.unionByName, parts)
    return out.select("table_name", "check_name", "violations", (F.col("violations") == 0).alias("passed"))


def quarantine_flags(orders: DataFrame) -> DataFrame:
    """Orders with reason and first faulty stamp column; NULL reason for clean orders."""
    bad = [F.when(F.col(c).isNotNull() & parse_stamp(F.col(c)).isNull(), F.lit(c)) for c in ORDER_STAMPS.values()]
    first_bad = F.coalesce(*bad)
    purchased = parse_stamp(F.col("order_purchase_timestamp"))
    delivered = parse_stamp(F.col("order_delivered_customer_date"))
    out_of_order = delivered < purchased
    reason = F.when(first_bad.isNotNull(), F.lit("unparseable")).when(out_of_order, F.lit("out_of_order"))
    column = F.when(first_bad.isNotNull(), first_bad).when(out_of_order, F.lit("order_delivered_customer_date"))
    return orders.withColumns({"_reason": reason, "_bad_column": column})


def split_bad_timestamps(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantine, clean): faulty orders with reason and column, and the rest unchanged."""
    flagged = quarantine_flags(orders)
    quarantine = flagged.where(F.col("_reason").isNotNull()).select(
        "order_id", F.col("_reason").alias("reason"), F.col("_bad_column").alias("bad_column")
    )
    clean = flagged.where(F.col("_reason").isNull()).select(*orders.columns)
    return quarantine, clean


def orphan_order_items(raw: RawTables) -> DataFrame:
    """Distinct items with no order header, unknown product or unknown seller, with copies."""
    items = raw.items.groupBy("order_id", "order_item_id", "product_id", "seller_id").agg(
        F.count(F.lit(1)).alias("copies")
    )
    flagged = (
        items.join(_exists(raw.orders, "order_id", "_o"), "order_id", "left")
        .join(_exists(raw.products, "product_id", "_p"), "product_id", "left")
        .join(_exists(raw.sellers, "seller_id", "_s"), "seller_id", "left")
        .select(
            "order_id",
            "order_item_id",
            F.col("_o").isNull().alias("missing_order"),
            F.col("_p").isNull().alias("unknown_product"),
            F.col("_s").isNull().alias("unknown_seller"),
            "copies",
        )
    )
    return flagged.where(F.col("missing_order") | F.col("unknown_product") | F.col("unknown_seller"))


def orders_without_items(raw: RawTables) -> DataFrame:
    """Orders with no item rows, with their status and payments."""
    lonely = raw.orders.join(raw.items.select("order_id"), "order_id", "left_anti").select("order_id", "order_status")
    paid = raw.payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("_rows"), F.sum(F.col("payment_value").cast("decimal(12,2)")).alias("_value")
    )
    return lonely.join(paid, "order_id", "left").select(
        "order_id",
        "order_status",
        F.coalesce(F.col("_rows"), F.lit(0)).cast("bigint").alias("payment_rows"),
        F.col("_value").cast("decimal(38,2)").alias("paid_value"),
    )


def clean_payment_type(c: Column) -> Column:
    """The normalised payment type: trimmed, lower-cased, 'not_defined' as NULL."""
    return sentinel_to_null(normalize_token(c), "not_defined")


def unmatched_payment_modes(payments: DataFrame) -> DataFrame:
    """Orders whose dominant raw payment pair has no payment dimension row."""
    from starmart.plans.dimensions import payment_methods

    modes = order_payment_mode(payments)
    known = payment_methods(payments)
    cond = modes["payment_type"].eqNullSafe(known["payment_type"]) & (
        modes["payment_installments"] == known["payment_installments"]
    )
    missing = modes.join(known, cond, "left_anti")
    untidy = F.col("payment_type").isNotNull() & ~F.col("payment_type").eqNullSafe(clean_payment_type(F.col("payment_type")))
    return missing.select(
        "order_id",
        "payment_type",
        "payment_installments",
        F.when(untidy, F.lit("untidy_type")).otherwise(F.lit("pair_never_seen")).alias("reason"),
    )


def untranslated_categories(raw: RawTables) -> DataFrame:
    """Raw categories left without an English name, with affected products and items."""
    rows = product_rows(raw.products, raw.category_names).select(
        "product_id", "category_name_english", F.col("product_category_name").alias("prettified_name")
    )
    products = raw.products.select("product_id", "product_category_name").join(rows, "product_id")
    missing = products.where(
        F.col("product_category_name").isNotNull() & (F.col("category_name_english") == F.col("prettified_name"))
    )
    keys = _exists(raw.category_names, "product_category_name", "raw_key_exists")
    item_counts = raw.items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_items"))
    g = missing.join(item_counts, "product_id", "left").groupBy("product_category_name", "prettified_name").agg(
        F.count(F.lit(1)).alias("products"), F.coalesce(F.sum("_items"), F.lit(0)).cast("bigint").alias("items")
    )
    return g.join(keys, "product_category_name", "left").select(
        "product_category_name",
        "prettified_name",
        F.coalesce(F.col("raw_key_exists"), F.lit(False)).alias("raw_key_exists"),
        "products",
        "items",
    )


REPEAT_CHECKED_TABLES = ("shop_order_items", "shop_order_payments", "shop_order_reviews", "shop_geolocation")


def repeated_row_report(raw: RawTables, tables: tuple[str, ...] = REPEAT_CHECKED_TABLES) -> DataFrame:
    """Exact copies per table: totals, distinct rows, repeated groups, extra copies, largest group."""
    parts = []
    for name in tables:
        parts.append(
            copies(raw[name]).agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("total_rows"),
                F.count(F.lit(1)).alias("distinct_rows"),
                F.count_if(F.col("_n") > 1).alias("repeated_groups"),
                F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("bigint").alias("extra_copies"),
                F.coalesce(F.max("_n"), F.lit(1)).cast("bigint").alias("largest_group"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def customers_without_location(raw: RawTables) -> DataFrame:
    """Customers and sellers whose zip prefix has no geolocation point."""
    # One row per zip prefix: bounded by the five-digit zip domain.
    zips = bounded_broadcast(raw.geolocation.select(F.col("geolocation_zip_code_prefix").alias("_zip")).distinct())
    c = raw.customers.join(zips, F.col("customer_zip_code_prefix") == F.col("_zip"), "left_anti").select(
        F.lit("customer").alias("party"),
        F.col("customer_id").alias("party_id"),
        pad_zip(F.col("customer_zip_code_prefix")).alias("zip_code_prefix"),
        F.upper("customer_state").alias("state"),
    )
    s = raw.sellers.join(zips, F.col("seller_zip_code_prefix") == F.col("_zip"), "left_anti").select(
        F.lit("seller").alias("party"),
        F.col("seller_id").alias("party_id"),
        pad_zip(F.col("seller_zip_code_prefix")).alias("zip_code_prefix"),
        F.upper("seller_state").alias("state"),
    )
    return c.unionByName(s)


def _accent_table() -> tuple[str, str]:
    """Precomposed letters and their unaccented base letters, derived from Unicode."""
    source, target = [], []
    for code in range(0x00C0, 0x2C00):
        ch = chr(code)
        base = unicodedata.normalize("NFD", ch)
        if len(base) > 1 and base[0].isalpha() and all(unicodedata.combining(m) for m in base[1:]):
            source.append(ch)
            target.append(base[0])
    return "".join(source), "".join(target)


ACCENTED, UNACCENTED = _accent_table()


def fold_text(c: Column) -> Column:
    """Trim surrounding white space, lower-case and remove accents (composed or combining)."""
    lowered = F.lower(F.regexp_replace(c, EDGE_SPACE, ""))
    return F.regexp_replace(F.translate(lowered, ACCENTED, UNACCENTED), r"\p{M}", "")


def geolocation_dedup(geolocation: DataFrame) -> DataFrame:
    """Distinct points per zip with copies and the modal folded city and state."""
    state = F.upper(F.regexp_replace(F.col("geolocation_state"), EDGE_SPACE, ""))
    return geolocation.groupBy("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng").agg(
        F.mode(fold_text(F.col("geolocation_city")), deterministic=True).alias("city"),
        F.mode(state, deterministic=True).alias("state"),
        F.count(F.lit(1)).alias("copies"),
    ).select("geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng", "city", "state", "copies")


def payment_type_cleanup(payments: DataFrame) -> DataFrame:
    """Raw payment spellings with their clean type, untidiness, rows and value."""
    g = payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.sum(F.col("payment_value").cast("decimal(12,2)")).cast("decimal(38,2)").alias("payment_value"),
    )
    clean = clean_payment_type(F.col("payment_type"))
    return g.select(
        "payment_type",
        clean.alias("clean_type"),
        (clean.isNull() | (F.col("payment_type") != clean)).alias("is_untidy"),
        "payment_rows",
        "payment_value",
    )
