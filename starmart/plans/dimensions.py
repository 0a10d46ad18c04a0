"""The six dimensions: customer, seller, product, location, date and payment.

Each builder has two layers. ``*_rows`` computes the cleaned attributes, one
row per member, with no key; reports that join on natural ids use it
directly. ``dim_*`` adds the dense surrogate key in the member's natural
order and gives the published column order.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.functions import (
    calendar_parts,
    coerce_int,
    date_key,
    normalize_token,
    pad_zip,
    parse_stamp,
    parse_stamp_strict,
    prettify_label,
    round_half_even,
    sentinel_to_null,
    title_case,
    validity_dates,
)
from starmart.operators import bounded_broadcast, with_dense_key

DEFAULT_AS_OF = _dt.date(2025, 1, 1)

# Raw product measure columns and their warehouse names (the raw spelling is the source's).
PRODUCT_MEASURES = {
    "product_name_lenght": "name_length",
    "product_description_lenght": "description_length",
    "product_photos_qty": "photos_qty",
    "product_weight_g": "weight_g",
    "product_length_cm": "length_cm",
    "product_height_cm": "height_cm",
    "product_width_cm": "width_cm",
}


def zip_centroids(geolocation: DataFrame) -> DataFrame:
    """Mean coordinates per numeric zip prefix, rounded half to even at six places.

    Repeated points each count. Partial aggregation runs before the shuffle,
    so a zip holding a large share of the points costs one row per task.
    """
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
        .agg(
            round_half_even(F.avg("geolocation_lat"), 6).alias("lat"),
            round_half_even(F.avg("geolocation_lng"), 6).alias("lng"),
            F.count(F.lit(1)).alias("point_count"),
        )
    )


def zip_centroid_report(geolocation: DataFrame) -> DataFrame:
    """Zip centroids with the zero-padded zip text, for publishing."""
    return zip_centroids(geolocation).select(
        pad_zip(F.col("zip")).alias("zip_code_prefix"), "lat", "lng", "point_count"
    )


def _with_centroid(df: DataFrame, zip_col: str, centroids: DataFrame) -> DataFrame:
    # One row per zip prefix: bounded by the five-digit zip domain.
    lookup = bounded_broadcast(centroids.select("zip", "lat", "lng"))
    return df.join(lookup, df[zip_col] == lookup["zip"], "left").drop("zip")


def customer_rows(customers: DataFrame, centroids: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned customers with zip centroid and validity stamps, without a key."""
    enriched = _with_centroid(customers, "customer_zip_code_prefix", centroids)
    return enriched.select(
        F.col("customer_id").cast("string").alias("customer_id"),
        "customer_unique_id",
        pad_zip(F.col("customer_zip_code_prefix")).alias("customer_zip_code_prefix"),
        title_case(F.col("customer_city")).alias("customer_city"),
        F.upper("customer_state").alias("customer_state"),
        "lat",
        "lng",
        *[c.alias(n) for n, c in validity_dates(as_of).items()],
    )


def dim_customer(customers: DataFrame, geolocation: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension: customer_key numbers customer_id ascending from 1."""
    rows = customer_rows(customers, zip_centroids(geolocation), as_of)
    return with_dense_key(rows, "customer_key", [F.col("customer_id").asc()])


def seller_rows(sellers: DataFrame, centroids: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Cleaned sellers with zip centroid and validity stamps, without a key."""
    enriched = _with_centroid(sellers, "seller_zip_code_prefix", centroids)
    return enriched.select(
        F.col("seller_id").cast("string").alias("seller_id"),
        pad_zip(F.col("seller_zip_code_prefix")).alias("seller_zip_code_prefix"),
        title_case(F.col("seller_city")).alias("seller_city"),
        F.upper("seller_state").alias("seller_state"),
        "lat",
        "lng",
        *[c.alias(n) for n, c in validity_dates(as_of).items()],
    )


def dim_seller(sellers: DataFrame, geolocation: DataFrame, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Seller dimension: seller_key numbers seller_id ascending from 1."""
    rows = seller_rows(sellers, zip_centroids(geolocation), as_of)
    return with_dense_key(rows, "seller_key", [F.col("seller_id").asc()])


def product_rows(products: DataFrame, category_names: DataFrame, normalize_lookup: bool = False) -> DataFrame:
    """Products with prettified and translated category and zero-filled measures.

    By default the translation is looked up with the prettified name against
    the raw lookup key, exactly, so snake-case keys do not match and the
    prettified name stands in for the English one. With ``normalize_lookup``
    the lookup keys are prettified too, so snake-case keys translate.
    """
    pretty = prettify_label(F.col("product_category_name"))
    key = F.col("product_category_name")
    # The translation list is a fixed, small table.
    lookup = category_names.select(
        (prettify_label(key) if normalize_lookup else key).alias("_lookup_key"),
        F.col("product_category_name_english").alias("_english"),
    )
    if normalize_lookup:
        # Keys that prettify alike take the smallest English name, deterministically.
        lookup = lookup.groupBy("_lookup_key").agg(F.min("_english").alias("_english"))
    names = bounded_broadcast(lookup)
    p = products.withColumn("_pretty", pretty)
    joined = p.join(names, p["_pretty"] == names["_lookup_key"], "left")
    return joined.select(
        "product_id",
        F.coalesce(F.col("_english"), F.col("_pretty")).alias("category_name_english"),
        F.col("_pretty").alias("product_category_name"),
        *[F.coalesce(F.col(raw), F.lit(0.0)).alias(name) for raw, name in PRODUCT_MEASURES.items()],
    )


def dim_product(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Product dimension: product_key numbers product_id ascending from 1."""
    return with_dense_key(product_rows(products, category_names), "product_key", [F.col("product_id").asc()])


def location_rows(geolocation: DataFrame) -> DataFrame:
    """One row per zip prefix: centroid and modal city and state spellings.

    City and state are voted independently over non-null values compared
    exactly; ties go to the smallest value, and 'Unknown' stands for none.
    """
    return (
        geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull())
        .groupBy(F.col("geolocation_zip_code_prefix").alias("zip"))
        .agg(
            F.coalesce(F.mode("geolocation_city", deterministic=True), F.lit("Unknown")).alias("city"),
            F.coalesce(F.mode("geolocation_state", deterministic=True), F.lit("Unknown")).alias("state"),
            round_half_even(F.avg("geolocation_lat"), 6).alias("lat"),
            round_half_even(F.avg("geolocation_lng"), 6).alias("lng"),
        )
    )


def location_members(geolocation: DataFrame) -> DataFrame:
    """Location rows with the zero-padded zip text in front and the numeric ``zip`` last."""
    return location_rows(geolocation).select(pad_zip(F.col("zip")).alias("zip_code_prefix"), "city", "state", "lat", "lng", "zip")


def dim_location(geolocation: DataFrame) -> DataFrame:
    """Location dimension: location_key numbers zips by numeric value from 1."""
    return with_dense_key(location_members(geolocation), "location_key", [F.col("zip").asc()]).drop("zip")


def dim_date(orders: DataFrame, span_columns: tuple[str, ...] = ()) -> DataFrame:
    """Calendar from the first to the last purchase day, both included.

    Every purchase stamp must parse; one that does not fails the job. The
    bounds are one global aggregate and the spine is generated from two
    dates, so the calendar's size depends on the date span only.
    ``span_columns`` names further stamp columns (for example the customer
    delivery stamp) whose parseable values widen the calendar, so that
    reports by those dates keep days after the last purchase.
    """
    purchased = parse_stamp_strict(F.col("order_purchase_timestamp"), "purchase stamp")
    lows = [F.min(purchased)] + [F.min(parse_stamp(F.col(c))) for c in span_columns]
    highs = [F.max(purchased)] + [F.max(parse_stamp(F.col(c))) for c in span_columns]
    low = lows[0] if len(lows) == 1 else F.least(*lows)
    high = highs[0] if len(highs) == 1 else F.greatest(*highs)
    bounds = orders.agg(F.to_date(low).alias("lo"), F.to_date(high).alias("hi"))
    days = bounds.select(F.explode(F.sequence("lo", "hi")).alias("full_date"))
    d = F.col("full_date")
    return days.select(
        date_key(d, unknown=None).alias("date_key"),
        d,
        *[c.alias(n) for n, c in calendar_parts(d).items()],
        F.lit(False).alias("is_holiday"),
    )


def payment_rows(payments: DataFrame) -> DataFrame:
    """Payment rows with normalised type (trimmed, lower-case, 'not_defined' as NULL) and installments."""
    return payments.select(
        "order_id",
        sentinel_to_null(normalize_token(F.col("payment_type")), "not_defined").alias("payment_type"),
        coerce_int(F.col("payment_installments")).alias("payment_installments"),
        "payment_value",
    )


def payment_methods(payments: DataFrame) -> DataFrame:
    """Distinct normalised (payment_type, payment_installments) pairs."""
    return payment_rows(payments).select("payment_type", "payment_installments").distinct()


def dim_payment(payments: DataFrame) -> DataFrame:
    """Payment dimension keyed by type (NULL last) then installments, from 1."""
    return with_dense_key(
        payment_methods(payments),
        "payment_key",
        [F.col("payment_type").asc_nulls_last(), F.col("payment_installments").asc()],
    )


def purchase_date_span(orders: DataFrame) -> DataFrame:
    """First and last purchase day (unparseable stamps ignored), order count and days spanned."""
    purchased = parse_stamp(F.col("order_purchase_timestamp"))
    span = orders.agg(
        F.to_date(F.min(purchased)).alias("first_purchase_date"),
        F.to_date(F.max(purchased)).alias("last_purchase_date"),
        F.count(purchased).alias("order_count"),
    )
    days = (F.datediff("last_purchase_date", "first_purchase_date") + 1).cast("int")
    return span.withColumn("days_spanned", days)
