"""DuckDB expected-result SQL for the raw-data checks."""

from __future__ import annotations

from starmart.plans.sql_text import pad_zip_sql, parse_stamp_sql, prettify_sql, trim_space_sql, with_ctes
from starmart.plans.star_sql import STAR_CTES
from starmart.schemas import RAW_SCHEMAS, RAW_TABLES


def _generic_checks(table: str) -> str:
    first = RAW_SCHEMAS[table].fields[0].name
    return (
        f"SELECT '{table}' AS table_name, 'null_first_column' AS check_name, count(*) FILTER (WHERE {first} IS NULL) AS violations FROM {table}\n"
        f"UNION ALL SELECT '{table}', 'repeated_rows', (SELECT count(*) FROM {table}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table}))"
    )


_OTHER_STAMPS = ["order_approved_at", "order_delivered_carrier_date", "order_delivered_customer_date", "order_estimated_delivery_date"]
_BAD_OTHER = " OR ".join(f"({c} IS NOT NULL AND {parse_stamp_sql(c)} IS NULL)" for c in _OTHER_STAMPS)

STAGING_QUALITY_REPORT_SQL = f"""SELECT table_name, check_name, CAST(violations AS BIGINT) AS violations, violations = 0 AS passed FROM (
{chr(10).join("UNION ALL " + _generic_checks(t) if i else _generic_checks(t) for i, t in enumerate(RAW_TABLES))}
UNION ALL SELECT 'shop_orders', 'duplicate_order_id', count(*) - count(DISTINCT order_id) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'bad_purchase_stamp', count(*) FILTER (WHERE {parse_stamp_sql("order_purchase_timestamp")} IS NULL) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'bad_other_stamp', count(*) FILTER (WHERE {_BAD_OTHER}) FROM shop_orders
UNION ALL SELECT 'shop_orders', 'unknown_customer', count(*) FROM shop_orders o WHERE NOT EXISTS (SELECT 1 FROM shop_customers c WHERE c.customer_id = o.customer_id)
UNION ALL SELECT 'shop_order_items', 'orphan_order', count(*) FROM shop_order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
UNION ALL SELECT 'shop_order_items', 'unknown_product', count(*) FROM shop_order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id)
UNION ALL SELECT 'shop_order_items', 'unknown_seller', count(*) FROM shop_order_items i WHERE NOT EXISTS (SELECT 1 FROM shop_sellers s WHERE s.seller_id = i.seller_id)
UNION ALL SELECT 'shop_order_payments', 'untidy_type', count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN ('credit_card', 'boleto', 'voucher', 'debit_card')) FROM shop_order_payments
UNION ALL SELECT 'shop_order_payments', 'bad_installments', count(*) FILTER (WHERE payment_installments IS NULL OR NOT regexp_full_match(payment_installments, '[0-9]+')) FROM shop_order_payments
UNION ALL SELECT 'shop_products', 'untranslated_category', count(*) FROM shop_products p WHERE p.product_category_name IS NOT NULL AND NOT EXISTS (SELECT 1 FROM shop_category_names n WHERE n.product_category_name = p.product_category_name)
)"""

_STAMPS = ["order_purchase_timestamp", *_OTHER_STAMPS]
_FIRST_BAD = "coalesce(" + ", ".join(f"CASE WHEN {c} IS NOT NULL AND {parse_stamp_sql(c)} IS NULL THEN '{c}' END" for c in _STAMPS) + ")"

QUARANTINE_BAD_TIMESTAMPS_SQL = f"""SELECT order_id,
  CASE WHEN first_bad IS NOT NULL THEN 'unparseable' ELSE 'out_of_order' END AS reason,
  coalesce(first_bad, 'order_delivered_customer_date') AS bad_column
FROM (
  SELECT order_id, {_FIRST_BAD} AS first_bad,
    {parse_stamp_sql("order_delivered_customer_date")} < {parse_stamp_sql("order_purchase_timestamp")} AS out_of_order
  FROM shop_orders
) WHERE first_bad IS NOT NULL OR out_of_order"""

ORPHAN_ORDER_ITEMS_SQL = """SELECT order_id, order_item_id, missing_order, unknown_product, unknown_seller, copies FROM (
  SELECT i.order_id, i.order_item_id,
    NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) AS missing_order,
    NOT EXISTS (SELECT 1 FROM shop_products p WHERE p.product_id = i.product_id) AS unknown_product,
    NOT EXISTS (SELECT 1 FROM shop_sellers s WHERE s.seller_id = i.seller_id) AS unknown_seller,
    CAST(count(*) AS BIGINT) AS copies
  FROM shop_order_items i GROUP BY i.order_id, i.order_item_id, i.product_id, i.seller_id
) WHERE missing_order OR unknown_product OR unknown_seller"""

ORDERS_WITHOUT_ITEMS_SQL = """SELECT o.order_id, o.order_status, CAST(coalesce(p.n, 0) AS BIGINT) AS payment_rows,
  CAST(p.v AS DECIMAL(38,2)) AS paid_value
FROM shop_orders o
LEFT JOIN (SELECT order_id, count(*) AS n, sum(CAST(payment_value AS DECIMAL(12,2))) AS v FROM shop_order_payments GROUP BY 1) p
  ON p.order_id = o.order_id
WHERE NOT EXISTS (SELECT 1 FROM shop_order_items i WHERE i.order_id = o.order_id)"""

_CLEAN_TYPE = f"nullif(lower({trim_space_sql('payment_type')}), 'not_defined')"

UNMATCHED_PAYMENT_MODES_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT order_id, payment_type, CAST(payment_installments AS BIGINT) AS payment_installments,
  CASE WHEN payment_type IS NOT NULL AND payment_type IS DISTINCT FROM {_CLEAN_TYPE} THEN 'untidy_type' ELSE 'pair_never_seen' END AS reason
FROM payment_mode pm
WHERE NOT EXISTS (SELECT 1 FROM payment_methods m WHERE m.payment_type IS NOT DISTINCT FROM pm.payment_type
                  AND m.payment_installments = pm.payment_installments)""",
)

UNTRANSLATED_CATEGORIES_SQL = f"""SELECT p.product_category_name, {prettify_sql("p.product_category_name")} AS prettified_name,
  EXISTS (SELECT 1 FROM shop_category_names n WHERE n.product_category_name = p.product_category_name) AS raw_key_exists,
  CAST(count(*) AS BIGINT) AS products, CAST(coalesce(sum(i.n), 0) AS BIGINT) AS items
FROM shop_products p
LEFT JOIN (SELECT product_id, count(*) AS n FROM shop_order_items GROUP BY 1) i ON i.product_id = p.product_id
WHERE p.product_category_name IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM shop_category_names n WHERE n.product_category_name = {prettify_sql("p.product_category_name")})
GROUP BY 1, 2, 3"""


def _repeats(table: str) -> str:
    cols = ", ".join(f.name for f in RAW_SCHEMAS[table].fields)
    return f"""SELECT '{table}' AS table_name, CAST(sum(n) AS BIGINT) AS total_rows, CAST(count(*) AS BIGINT) AS distinct_rows,
  CAST(count(*) FILTER (WHERE n > 1) AS BIGINT) AS repeated_groups, CAST(sum(n - 1) AS BIGINT) AS extra_copies,
  CAST(coalesce(max(n), 1) AS BIGINT) AS largest_group
FROM (SELECT count(*) AS n FROM {table} GROUP BY {cols})"""


REPEATED_ROW_REPORT_SQL = "\nUNION ALL\n".join(
    _repeats(t) for t in ("shop_order_items", "shop_order_payments", "shop_order_reviews", "shop_geolocation")
)

CUSTOMERS_WITHOUT_LOCATION_SQL = f"""SELECT 'customer' AS party, customer_id AS party_id, {pad_zip_sql("customer_zip_code_prefix")} AS zip_code_prefix,
  upper(customer_state) AS state
FROM shop_customers c WHERE NOT EXISTS (SELECT 1 FROM shop_geolocation g WHERE g.geolocation_zip_code_prefix = c.customer_zip_code_prefix)
UNION ALL
SELECT 'seller', seller_id, {pad_zip_sql("seller_zip_code_prefix")}, upper(seller_state)
FROM shop_sellers s WHERE NOT EXISTS (SELECT 1 FROM shop_geolocation g WHERE g.geolocation_zip_code_prefix = s.seller_zip_code_prefix)"""

_FOLDED_CITY = f"strip_accents(lower({trim_space_sql('geolocation_city')}))"
_CLEAN_STATE = f"upper({trim_space_sql('geolocation_state')})"

GEOLOCATION_DEDUP_SQL = f"""WITH g AS (
  SELECT geolocation_zip_code_prefix AS z, geolocation_lat AS la, geolocation_lng AS lo,
    {_FOLDED_CITY} AS city, {_CLEAN_STATE} AS state FROM shop_geolocation
),
points AS (SELECT z, la, lo, count(*) AS copies FROM g GROUP BY 1, 2, 3),
cities AS (
  SELECT z, la, lo, city FROM (
    SELECT z, la, lo, city, row_number() OVER (PARTITION BY z, la, lo ORDER BY count(*) DESC, city) AS rn
    FROM g WHERE city IS NOT NULL GROUP BY 1, 2, 3, 4) WHERE rn = 1
),
states AS (
  SELECT z, la, lo, state FROM (
    SELECT z, la, lo, state, row_number() OVER (PARTITION BY z, la, lo ORDER BY count(*) DESC, state) AS rn
    FROM g WHERE state IS NOT NULL GROUP BY 1, 2, 3, 4) WHERE rn = 1
)
SELECT p.z AS geolocation_zip_code_prefix, p.la AS geolocation_lat, p.lo AS geolocation_lng, c.city, s.state,
  CAST(p.copies AS BIGINT) AS copies
FROM points p
LEFT JOIN cities c ON c.z = p.z AND c.la = p.la AND c.lo = p.lo
LEFT JOIN states s ON s.z = p.z AND s.la = p.la AND s.lo = p.lo"""

PAYMENT_TYPE_CLEANUP_SQL = f"""SELECT payment_type, {_CLEAN_TYPE} AS clean_type,
  ({_CLEAN_TYPE} IS NULL OR payment_type <> {_CLEAN_TYPE}) AS is_untidy,
  CAST(count(*) AS BIGINT) AS payment_rows, CAST(sum(CAST(payment_value AS DECIMAL(12,2))) AS DECIMAL(38,2)) AS payment_value
FROM shop_order_payments GROUP BY payment_type"""

QUERIES = {
    "staging_quality_report": STAGING_QUALITY_REPORT_SQL,
    "quarantine_bad_timestamps": QUARANTINE_BAD_TIMESTAMPS_SQL,
    "orphan_order_items": ORPHAN_ORDER_ITEMS_SQL,
    "orders_without_items": ORDERS_WITHOUT_ITEMS_SQL,
    "unmatched_payment_modes": UNMATCHED_PAYMENT_MODES_SQL,
    "untranslated_categories": UNTRANSLATED_CATEGORIES_SQL,
    "repeated_row_report": REPEATED_ROW_REPORT_SQL,
    "customers_without_location": CUSTOMERS_WITHOUT_LOCATION_SQL,
    "geolocation_dedup": GEOLOCATION_DEDUP_SQL,
    "payment_type_cleanup": PAYMENT_TYPE_CLEANUP_SQL,
}
