"""DuckDB expected-result SQL for the warehouse builds and the refresh row counts."""

from __future__ import annotations

from starmart.plans.sql_text import pad_zip_sql, with_ctes
from starmart.plans.star_sql import STAR_CTES

VALIDITY = "'01/01/2025' AS effective_date, '30/12/2034' AS end_date, true AS is_current"

BUILD_DIM_CUSTOMER_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT CAST(row_number() OVER (ORDER BY customer_id) AS BIGINT) AS customer_key, customer_id, customer_unique_id,
  customer_zip_code_prefix, customer_city, customer_state, lat, lng, {VALIDITY}
FROM customer_rows""",
)

BUILD_DIM_SELLER_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT CAST(row_number() OVER (ORDER BY seller_id) AS BIGINT) AS seller_key, seller_id, seller_zip_code_prefix,
  seller_city, seller_state, lat, lng, {VALIDITY}
FROM seller_rows""",
)

BUILD_DIM_PRODUCT_SQL = with_ctes(
    STAR_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY product_id) AS BIGINT) AS product_key, product_id, category_name_english,
  product_category_name, name_length, description_length, photos_qty, weight_g, length_cm, height_cm, width_cm
FROM product_rows""",
)


def _mode(column: str) -> str:
    return f"""(SELECT z, v FROM (
    SELECT geolocation_zip_code_prefix AS z, {column} AS v,
      row_number() OVER (PARTITION BY geolocation_zip_code_prefix ORDER BY count(*) DESC, {column}) AS rn
    FROM shop_geolocation WHERE {column} IS NOT NULL GROUP BY 1, 2) WHERE rn = 1)"""


BUILD_DIM_LOCATION_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT CAST(row_number() OVER (ORDER BY g.zip) AS BIGINT) AS location_key, {pad_zip_sql("g.zip")} AS zip_code_prefix,
  coalesce(c.v, 'Unknown') AS city, coalesce(s.v, 'Unknown') AS state, g.lat, g.lng
FROM centroids g
LEFT JOIN {_mode("geolocation_city")} c ON c.z = g.zip
LEFT JOIN {_mode("geolocation_state")} s ON s.z = g.zip""",
)

BUILD_DIM_DATE_SQL = with_ctes(STAR_CTES, "SELECT * FROM calendar")

BUILD_DIM_PAYMENT_SQL = with_ctes(
    STAR_CTES,
    """SELECT CAST(row_number() OVER (ORDER BY payment_type ASC NULLS LAST, payment_installments) AS BIGINT) AS payment_key,
  payment_type, CAST(payment_installments AS BIGINT) AS payment_installments
FROM payment_methods""",
)

FACT_CTES = (
    STAR_CTES
    + """,
customer_keys AS (SELECT customer_id, row_number() OVER (ORDER BY customer_id) AS customer_key FROM shop_customers),
seller_keys AS (SELECT seller_id, row_number() OVER (ORDER BY seller_id) AS seller_key FROM shop_sellers),
product_keys AS (SELECT product_id, row_number() OVER (ORDER BY product_id) AS product_key FROM shop_products),
payment_keys AS (
  SELECT payment_type, payment_installments,
    row_number() OVER (ORDER BY payment_type ASC NULLS LAST, payment_installments) AS payment_key
  FROM payment_methods
),
keyed_fact AS (
  SELECT f.order_id, f.order_item_id, CAST(pk.product_key AS BIGINT) AS product_key, CAST(sk.seller_key AS BIGINT) AS seller_key,
    CAST(ck.customer_key AS BIGINT) AS customer_key, CAST(yk.payment_key AS BIGINT) AS payment_key,
    f.purchase_date_key, f.approved_date_key, f.carrier_date_key, f.delivery_date_key, f.estimated_date_key,
    f.order_status, f.price, f.freight_value, CAST(f.review_score_avg AS DOUBLE) AS review_score_avg,
    f.delivery_time_days, f.is_late_delivery
  FROM sales f
  LEFT JOIN customer_keys ck ON ck.customer_id = f.customer_id
  LEFT JOIN seller_keys sk ON sk.seller_id = f.seller_id
  LEFT JOIN product_keys pk ON pk.product_id = f.product_id
  LEFT JOIN payment_keys yk ON yk.payment_type IS NOT DISTINCT FROM f.payment_type
    AND yk.payment_installments = f.payment_installments
)"""
)

BUILD_FACT_ORDER_SQL = with_ctes(
    FACT_CTES,
    "SELECT CAST(row_number() OVER (ORDER BY order_id, order_item_id) AS BIGINT) AS sales_key, * FROM keyed_fact",
)

FACT_WITHOUT_SALES_KEY_SQL = with_ctes(FACT_CTES, "SELECT * FROM keyed_fact")

WAREHOUSE_COUNTS_SQL = with_ctes(
    STAR_CTES,
    """SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'dim_customer' AS table_name, count(*) AS row_count FROM shop_customers
  UNION ALL SELECT 'dim_seller', count(*) FROM shop_sellers
  UNION ALL SELECT 'dim_product', count(*) FROM shop_products
  UNION ALL SELECT 'dim_location', count(*) FROM centroids
  UNION ALL SELECT 'dim_date', count(*) FROM calendar
  UNION ALL SELECT 'dim_payment', count(*) FROM payment_methods
  UNION ALL SELECT 'fact_order', count(*) FROM shop_order_items
)""",
)

REFRESH_SUMMARY_SQL = with_ctes(
    STAR_CTES,
    """SELECT table_name, CAST(row_count AS BIGINT) AS row_count, first_date, last_date FROM (
  SELECT 'dim_customer' AS table_name, count(*) AS row_count, NULL::DATE AS first_date, NULL::DATE AS last_date FROM shop_customers
  UNION ALL SELECT 'dim_seller', count(*), NULL, NULL FROM shop_sellers
  UNION ALL SELECT 'dim_product', count(*), NULL, NULL FROM shop_products
  UNION ALL SELECT 'dim_location', count(*), NULL, NULL FROM centroids
  UNION ALL SELECT 'dim_date', count(*), min(full_date), max(full_date) FROM calendar
  UNION ALL SELECT 'dim_payment', count(*), NULL, NULL FROM payment_methods
  UNION ALL SELECT 'fact_order', count(*), NULL, NULL FROM shop_order_items
)""",
)

RAW_COUNTS_SQL = """SELECT table_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'shop_orders' AS table_name, count(*) AS row_count FROM shop_orders
  UNION ALL SELECT 'shop_order_items', count(*) FROM shop_order_items
  UNION ALL SELECT 'shop_order_payments', count(*) FROM shop_order_payments
  UNION ALL SELECT 'shop_order_reviews', count(*) FROM shop_order_reviews
  UNION ALL SELECT 'shop_customers', count(*) FROM shop_customers
  UNION ALL SELECT 'shop_sellers', count(*) FROM shop_sellers
  UNION ALL SELECT 'shop_geolocation', count(*) FROM shop_geolocation
  UNION ALL SELECT 'shop_products', count(*) FROM shop_products
  UNION ALL SELECT 'shop_category_names', count(*) FROM shop_category_names
)"""

CSV_ROUND_TRIP_SQL = """SELECT nullif(review_id, '') AS review_id, nullif(order_id, '') AS order_id, review_score,
  nullif(review_comment_title, '') AS review_comment_title, nullif(review_comment_message, '') AS review_comment_message,
  nullif(review_creation_date, '') AS review_creation_date, nullif(review_answer_timestamp, '') AS review_answer_timestamp
FROM shop_order_reviews"""

PARTITIONED_FACT_EXPORT_SQL = with_ctes(
    STAR_CTES,
    """SELECT CAST(CASE WHEN purchase_date_key <> 19000101 THEN purchase_date_key % 10000 END AS INTEGER) AS year,
  CAST(CASE WHEN purchase_date_key <> 19000101 THEN (purchase_date_key // 10000) % 100 END AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS row_count
FROM sales GROUP BY 1, 2""",
)

PURCHASE_DATE_SPAN_SQL = with_ctes(
    STAR_CTES,
    """SELECT CAST(min(purchased_at) AS DATE) AS first_purchase_date, CAST(max(purchased_at) AS DATE) AS last_purchase_date,
  CAST(count(purchased_at) AS BIGINT) AS order_count,
  CAST(datediff('day', CAST(min(purchased_at) AS DATE), CAST(max(purchased_at) AS DATE)) + 1 AS INTEGER) AS days_spanned
FROM stamp_orders""",
)

QUERIES = {
    "build_dim_customer": BUILD_DIM_CUSTOMER_SQL,
    "build_dim_seller": BUILD_DIM_SELLER_SQL,
    "build_dim_product": BUILD_DIM_PRODUCT_SQL,
    "build_dim_location": BUILD_DIM_LOCATION_SQL,
    "build_dim_date": BUILD_DIM_DATE_SQL,
    "build_dim_payment": BUILD_DIM_PAYMENT_SQL,
    "build_fact_order": BUILD_FACT_ORDER_SQL,
    "full_refresh": WAREHOUSE_COUNTS_SQL,
    "publish_warehouse": WAREHOUSE_COUNTS_SQL,
    "warehouse_csv_export": WAREHOUSE_COUNTS_SQL,
    "refresh_summary": REFRESH_SUMMARY_SQL,
    "ingest_staging_tables": RAW_COUNTS_SQL,
    "csv_round_trip": CSV_ROUND_TRIP_SQL,
    "partitioned_fact_export": PARTITIONED_FACT_EXPORT_SQL,
    "purchase_date_span": PURCHASE_DATE_SPAN_SQL,
}

DASHBOARD_REFRESH_SQL = with_ctes(
    STAR_CTES,
    """SELECT report_name, CAST(row_count AS BIGINT) AS row_count FROM (
  SELECT 'kpi_overview' AS report_name, 1 AS row_count
  UNION ALL SELECT 'revenue_by_time', count(DISTINCT (c.year, c.month)) FROM sales f JOIN calendar c ON c.date_key = f.purchase_date_key
  UNION ALL SELECT 'top_product_categories', least(10, count(DISTINCT coalesce(p.product_category_name, chr(0))))
    FROM sales f JOIN product_rows p ON p.product_id = f.product_id
  UNION ALL SELECT 'revenue_by_state', count(DISTINCT c.customer_state) FROM sales f JOIN customer_rows c ON c.customer_id = f.customer_id
  UNION ALL SELECT 'payment_distribution', count(DISTINCT coalesce(f.payment_type, chr(0))) FROM sales f JOIN payment_methods m
    ON m.payment_type IS NOT DISTINCT FROM f.payment_type AND m.payment_installments = f.payment_installments
  UNION ALL SELECT 'top_sellers', least(10, count(DISTINCT f.seller_id)) FROM sales f JOIN seller_rows s ON s.seller_id = f.seller_id
  UNION ALL SELECT 'delivery_performance', count(DISTINCT (c.year, c.month)) FROM sales f JOIN calendar c ON c.date_key = f.delivery_date_key
  UNION ALL SELECT 'order_status_breakdown', count(DISTINCT coalesce(order_status, chr(0))) FROM sales
)""",
)

QUERIES["dashboard_refresh"] = DASHBOARD_REFRESH_SQL
