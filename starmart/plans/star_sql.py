"""DuckDB expected-result SQL for the order rollups, the natural-id fact and the dimensions.

``STAR_CTES`` defines, as CTEs over the raw tables: order_metrics (one row
per order), payment_mode, review_average, sales (the item-grain fact with
natural ids), centroids, customer_rows, seller_rows, product_rows, calendar
and payment_methods. Report SQL elsewhere appends a query to it.
"""

from __future__ import annotations

from starmart.plans.sql_text import (
    date_key_sql,
    floor_days_sql,
    pad_zip_sql,
    parse_stamp_sql,
    prettify_sql,
    title_case_sql,
    trim_space_sql,
)

ORDER_METRICS_CTE = f"""
stamp_orders AS (
  SELECT order_id, customer_id, order_status,
    {parse_stamp_sql("order_purchase_timestamp")} AS purchased_at,
    {parse_stamp_sql("order_approved_at")} AS approved_at,
    {parse_stamp_sql("order_delivered_carrier_date")} AS carrier_at,
    {parse_stamp_sql("order_delivered_customer_date")} AS delivered_at,
    {parse_stamp_sql("order_estimated_delivery_date")} AS estimated_at
  FROM shop_orders
),
order_metrics AS (
  SELECT *,
    {date_key_sql("purchased_at")} AS purchase_date_key,
    {date_key_sql("approved_at")} AS approved_date_key,
    {date_key_sql("carrier_at")} AS carrier_date_key,
    {date_key_sql("delivered_at")} AS delivery_date_key,
    {date_key_sql("estimated_at")} AS estimated_date_key,
    {floor_days_sql("purchased_at", "delivered_at")} AS delivery_time_days,
    coalesce(delivered_at > estimated_at, false) AS is_late_delivery
  FROM stamp_orders
)"""

INSTALLMENTS_SQL = "coalesce(try_cast(trunc(try_cast(payment_installments AS DOUBLE)) AS BIGINT), 1)"

PAYMENT_MODE_CTE = f"""
payment_votes AS (
  SELECT order_id, payment_type, {INSTALLMENTS_SQL} AS installments FROM shop_order_payments
),
type_mode AS (
  SELECT order_id, payment_type FROM (
    SELECT order_id, payment_type,
      row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, payment_type) AS rn
    FROM payment_votes WHERE payment_type IS NOT NULL GROUP BY order_id, payment_type
  ) WHERE rn = 1
),
installment_mode AS (
  SELECT order_id, installments FROM (
    SELECT order_id, installments,
      row_number() OVER (PARTITION BY order_id ORDER BY count(*) DESC, installments) AS rn
    FROM payment_votes GROUP BY order_id, installments
  ) WHERE rn = 1
),
payment_mode AS (
  SELECT p.order_id, t.payment_type, i.installments AS payment_installments
  FROM (SELECT DISTINCT order_id FROM shop_order_payments) p
  LEFT JOIN type_mode t ON t.order_id = p.order_id
  LEFT JOIN installment_mode i ON i.order_id = p.order_id
)"""

REVIEW_AVERAGE_CTE = """
review_average AS (
  SELECT order_id, round_even(avg(review_score) * 10, 0) / 10 AS review_score_avg, count(*) AS review_count
  FROM shop_order_reviews GROUP BY order_id
)"""

SALES_CTE = """
sales AS (
  SELECT i.order_id, i.order_item_id, i.product_id, i.seller_id, m.customer_id,
    pm.payment_type, pm.payment_installments,
    coalesce(m.purchase_date_key, 19000101) AS purchase_date_key,
    coalesce(m.approved_date_key, 19000101) AS approved_date_key,
    coalesce(m.carrier_date_key, 19000101) AS carrier_date_key,
    coalesce(m.delivery_date_key, 19000101) AS delivery_date_key,
    coalesce(m.estimated_date_key, 19000101) AS estimated_date_key,
    m.order_status,
    CAST(i.price AS DECIMAL(12,2)) AS price,
    CAST(i.freight_value AS DECIMAL(12,2)) AS freight_value,
    ra.review_score_avg, m.delivery_time_days,
    coalesce(m.is_late_delivery, false) AS is_late_delivery,
    m.purchased_at, m.delivered_at
  FROM shop_order_items i
  LEFT JOIN order_metrics m ON m.order_id = i.order_id
  LEFT JOIN payment_mode pm ON pm.order_id = i.order_id
  LEFT JOIN review_average ra ON ra.order_id = i.order_id
)"""

DIMENSION_CTES = f"""
centroids AS (
  SELECT geolocation_zip_code_prefix AS zip,
    round_even(avg(geolocation_lat) * 1e6, 0) / 1e6 AS lat,
    round_even(avg(geolocation_lng) * 1e6, 0) / 1e6 AS lng,
    count(*) AS point_count
  FROM shop_geolocation WHERE geolocation_zip_code_prefix IS NOT NULL GROUP BY 1
),
customer_rows AS (
  SELECT c.customer_id, c.customer_unique_id,
    {pad_zip_sql("c.customer_zip_code_prefix")} AS customer_zip_code_prefix,
    {title_case_sql("c.customer_city")} AS customer_city,
    upper(c.customer_state) AS customer_state, g.lat, g.lng
  FROM shop_customers c LEFT JOIN centroids g ON g.zip = c.customer_zip_code_prefix
),
seller_rows AS (
  SELECT s.seller_id, {pad_zip_sql("s.seller_zip_code_prefix")} AS seller_zip_code_prefix,
    {title_case_sql("s.seller_city")} AS seller_city,
    upper(s.seller_state) AS seller_state, g.lat, g.lng
  FROM shop_sellers s LEFT JOIN centroids g ON g.zip = s.seller_zip_code_prefix
),
product_rows AS (
  SELECT p.product_id,
    coalesce(n.product_category_name_english, {prettify_sql("p.product_category_name")}) AS category_name_english,
    {prettify_sql("p.product_category_name")} AS product_category_name,
    coalesce(p.product_name_lenght, 0) AS name_length,
    coalesce(p.product_description_lenght, 0) AS description_length,
    coalesce(p.product_photos_qty, 0) AS photos_qty,
    coalesce(p.product_weight_g, 0) AS weight_g,
    coalesce(p.product_length_cm, 0) AS length_cm,
    coalesce(p.product_height_cm, 0) AS height_cm,
    coalesce(p.product_width_cm, 0) AS width_cm
  FROM shop_products p
  LEFT JOIN shop_category_names n ON n.product_category_name = {prettify_sql("p.product_category_name")}
),
calendar AS (
  SELECT {date_key_sql("d", unknown=False)} AS date_key, CAST(d AS DATE) AS full_date,
    CAST(year(d) AS INTEGER) AS year, CAST(quarter(d) AS INTEGER) AS quarter,
    CAST(month(d) AS INTEGER) AS month, CAST(day(d) AS INTEGER) AS day,
    CAST(weekofyear(d) AS INTEGER) AS week_of_year, dayname(d) AS day_of_week,
    dayofweek(d) IN (0, 6) AS is_weekend, false AS is_holiday
  FROM (
    SELECT unnest(generate_series(CAST(min(purchased_at) AS DATE), CAST(max(purchased_at) AS DATE), INTERVAL 1 DAY)) AS d
    FROM stamp_orders
  )
),
payment_rows AS (
  SELECT order_id,
    nullif(lower({trim_space_sql("payment_type")}), 'not_defined') AS payment_type,
    {INSTALLMENTS_SQL} AS payment_installments,
    payment_value
  FROM shop_order_payments
),
payment_methods AS (
  SELECT DISTINCT payment_type, payment_installments FROM payment_rows
)"""

STAR_CTES = ",".join([ORDER_METRICS_CTE, PAYMENT_MODE_CTE, REVIEW_AVERAGE_CTE, SALES_CTE, DIMENSION_CTES])
