"""DuckDB expected-result SQL for the dashboard reports (see ``star_sql``)."""

from __future__ import annotations

from starmart.plans.sql_text import half_up_sql, money_sql, with_ctes
from starmart.plans.star_sql import STAR_CTES

REVENUE = "sum(f.price + f.freight_value)"
REVIEW_MEAN = half_up_sql("sum(CAST(round(f.review_score_avg * 10) AS BIGINT))", "count(f.review_score_avg) * 10", 2)
DAYS_MEAN = half_up_sql("sum(f.delivery_time_days)", "count(f.delivery_time_days)", 1)

KPI_OVERVIEW_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT {money_sql(REVENUE)} AS total_revenue,
  CAST(count(DISTINCT f.order_id) AS BIGINT) AS total_orders,
  CAST(count(*) AS BIGINT) AS total_items_sold,
  {half_up_sql(REVENUE, "count(DISTINCT f.order_id)", 2, num_scale=2)} AS average_order_value,
  {REVIEW_MEAN} AS average_review_score,
  {DAYS_MEAN} AS average_delivery_time_days,
  {half_up_sql("count(*) FILTER (WHERE f.is_late_delivery)", "count(*)", 4)} AS late_delivery_rate
FROM sales f""",
)

REVENUE_BY_TIME_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT c.year, c.month, {money_sql(REVENUE)} AS revenue
FROM sales f JOIN calendar c ON c.date_key = f.purchase_date_key
GROUP BY c.year, c.month ORDER BY c.year, c.month""",
)

TOP_PRODUCT_CATEGORIES_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT p.product_category_name, {money_sql(REVENUE)} AS revenue,
  CAST(count(*) AS BIGINT) AS items_sold, {REVIEW_MEAN} AS avg_review_score
FROM sales f JOIN product_rows p ON p.product_id = f.product_id
GROUP BY p.product_category_name
ORDER BY {REVENUE} DESC NULLS FIRST, p.product_category_name ASC NULLS LAST
LIMIT 10""",
)

REVENUE_BY_STATE_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT c.customer_state, {money_sql(REVENUE)} AS revenue,
  CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_count
FROM sales f JOIN customer_rows c ON c.customer_id = f.customer_id
GROUP BY c.customer_state
ORDER BY {REVENUE} DESC NULLS FIRST, c.customer_state ASC NULLS LAST""",
)

PAYMENT_DISTRIBUTION_SQL = with_ctes(
    STAR_CTES
    + f""",
by_type AS (
  SELECT f.payment_type, {REVENUE} AS rev, count(DISTINCT f.order_id) AS orders_count
  FROM sales f JOIN payment_methods m
    ON m.payment_type IS NOT DISTINCT FROM f.payment_type
   AND m.payment_installments = f.payment_installments
  GROUP BY f.payment_type
)""",
    f"""SELECT payment_type, {money_sql("rev")} AS revenue, CAST(orders_count AS BIGINT) AS orders_count,
  CAST({half_up_sql("rev", "sum(rev) OVER ()", 4, num_scale=2, den_scale=2)} * 100 AS DECIMAL(38,2)) AS revenue_percentage
FROM by_type ORDER BY rev DESC NULLS FIRST, payment_type ASC NULLS LAST""",
)

TOP_SELLERS_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT s.seller_id, s.seller_city, s.seller_state, {money_sql(REVENUE)} AS revenue,
  CAST(count(*) AS BIGINT) AS items_sold, {REVIEW_MEAN} AS avg_review_score
FROM sales f JOIN seller_rows s ON s.seller_id = f.seller_id
GROUP BY s.seller_id, s.seller_city, s.seller_state
ORDER BY {REVENUE} DESC NULLS FIRST, s.seller_id
LIMIT 10""",
)

DELIVERY_PERFORMANCE_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT c.year, c.month, CAST(count(*) AS BIGINT) AS total_orders,
  CAST(count(*) FILTER (WHERE f.is_late_delivery) AS BIGINT) AS late_orders,
  {half_up_sql("100 * count(*) FILTER (WHERE NOT f.is_late_delivery)", "count(*)", 2)} AS on_time_delivery_rate
FROM sales f JOIN calendar c ON c.date_key = f.delivery_date_key
GROUP BY c.year, c.month ORDER BY c.year, c.month""",
)

ORDER_STATUS_BREAKDOWN_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT f.order_status, {money_sql(REVENUE)} AS revenue,
  CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_count, CAST(count(*) AS BIGINT) AS items_sold
FROM sales f GROUP BY f.order_status
ORDER BY {REVENUE} DESC NULLS FIRST, f.order_status ASC NULLS LAST""",
)
