"""DuckDB expected-result SQL for the analyses (see ``star_sql``)."""

from __future__ import annotations

from starmart.plans.sql_text import half_up_sql, money_sql, parse_stamp_sql, with_ctes
from starmart.plans.star_sql import STAR_CTES

REVENUE = "sum(f.price + f.freight_value)"
DAYS_MEAN = half_up_sql("sum(f.delivery_time_days)", "count(f.delivery_time_days)", 1)
REVIEW_MEAN = half_up_sql("sum(CAST(round(f.review_score_avg * 10) AS BIGINT))", "count(f.review_score_avg) * 10", 2)
LATE = "count(*) FILTER (WHERE f.is_late_delivery)"

REVENUE_BY_SELLER_STATE_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT s.seller_state, {money_sql(REVENUE)} AS revenue, CAST(count(*) AS BIGINT) AS items_sold,
  CAST(count(DISTINCT f.seller_id) AS BIGINT) AS sellers, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_count
FROM sales f JOIN seller_rows s ON s.seller_id = f.seller_id
GROUP BY s.seller_state ORDER BY {REVENUE} DESC NULLS FIRST, s.seller_state""",
)

DELIVERY_PERFORMANCE_BY_STATE_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT c.customer_state, CAST(count(*) AS BIGINT) AS delivered_items, CAST({LATE} AS BIGINT) AS late_items,
  {half_up_sql(f"100 * (count(*) - {LATE})", "count(*)", 2)} AS on_time_rate, {DAYS_MEAN} AS avg_delivery_days
FROM sales f JOIN customer_rows c ON c.customer_id = f.customer_id
WHERE f.delivery_time_days IS NOT NULL GROUP BY c.customer_state""",
)

SELLER_SCORECARD_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT s.seller_id, s.seller_state, {money_sql(REVENUE)} AS revenue, CAST(count(*) AS BIGINT) AS items_sold,
  CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_count, {half_up_sql(LATE, "count(*)", 4)} AS late_rate,
  {DAYS_MEAN} AS avg_delivery_days, {REVIEW_MEAN} AS avg_review_score
FROM sales f JOIN seller_rows s ON s.seller_id = f.seller_id GROUP BY s.seller_id, s.seller_state""",
)

REVIEW_SCORE_BY_LATENESS_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT CAST(year(m.purchased_at) AS INTEGER) AS year, m.is_late_delivery AS is_late, CAST(count(*) AS BIGINT) AS orders,
  {half_up_sql("sum(CAST(round(r.review_score_avg * 10) AS BIGINT))", "count(*) * 10", 2)} AS avg_score,
  {half_up_sql("count(*) FILTER (WHERE r.review_score_avg <= 2)", "count(*)", 4)} AS low_score_share
FROM order_metrics m JOIN review_average r ON r.order_id = m.order_id
WHERE m.purchased_at IS NOT NULL AND r.review_score_avg IS NOT NULL GROUP BY 1, 2""",
)

TOP_CATEGORIES_PER_STATE_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT customer_state, CAST(rank AS INTEGER) AS rank, product_category_name, {money_sql("rev")} AS revenue FROM (
  SELECT c.customer_state, p.product_category_name, {REVENUE} AS rev,
    row_number() OVER (PARTITION BY c.customer_state ORDER BY {REVENUE} DESC NULLS LAST, p.product_category_name ASC NULLS LAST) AS rank
  FROM sales f JOIN customer_rows c ON c.customer_id = f.customer_id JOIN product_rows p ON p.product_id = f.product_id
  GROUP BY c.customer_state, p.product_category_name
) WHERE rank <= 3""",
)

REPEAT_CUSTOMERS_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT c.customer_unique_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders,
  CAST(min(o.purchased_at) AS TIMESTAMP) AS first_purchase, CAST(max(o.purchased_at) AS TIMESTAMP) AS last_purchase,
  {money_sql("sum(s.spend)")} AS spend
FROM stamp_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, sum(CAST(price AS DECIMAL(12,2)) + CAST(freight_value AS DECIMAL(12,2))) AS spend
           FROM shop_order_items GROUP BY order_id) s ON s.order_id = o.order_id
GROUP BY c.customer_unique_id HAVING count(DISTINCT o.order_id) >= 2""",
)

MONTHLY_REVENUE_GROWTH_SQL = with_ctes(
    STAR_CTES
    + f""",
months AS (
  SELECT c.year, c.month, c.year * 12 + c.month - 1 AS m, {REVENUE} AS rev
  FROM sales f JOIN calendar c ON c.date_key = f.purchase_date_key GROUP BY c.year, c.month
)""",
    f"""SELECT a.year, a.month, {money_sql("a.rev")} AS revenue, {money_sql("b.rev")} AS previous_revenue,
  {half_up_sql("(a.rev - b.rev) * 100", "b.rev", 2, num_scale=2, den_scale=2)} AS growth_pct
FROM months a LEFT JOIN months b ON b.m = a.m - 1 ORDER BY a.year, a.month""",
)

RUNNING_REVENUE_TOTAL_SQL = with_ctes(
    STAR_CTES,
    """SELECT full_date, CAST(day_revenue AS DECIMAL(38,2)) AS day_revenue,
  CAST(sum(day_revenue) OVER (ORDER BY full_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
FROM (
  SELECT c.full_date, coalesce(d.rev, 0) AS day_revenue
  FROM calendar c LEFT JOIN (SELECT purchase_date_key, sum(price + freight_value) AS rev FROM sales GROUP BY 1) d
    ON d.purchase_date_key = c.date_key
) ORDER BY full_date""",
)

INSTALLMENTS_PROFILE_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT payment_type, payment_installments, CAST(count(*) AS BIGINT) AS payment_rows,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders, {money_sql("sum(CAST(payment_value AS DECIMAL(12,2)))")} AS total_value,
  {half_up_sql("sum(CAST(payment_value AS DECIMAL(12,2)))", "count(*)", 2, num_scale=2)} AS avg_value
FROM payment_rows GROUP BY 1, 2""",
)

SELLER_CUSTOMER_STATE_FLOWS_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT s.seller_state, c.customer_state, CAST(count(*) AS BIGINT) AS items, {money_sql(REVENUE)} AS revenue,
  {money_sql("sum(f.freight_value)")} AS freight, {DAYS_MEAN} AS avg_delivery_days
FROM sales f JOIN seller_rows s ON s.seller_id = f.seller_id JOIN customer_rows c ON c.customer_id = f.customer_id
GROUP BY 1, 2""",
)

BASKET_SIZE_DISTRIBUTION_SQL = f"""SELECT CAST(n AS BIGINT) AS items_in_order, CAST(count(*) AS BIGINT) AS orders, {money_sql("sum(rev)")} AS revenue
FROM (SELECT order_id, count(*) AS n, sum(CAST(price AS DECIMAL(12,2)) + CAST(freight_value AS DECIMAL(12,2))) AS rev
      FROM shop_order_items GROUP BY order_id)
GROUP BY n ORDER BY n"""

FREIGHT_SHARE_BY_CATEGORY_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT p.product_category_name, CAST(count(*) AS BIGINT) AS items,
  {money_sql("sum(CAST(i.price AS DECIMAL(12,2)))")} AS price_total,
  {money_sql("sum(CAST(i.freight_value AS DECIMAL(12,2)))")} AS freight_total,
  {half_up_sql("sum(CAST(i.freight_value AS DECIMAL(12,2)))", "sum(CAST(i.price AS DECIMAL(12,2))) + sum(CAST(i.freight_value AS DECIMAL(12,2)))", 4, num_scale=2, den_scale=2)} AS freight_share
FROM shop_order_items i JOIN product_rows p ON p.product_id = i.product_id
WHERE i.freight_value IS NOT NULL GROUP BY 1""",
)

WEEKEND_PURCHASE_SHARE_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT c.year, c.month, c.is_weekend, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_count,
  CAST(count(*) AS BIGINT) AS items_sold, {money_sql(REVENUE)} AS revenue
FROM sales f JOIN calendar c ON c.date_key = f.purchase_date_key GROUP BY 1, 2, 3 ORDER BY 1, 2, 3""",
)

ESTIMATE_ACCURACY_SQL = with_ctes(
    STAR_CTES,
    """SELECT CAST(floor((epoch_us(delivered_at) - epoch_us(estimated_at)) / 86400000000.0) AS BIGINT) AS days_vs_estimate,
  CAST(count(*) AS BIGINT) AS orders, CAST(count(*) FILTER (WHERE is_late_delivery) AS BIGINT) AS late_orders
FROM order_metrics WHERE delivered_at IS NOT NULL AND estimated_at IS NOT NULL GROUP BY 1 ORDER BY 1""",
)

REVIEW_RESPONSE_TIME_SQL = f"""WITH r AS (
  SELECT {parse_stamp_sql("review_creation_date")} AS created, {parse_stamp_sql("review_answer_timestamp")} AS answered
  FROM (SELECT DISTINCT * FROM shop_order_reviews)
)
SELECT CAST(year(created) AS INTEGER) AS year, CAST(month(created) AS INTEGER) AS month,
  CAST(count(*) AS BIGINT) AS reviews, CAST(count(answered) AS BIGINT) AS answered,
  {half_up_sql("sum(epoch_us(answered) - epoch_us(created))", "count(answered) * 3600000000", 1)} AS avg_hours,
  CAST(floor(max(epoch_us(answered) - epoch_us(created)) / 3600000000.0) AS BIGINT) AS max_hours
FROM r WHERE created IS NOT NULL GROUP BY 1, 2 ORDER BY 1, 2"""

CUSTOMER_COHORT_RETENTION_SQL = with_ctes(
    STAR_CTES
    + """,
active AS (
  SELECT DISTINCT c.customer_unique_id AS buyer, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month
  FROM stamp_orders o JOIN shop_customers c ON c.customer_id = o.customer_id WHERE o.purchased_at IS NOT NULL
),
cohorts AS (SELECT buyer, min(month) AS cohort_month FROM active GROUP BY buyer),
grid AS (
  SELECT h.cohort_month, CAST(datediff('month', h.cohort_month, a.month) AS INTEGER) AS months_after, count(*) AS buyers
  FROM active a JOIN cohorts h USING (buyer) GROUP BY 1, 2
)""",
    """SELECT g.cohort_month, g.months_after, CAST(g.buyers AS BIGINT) AS buyers, CAST(z.buyers AS BIGINT) AS cohort_size
FROM grid g JOIN grid z ON z.cohort_month = g.cohort_month AND z.months_after = 0
ORDER BY 1, 2""",
)

REVENUE_BY_STATE_MONTH_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT c.customer_state, d.year, d.month, {money_sql(REVENUE)} AS revenue,
  CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_count, CAST(count(*) AS BIGINT) AS items_sold
FROM sales f JOIN customer_rows c ON c.customer_id = f.customer_id JOIN calendar d ON d.date_key = f.purchase_date_key
GROUP BY 1, 2, 3""",
)

CATEGORY_REVENUE_BY_MONTH_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT p.product_category_name, d.year, d.month, {money_sql(REVENUE)} AS revenue,
  CAST(count(*) AS BIGINT) AS items_sold, CAST(count(DISTINCT f.order_id) AS BIGINT) AS orders_count
FROM sales f JOIN product_rows p ON p.product_id = f.product_id JOIN calendar d ON d.date_key = f.purchase_date_key
GROUP BY 1, 2, 3""",
)

QUERIES = {
    "revenue_by_seller_state": REVENUE_BY_SELLER_STATE_SQL,
    "delivery_performance_by_state": DELIVERY_PERFORMANCE_BY_STATE_SQL,
    "seller_scorecard": SELLER_SCORECARD_SQL,
    "review_score_by_lateness": REVIEW_SCORE_BY_LATENESS_SQL,
    "top_categories_per_state": TOP_CATEGORIES_PER_STATE_SQL,
    "repeat_customers": REPEAT_CUSTOMERS_SQL,
    "monthly_revenue_growth": MONTHLY_REVENUE_GROWTH_SQL,
    "running_revenue_total": RUNNING_REVENUE_TOTAL_SQL,
    "installments_profile": INSTALLMENTS_PROFILE_SQL,
    "seller_customer_state_flows": SELLER_CUSTOMER_STATE_FLOWS_SQL,
    "basket_size_distribution": BASKET_SIZE_DISTRIBUTION_SQL,
    "freight_share_by_category": FREIGHT_SHARE_BY_CATEGORY_SQL,
    "weekend_purchase_share": WEEKEND_PURCHASE_SHARE_SQL,
    "estimate_accuracy": ESTIMATE_ACCURACY_SQL,
    "review_response_time": REVIEW_RESPONSE_TIME_SQL,
    "customer_cohort_retention": CUSTOMER_COHORT_RETENTION_SQL,
    "revenue_by_state_month": REVENUE_BY_STATE_MONTH_SQL,
    "category_revenue_by_month": CATEGORY_REVENUE_BY_MONTH_SQL,
}

_DISTANCE = """2 * 6371.0 * asin(sqrt(least(
    pow(sin(radians(c.lat - s.lat) / 2), 2) + cos(radians(s.lat)) * cos(radians(c.lat)) * pow(sin(radians(c.lng - s.lng) / 2), 2),
    1.0)))"""

DELIVERY_DISTANCE_BANDS_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT CAST(floor({_DISTANCE} / 250) * 250 AS INTEGER) AS band_km, CAST(count(*) AS BIGINT) AS items,
  {DAYS_MEAN} AS avg_delivery_days, {half_up_sql(LATE, "count(*)", 4)} AS late_rate
FROM sales f JOIN seller_rows s ON s.seller_id = f.seller_id JOIN customer_rows c ON c.customer_id = f.customer_id
WHERE s.lat IS NOT NULL AND s.lng IS NOT NULL AND c.lat IS NOT NULL AND c.lng IS NOT NULL
GROUP BY 1 ORDER BY 1""",
)

QUERIES["delivery_distance_bands"] = DELIVERY_DISTANCE_BANDS_SQL

CATEGORY_REVIEW_TREND_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT p.product_category_name, d.year, d.month, CAST(count(*) AS BIGINT) AS items_sold,
  CAST(count(f.review_score_avg) AS BIGINT) AS reviewed_items, {REVIEW_MEAN} AS avg_review_score
FROM sales f JOIN calendar d ON d.date_key = f.purchase_date_key JOIN product_rows p ON p.product_id = f.product_id
GROUP BY 1, 2, 3""",
)

SELLER_ON_TIME_TREND_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT s.seller_state, d.year, d.month, CAST(count(*) AS BIGINT) AS delivered_items, CAST({LATE} AS BIGINT) AS late_items,
  {half_up_sql(f"100 * (count(*) - {LATE})", "count(*)", 2)} AS on_time_rate
FROM sales f JOIN calendar d ON d.date_key = f.delivery_date_key JOIN seller_rows s ON s.seller_id = f.seller_id
WHERE f.delivery_time_days IS NOT NULL GROUP BY 1, 2, 3""",
)

CUSTOMER_LIFETIME_VALUE_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT c.customer_unique_id, CAST(count(DISTINCT o.order_id) AS BIGINT) AS orders, {money_sql("sum(s.spend)")} AS spend,
  CAST(min(date_trunc('month', o.purchased_at)) AS DATE) AS first_month,
  CAST(max(date_trunc('month', o.purchased_at)) AS DATE) AS last_month,
  CAST(count(DISTINCT date_trunc('month', o.purchased_at)) AS BIGINT) AS active_months
FROM stamp_orders o JOIN shop_customers c ON c.customer_id = o.customer_id
LEFT JOIN (SELECT order_id, sum(CAST(price AS DECIMAL(12,2)) + CAST(freight_value AS DECIMAL(12,2))) AS spend
           FROM shop_order_items GROUP BY order_id) s ON s.order_id = o.order_id
WHERE o.purchased_at IS NOT NULL GROUP BY c.customer_unique_id""",
)

QUERIES["category_review_trend"] = CATEGORY_REVIEW_TREND_SQL
QUERIES["seller_on_time_trend"] = SELLER_ON_TIME_TREND_SQL
QUERIES["customer_lifetime_value"] = CUSTOMER_LIFETIME_VALUE_SQL
