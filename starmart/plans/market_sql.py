"""DuckDB expected-result SQL for payments, open orders, late causes, baskets, review words, the cube and the anonymised export."""

from __future__ import annotations

from starmart.plans.sql_text import half_up_sql, money_sql, parse_stamp_sql, with_ctes
from starmart.plans.star_sql import STAR_CTES

#: Item and payment lines without re-sent copies, in whole cents.
LINE_CTES = f"""{STAR_CTES},
item_lines AS (
  SELECT DISTINCT order_id, order_item_id,
    CAST(coalesce(round(price * 100) + round(freight_value * 100), 0) AS HUGEINT) AS worth
  FROM shop_order_items
),
payment_lines AS (
  SELECT DISTINCT order_id, payment_sequential, nullif(lower(trim(payment_type, chr(9) || chr(10) || chr(13) || ' ')), 'not_defined') AS payment_type,
    CAST(round(payment_value * 100) AS HUGEINT) AS value
  FROM shop_order_payments
)"""

PAYMENT_RECONCILIATION_SQL = with_ctes(
    LINE_CTES,
    """SELECT order_id, CAST(bought / 100 AS DECIMAL(38,2)) AS items_total, CAST(paid / 100 AS DECIMAL(38,2)) AS paid_total,
  CAST((paid - bought) / 100 AS DECIMAL(38,2)) AS difference
FROM (SELECT order_id, sum(worth) AS bought, sum(value) AS paid
      FROM (SELECT order_id, worth, 0 AS value FROM item_lines UNION ALL SELECT order_id, 0, value FROM payment_lines) GROUP BY order_id)
WHERE paid <> bought""",
)

UNTIL = half_up_sql("p.value * i.upto", "i.total", 0)
BEFORE = half_up_sql("p.value * (i.upto - i.worth)", "i.total", 0)
PAYMENT_ALLOCATION_SQL = with_ctes(
    LINE_CTES,
    f"""SELECT p.order_id, p.payment_sequential, i.order_item_id, p.payment_type,
  CAST(CASE WHEN i.total IS NULL OR (i.total = 0 AND i.place = 1) THEN p.value WHEN i.total = 0 THEN 0 ELSE {UNTIL} - {BEFORE} END / 100 AS DECIMAL(38,2)) AS allocated_value
FROM payment_lines p LEFT JOIN (
  SELECT *, row_number() OVER o AS place, CAST(sum(worth) OVER o AS HUGEINT) AS upto, CAST(sum(worth) OVER (PARTITION BY order_id) AS HUGEINT) AS total
  FROM item_lines WINDOW o AS (PARTITION BY order_id ORDER BY order_item_id)
) i ON i.order_id = p.order_id""",
)

OPEN_ORDERS_BY_DAY_SQL = with_ctes(
    STAR_CTES,
    """SELECT c.full_date, count(m.order_id) AS open_orders, count(*) FILTER (WHERE m.estimated_at < c.full_date + INTERVAL 1 DAY) AS overdue_orders
FROM calendar c LEFT JOIN order_metrics m ON m.purchased_at < c.full_date + INTERVAL 1 DAY
  AND (m.delivered_at >= c.full_date + INTERVAL 1 DAY OR m.delivered_at IS NULL AND m.order_status NOT IN ('canceled', 'unavailable', 'delivered'))
GROUP BY c.full_date""",
)

LATE_DELIVERY_CAUSES_SQL = with_ctes(
    STAR_CTES,
    f"""SELECT CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month, count(*) AS late_items,
  count(*) FILTER (WHERE carrier_at > due) AS late_handover, count(*) FILTER (WHERE carrier_at <= due) AS late_transport,
  count(*) FILTER (WHERE carrier_at IS NULL OR due IS NULL) AS unknown_cause
FROM order_metrics JOIN (SELECT order_id, {parse_stamp_sql("shipping_limit_date")} AS due FROM shop_order_items) USING (order_id)
WHERE is_late_delivery AND purchased_at IS NOT NULL GROUP BY 1, 2""",
)

CATEGORIES_BOUGHT_TOGETHER_SQL = with_ctes(
    STAR_CTES
    + """,
baskets AS (
  SELECT DISTINCT i.order_id, p.product_category_name AS name FROM shop_order_items i JOIN product_rows p USING (product_id)
  WHERE p.product_category_name IS NOT NULL
),
sizes AS (SELECT name, count(*) AS orders FROM baskets GROUP BY name)""",
    """SELECT a.name AS category_a, b.name AS category_b, count(*) AS orders_both, any_value(x.orders) AS orders_a, any_value(y.orders) AS orders_b,
  CAST(count(*) * (SELECT count(DISTINCT order_id) FROM baskets) AS DOUBLE) / (any_value(x.orders) * any_value(y.orders)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.name < b.name JOIN sizes x ON x.name = a.name JOIN sizes y ON y.name = b.name
GROUP BY 1, 2""",
)

REVIEW_WORD_SCORES_SQL = f"""SELECT word, count(*) AS reviews, {half_up_sql("sum(review_score)", "count(*)", 2)} AS avg_score
FROM (
  SELECT DISTINCT order_id, review_id, review_score,
    unnest(list_transform(regexp_extract_all(coalesce(review_comment_title, '') || ' ' || coalesce(review_comment_message, ''), '\\p{{L}}+'), lambda w: lower(w))) AS word
  FROM shop_order_reviews WHERE review_score IS NOT NULL
) GROUP BY word"""

SALES_CUBE_SQL = with_ctes(
    STAR_CTES
    + """,
labelled AS (
  SELECT CAST(date_trunc('month', f.purchased_at) AS DATE) AS purchase_month, c.customer_state, p.product_category_name, m.payment_type,
    f.order_id, f.price + f.freight_value AS revenue
  FROM sales f LEFT JOIN customer_rows c ON c.customer_id = f.customer_id LEFT JOIN product_rows p ON p.product_id = f.product_id
  LEFT JOIN payment_methods m ON m.payment_type IS NOT DISTINCT FROM f.payment_type AND m.payment_installments = f.payment_installments
)""",
    f"""SELECT concat_ws(',', CASE WHEN grouping(purchase_month) = 0 THEN 'purchase_month' END, CASE WHEN grouping(customer_state) = 0 THEN 'customer_state' END,
    CASE WHEN grouping(product_category_name) = 0 THEN 'product_category_name' END, CASE WHEN grouping(payment_type) = 0 THEN 'payment_type' END) AS grouped_by,
  purchase_month, customer_state, product_category_name, payment_type,
  {money_sql("sum(revenue)")} AS revenue, count(*) AS items_sold, count(DISTINCT order_id) AS orders_count
FROM labelled GROUP BY CUBE (purchase_month, customer_state, product_category_name, payment_type) HAVING count(*) > 0""",
)


def judged_sql(source: str, area: str) -> str:
    """Items of ``source`` with the number of people who share their ``area`` and month there."""
    return f"""SELECT *, {area} AS area, people FROM {source} JOIN
    (SELECT {area} AS judged, purchase_month AS judged_month, count(DISTINCT customer_unique_id) AS people FROM {source} GROUP BY 1, 2)
    ON judged = {area} AND judged_month = purchase_month"""


PLAIN = "item, zip, purchase_month, customer_unique_id"
ANONYMISED_SALES_EXPORT_SQL = with_ctes(
    STAR_CTES
    + f""",
lines AS (
  SELECT row_number() OVER () AS item, c.customer_zip_code_prefix AS zip, CAST(date_trunc('month', f.purchased_at) AS DATE) AS purchase_month,
    c.customer_unique_id, p.product_category_name, f.price, f.freight_value
  FROM sales f JOIN customer_rows c ON c.customer_id = f.customer_id LEFT JOIN product_rows p ON p.product_id = f.product_id
),
whole AS ({judged_sql("lines", "zip")}),
rest AS (SELECT {PLAIN} FROM whole WHERE people < 10),
three AS ({judged_sql("rest", "zip[:3]")}),
last AS (SELECT {PLAIN} FROM three WHERE people < 10),
one AS ({judged_sql("last", "zip[:1]")}),
shown AS (SELECT item, area FROM whole WHERE people >= 10 UNION ALL SELECT item, area FROM three WHERE people >= 10
  UNION ALL SELECT item, area FROM one WHERE people >= 10)""",
    """SELECT s.area, CASE WHEN s.area IS NOT NULL THEN l.purchase_month END AS purchase_month, l.product_category_name, l.price, l.freight_value
FROM lines l LEFT JOIN shown s ON s.item = l.item""",
)

QUERIES = {
    "payment_reconciliation": PAYMENT_RECONCILIATION_SQL,
    "payment_allocation": PAYMENT_ALLOCATION_SQL,
    "open_orders_by_day": OPEN_ORDERS_BY_DAY_SQL,
    "late_delivery_causes": LATE_DELIVERY_CAUSES_SQL,
    "categories_bought_together": CATEGORIES_BOUGHT_TOGETHER_SQL,
    "review_word_scores": REVIEW_WORD_SCORES_SQL,
    "sales_cube": SALES_CUBE_SQL,
    "anonymised_sales_export": ANONYMISED_SALES_EXPORT_SQL,
}
