"""DuckDB expected-result SQL for the order-grain rollups and zip centroids."""

from __future__ import annotations

from starmart.plans.sql_text import pad_zip_sql, with_ctes
from starmart.plans.star_sql import STAR_CTES

ORDER_DELIVERY_METRICS_SQL = with_ctes(
    STAR_CTES,
    """SELECT order_id,
  CAST(purchased_at AS TIMESTAMP) AS purchased_at, CAST(approved_at AS TIMESTAMP) AS approved_at,
  CAST(carrier_at AS TIMESTAMP) AS carrier_at, CAST(delivered_at AS TIMESTAMP) AS delivered_at,
  CAST(estimated_at AS TIMESTAMP) AS estimated_at,
  purchase_date_key, delivery_date_key, delivery_time_days, is_late_delivery
FROM order_metrics""",
)

ORDER_PAYMENT_MODE_SQL = with_ctes(
    STAR_CTES, "SELECT order_id, payment_type, CAST(payment_installments AS BIGINT) AS payment_installments FROM payment_mode"
)

ORDER_REVIEW_AVERAGE_SQL = with_ctes(
    STAR_CTES,
    "SELECT order_id, CAST(review_score_avg AS DOUBLE) AS review_score_avg, CAST(review_count AS BIGINT) AS review_count FROM review_average",
)

ZIP_CENTROIDS_SQL = with_ctes(
    STAR_CTES,
    f"SELECT {pad_zip_sql('zip')} AS zip_code_prefix, lat, lng, CAST(point_count AS BIGINT) AS point_count FROM centroids",
)
