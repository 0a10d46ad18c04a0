"""Every query with expected-result SQL returns the same rows as DuckDB over the same tables."""

from __future__ import annotations

import pytest

from starmart import jobs
from starmart.plans import analytics_sql, market_sql, orders_sql, quality_sql, reports_sql, warehouse_sql
from tests.compare import compare

CASES = {
    "order_delivery_metrics": (jobs.order_delivery_metrics, orders_sql.ORDER_DELIVERY_METRICS_SQL),
    "order_payment_mode": (jobs.order_payment_mode, orders_sql.ORDER_PAYMENT_MODE_SQL),
    "order_review_average": (jobs.order_review_average, orders_sql.ORDER_REVIEW_AVERAGE_SQL),
    "zip_centroids": (jobs.zip_centroids, orders_sql.ZIP_CENTROIDS_SQL),
    "kpi_overview": (jobs.kpi_overview, reports_sql.KPI_OVERVIEW_SQL),
    "revenue_by_time": (jobs.revenue_by_time, reports_sql.REVENUE_BY_TIME_SQL),
    "top_product_categories": (jobs.top_product_categories, reports_sql.TOP_PRODUCT_CATEGORIES_SQL),
    "revenue_by_state": (jobs.revenue_by_state, reports_sql.REVENUE_BY_STATE_SQL),
    "payment_distribution": (jobs.payment_distribution, reports_sql.PAYMENT_DISTRIBUTION_SQL),
    "top_sellers": (jobs.top_sellers, reports_sql.TOP_SELLERS_SQL),
    "delivery_performance": (jobs.delivery_performance, reports_sql.DELIVERY_PERFORMANCE_SQL),
    "order_status_breakdown": (jobs.order_status_breakdown, reports_sql.ORDER_STATUS_BREAKDOWN_SQL),
}
CASES.update({name: (getattr(jobs, name), sql) for name, sql in analytics_sql.QUERIES.items()})
CASES.update({name: (getattr(jobs, name), sql) for name, sql in market_sql.QUERIES.items()})
CASES.update({name: (getattr(jobs, name), sql) for name, sql in quality_sql.QUERIES.items()})
CASES.update({name: (getattr(jobs, name), sql) for name, sql in warehouse_sql.QUERIES.items()})


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_matches_expected_sql(spark, request, name, folder):
    raw_dir = request.getfixturevalue(folder)
    job, sql = CASES[name]
    difference = compare(job(spark, raw_dir), raw_dir, sql)
    assert difference is None, difference
