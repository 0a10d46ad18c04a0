"""Physical plans stay in the JVM and never pair every row with every row."""

from __future__ import annotations

import contextlib
import io

import pytest

from starmart import jobs
from starmart.plans.warehouse import keyed_dimensions
from starmart.sources.raw import read_raw_tables, tables_from_frames
from tests.compare import counted

# Jobs whose result is a plain query (no writes), covering reports, analyses and checks.
PLAN_CHECKED = [
    "kpi_overview", "revenue_by_time", "top_product_categories", "revenue_by_state", "payment_distribution",
    "top_sellers", "delivery_performance", "order_status_breakdown", "revenue_by_seller_state",
    "delivery_performance_by_state", "seller_scorecard", "review_score_by_lateness", "top_categories_per_state",
    "repeat_customers", "monthly_revenue_growth", "running_revenue_total", "installments_profile",
    "seller_customer_state_flows", "basket_size_distribution", "freight_share_by_category",
    "weekend_purchase_share", "estimate_accuracy", "review_response_time", "delivery_distance_bands",
    "customer_cohort_retention", "approx_orders_by_state", "delivery_time_quantiles",
    "approx_distinct_buyers_by_month", "revenue_by_state_month", "category_revenue_by_month",
    "category_review_trend", "seller_on_time_trend", "customer_lifetime_value", "staging_quality_report",
    "orphan_order_items", "orders_without_items", "unmatched_payment_modes", "untranslated_categories",
    "repeated_row_report", "customers_without_location", "geolocation_dedup", "payment_type_cleanup",
    "payment_reconciliation", "payment_allocation", "open_orders_by_day", "late_delivery_causes",
    "categories_bought_together", "review_word_scores", "sales_cube",
    "order_delivery_metrics", "order_payment_mode", "order_review_average", "zip_centroids", "purchase_date_span",
]

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin", "PythonUDF"]


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize("name", PLAN_CHECKED)
def test_plan_has_no_python_or_cartesian_work(spark, small_dir, name):
    plan = physical_plan(getattr(jobs, name)(spark, small_dir))
    assert "Scan parquet" in plan
    for bad in FORBIDDEN:
        assert bad not in plan, f"{name} plans {bad}"


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = physical_plan(jobs.revenue_by_time(spark, small_dir))
    assert "review_comment_message" not in plan and "shipping_limit_date" not in plan


def test_points_are_read_once_for_customers_and_sellers(spark, small_dir):
    raw = read_raw_tables(spark, small_dir)
    points, read = counted(raw.geolocation)
    tables = [("shop_geolocation", points), ("shop_customers", raw.customers), ("shop_sellers", raw.sellers)]
    dims = keyed_dimensions(tables_from_frames(spark, tables))
    assert dims.customer.where("lat IS NOT NULL").count() and dims.seller.where("lat IS NOT NULL").count()
    assert read.value == raw.geolocation.count()
