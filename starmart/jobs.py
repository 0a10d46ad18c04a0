"""Runnable jobs: each takes a session and the folder of raw tables.

These are the entry points a scheduler or notebook calls. Each opens the
raw tables of ``raw_dir`` (one Parquet dataset per table), runs one plan
and returns its result as a DataFrame; nothing is collected to the driver.
Jobs that publish tables write under the session's checkpoint folder unless
a target is given.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from starmart.plans import analytics as A
from starmart.plans import delivery, market, payments
from starmart.plans import dimensions as D
from starmart.plans import orders as O
from starmart.plans import pipeline as P
from starmart.plans import quality as Q
from starmart.plans import reports as R
from starmart.plans.dimensions import DEFAULT_AS_OF
from starmart.plans.star import Star, star_from_raw
from starmart.plans.warehouse import conform_to_warehouse, warehouse_tables
from starmart.schemas import RAW_SCHEMAS, WAREHOUSE_SCHEMAS
from starmart.session import intermediate_tables, scratch_path
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.raw import RawTables, read_raw_tables
from starmart.sources.warehouse import TableStore


def _raw(spark: SparkSession, raw_dir: str) -> RawTables:
    return read_raw_tables(spark, raw_dir)


def _star(spark: SparkSession, raw_dir: str, as_of: _dt.date = DEFAULT_AS_OF) -> Star:
    return star_from_raw(_raw(spark, raw_dir), as_of)


# Order-grain rollups -------------------------------------------------------


def order_delivery_metrics(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Parsed stamps, date keys, delivery days and lateness per order."""
    return O.order_delivery_metrics(_raw(spark, raw_dir).orders)


def order_payment_mode(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Dominant (type, installments) pair per order with payments."""
    return O.order_payment_mode(_raw(spark, raw_dir).payments)


def order_review_average(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean review score (half to even, one place) and row count per order."""
    return O.order_review_average(_raw(spark, raw_dir).reviews)


def zip_centroids(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean coordinates and point count per zip prefix."""
    return D.zip_centroid_report(_raw(spark, raw_dir).geolocation)


# Dashboard reports ---------------------------------------------------------


def kpi_overview(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Headline figures in one row."""
    return R.kpi_overview(_star(spark, raw_dir))


def revenue_by_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly revenue by purchase date."""
    return R.revenue_by_time(_star(spark, raw_dir))


def top_product_categories(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The ten categories with the highest revenue."""
    return R.top_product_categories(_star(spark, raw_dir), k)


def revenue_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue and distinct orders per customer state."""
    return R.revenue_by_state(_star(spark, raw_dir))


def payment_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, orders and share per dominant payment type."""
    return R.payment_distribution(_star(spark, raw_dir))


def top_sellers(spark: SparkSession, raw_dir: str, k: int = 10) -> DataFrame:
    """The ten sellers with the highest revenue."""
    return R.top_sellers(_star(spark, raw_dir), k)


def delivery_performance(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered items, late items and on-time rate per delivery month."""
    return R.delivery_performance(_star(spark, raw_dir))


def order_status_breakdown(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, distinct orders and items per order status."""
    return R.order_status_breakdown(_star(spark, raw_dir))


# Dimension and fact builds -------------------------------------------------


def _scratch_store(spark: SparkSession, purpose: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, purpose))


def _publish_one(spark: SparkSession, name: str, df: DataFrame, target: str | None) -> DataFrame:
    store = TableStore(spark, target) if target else _scratch_store(spark, "warehouse")
    store.replace(name, conform_to_warehouse(name, df), WAREHOUSE_SCHEMAS[name])
    return store.read(name)


def build_dim_customer(
    spark: SparkSession, raw_dir: str, target: str | None = None, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and publish the customer dimension; returns the published table."""
    raw = _raw(spark, raw_dir)
    return _publish_one(spark, "dim_customer", D.dim_customer(raw.customers, raw.geolocation, as_of), target)


def build_dim_seller(
    spark: SparkSession, raw_dir: str, target: str | None = None, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build and publish the seller dimension; returns the published table."""
    raw = _raw(spark, raw_dir)
    return _publish_one(spark, "dim_seller", D.dim_seller(raw.sellers, raw.geolocation, as_of), target)


def build_dim_product(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Build and publish the product dimension; returns the published table."""
    raw = _raw(spark, raw_dir)
    return _publish_one(spark, "dim_product", D.dim_product(raw.products, raw.category_names), target)


def build_dim_location(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Build and publish the location dimension; returns the published table."""
    return _publish_one(spark, "dim_location", D.dim_location(_raw(spark, raw_dir).geolocation), target)


def build_dim_date(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Build and publish the calendar; fails on an unparseable purchase stamp."""
    return _publish_one(spark, "dim_date", D.dim_date(_raw(spark, raw_dir).orders), target)


def build_dim_payment(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Build and publish the payment dimension; returns the published table."""
    return _publish_one(spark, "dim_payment", D.dim_payment(_raw(spark, raw_dir).payments), target)


def build_fact_order(
    spark: SparkSession, raw_dir: str, target: str | None = None, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Build the sales fact and publish it together with the dimensions it references."""
    store = TableStore(spark, target) if target else _scratch_store(spark, "warehouse")
    keep = ("dim_customer", "dim_seller", "dim_product", "dim_payment", "fact_order")
    store.publish(warehouse_tables(_raw(spark, raw_dir), as_of, keep), schemas=WAREHOUSE_SCHEMAS)
    return store.read("fact_order")


# Refresh, publish and export -----------------------------------------------


def ingest_staging_tables(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Stage the nine raw tables under their declared schemas; rows per staged table."""
    staging = TableStore(spark, target) if target else _scratch_store(spark, "staging")
    return P.stage_raw_tables(_raw(spark, raw_dir), staging)


def full_refresh(
    spark: SparkSession, raw_dir: str, target: str | None = None, as_of: _dt.date = DEFAULT_AS_OF
) -> DataFrame:
    """Stage, build and publish the whole warehouse; rows per published table."""
    return P.full_refresh(spark, raw_dir, target or scratch_path(spark, "refresh"), as_of)


def refresh_summary(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Run a full refresh and summarise rows per table and the calendar span."""
    target = target or scratch_path(spark, "refresh")
    P.full_refresh(spark, raw_dir, target)
    return P.refresh_summary(P.warehouse_store(spark, target))


def warehouse_reconciliation(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Run a full refresh and check the warehouse against the raw tables."""
    target = target or scratch_path(spark, "refresh")
    P.full_refresh(spark, raw_dir, target)
    return P.warehouse_reconciliation(_raw(spark, raw_dir), P.warehouse_store(spark, target))


def dashboard_refresh(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Refresh the warehouse, then run and save the eight dashboard reports."""
    target = target or scratch_path(spark, "refresh")
    P.full_refresh(spark, raw_dir, target)
    reports = TableStore(spark, f"{target.rstrip('/')}/reports")
    return P.dashboard_refresh(P.warehouse_store(spark, target), reports)


def warehouse_csv_export(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Build the warehouse and save each table as a headed CSV folder."""
    folder = target or scratch_path(spark, "processed")
    return P.export_csv(warehouse_tables(_raw(spark, raw_dir)), folder)


def publish_warehouse(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Build, hand off as CSV folders, then load each into the warehouse by replacement."""
    target = target or scratch_path(spark, "publish")
    processed = f"{target.rstrip('/')}/processed"
    P.export_csv(warehouse_tables(_raw(spark, raw_dir)), processed)
    return P.publish_processed(spark, processed, TableStore(spark, f"{target.rstrip('/')}/warehouse"))


def csv_round_trip(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Write the review table as a headed CSV folder and read it back under its schema."""
    folder = target or scratch_path(spark, "reviews-csv")
    reviews = _raw(spark, raw_dir).reviews
    write_csv(reviews, folder)
    return read_csv(spark, folder, RAW_SCHEMAS["shop_order_reviews"])


def partitioned_fact_export(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Build the fact and write it partitioned by purchase year and month; rows per partition."""
    folder = target or scratch_path(spark, "fact-by-month")
    fact = warehouse_tables(_raw(spark, raw_dir), names=("fact_order",))["fact_order"]
    return P.partitioned_fact_export(fact, folder)


# Analyses ------------------------------------------------------------------


def revenue_by_seller_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, items, sellers and distinct orders per seller state."""
    return A.revenue_by_seller_state(_star(spark, raw_dir))


def delivery_performance_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivered items, late items, on-time rate and mean delivery days per customer state."""
    return A.delivery_performance_by_state(_star(spark, raw_dir))


def seller_scorecard(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Sales, lateness, delivery days and reviews per seller."""
    return A.seller_scorecard(_star(spark, raw_dir))


def review_score_by_lateness(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review scores of late versus on-time orders per purchase year."""
    raw = _raw(spark, raw_dir)
    return A.review_score_by_lateness(raw.orders, raw.reviews)


def top_categories_per_state(spark: SparkSession, raw_dir: str, k: int = 3) -> DataFrame:
    """Each customer state's three categories with the highest revenue."""
    return A.top_categories_per_state(_star(spark, raw_dir), k)


def repeat_customers(spark: SparkSession, raw_dir: str) -> DataFrame:
    """People with two or more orders, their purchase span and spend."""
    return A.repeat_customers(_raw(spark, raw_dir))


def monthly_revenue_growth(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Month-over-month revenue change."""
    return A.monthly_revenue_growth(_star(spark, raw_dir))


def running_revenue_total(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Daily revenue and its running total over the calendar."""
    return A.running_revenue_total(_star(spark, raw_dir))


def installments_profile(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Payment rows, orders and value per normalised type and installments."""
    return A.installments_profile(_raw(spark, raw_dir).payments)


def seller_customer_state_flows(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items, revenue, freight and delivery days per seller-to-customer state lane."""
    return A.seller_customer_state_flows(_star(spark, raw_dir))


def basket_size_distribution(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and revenue per number of items in the order."""
    return A.basket_size_distribution(_raw(spark, raw_dir).items)


def freight_share_by_category(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Freight share of item value per category."""
    raw = _raw(spark, raw_dir)
    return A.freight_share_by_category(raw.items, raw.products, raw.category_names)


def weekend_purchase_share(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Weekend versus weekday orders, items and revenue per purchase month."""
    return A.weekend_purchase_share(_star(spark, raw_dir))


def estimate_accuracy(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Histogram of days between promised and actual delivery."""
    return A.estimate_accuracy(_raw(spark, raw_dir).orders)


def review_response_time(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Review counts and answer delays per creation month."""
    return A.review_response_time(_raw(spark, raw_dir).reviews)


def delivery_distance_bands(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Delivery days and lateness per 250 km distance band."""
    return A.delivery_distance_bands(_star(spark, raw_dir))


def customer_cohort_retention(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly cohorts of first-time buyers and their repeat activity."""
    return A.customer_cohort_retention(_raw(spark, raw_dir))


def approx_orders_by_state(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate distinct orders and buyers per customer state."""
    return A.approx_orders_by_state(_star(spark, raw_dir))


def delivery_time_quantiles(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Approximate delivery-day quantiles per purchase month."""
    return A.delivery_time_quantiles(_star(spark, raw_dir))


def approx_distinct_buyers_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders and approximate distinct buyers per purchase month."""
    return A.approx_distinct_buyers_by_month(_raw(spark, raw_dir))


def revenue_by_state_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, orders and items per customer state and purchase month."""
    return A.revenue_by_state_month(_star(spark, raw_dir))


def category_revenue_by_month(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Revenue, items and orders per category and purchase month."""
    return A.category_revenue_by_month(_star(spark, raw_dir))


# Raw-data checks -----------------------------------------------------------


def staging_quality_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Violations per raw table and check."""
    return Q.staging_quality_report(_raw(spark, raw_dir))


def quarantine_bad_timestamps(spark: SparkSession, raw_dir: str, target: str | None = None) -> DataFrame:
    """Write faulty orders to a quarantine table and the rest to a clean table; returns the quarantine."""
    store = TableStore(spark, target) if target else _scratch_store(spark, "quarantine")
    quarantine, clean = Q.split_bad_timestamps(_raw(spark, raw_dir).orders)
    store.publish({"order_quarantine": quarantine, "clean_orders": clean})
    return store.read("order_quarantine")


def orphan_order_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Items the fact cannot fully resolve."""
    return Q.orphan_order_items(_raw(spark, raw_dir))


def orders_without_items(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders without item rows, with status and payments."""
    return Q.orders_without_items(_raw(spark, raw_dir))


def unmatched_payment_modes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose dominant payment pair has no dimension row."""
    return Q.unmatched_payment_modes(_raw(spark, raw_dir).payments)


def untranslated_categories(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Categories without an English name, with affected products and items."""
    return Q.untranslated_categories(_raw(spark, raw_dir))


def repeated_row_report(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Exact copies in the multi-row raw tables."""
    return Q.repeated_row_report(_raw(spark, raw_dir))


def customers_without_location(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Customers and sellers whose zip has no geolocation point."""
    return Q.customers_without_location(_raw(spark, raw_dir))


def geolocation_dedup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Distinct geolocation points with folded spellings."""
    return Q.geolocation_dedup(_raw(spark, raw_dir).geolocation)


def payment_type_cleanup(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Raw payment spellings and their clean types."""
    return Q.payment_type_cleanup(_raw(spark, raw_dir).payments)


def purchase_date_span(spark: SparkSession, raw_dir: str) -> DataFrame:
    """First and last purchase day, parseable orders and days spanned."""
    return D.purchase_date_span(_raw(spark, raw_dir).orders)


def category_review_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly review score per product category."""
    return A.category_review_trend(_star(spark, raw_dir))


def seller_on_time_trend(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Monthly on-time delivery rate per seller state."""
    return A.seller_on_time_trend(_star(spark, raw_dir))


def customer_lifetime_value(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders, spend and active months per buyer."""
    return A.customer_lifetime_value(_raw(spark, raw_dir))


# Payments, delivery and demand ---------------------------------------------


def payment_reconciliation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders whose payments don't add up to the value of their items."""
    raw = _raw(spark, raw_dir)
    return payments.payment_reconciliation(raw.items, raw.payments)


def payment_allocation(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every payment spread over the items of its order, to the cent."""
    raw = _raw(spark, raw_dir)
    return payments.payment_allocation(raw.items, raw.payments)


def open_orders_by_day(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Orders under way and overdue at the end of each calendar day."""
    return delivery.open_orders_by_day(_raw(spark, raw_dir).orders)


def late_delivery_causes(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Late items per purchase month, by who delayed them."""
    raw = _raw(spark, raw_dir)
    return delivery.late_delivery_causes(raw.items, raw.orders)


def late_delivery_risk(spark: SparkSession, raw_dir: str, cutoff: _dt.date = _dt.date(2023, 6, 1)) -> DataFrame:
    """Probability that each new order arrives late, known at purchase."""
    raw = _raw(spark, raw_dir)
    return delivery.late_delivery_risk(raw.orders, raw.items, raw.customers, raw.sellers, cutoff)


def categories_bought_together(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Pairs of categories in one order, with their lift."""
    raw = _raw(spark, raw_dir)
    return market.categories_bought_together(raw.items, raw.products)


def review_word_scores(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Mean score of the reviews that hold each word."""
    return market.review_word_scores(_raw(spark, raw_dir).reviews)


def sales_cube(spark: SparkSession, raw_dir: str) -> DataFrame:
    """Every subtotal of the sales by month, state, category and payment type."""
    return market.sales_cube(_raw(spark, raw_dir))


def anonymised_sales_export(spark: SparkSession, raw_dir: str, target: str | None = None, k: int = 10) -> DataFrame:
    """Publish the sales without ids, each area and month shown covering at least ``k`` people."""
    store = TableStore(spark, target) if target else _scratch_store(spark, "anonymised")
    with intermediate_tables(spark):  # they name people
        store.replace("anonymised_sales", market.anonymised_sales(_raw(spark, raw_dir), k))
    return store.read("anonymised_sales")


def demand_forecast(spark: SparkSession, raw_dir: str, cutoff: _dt.date = _dt.date(2023, 6, 1), months: int = 3) -> DataFrame:
    """Items expected to be bought per category and coming month."""
    return market.demand_forecast(_raw(spark, raw_dir), cutoff, months)
