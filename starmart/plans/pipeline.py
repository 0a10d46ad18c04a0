"""The nightly refresh and its companions: stage, build, publish, export, check.

Storage is a :class:`~starmart.sources.warehouse.TableStore`: every
publication writes new folders and readers switch to all of them at once,
so they never see a half-written table or a mixed set, and a run
that stops part-way leaves the previous warehouse in place.
"""

from __future__ import annotations

import datetime as _dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import UNKNOWN_DATE_KEY, parse_stamp
from starmart.plans import reports as R
from starmart.plans.dimensions import DEFAULT_AS_OF
from starmart.plans.measures import revenue
from starmart.plans.quality import require_purchase_stamps
from starmart.plans.star import star_from_warehouse
from starmart.plans.warehouse import warehouse_tables
from starmart.schemas import RAW_SCHEMAS, RAW_TABLES, WAREHOUSE_SCHEMAS, WAREHOUSE_TABLES
from starmart.session import intermediate_tables
from starmart.sources.csv import read_csv, write_csv
from starmart.sources.raw import RawTables, read_raw_tables, tables_from_frames
from starmart.sources.warehouse import TableStore


def stage_raw_tables(raw: RawTables, staging: TableStore, names: tuple[str, ...] = RAW_TABLES) -> DataFrame:
    """Copy each raw table under its declared schema into staging, replacing it whole.

    Rows are neither dropped, added, deduplicated nor altered. The staging area
    switches to the new copies together. Returns one row per staged table with its row count.
    """
    staging.publish({name: raw[name] for name in names}, schemas={name: RAW_SCHEMAS[name] for name in names})
    return staging.row_counts(list(names))


def staged_tables(staging: TableStore) -> RawTables:
    """The staged tables, read back as the input of a build."""
    return tables_from_frames(staging.spark, list(staging.read_all(RAW_TABLES).items()))


def refresh_warehouse(raw: RawTables, staging: TableStore, warehouse: TableStore, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """Stage the raw tables, build all seven warehouse tables and publish them together.

    The previous warehouse stays readable until all tables are written. An
    order without a readable purchase stamp stops the refresh before anything is built.
    A stopped refresh is simply run again. Returns table_name and row_count per table.
    """
    stage_raw_tables(raw, staging)
    require_purchase_stamps(staging.read("shop_orders"))
    with intermediate_tables(warehouse.spark):
        warehouse.publish(warehouse_tables(staged_tables(staging), as_of), WAREHOUSE_SCHEMAS)
    return warehouse.row_counts(list(WAREHOUSE_TABLES))


def full_refresh(spark: SparkSession, raw_dir: str, target: str, as_of: _dt.date = DEFAULT_AS_OF) -> DataFrame:
    """:func:`refresh_warehouse` from a folder of raw tables to the staging area and warehouse under ``target``."""
    return refresh_warehouse(read_raw_tables(spark, raw_dir), staging_store(spark, target), warehouse_store(spark, target), as_of)


def staging_store(spark: SparkSession, target: str) -> TableStore:
    """The staged raw tables under ``target``."""
    return TableStore(spark, f"{target.rstrip('/')}/staging")


def warehouse_store(spark: SparkSession, target: str) -> TableStore:
    """The published warehouse written by :func:`full_refresh` under ``target``."""
    return TableStore(spark, f"{target.rstrip('/')}/warehouse")


def export_csv(tables: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write each table as a headed CSV folder ``folder/<name>``; returns rows written per table."""
    folder = folder.rstrip("/")
    spark = next(iter(tables.values())).sparkSession
    parts = []
    for name, df in tables.items():
        write_csv(df, f"{folder}/{name}")
        written = read_csv(spark, f"{folder}/{name}", df.schema)
        parts.append(written.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count")))
    return reduce(DataFrame.unionByName, parts)


def publish_processed(spark: SparkSession, processed_dir: str, warehouse: TableStore) -> DataFrame:
    """Load processed CSV folders into the warehouse, one whole-table replacement each.

    Each ``processed_dir/<table>`` folder is read with the table's warehouse
    schema, so zip prefixes stay zero-padded text and dates stay dates.
    """
    names = [n for n in WAREHOUSE_TABLES]
    for name in names:
        df = read_csv(spark, f"{processed_dir.rstrip('/')}/{name}", WAREHOUSE_SCHEMAS[name])
        warehouse.replace(name, df, WAREHOUSE_SCHEMAS[name])
    return warehouse.row_counts(names)


def refresh_summary(warehouse: TableStore) -> DataFrame:
    """Rows per warehouse table, with the calendar's first and last day."""
    parts = []
    for name, df in warehouse.read_all(WAREHOUSE_TABLES).items():
        if name == "dim_date":
            first, last = F.min("full_date"), F.max("full_date")
        else:
            first = last = F.lit(None).cast("date")
        parts.append(
            df.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("row_count"),
                first.alias("first_date"),
                last.alias("last_date"),
            )
        )
    return reduce(DataFrame.unionByName, parts)


def warehouse_reconciliation(raw: RawTables, warehouse: TableStore) -> DataFrame:
    """Named invariants between a published warehouse and its raw inputs.

    Every check is two one-row aggregates, an expected and an observed value.
    They are stacked with ``unionByName`` and folded into one row per check by
    a grouped aggregate. The result has check_name, expected, observed, passed.
    """
    star = star_from_warehouse(warehouse.read_all(WAREHOUSE_TABLES))
    fact = star.fact
    status = R.order_status_breakdown(star)

    raw_revenue = F.sum(
        F.when(
            F.col("freight_value").isNotNull(),
            F.col("price").cast("decimal(12,2)") + F.col("freight_value").cast("decimal(12,2)"),
        )
    )
    purchased = parse_stamp(F.col("order_purchase_timestamp"))
    days_spanned = F.datediff(F.to_date(F.max(purchased)), F.to_date(F.min(purchased))) + 1
    orphan_keys = fact.where(F.col("purchase_date_key") == UNKNOWN_DATE_KEY).join(
        raw.orders.select("order_id"), "order_id", "left_semi"
    )
    customer_count = raw.customers.count()
    dense_keys = star.customers.where(F.col("customer_key").between(1, customer_count))
    nothing = raw.orders.limit(0)
    checks = [
        ("fact_rows", (raw.items, F.count(F.lit(1))), (fact, F.count(F.lit(1)))),
        ("revenue", (raw.items, raw_revenue), (fact, F.sum(revenue()))),
        ("status_revenue", (fact, F.sum(revenue())), (status, F.sum("revenue"))),
        ("customer_keys", (raw.customers, F.count(F.lit(1))), (dense_keys, F.count_distinct("customer_key"))),
        ("calendar_days", (raw.orders, days_spanned), (star.calendar, F.count(F.lit(1)))),
        ("unknown_purchase_keys", (nothing, F.count(F.lit(1))), (orphan_keys, F.count(F.lit(1)))),
    ]
    values = []
    for name, (e_df, e_expr), (o_df, o_expr) in checks:
        for side, df, expr in (("expected", e_df, e_expr), ("observed", o_df, o_expr)):
            values.append(
                df.agg(expr.cast("decimal(38,2)").alias("value")).select(
                    F.lit(name).alias("check_name"), F.lit(side).alias("side"), "value"
                )
            )
    stacked = reduce(DataFrame.unionByName, values)
    folded = stacked.groupBy("check_name").agg(
        F.max(F.when(F.col("side") == "expected", F.col("value"))).alias("expected"),
        F.max(F.when(F.col("side") == "observed", F.col("value"))).alias("observed"),
    )
    return folded.select(
        "check_name", "expected", "observed", F.coalesce(F.col("expected") == F.col("observed"), F.lit(False)).alias("passed")
    )


def dashboard_refresh(warehouse: TableStore, reports: TableStore) -> DataFrame:
    """Run the eight dashboard reports over one warehouse version and save each.

    The warehouse tables are resolved once, so all reports read the same
    version even if a refresh publishes meanwhile. Each report replaces its
    saved table whole. Returns report_name and row_count per saved report.
    """
    star = star_from_warehouse(warehouse.read_all(WAREHOUSE_TABLES))
    results = {name: build(star) for name, build in R.DASHBOARD_REPORTS.items()}
    reports.publish(results)
    return reports.row_counts(list(results), label="report_name")


def partitioned_fact_export(fact: DataFrame, folder: str) -> DataFrame:
    """Write the fact partitioned by purchase year and month; replaces the folder whole.

    Year and month come from the purchase date key; the unknown key (no order
    or an unparseable purchase stamp) goes to the partition with NULL year and
    month. Returns rows per partition, read back from the folder.
    """
    key = F.col("purchase_date_key")
    known = key != UNKNOWN_DATE_KEY
    out = fact.withColumns(
        {
            "year": F.when(known, key % 10000).cast("int"),
            "month": F.when(known, (key / 10000).cast("int") % 100).cast("int"),
        }
    )
    out.hint("rebalance", "year", "month").write.mode("overwrite").partitionBy("year", "month").parquet(folder)
    back = fact.sparkSession.read.parquet(folder)
    return back.groupBy(F.col("year").cast("int").alias("year"), F.col("month").cast("int").alias("month")).agg(
        F.count(F.lit(1)).alias("row_count")
    )
