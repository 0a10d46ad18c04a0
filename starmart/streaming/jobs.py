"""Streaming jobs over landing folders of raw Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions import round_half_even
from starmart.plans.facts import FACT_COLUMNS, KeyedDimensions, attach_order_rows
from starmart.plans.measures import money, revenue_sum
from starmart.plans.orders import order_header, order_payment_mode, order_review_average
from starmart.operators import lookup_join, null_safe_pair_join
from starmart.schemas import RAW_SCHEMAS
from starmart.session import materialize
from starmart.sources.files import list_folder
from starmart.sources.warehouse import TableStore


def _landing(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """A stream of the raw table's files landing in ``folder``; a file that lacks a column stops it before it starts."""
    for entry in list_folder(spark, folder):
        if not entry.is_dir and not entry.name.startswith(("_", ".")):
            missing = set(RAW_SCHEMAS[table].names) - set(spark.read.parquet(entry.path).columns)
            if missing:
                raise ValueError(f"{entry.path} lacks {', '.join(sorted(missing))}")
    return spark.readStream.schema(RAW_SCHEMAS[table]).parquet(folder)


def run_order_ingest(spark: SparkSession, landing: str, table_path: str, checkpoint: str) -> None:
    """Append every order row that landed since the last run to the staging table, exactly once.

    The file sink commits each micro-batch in its own log, so a restart after
    a failure neither loses nor repeats rows.
    """
    q = (
        _landing(spark, landing, "shop_orders")
        .writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_revenue_by_month(
    spark: SparkSession, landing: str, orders: DataFrame, results: TableStore, checkpoint: str
) -> None:
    """Keep monthly revenue current as item files land; orders are a static table.

    Items join the static order header on ``order_id`` (items without an
    order, or whose purchase stamp does not parse, are dropped). The running
    sums per month live in the state store; every micro-batch replaces the
    result table with the complete set of months, which is bounded by the
    calendar.
    """
    header = order_header(orders).where(F.col("purchased_at").isNotNull()).select(
        "order_id",
        F.year("purchased_at").cast("int").alias("year"),
        F.month("purchased_at").cast("int").alias("month"),
    )
    items = _landing(spark, landing, "shop_order_items").select(
        "order_id",
        F.col("price").cast("decimal(12,2)").alias("price"),
        F.col("freight_value").cast("decimal(12,2)").alias("freight_value"),
    )
    monthly = items.join(header, "order_id").groupBy("year", "month").agg(revenue_sum())

    def publish(batch: DataFrame, batch_id: int) -> None:
        results.replace("revenue_by_month", batch.select("year", "month", money("_revenue").alias("revenue")))

    q = (
        monthly.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def run_fact_append(
    spark: SparkSession,
    landing: str,
    orders: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    dims: KeyedDimensions,
    table_path: str,
    checkpoint: str,
) -> None:
    """Append enriched fact rows (without sales_key) as item files land.

    Orders, payments, reviews and dimensions are static and complete before
    the stream starts, so what each order carries is worked out once and stored;
    each item row is joined to it as it arrives and appended once through the file sink.
    """
    header = lookup_join(order_header(orders), dims.customer.select("customer_id", "customer_key"), "customer_id")
    header = materialize(header, "order-headers")
    mode = materialize(order_payment_mode(payments), "payment-modes")
    score = materialize(order_review_average(reviews), "review-averages")
    items = _landing(spark, landing, "shop_order_items")
    rows = attach_order_rows(items, header, mode, score)
    rows = null_safe_pair_join(
        rows,
        dims.payment.select("payment_type", "payment_installments", "payment_key"),
        ("payment_type", "payment_installments"),
        "left",
    )
    rows = lookup_join(rows, dims.product.select("product_id", "product_key"), "product_id")
    rows = lookup_join(rows, dims.seller.select("seller_id", "seller_key"), "seller_id")
    out = rows.select(*FACT_COLUMNS[1:])
    q = (
        out.writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_fact_stream_output(spark: SparkSession, table_path: str) -> DataFrame:
    """The rows committed by :func:`run_fact_append`."""
    return spark.read.parquet(table_path)


def run_review_scores(spark: SparkSession, landing: str, table_path: str, checkpoint: str) -> None:
    """Keep per-order review sums and counts current as review files land.

    The state store holds one row per order. Each micro-batch appends the new state of the
    orders it changed (update mode), so it writes as much as has landed and never what was there before.
    """
    reviews = _landing(spark, landing, "shop_order_reviews")
    state = reviews.groupBy("order_id").agg(
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.count(F.lit(1)).alias("review_count"),
    )

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(table_path)

    q = (
        state.writeStream.outputMode("update")
        .foreachBatch(append)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def read_review_scores(spark: SparkSession, table_path: str) -> DataFrame:
    """Average review score per order (half to even, one place) and row count.

    The latest batch counts; one that was written twice, after a failure, holds the same rows twice.
    """
    newest = F.max_by(F.struct("score_sum", "score_n", "review_count"), "batch_id").alias("s")
    s = spark.read.parquet(table_path).groupBy("order_id").agg(newest).select("order_id", "s.*")
    mean = F.when(F.col("score_n") > 0, F.col("score_sum") / F.col("score_n"))
    return s.select("order_id", round_half_even(mean, 1).alias("review_score_avg"), "review_count")
