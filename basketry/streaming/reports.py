"""Running reports over streamed shop tables.

Spark's stateful operators (deduplication, grouped sums) keep each report's state
in the checkpoint, and each batch rewrites the small result table. Where a report
counts both rows and distinct ids, the stream is read twice: as it is, and
reduced to the first row of each id. One streaming sum adds up both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.coerce import valid_score
from basketry.functions.money import line_revenue, rounded_mean, rounded_money
from basketry.operators.lookup import with_category
from basketry.sources import schemas as S
from basketry.streaming.runner import read_landing, run_batches


def _overwrite(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)
    return write


def stream_orders_by_month(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Distinct orders per purchase month, kept current as order rows arrive.

    Rows are deduplicated on (order, year, month) by Spark's stateful
    ``dropDuplicates`` (no watermark, so nothing is ever dropped as late);
    the counts are a streaming aggregation in complete mode.
    """
    rows = read_landing(spark, landing, S.ORDERS_SCHEMA)
    counts = (rows.where(F.col("order_id").isNotNull() & F.col("purchased_at").isNotNull())
              .select("order_id", F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
              .dropDuplicates(["order_id", "year", "month"])
              .groupBy("year", "month").agg(F.count(F.lit(1)).alias("total_orders")))
    run_batches(counts, _overwrite(out), checkpoint, output_mode="complete")
    return spark.read.parquet(out)


def stream_category_revenue(spark: SparkSession, landing: str, products: DataFrame, out: str,
                            checkpoint: str) -> DataFrame:
    """Revenue and lines per category as order lines arrive; the catalogue is a fixed lookup."""
    rows = read_landing(spark, landing, S.LINES_SCHEMA)
    sums = (with_category(rows.withColumn("revenue", line_revenue()), products)
            .groupBy("category").agg(F.sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("items")))
    run_batches(sums, _overwrite(out), checkpoint, output_mode="complete")
    return (spark.read.parquet(out)
            .select("category", rounded_money("_revenue").alias("revenue"), "items"))


def stream_review_summary(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Valid reviews, mean valid score and rejected reviews as review rows arrive."""
    rows = read_landing(spark, landing, S.REVIEWS_SCHEMA)
    s = valid_score("score")
    sums = rows.agg(F.count(s).alias("valid_reviews"), F.sum(s).alias("_sum"), F.count(F.lit(1)).alias("_rows"))
    run_batches(sums, _overwrite(out), checkpoint, output_mode="complete")
    return spark.read.parquet(out).select(
        "valid_reviews", rounded_mean("_sum", "valid_reviews", 4).alias("overall_avg_score"),
        (F.col("_rows") - F.col("valid_reviews")).alias("rejected_reviews"))


def stream_seller_revenue(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Seller revenue, lines and distinct orders as order lines arrive.

    An order adds to its seller's count with its first line only, whatever batch the others arrive in.
    """
    rows = read_landing(spark, landing, S.LINES_SCHEMA)
    lines = rows.select("seller_id", line_revenue().alias("_revenue"), F.lit(1).alias("_lines"), F.lit(0).alias("_orders"))
    orders = (rows.where(F.col("order_id").isNotNull()).select("seller_id", "order_id").dropDuplicates()
              .select("seller_id", F.lit(None).cast(lines.schema["_revenue"].dataType).alias("_revenue"),
                      F.lit(0).alias("_lines"), F.lit(1).alias("_orders")))
    totals = (lines.unionByName(orders).groupBy("seller_id")
              .agg(rounded_money(F.sum("_revenue")).alias("total_revenue"), F.sum("_orders").alias("total_orders"),
                   F.sum("_lines").alias("total_items_sold")))
    run_batches(totals, _overwrite(out), checkpoint, output_mode="complete")
    return spark.read.parquet(out)


def stream_daily_order_window(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Order rows and distinct orders per one-day event-time window of purchase time.

    Windows never close: without a watermark a row of any lateness lands in its day.
    """
    rows = (read_landing(spark, landing, S.ORDERS_SCHEMA).where(F.col("purchased_at").isNotNull())
            .select(F.to_date(F.window("purchased_at", "1 day").start).alias("day"), "order_id"))
    orders = rows.where(F.col("order_id").isNotNull()).dropDuplicates()
    totals = (rows.select("day", F.lit(1).alias("_rows"), F.lit(0).alias("_orders"))
              .unionAll(orders.select("day", F.lit(0), F.lit(1)))
              .groupBy("day").agg(F.sum("_rows").alias("order_rows"), F.sum("_orders").alias("orders")))
    run_batches(totals, _overwrite(out), checkpoint, output_mode="complete")
    return spark.read.parquet(out)


def stream_order_dedup(spark: SparkSession, landing: str, out: str, checkpoint: str) -> DataFrame:
    """Each distinct order row exactly once, whatever batch its replays arrive in.

    Spark's stateful ``dropDuplicates`` over all columns remembers emitted
    rows in the checkpoint; the Parquet file sink commits each batch exactly
    once.
    """
    rows = read_landing(spark, landing, S.ORDERS_SCHEMA).dropDuplicates()
    query = (rows.writeStream.format("parquet").option("path", out)
             .option("checkpointLocation", checkpoint).outputMode("append")
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return spark.read.schema(S.ORDERS_SCHEMA).parquet(out)
