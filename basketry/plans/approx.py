"""Approximate statistics: quantiles, distinct counts and heavy hitters.

Quantiles use Spark's ``percentile_approx`` (a mergeable Greenwald-Khanna
summary per partition, merged after the shuffle) and distinct counts its
HyperLogLog++ ``approx_count_distinct``; both aggregate partially before the
shuffle, so no group is ever gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between
from basketry.functions.labels import country_code_key
from basketry.operators.latest import latest_orders
from basketry.operators.lookup import with_category
from basketry.plans.common import lines_with_revenue
from basketry.sources.tables import load_tables, read_table

# Summary size for percentile_approx: its rank error is at most n / ACCURACY,
# well inside the 0.5% and 1% rank tolerances the reports promise.
ACCURACY = 10_000
# Relative standard deviation of the HyperLogLog++ distinct counts.
DISTINCT_RSD = 0.01


def approx_order_value_median(lines: DataFrame) -> DataFrame:
    """Count of valued orders and approximate median and 90th percentile of order value."""
    values = (lines_with_revenue(lines).where(F.col("order_id").isNotNull())
              .groupBy("order_id").agg(F.sum("revenue").alias("value"))
              .where(F.col("value").isNotNull()))
    q = F.percentile_approx(F.col("value").cast("double"), [0.5, 0.9], ACCURACY)
    return values.agg(F.count(F.lit(1)).alias("orders"), q.alias("_q")) \
        .select("orders", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_revenue_quantiles(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per category: lines and approximate 50th, 90th and 99th percentile line revenue."""
    priced = lines_with_revenue(lines).where(F.col("revenue").isNotNull())
    q = F.percentile_approx(F.col("revenue").cast("double"), [0.5, 0.9, 0.99], ACCURACY)
    return (with_category(priced, products).groupBy("category")
            .agg(F.count(F.lit(1)).alias("lines"), q.alias("_q"))
            .select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_delay_percentiles(orders: DataFrame) -> DataFrame:
    """Per purchase month: delivered orders and approximate median and 95th percentile days late."""
    d = (latest_orders(orders, ["purchased_at", "delivered_at", "estimated_at"])
         .where(F.col("purchased_at").isNotNull() & F.col("delivered_at").isNotNull()
                & F.col("estimated_at").isNotNull())
         .withColumn("_days", days_between("delivered_at", "estimated_at")))
    q = F.percentile_approx("_days", [0.5, 0.95], ACCURACY)
    return (d.groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
            .select("year", "month", "orders", F.col("_q")[0].cast("int").alias("p50_days"),
                    F.col("_q")[1].cast("int").alias("p95_days")))


def approx_customers_by_country(customers: DataFrame) -> DataFrame:
    """Per normalised country code: rows and estimated distinct subscribers."""
    return (customers.groupBy(country_code_key("country_code").alias("country_code"))
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.approx_count_distinct("subscriber_id", DISTINCT_RSD).cast("double").alias("est_subscribers")))


def approx_heavy_sellers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Sellers holding at least ``min_share`` of all order lines, with their line counts.

    Counting per seller is a partial-then-final hash aggregate, so the exact
    count costs no more than a sketch would and carries no error; the total
    is a scalar subquery over the same lines.
    """
    total = lines.agg(F.count(F.lit(1))).scalar()
    counts = lines.groupBy("seller_id").agg(F.count(F.lit(1)).alias("_n"))
    return (counts.where(F.col("_n") >= total * min_share)
            .select("seller_id", F.col("_n").cast("double").alias("est_lines"),
                    (F.col("_n") / total).alias("share")))


# --- jobs over an extract folder -------------------------------------------

def approx_order_value_median_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx_order_value_median(read_table(spark, folder, "order_lines"))


def approx_revenue_quantiles_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return approx_revenue_quantiles(t.lines, t.products)


def approx_delay_percentiles_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx_delay_percentiles(read_table(spark, folder, "shop_orders"))


def approx_customers_by_country_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx_customers_by_country(read_table(spark, folder, "customer_list"))


def approx_heavy_sellers_report(spark: SparkSession, folder: str) -> DataFrame:
    return approx_heavy_sellers(read_table(spark, folder, "order_lines"))


# --- statements of the same results for DuckDB -----------------------------

# Counts are exact here, so the heavy sellers have an exact statement.
APPROX_HEAVY_SELLERS_SQL = """
SELECT seller_id, CAST(COUNT(*) AS DOUBLE) AS est_lines,
       COUNT(*) / (SELECT COUNT(*) FROM order_lines) AS share
FROM order_lines GROUP BY seller_id
HAVING COUNT(*) >= 0.01 * (SELECT COUNT(*) FROM order_lines)
"""
