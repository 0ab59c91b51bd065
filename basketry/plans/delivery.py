"""Delivery performance: hand-over delays, promise keeping and approval lag."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between, seconds_between
from basketry.functions.money import rounded_mean
from basketry.operators.latest import latest_orders
from basketry.plans.common import SQL_LATEST_ORDERS, sql_rounded_mean, sql_valid_score, valid_reviews
from basketry.sources.tables import load_tables, read_table

# In microseconds.
MINUTE = 60_000_000


def _delay_status(delay):
    return (F.when(delay.isNull(), F.lit("unknown"))
            .when(delay > 0, F.lit("late")).otherwise(F.lit("on_time")))


def delivery_delays(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per (line, orders row) pair: carrier hand-over minus the shipping limit.

    Every orders row of the line's order pairs with it, so re-sent orders
    repeat the line. Status is 'late' above zero seconds, 'on_time' at or
    below, 'unknown' when either time is NULL.
    """
    paired = lines.select("order_id", "item_no", "seller_id", "ship_limit_at").join(
        orders.select("order_id", "carrier_at"), "order_id")
    delay = seconds_between("carrier_at", "ship_limit_at")
    return paired.select("order_id", "item_no", "seller_id", "ship_limit_at", "carrier_at",
                         delay.alias("delay_seconds"), _delay_status(delay).alias("delivery_status"))


def summarise_delays(delays: DataFrame) -> DataFrame:
    """Lines, mean and maximum delay per delivery status of a ``delivery_delays`` frame."""
    return (delays.groupBy("delivery_status")
            .agg(F.count(F.lit(1)).alias("items"), F.avg("delay_seconds").alias("avg_delay_seconds"),
                 F.max("delay_seconds").alias("max_delay_seconds")))


def delivery_summary(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """``summarise_delays`` of ``delivery_delays``, without materialising the pairs.

    Orders rows are counted per (order, carrier time) and each line carries
    that count as a weight, so an order re-sent many times adds one row per
    line and hand-over time instead of one per copy.
    """
    copies = orders.groupBy("order_id", "carrier_at").agg(F.count(F.lit(1)).alias("_weight"))
    paired = lines.select("order_id", "ship_limit_at").join(copies, "order_id")
    delay = seconds_between("carrier_at", "ship_limit_at")
    weighted = paired.select(_delay_status(delay).alias("delivery_status"), delay.alias("_delay"), "_weight")
    known = F.when(F.col("_delay").isNotNull(), F.col("_weight"))
    return (weighted.groupBy("delivery_status")
            .agg(F.sum("_weight").alias("items"), F.sum(F.col("_delay") * F.col("_weight")).alias("_total"),
                 F.sum(known).alias("_known"), F.max("_delay").alias("max_delay_seconds"))
            .select("delivery_status", "items", (F.col("_total") / F.col("_known")).alias("avg_delay_seconds"),
                    "max_delay_seconds"))


def _delivered(orders: DataFrame) -> DataFrame:
    """Latest order states with both delivery and promise, and the days late."""
    return (latest_orders(orders, ["purchased_at", "delivered_at", "estimated_at"])
            .where(F.col("delivered_at").isNotNull() & F.col("estimated_at").isNotNull())
            .withColumn("days_late", days_between("delivered_at", "estimated_at")))


def delivery_vs_estimate(orders: DataFrame) -> DataFrame:
    """Per delivered order: calendar days between delivery and the promised day."""
    return (_delivered(orders)
            .select("order_id", "delivered_at", "estimated_at", F.col("days_late").cast("int"),
                    (F.col("days_late") <= 0).alias("on_time")))


def delivery_by_seller(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller: lines, lines with a known hand-over delay, late ones and mean delay."""
    latest = latest_orders(orders, ["carrier_at"])
    delay = seconds_between("carrier_at", "ship_limit_at")
    paired = lines.select("order_id", "seller_id", "ship_limit_at").join(latest, "order_id") \
        .withColumn("_delay", delay)
    agg = paired.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("_delay").alias("known"),
        F.count_if(F.col("_delay") > 0).alias("late"), F.avg("_delay").alias("_avg"))
    return agg.select("seller_id", "lines", "known", "late",
                      F.when(F.col("known") > 0, F.col("late") / F.col("known")).alias("late_rate"),
                      (F.col("_avg") / 3600.0).alias("avg_delay_hours"))


def seller_delivery_sla_by_month(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller and purchase month: lines, lines with a known hand-over delay, late ones, late share.

    Each line pairs once with its order's latest state; orders without a
    purchase time drop.
    """
    latest = latest_orders(orders, ["purchased_at", "carrier_at"]).where(F.col("purchased_at").isNotNull())
    paired = (lines.select("order_id", "seller_id", "ship_limit_at").join(latest, "order_id")
              .withColumn("_delay", seconds_between("carrier_at", "ship_limit_at")))
    agg = paired.groupBy("seller_id", F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month")) \
        .agg(F.count(F.lit(1)).alias("lines"), F.count("_delay").alias("known"),
             F.count_if(F.col("_delay") > 0).alias("late"))
    return agg.withColumn("late_rate", F.when(F.col("known") > 0, F.col("late") / F.col("known")))


def late_rate_by_month(orders: DataFrame) -> DataFrame:
    """Share of delivered orders that arrived after the promised day, by purchase month."""
    d = _delivered(orders).where(F.col("purchased_at").isNotNull())
    return (d.groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("delivered"), F.count_if(F.col("days_late") > 0).alias("late"))
            .withColumn("late_rate", F.col("late") / F.col("delivered")))


def approval_lag_stats(orders: DataFrame) -> DataFrame:
    """Minutes from purchase to payment approval, by purchase month.

    Lags are exact to the microsecond; only the maximum is given in whole minutes.
    """
    lagged = (latest_orders(orders, ["purchased_at", "approved_at"])
              .where(F.col("purchased_at").isNotNull() & F.col("approved_at").isNotNull())
              .withColumn("_lag", F.timestamp_diff("MICROSECOND", F.col("purchased_at"), F.col("approved_at"))))
    return (lagged.groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), (F.avg("_lag") / MINUTE).alias("avg_lag_minutes"),
                 (F.max("_lag") / MINUTE).cast("long").alias("max_lag_minutes"),
                 F.count_if(F.col("_lag") < 0).alias("negative_lags")))


def delay_bucket(delivered_at: str = "delivered_at", estimated_at: str = "estimated_at") -> F.Column:
    days = days_between(delivered_at, estimated_at)
    return (F.when(F.col(delivered_at).isNull(), F.lit("not_delivered"))
            .when(F.col(estimated_at).isNull(), F.lit("unknown"))
            .when(days <= 0, F.lit("on_time"))
            .when(days <= 3, F.lit("1-3"))
            .when(days <= 7, F.lit("4-7"))
            .otherwise(F.lit("8+")))


def review_score_by_delay(reviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Mean valid review score by how late the reviewed order was delivered."""
    latest = latest_orders(orders, ["delivered_at", "estimated_at"])
    joined = valid_reviews(reviews).join(latest, "order_id").withColumn("bucket", delay_bucket())
    return (joined.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("reviews"), F.sum("valid_score").alias("_sum"))
            .select("bucket", "reviews", rounded_mean("_sum", "reviews", 4).alias("avg_score")))


# --- jobs over an extract folder -------------------------------------------

def delivery_delays_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return delivery_delays(t.orders, t.lines)


def delivery_summary_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return delivery_summary(t.orders, t.lines)


def delivery_vs_estimate_report(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_vs_estimate(read_table(spark, folder, "shop_orders"))


def delivery_by_seller_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return delivery_by_seller(t.orders, t.lines)


def seller_delivery_sla_by_month_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return seller_delivery_sla_by_month(t.orders, t.lines)


def late_rate_by_month_report(spark: SparkSession, folder: str) -> DataFrame:
    return late_rate_by_month(read_table(spark, folder, "shop_orders"))


def approval_lag_stats_report(spark: SparkSession, folder: str) -> DataFrame:
    return approval_lag_stats(read_table(spark, folder, "shop_orders"))


def review_score_by_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return review_score_by_delay(t.reviews, t.orders)


# --- statements of the same results for DuckDB -----------------------------

_DELAY_SQL = "CAST((epoch_us(o.carrier_at) - epoch_us(l.ship_limit_at)) // 1000000 AS BIGINT)"

DELIVERY_DELAYS_SQL = f"""
SELECT l.order_id, l.item_no, l.seller_id, l.ship_limit_at, o.carrier_at, {_DELAY_SQL} AS delay_seconds,
       CASE WHEN {_DELAY_SQL} IS NULL THEN 'unknown' WHEN {_DELAY_SQL} > 0 THEN 'late' ELSE 'on_time' END AS delivery_status
FROM order_lines l JOIN shop_orders o ON l.order_id = o.order_id
"""

DELIVERY_SUMMARY_SQL = f"""
SELECT delivery_status, COUNT(*) AS items, AVG(delay_seconds) AS avg_delay_seconds,
       MAX(delay_seconds) AS max_delay_seconds
FROM ({DELIVERY_DELAYS_SQL}) GROUP BY 1 ORDER BY 1
"""

_DAYS_LATE_SQL = "(CAST(delivered_at AS DATE) - CAST(estimated_at AS DATE))"

DELIVERY_VS_ESTIMATE_SQL = f"""
WITH {SQL_LATEST_ORDERS}
SELECT order_id, delivered_at, estimated_at, CAST({_DAYS_LATE_SQL} AS INTEGER) AS days_late,
       {_DAYS_LATE_SQL} <= 0 AS on_time
FROM latest_orders WHERE delivered_at IS NOT NULL AND estimated_at IS NOT NULL
"""

DELIVERY_BY_SELLER_SQL = f"""
WITH {SQL_LATEST_ORDERS},
p AS (SELECT l.seller_id, {_DELAY_SQL} AS d FROM order_lines l JOIN latest_orders o ON l.order_id = o.order_id)
SELECT seller_id, COUNT(*) AS lines, COUNT(d) AS known, COUNT(*) FILTER (WHERE d > 0) AS late,
       CASE WHEN COUNT(d) > 0 THEN (COUNT(*) FILTER (WHERE d > 0)) / COUNT(d) END AS late_rate,
       AVG(d) / 3600.0 AS avg_delay_hours
FROM p GROUP BY seller_id
"""

LATE_RATE_BY_MONTH_SQL = f"""
WITH {SQL_LATEST_ORDERS}
SELECT CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month,
       COUNT(*) AS delivered, COUNT(*) FILTER (WHERE {_DAYS_LATE_SQL} > 0) AS late,
       (COUNT(*) FILTER (WHERE {_DAYS_LATE_SQL} > 0)) / COUNT(*) AS late_rate
FROM latest_orders
WHERE purchased_at IS NOT NULL AND delivered_at IS NOT NULL AND estimated_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

_LAG_SQL = "(epoch_us(approved_at) - epoch_us(purchased_at)) / 60000000.0"

APPROVAL_LAG_STATS_SQL = f"""
WITH {SQL_LATEST_ORDERS}
SELECT CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month,
       COUNT(*) AS orders, AVG({_LAG_SQL}) AS avg_lag_minutes, CAST(TRUNC(MAX({_LAG_SQL})) AS BIGINT) AS max_lag_minutes,
       COUNT(*) FILTER (WHERE {_LAG_SQL} < 0) AS negative_lags
FROM latest_orders WHERE purchased_at IS NOT NULL AND approved_at IS NOT NULL
GROUP BY 1, 2 ORDER BY 1, 2
"""

REVIEW_SCORE_BY_DELAY_SQL = f"""
WITH {SQL_LATEST_ORDERS},
v AS (SELECT order_id, {sql_valid_score('score')} AS s FROM order_reviews),
j AS (SELECT v.s,
             CASE WHEN o.delivered_at IS NULL THEN 'not_delivered'
                  WHEN o.estimated_at IS NULL THEN 'unknown'
                  WHEN {_DAYS_LATE_SQL.replace('delivered_at', 'o.delivered_at').replace('estimated_at', 'o.estimated_at')} <= 0 THEN 'on_time'
                  WHEN {_DAYS_LATE_SQL.replace('delivered_at', 'o.delivered_at').replace('estimated_at', 'o.estimated_at')} <= 3 THEN '1-3'
                  WHEN {_DAYS_LATE_SQL.replace('delivered_at', 'o.delivered_at').replace('estimated_at', 'o.estimated_at')} <= 7 THEN '4-7'
                  ELSE '8+' END AS bucket
      FROM v JOIN latest_orders o ON v.order_id = o.order_id WHERE v.s IS NOT NULL)
SELECT bucket, COUNT(*) AS reviews, {sql_rounded_mean('SUM(s)', 'COUNT(*)', 4)} AS avg_score
FROM j GROUP BY bucket ORDER BY bucket
"""

SELLER_DELIVERY_SLA_BY_MONTH_SQL = f"""
WITH {SQL_LATEST_ORDERS},
p AS (SELECT l.seller_id, CAST(year(o.purchased_at) AS INTEGER) AS year,
             CAST(month(o.purchased_at) AS INTEGER) AS month, {_DELAY_SQL} AS d
      FROM order_lines l JOIN latest_orders o ON l.order_id = o.order_id
      WHERE o.purchased_at IS NOT NULL)
SELECT seller_id, year, month, COUNT(*) AS lines, COUNT(d) AS known, COUNT(*) FILTER (WHERE d > 0) AS late,
       CASE WHEN COUNT(d) > 0 THEN (COUNT(*) FILTER (WHERE d > 0)) / COUNT(d) END AS late_rate
FROM p GROUP BY 1, 2, 3
"""
