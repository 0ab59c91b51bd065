"""Order counts: by country, month, status and size, plus lifecycle checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import minutes_between
from basketry.functions.labels import country_code_key, status_key
from basketry.operators.latest import latest_orders
from basketry.plans.common import SQL_LATEST_ORDERS
from basketry.sources.tables import load_tables, read_table


def orders_by_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per (country, country code) of the customer, as stored.

    An inner equi-join: NULL transaction ids never match and orders without a
    customer row drop out.
    """
    # Both sides are reduced to distinct rows first: repeated order states and
    # repeated customer rows cannot multiply each other in the join.
    paired = orders.select("order_id", "customer_trx_id").distinct().join(
        customers.select("customer_trx_id", "country", "country_code").distinct(), "customer_trx_id")
    return (paired.groupBy("country", "country_code")
            .agg(F.count_distinct("order_id").alias("total_orders"))
            .orderBy(F.col("total_orders").desc(), F.col("country").asc_nulls_first(),
                     F.col("country_code").asc_nulls_first()))


def orders_by_month(orders: DataFrame) -> DataFrame:
    """Distinct orders per purchase (year, month); year ascending, month descending."""
    return (orders.where(F.col("purchased_at").isNotNull())
            .groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
            .agg(F.count_distinct("order_id").alias("total_orders"))
            .orderBy(F.col("year").asc(), F.col("month").desc()))


def orders_by_country_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct orders per customer country, code and purchase month."""
    paired = (orders.where(F.col("purchased_at").isNotNull())
              .select("order_id", "customer_trx_id", F.year("purchased_at").alias("year"),
                      F.month("purchased_at").alias("month")).distinct()
              .join(customers.select("customer_trx_id", "country", "country_code").distinct(), "customer_trx_id"))
    return (paired.groupBy("country", "country_code", "year", "month")
            .agg(F.count_distinct("order_id").alias("total_orders")))


def orders_by_status(orders: DataFrame) -> DataFrame:
    """Orders per normalised current status (latest state of each order)."""
    return (latest_orders(orders, ["order_status"]).groupBy(status_key("order_status").alias("order_status"))
            .agg(F.count(F.lit(1)).alias("total_orders")))


def order_size_distribution(lines: DataFrame) -> DataFrame:
    """How many orders have 1, 2, ... lines (replayed lines counted)."""
    sizes = lines.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines"))
    return sizes.groupBy("lines").agg(F.count(F.lit(1)).alias("orders"))


# (name, earlier-expected time, later-expected time): an anomaly is the
# later-expected time being strictly before the earlier-expected one.
LIFECYCLE_CHECKS = (
    ("approved_before_purchase", "purchased_at", "approved_at"),
    ("carrier_before_approval", "approved_at", "carrier_at"),
    ("delivered_before_carrier", "carrier_at", "delivered_at"),
    ("delivered_before_purchase", "purchased_at", "delivered_at"),
)


def lifecycle_anomalies(orders: DataFrame) -> DataFrame:
    """Orders (latest state) whose lifecycle times are out of order.

    All four checks are evaluated in one pass and unpivoted with ``inline``;
    no per-check scan or union.
    """
    checks = F.array(*[
        F.struct(F.lit(name).alias("anomaly"),
                 F.when(F.col(late) < F.col(early), minutes_between(early, late)).alias("gap_minutes"))
        for name, early, late in LIFECYCLE_CHECKS])
    return (latest_orders(orders, ["purchased_at", "approved_at", "carrier_at", "delivered_at"])
            .select("order_id", F.inline(checks))
            .where(F.col("gap_minutes").isNotNull())
            .select("order_id", "anomaly", F.col("gap_minutes").cast("long")))


def order_status_funnel(orders: DataFrame) -> DataFrame:
    """How far orders of each purchase month got: approved, handed over, delivered.

    Uses each order's latest state; a stage counts when its time is set.
    """
    latest = latest_orders(orders, ["purchased_at", "approved_at", "carrier_at", "delivered_at"]) \
        .where(F.col("purchased_at").isNotNull())
    return (latest.groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"))
            .agg(F.count(F.lit(1)).alias("orders"), F.count("approved_at").alias("approved"),
                 F.count("carrier_at").alias("handed_over"), F.count("delivered_at").alias("delivered"))
            .withColumn("delivered_rate", F.col("delivered") / F.col("orders")))


def country_mix_by_month(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Share of each purchase month's orders that comes from each customer country code.

    An order whose customer rows name several codes counts under each, but once in the month's
    total: only its first code adds to that. Totals are then sums over the few rows of a month.
    """
    codes = (customers.where(F.col("customer_trx_id").isNotNull())
             .select("customer_trx_id", country_code_key().alias("country_code")).distinct()
             .withColumn("_place", F.row_number().over(Window.partitionBy("customer_trx_id").orderBy("country_code"))))
    bought = latest_orders(orders, ["customer_trx_id", "purchased_at"]).where(F.col("purchased_at").isNotNull())
    months = (bought.join(codes, "customer_trx_id")
              .groupBy(F.year("purchased_at").alias("year"), F.month("purchased_at").alias("month"), "country_code")
              .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("_place") == 1).alias("_first")))
    return (months.withColumn("month_orders", F.sum("_first").over(Window.partitionBy("year", "month")))
            .select("year", "month", "country_code", "orders", "month_orders",
                    (F.col("orders") / F.col("month_orders")).alias("share")))


# --- jobs over an extract folder -------------------------------------------

def orders_by_country_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orders_by_country(t.orders, t.customers)


def orders_by_month_report(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_month(read_table(spark, folder, "shop_orders"))


def orders_by_country_month_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orders_by_country_month(t.orders, t.customers)


def orders_by_status_report(spark: SparkSession, folder: str) -> DataFrame:
    return orders_by_status(read_table(spark, folder, "shop_orders"))


def order_size_distribution_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_size_distribution(read_table(spark, folder, "order_lines"))


def order_status_funnel_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_status_funnel(read_table(spark, folder, "shop_orders"))


def lifecycle_anomalies_report(spark: SparkSession, folder: str) -> DataFrame:
    return lifecycle_anomalies(read_table(spark, folder, "shop_orders"))


def customer_country_mix_by_month_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return country_mix_by_month(t.orders, t.customers)


# --- statements of the same results for DuckDB -----------------------------

ORDERS_BY_COUNTRY_SQL = """
SELECT c.country, c.country_code, COUNT(DISTINCT o.order_id) AS total_orders
FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id
GROUP BY 1, 2
ORDER BY total_orders DESC, country NULLS FIRST, country_code NULLS FIRST
"""

ORDERS_BY_MONTH_SQL = """
SELECT CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month,
       COUNT(DISTINCT order_id) AS total_orders
FROM shop_orders WHERE purchased_at IS NOT NULL
GROUP BY 1, 2 ORDER BY year, month DESC
"""

ORDERS_BY_COUNTRY_MONTH_SQL = """
SELECT c.country, c.country_code, CAST(year(o.purchased_at) AS INTEGER) AS year,
       CAST(month(o.purchased_at) AS INTEGER) AS month, COUNT(DISTINCT o.order_id) AS total_orders
FROM shop_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id
WHERE o.purchased_at IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

ORDERS_BY_STATUS_SQL = f"""
WITH {SQL_LATEST_ORDERS}
SELECT LOWER(TRIM(order_status)) AS order_status, COUNT(*) AS total_orders
FROM latest_orders GROUP BY 1
"""

ORDER_SIZE_DISTRIBUTION_SQL = """
SELECT lines, COUNT(*) AS orders
FROM (SELECT order_id, COUNT(*) AS lines FROM order_lines GROUP BY order_id)
GROUP BY lines ORDER BY lines
"""

LIFECYCLE_ANOMALIES_SQL = f"""
WITH {SQL_LATEST_ORDERS},
checks AS (
""" + "\n  UNION ALL\n".join(
    f"  SELECT order_id, '{name}' AS anomaly, "
    f"CAST(TRUNC((epoch_us({early}) - epoch_us({late})) / 60000000.0) AS BIGINT) AS gap_minutes "
    f"FROM latest_orders WHERE {late} < {early}"
    for name, early, late in LIFECYCLE_CHECKS) + """)
SELECT * FROM checks
"""

ORDER_STATUS_FUNNEL_SQL = f"""
WITH {SQL_LATEST_ORDERS}
SELECT CAST(year(purchased_at) AS INTEGER) AS year, CAST(month(purchased_at) AS INTEGER) AS month,
       COUNT(*) AS orders, COUNT(approved_at) AS approved, COUNT(carrier_at) AS handed_over,
       COUNT(delivered_at) AS delivered, COUNT(delivered_at) / COUNT(*) AS delivered_rate
FROM latest_orders WHERE purchased_at IS NOT NULL GROUP BY 1, 2
"""

CUSTOMER_COUNTRY_MIX_BY_MONTH_SQL = f"""
WITH {SQL_LATEST_ORDERS},
m AS (SELECT DISTINCT CAST(year(o.purchased_at) AS INTEGER) AS year, CAST(month(o.purchased_at) AS INTEGER) AS month,
             o.order_id, upper(trim(c.country_code)) AS country_code
      FROM latest_orders o JOIN customer_list c ON o.customer_trx_id = c.customer_trx_id WHERE o.purchased_at IS NOT NULL),
t AS (SELECT year, month, COUNT(DISTINCT order_id) AS month_orders FROM m GROUP BY 1, 2)
SELECT m.year, m.month, country_code, COUNT(*) AS orders, month_orders, COUNT(*) / month_orders AS share
FROM m JOIN t ON m.year = t.year AND m.month = t.month GROUP BY 1, 2, 3, month_orders
"""
