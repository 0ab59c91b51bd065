"""The wide sales table: every order line with its order, customer, product and review facts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between, month_start
from basketry.functions.labels import category_or_unknown, country_code_key, status_key
from basketry.functions.money import line_revenue, rounded_mean, rounded_money
from basketry.operators.latest import first_match, latest_orders
from basketry.plans.common import SQL_LATEST_ORDERS, order_review_totals, sql_revenue, sql_rounded_mean, sql_valid_score
from basketry.sources.tables import ShopTables, load_tables
from basketry.sources.workspace import job_folder

COLUMNS = ("order_id", "item_no", "product_id", "seller_id", "revenue", "order_status", "purchased_at", "days_late",
           "subscriber_id", "country_code", "category", "avg_score")


def sales_mart(tables: ShopTables) -> DataFrame:
    """One row per order line. Each lookup side has one row per key, so no line is lost or multiplied."""
    latest = latest_orders(tables.orders, ["customer_trx_id", "order_status", "purchased_at", "delivered_at", "estimated_at"])
    people = first_match(tables.customers, "customer_trx_id").select(
        "customer_trx_id", "subscriber_id", country_code_key().alias("country_code"))
    # A full join, as a line's order can be reviewed without being among the orders.
    facts = (latest.join(order_review_totals(tables.reviews), "order_id", "full").join(people, "customer_trx_id", "left")
             .select("order_id", status_key().alias("order_status"), "purchased_at",
                     days_between("delivered_at", "estimated_at").alias("days_late"), "subscriber_id", "country_code",
                     rounded_mean("_score_sum", "_score_pairs", 4).alias("avg_score")))
    catalogue = first_match(tables.products, "product_id").select("product_id", F.col("category").alias("_category"))
    return (tables.lines.withColumn("revenue", rounded_money(line_revenue()))
            .join(facts, "order_id", "left").join(catalogue, "product_id", "left")
            .withColumn("category", category_or_unknown("_category")).select(*COLUMNS))


def store_sales_mart(spark: SparkSession, tables: ShopTables, path: str) -> DataFrame:
    """Store the mart at ``path`` with a folder for each purchase month, replacing an earlier one, and read it back.

    The months are rebalanced before writing: small ones become one file each, large ones several.
    """
    mart = sales_mart(tables)
    (mart.withColumn("purchase_month", month_start("purchased_at")).hint("rebalance", F.col("purchase_month"))
     .write.mode("overwrite").partitionBy("purchase_month").parquet(path))
    return spark.read.schema(mart.schema).parquet(path).select(*COLUMNS)


def sales_mart_build(spark: SparkSession, folder: str) -> DataFrame:
    return store_sales_mart(spark, load_tables(spark, folder), job_folder(spark, "sales_mart") + "/sales")


# The same rows for DuckDB.
SALES_MART_SQL = f"""
WITH {SQL_LATEST_ORDERS},
people AS (SELECT * FROM customer_list WHERE customer_trx_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY customer_trx_id ORDER BY subscriber_id NULLS LAST, subscribe_date NULLS LAST, first_order_date NULLS LAST,
      postal_code NULLS LAST, city NULLS LAST, country NULLS LAST, country_code NULLS LAST, age NULLS LAST,
      gender NULLS LAST) = 1),
catalogue AS (SELECT * FROM product_catalog WHERE product_id IS NOT NULL QUALIFY row_number() OVER (
    PARTITION BY product_id ORDER BY category NULLS LAST, weight_g NULLS LAST, length_cm NULLS LAST, height_cm NULLS LAST,
      width_cm NULLS LAST) = 1),
scores AS (SELECT order_id, SUM(s) AS total, COUNT(s) AS n
           FROM (SELECT order_id, {sql_valid_score('score')} AS s FROM order_reviews) WHERE s IS NOT NULL GROUP BY order_id)
SELECT l.order_id, l.item_no, l.product_id, l.seller_id, CAST({sql_revenue('l')} AS DOUBLE) AS revenue,
       lower(trim(o.order_status)) AS order_status, o.purchased_at,
       CAST(o.delivered_at AS DATE) - CAST(o.estimated_at AS DATE) AS days_late,
       c.subscriber_id, upper(trim(c.country_code)) AS country_code, COALESCE(p.category, 'Unknown') AS category,
       {sql_rounded_mean('s.total', 's.n', 4)} AS avg_score
FROM order_lines l LEFT JOIN latest_orders o ON l.order_id = o.order_id
LEFT JOIN people c ON o.customer_trx_id = c.customer_trx_id
LEFT JOIN catalogue p ON l.product_id = p.product_id LEFT JOIN scores s ON l.order_id = s.order_id
"""
