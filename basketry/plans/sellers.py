"""Seller reports: ranking, yearly ranking, revenue share, growth and scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import month_start
from basketry.functions.labels import status_key
from basketry.functions.money import rounded_mean, rounded_money
from basketry.operators.latest import latest_orders
from basketry.operators.ranking import dense_rank_by, top_k_per_group
from basketry.plans.common import (SQL_LATEST_ORDERS, lines_of_latest_orders, lines_with_revenue,
                                   order_review_totals, sql_revenue, sql_rounded_mean, sql_valid_score)
from basketry.plans.sales import order_country_codes
from basketry.sources.tables import load_tables, read_table
from basketry.sources.workspace import ensure_checkpoint_dir

RANK_ORDER = (("total_revenue", True), ("total_orders", True))


def seller_totals(lines: DataFrame) -> DataFrame:
    """Per seller: rounded revenue, distinct orders, lines and mean line revenue."""
    return (lines_with_revenue(lines).groupBy("seller_id")
            .agg(F.sum("revenue").alias("_revenue"), F.count_distinct("order_id").alias("total_orders"),
                 F.count(F.lit(1)).alias("total_items_sold"), F.count("revenue").alias("_priced"))
            .select("seller_id", rounded_money("_revenue").alias("total_revenue"), "total_orders",
                    "total_items_sold",
                    rounded_mean("_revenue", "_priced", 2).alias("avg_revenue_per_item")))


def seller_ranking(lines: DataFrame) -> DataFrame:
    """Dense rank of all sellers by rounded revenue (NULL last), then orders.

    The rank is computed by ``dense_rank_by``, which never gathers all
    sellers into one task. It reads the totals more than once, so they are kept in a checkpoint.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    ranked = dense_rank_by(seller_totals(lines).checkpoint(), RANK_ORDER)
    return (ranked.select("rank", "seller_id", "total_revenue", "total_orders", "total_items_sold",
                          "avg_revenue_per_item")
            .orderBy("rank", F.col("seller_id").asc_nulls_last()))


def seller_ranking_by_year(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Seller dense rank within each purchase year (latest order states)."""
    paired = (lines_of_latest_orders(orders, lines, "purchased_at")
              .where(F.col("purchased_at").isNotNull())
              .withColumn("year", F.year("purchased_at")))
    totals = (paired.groupBy("year", "seller_id")
              .agg(F.sum("revenue").alias("_revenue"), F.count_distinct("order_id").alias("total_orders"),
                   F.count(F.lit(1)).alias("total_items_sold"))
              .withColumn("total_revenue", rounded_money("_revenue")))
    ensure_checkpoint_dir(lines.sparkSession)
    ranked = dense_rank_by(totals.checkpoint(), RANK_ORDER, partition_by=["year"])
    return (ranked.select("year", "rank", "seller_id", "total_revenue", "total_orders", "total_items_sold"))


def seller_revenue_share(lines: DataFrame) -> DataFrame:
    """Each seller's rounded revenue and exact share of all line revenue.

    The grand total is a scalar subquery over the same lines.
    """
    priced = lines_with_revenue(lines)
    total = priced.agg(F.sum("revenue")).scalar()
    return (priced.groupBy("seller_id").agg(F.sum("revenue").alias("_revenue"))
            .select("seller_id", rounded_money("_revenue").alias("revenue"),
                    (F.col("_revenue").cast("double") / total.cast("double")).alias("share")))


def _seller_months(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Exact revenue per (seller, purchase month), latest order states."""
    return (lines_of_latest_orders(orders, lines, "purchased_at")
            .where(F.col("purchased_at").isNotNull())
            .groupBy("seller_id", month_start("purchased_at").alias("month"))
            .agg(F.sum("revenue").alias("_revenue")))


def seller_cumulative_revenue(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per seller and month: that month's revenue and the running total.

    The window runs over one row per (seller, month), so even the largest
    seller's partition is a few rows per month of history.
    """
    w = (Window.partitionBy("seller_id").orderBy("month")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (_seller_months(orders, lines)
            .select("seller_id", "month", rounded_money("_revenue").alias("month_revenue"),
                    rounded_money(F.sum("_revenue").over(w)).alias("cumulative_revenue")))


def monthly_seller_growth(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each seller's monthly revenue against the calendar month before."""
    w = Window.partitionBy("seller_id").orderBy("month")
    months = _seller_months(orders, lines).withColumn("revenue", rounded_money("_revenue"))
    prev_month = F.lag("month").over(w)
    prev_rev = F.lag("revenue").over(w)
    with_prev = months.select(
        "seller_id", "month", "revenue",
        F.when(F.add_months(prev_month, 1) == F.col("month"), prev_rev).alias("prev_revenue"))
    growth = F.when(F.col("prev_revenue") != 0,
                    (F.col("revenue") - F.col("prev_revenue")) / F.col("prev_revenue"))
    return with_prev.withColumn("growth", growth)


def seller_review_scores(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Item-weighted mean review score per seller (each line with each valid review)."""
    scored = lines.join(order_review_totals(reviews), "order_id", "left")
    pairs = F.coalesce(F.col("_pairs"), F.lit(0)).cast("long")
    return (scored.groupBy("seller_id")
            .agg(F.count(F.lit(1)).alias("lines"), F.sum("_score_pairs").alias("_pairs"),
                 F.sum("_score_sum").alias("_sum"))
            .select("seller_id", "lines", pairs.alias("review_pairs"),
                    rounded_mean("_sum", pairs, 4).alias("avg_score")))


def top_sellers_per_country(orders: DataFrame, lines: DataFrame, customers: DataFrame,
                            k: int = 3) -> DataFrame:
    """The ``k`` sellers with most revenue from each normalised country code."""
    paired = lines_with_revenue(lines).join(order_country_codes(orders, customers), "order_id")
    agg = (paired.groupBy("country_code", "seller_id")
           .agg(F.sum("revenue").alias("_revenue"), F.count(F.lit(1)).alias("items"))
           .withColumn("revenue", rounded_money("_revenue")))
    top = top_k_per_group(agg, ["country_code"],
                          [F.col("revenue").desc_nulls_last(), F.col("seller_id").asc()], k)
    return (top.select("country_code", F.col("position").cast("int"), "seller_id", "revenue", "items"))


def seller_category_mix(lines: DataFrame, products: DataFrame) -> DataFrame:
    """Per seller and category: lines, rounded revenue and share of the seller's revenue.

    Lines are reduced to (seller, product) before the catalogue lookup; the
    seller total is a window over the seller's few category rows.
    """
    from basketry.operators.lookup import with_category

    per_product = (lines_with_revenue(lines).groupBy("seller_id", "product_id")
                   .agg(F.count(F.lit(1)).alias("_lines"), F.sum("revenue").alias("_revenue")))
    mix = (with_category(per_product, products).groupBy("seller_id", "category")
           .agg(F.sum("_lines").alias("lines"), F.sum("_revenue").alias("_revenue")))
    total = F.sum("_revenue").over(Window.partitionBy("seller_id"))
    return mix.select("seller_id", "category", "lines", rounded_money("_revenue").alias("revenue"),
                      F.when(total != 0, F.col("_revenue").cast("double") / total.cast("double")).alias("share"))


def seller_scorecard(orders: DataFrame, lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Sales, cancellations, late hand-overs and review scores of every seller, one row each.

    Lines are first summed per seller and order. That leaves one row for each order of a
    seller, so orders are counted without a distinct aggregate and a seller with very many lines is no hot spot.
    """
    latest = latest_orders(orders, ["order_status", "carrier_at"]).select(
        "order_id", (F.coalesce(status_key() == "canceled", F.lit(False))).alias("_canceled"), "carrier_at")
    facts = latest.join(order_review_totals(reviews), "order_id", "full")
    timed = F.col("carrier_at").isNotNull() & F.col("ship_limit_at").isNotNull()
    per_order = (lines_with_revenue(lines).join(facts, "order_id", "left").groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("revenue").alias("_revenue"), F.max("_canceled").alias("_canceled"),
        F.count_if(timed).alias("_timed"), F.count_if(timed & (F.col("carrier_at") > F.col("ship_limit_at"))).alias("_late"),
        F.sum("_score_sum").alias("_sum"), F.sum("_score_pairs").alias("_pairs")))
    totals = per_order.groupBy("seller_id").agg(
        F.sum("_lines").alias("lines"), F.count("order_id").alias("orders"), rounded_money(F.sum("_revenue")).alias("revenue"),
        F.avg(F.col("_canceled").cast("int")).alias("cancel_rate"), F.sum("_timed").alias("_timed"), F.sum("_late").alias("_late"),
        F.sum("_sum").alias("_sum"), F.sum("_pairs").alias("_pairs"))
    return totals.select("seller_id", "lines", "orders", "revenue", "cancel_rate",
                         F.when(F.col("_timed") > 0, F.col("_late") / F.col("_timed")).alias("late_rate"),
                         rounded_mean("_sum", "_pairs", 4).alias("avg_score"))


# --- jobs over an extract folder -------------------------------------------

def seller_ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    return seller_ranking(read_table(spark, folder, "order_lines"))


def seller_ranking_by_year_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return seller_ranking_by_year(t.orders, t.lines)


def seller_revenue_share_report(spark: SparkSession, folder: str) -> DataFrame:
    return seller_revenue_share(read_table(spark, folder, "order_lines"))


def seller_cumulative_revenue_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return seller_cumulative_revenue(t.orders, t.lines)


def monthly_seller_growth_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return monthly_seller_growth(t.orders, t.lines)


def seller_review_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return seller_review_scores(t.lines, t.reviews)


def seller_category_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return seller_category_mix(t.lines, t.products)


def top_sellers_per_country_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return top_sellers_per_country(t.orders, t.lines, t.customers)


# --- statements of the same results for DuckDB -----------------------------

SELLER_RANKING_SQL = f"""
WITH t AS (
  SELECT seller_id, CAST(ROUND(SUM({sql_revenue()}), 2) AS DOUBLE) AS total_revenue,
         COUNT(DISTINCT order_id) AS total_orders, COUNT(*) AS total_items_sold,
         {sql_rounded_mean(f'SUM({sql_revenue()})', f'COUNT({sql_revenue()})', 2)} AS avg_revenue_per_item
  FROM order_lines GROUP BY seller_id)
SELECT CAST(dense_rank() OVER (ORDER BY total_revenue DESC NULLS LAST, total_orders DESC) AS INTEGER) AS rank,
       seller_id, total_revenue, total_orders, total_items_sold, avg_revenue_per_item
FROM t ORDER BY rank, seller_id NULLS LAST
"""

SELLER_RANKING_BY_YEAR_SQL = f"""
WITH {SQL_LATEST_ORDERS},
t AS (
  SELECT CAST(year(o.purchased_at) AS INTEGER) AS year, l.seller_id,
         CAST(ROUND(SUM({sql_revenue('l')}), 2) AS DOUBLE) AS total_revenue,
         COUNT(DISTINCT l.order_id) AS total_orders, COUNT(*) AS total_items_sold
  FROM order_lines l JOIN latest_orders o ON l.order_id = o.order_id
  WHERE o.purchased_at IS NOT NULL GROUP BY 1, 2)
SELECT year, CAST(dense_rank() OVER (PARTITION BY year ORDER BY total_revenue DESC NULLS LAST, total_orders DESC) AS INTEGER) AS rank,
       seller_id, total_revenue, total_orders, total_items_sold
FROM t
"""

SELLER_REVENUE_SHARE_SQL = f"""
SELECT seller_id, CAST(ROUND(SUM({sql_revenue()}), 2) AS DOUBLE) AS revenue,
       CAST(SUM({sql_revenue()}) AS DOUBLE) / (SELECT CAST(SUM({sql_revenue()}) AS DOUBLE) FROM order_lines) AS share
FROM order_lines GROUP BY seller_id
"""

_SELLER_MONTHS_SQL = f"""{SQL_LATEST_ORDERS},
sm AS (SELECT l.seller_id, CAST(date_trunc('month', o.purchased_at) AS DATE) AS month,
              SUM({sql_revenue('l')}) AS revenue
       FROM order_lines l JOIN latest_orders o ON l.order_id = o.order_id
       WHERE o.purchased_at IS NOT NULL GROUP BY 1, 2)"""

SELLER_CUMULATIVE_REVENUE_SQL = f"""
WITH {_SELLER_MONTHS_SQL}
SELECT seller_id, month, CAST(ROUND(revenue, 2) AS DOUBLE) AS month_revenue,
       CAST(ROUND(SUM(revenue) OVER (PARTITION BY seller_id ORDER BY month
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 2) AS DOUBLE) AS cumulative_revenue
FROM sm
"""

MONTHLY_SELLER_GROWTH_SQL = f"""
WITH {_SELLER_MONTHS_SQL}
SELECT a.seller_id, a.month, CAST(ROUND(a.revenue, 2) AS DOUBLE) AS revenue,
       CAST(ROUND(b.revenue, 2) AS DOUBLE) AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (CAST(ROUND(a.revenue, 2) AS DOUBLE) - CAST(ROUND(b.revenue, 2) AS DOUBLE))
                                      / CAST(ROUND(b.revenue, 2) AS DOUBLE) END AS growth
FROM sm a LEFT JOIN sm b
  ON a.seller_id = b.seller_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)
"""

SELLER_REVIEW_SCORES_SQL = f"""
WITH r AS (SELECT order_id, SUM(s) AS ss, COUNT(*) AS sc
           FROM (SELECT order_id, {sql_valid_score('score')} AS s FROM order_reviews) WHERE s IS NOT NULL
           GROUP BY order_id)
SELECT l.seller_id, COUNT(*) AS lines, CAST(COALESCE(SUM(r.sc), 0) AS BIGINT) AS review_pairs,
       {sql_rounded_mean('SUM(r.ss)', 'COALESCE(SUM(r.sc), 0)', 4)} AS avg_score
FROM order_lines l LEFT JOIN r ON l.order_id = r.order_id
GROUP BY l.seller_id
"""

TOP_SELLERS_PER_COUNTRY_SQL = f"""
WITH {SQL_LATEST_ORDERS},
codes AS (SELECT DISTINCT customer_trx_id, UPPER(TRIM(country_code)) AS country_code
          FROM customer_list WHERE customer_trx_id IS NOT NULL),
a AS (SELECT k.country_code, l.seller_id, CAST(ROUND(SUM({sql_revenue('l')}), 2) AS DOUBLE) AS revenue,
             COUNT(*) AS items
      FROM order_lines l JOIN latest_orders o ON l.order_id = o.order_id
      JOIN codes k ON o.customer_trx_id = k.customer_trx_id
      GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY country_code ORDER BY revenue DESC NULLS LAST, seller_id) AS position
      FROM a)
SELECT country_code, CAST(position AS INTEGER) AS position, seller_id, revenue, items
FROM r WHERE position <= 3 ORDER BY country_code, position
"""

SELLER_CATEGORY_MIX_SQL = f"""
WITH m AS (
  SELECT l.seller_id, COALESCE(c.category, 'Unknown') AS category, COUNT(*) AS lines,
         SUM({sql_revenue('l')}) AS revenue
  FROM order_lines l LEFT JOIN product_catalog c ON l.product_id = c.product_id
  GROUP BY 1, 2)
SELECT seller_id, category, lines, CAST(ROUND(revenue, 2) AS DOUBLE) AS revenue,
       CASE WHEN SUM(revenue) OVER (PARTITION BY seller_id) <> 0
            THEN CAST(revenue AS DOUBLE) / CAST(SUM(revenue) OVER (PARTITION BY seller_id) AS DOUBLE) END AS share
FROM m
"""

SELLER_SCORECARD_SQL = f"""
WITH {SQL_LATEST_ORDERS},
r AS (SELECT order_id, SUM(s) AS total, COUNT(s) AS n
      FROM (SELECT order_id, {sql_valid_score('score')} AS s FROM order_reviews) WHERE s IS NOT NULL GROUP BY order_id)
SELECT l.seller_id, COUNT(*) AS lines, COUNT(DISTINCT l.order_id) AS orders,
       CAST(ROUND(SUM({sql_revenue('l')}), 2) AS DOUBLE) AS revenue,
       COUNT(DISTINCT CASE WHEN lower(trim(o.order_status)) = 'canceled' THEN o.order_id END)
         / nullif(COUNT(DISTINCT o.order_id), 0) AS cancel_rate,
       COUNT(*) FILTER (WHERE o.carrier_at > l.ship_limit_at)
         / nullif(COUNT(*) FILTER (WHERE o.carrier_at IS NOT NULL AND l.ship_limit_at IS NOT NULL), 0) AS late_rate,
       {sql_rounded_mean('SUM(r.total)', 'COALESCE(SUM(r.n), 0)', 4)} AS avg_score
FROM order_lines l LEFT JOIN latest_orders o ON l.order_id = o.order_id LEFT JOIN r ON l.order_id = r.order_id
GROUP BY l.seller_id
"""
