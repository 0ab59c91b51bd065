"""Product performance: units, revenue and item-weighted review scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.money import rounded_mean, rounded_money
from basketry.operators.lookup import with_category
from basketry.operators.ranking import top_k_per_group
from basketry.plans.common import lines_with_revenue, order_review_totals, sql_revenue, sql_rounded_mean, sql_valid_score
from basketry.sources.tables import load_tables



def _report_order() -> list:
    """Units, then rounded revenue (NULL last), then product id for a stable order."""
    return [F.col("quantity_sold").desc(), F.col("total_revenue").desc_nulls_last(),
            F.col("product_id").asc_nulls_last()]


def product_performance(lines: DataFrame, products: DataFrame, reviews: DataFrame,
                        sort: bool = True) -> DataFrame:
    """Per product and catalogue row: units, revenue, mean review score and pair count.

    A product that is listed twice has two rows, also if both name one category.

    Each line pairs with every valid review of its order. Reviews are first
    reduced to a score sum and count per order, so the join adds two numbers
    to each line instead of multiplying lines by reviews, and lines are
    aggregated once. The NULL product gets NULL review columns.
    """
    scored = lines_with_revenue(lines).join(order_review_totals(reviews), "order_id", "left")
    # Reduce lines to one row per product before the catalogue lookup, so the
    # lookup joins products, not lines.
    per_product = scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_units"), F.sum("revenue").alias("_revenue"),
        F.sum("_score_sum").alias("_score_sum"), F.sum("_score_pairs").alias("_pairs"))
    agg = with_category(per_product, products).withColumnRenamed("_units", "quantity_sold")
    known = F.col("product_id").isNotNull()
    pairs = F.coalesce(F.col("_pairs"), F.lit(0))
    result = agg.select(
        "product_id", "category", "quantity_sold", rounded_money("_revenue").alias("total_revenue"),
        F.when(known, rounded_mean("_score_sum", pairs, 4)).alias("avg_review_score"),
        F.when(known, pairs).cast("long").alias("review_count"))
    return result.orderBy(*_report_order()) if sort else result


def top_products_preview(lines: DataFrame, products: DataFrame, reviews: DataFrame, n: int = 50) -> DataFrame:
    """The first ``n`` rows of the product report (a top-k, not a full sort)."""
    return product_performance(lines, products, reviews, sort=False) \
        .orderBy(*_report_order()).limit(n)


def top_product(lines: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """The best-selling product: the first row of the product report."""
    return top_products_preview(lines, products, reviews, n=1)


def top_products_per_category(lines: DataFrame, products: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` best-selling products of each category by units, then revenue."""
    per_product = (lines_with_revenue(lines).groupBy("product_id")
                   .agg(F.count(F.lit(1)).alias("_units"), F.sum("revenue").alias("_revenue")))
    agg = (with_category(per_product, products).groupBy("category", "product_id")
           .agg(F.sum("_units").alias("quantity"), F.sum("_revenue").alias("_revenue"))
           .withColumn("revenue", rounded_money("_revenue")))
    top = top_k_per_group(agg, ["category"],
                          [F.col("quantity").desc(), F.col("revenue").desc_nulls_last(),
                           F.col("product_id").asc_nulls_last()], k)
    return (top.select("category", F.col("position").cast("int"), "product_id", "quantity", "revenue"))


def category_review_scores(lines: DataFrame, products: DataFrame, reviews: DataFrame) -> DataFrame:
    """Item-weighted mean review score per category, weighted as the product report is.

    Each line pairs with every valid review of its order; lines are reduced
    per product before the catalogue lookup, and a product listed under
    several catalogue rows counts once per row.
    """
    scored = lines.join(order_review_totals(reviews), "order_id", "left")
    per_product = scored.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_lines"), F.sum("_score_sum").alias("_sum"),
        F.sum("_score_pairs").alias("_pairs"))
    agg = (with_category(per_product, products).groupBy("category")
           .agg(F.sum("_lines").alias("lines"), F.sum("_sum").alias("_sum"), F.sum("_pairs").alias("_pairs")))
    pairs = F.coalesce(F.col("_pairs"), F.lit(0)).cast("long")
    return agg.select("category", "lines", pairs.alias("review_pairs"),
                      rounded_mean("_sum", pairs, 4).alias("avg_score"))


# --- jobs over an extract folder -------------------------------------------

def product_performance_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return product_performance(t.lines, t.products, t.reviews)


def top_product_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return top_product(t.lines, t.products, t.reviews)


def top_products_preview_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return top_products_preview(t.lines, t.products, t.reviews)


def category_review_scores_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return category_review_scores(t.lines, t.products, t.reviews)


def top_products_per_category_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return top_products_per_category(t.lines, t.products)


# --- statements of the same results for DuckDB -----------------------------

PRODUCT_PERFORMANCE_SQL = f"""
WITH r AS (SELECT order_id, SUM(s) AS ss, COUNT(*) AS sc
           FROM (SELECT order_id, {sql_valid_score('score')} AS s FROM order_reviews) WHERE s IS NOT NULL
           GROUP BY order_id),
x AS (SELECT l.product_id, COUNT(*) AS quantity_sold,
             CAST(ROUND(SUM({sql_revenue('l')}), 2) AS DOUBLE) AS total_revenue,
             CASE WHEN l.product_id IS NOT NULL
                  THEN {sql_rounded_mean('SUM(r.ss)', 'COALESCE(SUM(r.sc), 0)', 4)} END AS avg_review_score,
             CASE WHEN l.product_id IS NOT NULL THEN CAST(COALESCE(SUM(r.sc), 0) AS BIGINT) END AS review_count
      FROM order_lines l LEFT JOIN r ON l.order_id = r.order_id GROUP BY l.product_id)
SELECT x.product_id, COALESCE(c.category, 'Unknown') AS category, quantity_sold, total_revenue,
       avg_review_score, review_count
FROM x LEFT JOIN product_catalog c ON x.product_id = c.product_id
ORDER BY quantity_sold DESC, total_revenue DESC NULLS LAST, x.product_id NULLS LAST
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH a AS (
  SELECT COALESCE(c.category, 'Unknown') AS category, l.product_id, COUNT(*) AS quantity,
         CAST(ROUND(SUM({sql_revenue('l')}), 2) AS DOUBLE) AS revenue
  FROM order_lines l LEFT JOIN product_catalog c ON l.product_id = c.product_id
  GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY category
                                   ORDER BY quantity DESC, revenue DESC NULLS LAST, product_id NULLS LAST) AS position
      FROM a)
SELECT category, CAST(position AS INTEGER) AS position, product_id, quantity, revenue
FROM r WHERE position <= 5 ORDER BY category, position
"""

CATEGORY_REVIEW_SCORES_SQL = f"""
WITH r AS (SELECT order_id, SUM(s) AS ss, COUNT(*) AS sc
           FROM (SELECT order_id, {sql_valid_score('score')} AS s FROM order_reviews) WHERE s IS NOT NULL
           GROUP BY order_id)
SELECT COALESCE(c.category, 'Unknown') AS category, COUNT(*) AS lines,
       CAST(COALESCE(SUM(r.sc), 0) AS BIGINT) AS review_pairs,
       {sql_rounded_mean('SUM(r.ss)', 'COALESCE(SUM(r.sc), 0)', 4)} AS avg_score
FROM order_lines l LEFT JOIN r ON l.order_id = r.order_id
LEFT JOIN product_catalog c ON l.product_id = c.product_id
GROUP BY 1
"""
