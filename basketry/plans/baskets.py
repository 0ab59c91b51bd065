"""Market-basket analysis: co-purchased pairs, frequent itemsets, product components."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.components import connected_components
from basketry.sources.tables import read_table
from basketry.sources.workspace import ensure_checkpoint_dir


def basket_items(lines: DataFrame) -> DataFrame:
    """Distinct (order, product) pairs; NULL ids are ignored."""
    return (lines.where(F.col("order_id").isNotNull() & F.col("product_id").isNotNull())
            .select("order_id", "product_id").distinct())


def copurchase_pairs(lines: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different products bought together in >= ``min_orders`` orders.

    A pair cannot be in more orders than either of its products, so products
    found in fewer than ``min_orders`` orders are dropped first (the Apriori
    bound, which prunes exactly). The rest is written once and joined with
    itself on the order; adaptive execution splits the tasks of large baskets.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    items = basket_items(lines)
    frequent = (items.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") >= min_orders).select("product_id"))
    kept = items.join(frequent, "product_id", "left_semi").checkpoint()
    first = kept.select("order_id", F.col("product_id").alias("product_a"))
    second = kept.select("order_id", F.col("product_id").alias("product_b"))
    return (first.join(second, "order_id").where(F.col("product_a") < F.col("product_b"))
            .groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))
            .where(F.col("orders") >= min_orders))


def frequent_itemsets(lines: DataFrame, min_orders: int = 20) -> DataFrame:
    """Every product set contained in at least ``min_orders`` baskets.

    Uses Spark ML's parallel FP-growth. Its threshold is a fraction of the
    basket count, so the count is taken first (one small job) and the
    fraction set half an order below ``min_orders``; the exact integer test
    is then applied to the counted itemsets.
    """
    from pyspark.ml.fpm import FPGrowth

    baskets = basket_items(lines).groupBy("order_id").agg(F.collect_list("product_id").alias("items"))
    n = baskets.count()
    if n == 0:
        return lines.sparkSession.createDataFrame([], "items array<string>, size int, orders bigint")
    support = max(min_orders - 0.5, 0.5) / n
    model = FPGrowth(itemsCol="items", minSupport=min(support, 1.0), minConfidence=1.0).fit(baskets)
    return (model.freqItemsets.where(F.col("freq") >= min_orders)
            .select(F.array_sort("items").alias("items"), F.size("items").cast("int").alias("size"),
                    F.col("freq").cast("long").alias("orders")))


def product_copurchase_components(lines: DataFrame) -> DataFrame:
    """Connected components of products linked by appearing in one order.

    Each order links its products to the order's smallest product id (a
    star), which connects exactly the same products as linking every pair,
    with one edge per product instead of one per pair.
    """
    items = basket_items(lines)
    hub = items.groupBy("order_id").agg(F.min("product_id").alias("_hub"))
    edges = (items.join(hub, "order_id")
             .select(F.col("_hub").alias("src"), F.col("product_id").alias("dst"))
             .where(F.col("src") != F.col("dst")).distinct())
    nodes = items.select(F.col("product_id").alias("id")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return (labels.join(sizes, "component")
            .select(F.col("id").alias("product_id"), "component", "component_size"))


# --- jobs over an extract folder -------------------------------------------

def copurchase_pairs_report(spark: SparkSession, folder: str) -> DataFrame:
    return copurchase_pairs(read_table(spark, folder, "order_lines"))


def frequent_itemsets_report(spark: SparkSession, folder: str) -> DataFrame:
    return frequent_itemsets(read_table(spark, folder, "order_lines"))


def product_copurchase_components_report(spark: SparkSession, folder: str) -> DataFrame:
    return product_copurchase_components(read_table(spark, folder, "order_lines"))


# --- statements of the same results for DuckDB -----------------------------

COPURCHASE_PAIRS_SQL = """
WITH i AS (SELECT DISTINCT order_id, product_id FROM order_lines
           WHERE order_id IS NOT NULL AND product_id IS NOT NULL)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders
FROM i a JOIN i b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY 1, 2 HAVING COUNT(*) >= 2
"""
