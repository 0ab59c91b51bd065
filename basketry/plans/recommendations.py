"""Product recommendations from what is ordered together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.lookup import orders_to_subscribers
from basketry.operators.ranking import top_k_per_group
from basketry.plans.baskets import basket_items, copurchase_pairs
from basketry.sources.tables import load_tables
from basketry.sources.workspace import ensure_checkpoint_dir

PARTNERS = 20
RECOMMENDATIONS = 10


def partner_products(lines: DataFrame, partners: int = PARTNERS) -> DataFrame:
    """``product_id``, ``partner`` and ``strength``: the products most often ordered with each product.

    The strength of two products is the number of orders that hold both; ties go to the
    smaller partner id. Pairs of two or more shared orders come from
    :func:`copurchase_pairs`, which only pairs products that are in several orders.
    All other pairs have strength 1, and of those a product needs only the
    smallest ids of each of its orders. So every product of an order meets just its first
    ``partners + 1`` products, and an order of thousands of products stays cheap.
    """
    often = copurchase_pairs(lines, min_orders=2)
    items = basket_items(lines)
    first = top_k_per_group(items, ["order_id"], [F.col("product_id")], partners + 1, "_place")
    once = (items.join(first.select("order_id", F.col("product_id").alias("partner")), "order_id")
            .where(F.col("product_id") != F.col("partner")).select("product_id", "partner", F.lit(1).cast("long").alias("orders")))
    strengths = (often.select(F.col("product_a").alias("product_id"), F.col("product_b").alias("partner"), "orders")
                 .unionAll(often.select("product_b", "product_a", "orders")).unionAll(once)
                 .groupBy("product_id", "partner").agg(F.max("orders").alias("strength")))
    return top_k_per_group(strengths, ["product_id"], [F.desc("strength"), F.asc("partner")], partners).drop("position")


def bought_products(customers: DataFrame, orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Each subscriber with each product on any of their orders, once."""
    owned = orders_to_subscribers(orders.select("order_id", "customer_trx_id").distinct(), customers)
    return owned.join(basket_items(lines), "order_id").select("subscriber_id", "product_id").distinct()


def product_recommendations(customers: DataFrame, orders: DataFrame, lines: DataFrame,
                            per_subscriber: int = RECOMMENDATIONS) -> DataFrame:
    """Up to ``per_subscriber`` products that each subscriber has not bought, best first.

    A product scores the sum of its strengths with the bought products that have it as a
    partner. What is bought goes through the same sums with a mark, so no join is needed to leave it out.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    bought = bought_products(customers, orders, lines).checkpoint()
    wanted = (bought.join(partner_products(lines), "product_id")
              .select("subscriber_id", F.col("partner").alias("product_id"), "strength", F.lit(False).alias("_bought")))
    known = bought.select("subscriber_id", "product_id", F.lit(0).cast("long").alias("strength"), F.lit(True).alias("_bought"))
    scored = (wanted.unionByName(known).groupBy("subscriber_id", "product_id")
              .agg(F.sum("strength").alias("score"), F.max("_bought").alias("_bought")).where(~F.col("_bought")))
    return (top_k_per_group(scored, ["subscriber_id"], [F.desc("score"), F.asc("product_id")], per_subscriber)
            .select("subscriber_id", F.col("position").cast("int").alias("position"), "product_id", "score"))


def product_recommendations_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return product_recommendations(t.customers, t.orders, t.lines)


# The same result for DuckDB.
PRODUCT_RECOMMENDATIONS_SQL = """
WITH items AS (SELECT DISTINCT order_id, product_id FROM order_lines WHERE order_id IS NOT NULL AND product_id IS NOT NULL),
strengths AS (SELECT a.product_id, b.product_id AS partner, COUNT(*) AS strength
              FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
partners AS (SELECT * FROM strengths
             QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY strength DESC, partner) <= 20),
bought AS (SELECT DISTINCT c.subscriber_id, i.product_id
           FROM customer_list c JOIN shop_orders o USING (customer_trx_id) JOIN items i USING (order_id)),
scored AS (SELECT b.subscriber_id, p.partner AS product_id, CAST(SUM(p.strength) AS BIGINT) AS score
           FROM bought b JOIN partners p USING (product_id) GROUP BY ALL)
SELECT subscriber_id,
       CAST(row_number() OVER (PARTITION BY subscriber_id ORDER BY score DESC, product_id) AS INTEGER) AS position,
       product_id, score
FROM scored s WHERE NOT EXISTS (SELECT 1 FROM bought b WHERE b.subscriber_id = s.subscriber_id AND b.product_id = s.product_id)
QUALIFY position <= 10
"""
