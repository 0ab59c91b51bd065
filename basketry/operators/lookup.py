"""Dimension lookups shared by the sales reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.labels import category_or_unknown


def with_category(lines: DataFrame, products: DataFrame, key: str = "product_id",
                  name: str = "category") -> DataFrame:
    """Attach the catalogue category of each line's product.

    A left join: every matching catalogue row counts (a product listed twice
    repeats its lines), and a NULL or unmatched product gets 'Unknown'. The
    catalogue grows with the shop, so no broadcast is forced; adaptive
    execution broadcasts it when it is small and splits skewed product keys
    when it is not.
    """
    catalogue = products.select(F.col("product_id").alias(key), F.col("category").alias("_category"))
    return (lines.join(catalogue, on=key, how="left")
            .withColumn(name, category_or_unknown("_category"))
            .drop("_category"))


def orders_to_subscribers(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Pair orders with the subscribers of their customer transaction id.

    NULL ids never match; a transaction id listed for several subscribers
    gives the order to each of them (once per distinct subscriber).
    """
    links = (customers.where(F.col("customer_trx_id").isNotNull())
             .select("customer_trx_id", "subscriber_id").distinct())
    return orders.join(links, on="customer_trx_id", how="inner")


def with_weighted_category(df: DataFrame, products: DataFrame, weight: str = "_weight",
                           key: str = "product_id", name: str = "category") -> DataFrame:
    """Attach the category and multiply ``weight`` by the catalogue rows that match.

    Equivalent to :func:`with_category` followed by counting each resulting
    row ``weight`` times, but the catalogue is first reduced to one row per
    (product, category) with its number of copies. A product listed many
    times then adds one row per distinct category instead of one per copy,
    so repeated catalogue rows cannot blow up the join.
    """
    copies = (products.groupBy(F.col("product_id").alias(key), F.col("category").alias("_category"))
              .agg(F.count(F.lit(1)).alias("_copies")))
    return (df.join(copies, on=key, how="left")
            .withColumn(name, category_or_unknown("_category"))
            .withColumn(weight, F.col(weight) * F.coalesce(F.col("_copies"), F.lit(1)))
            .drop("_category", "_copies"))
