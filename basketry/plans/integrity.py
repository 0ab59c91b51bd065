"""Referential checks between the tables: rows whose partner is missing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.latest import latest_orders
from basketry.plans.common import SQL_LATEST_ORDERS
from basketry.sources.tables import load_tables


def orphan_order_lines(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Order lines whose order_id is absent from the orders extract (anti join)."""
    known = orders.select("order_id").distinct()
    return lines.join(known, "order_id", "left_anti").select(*lines.columns)


def orders_without_lines(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Orders (latest state) that have no order line."""
    with_lines = lines.select("order_id").distinct()
    return (latest_orders(orders, ["order_status", "purchased_at"]).join(with_lines, "order_id", "left_anti")
            .select("order_id", "order_status", "purchased_at"))


def orders_without_customer(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Distinct (order, transaction id) pairs whose transaction id has no customer row.

    A NULL transaction id matches nothing, so it is reported too.
    """
    pairs = orders.select("order_id", "customer_trx_id").distinct()
    known = customers.select("customer_trx_id").distinct()
    return pairs.join(known, "customer_trx_id", "left_anti").select("order_id", "customer_trx_id")


def unsold_products(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Catalogue rows whose product never appears on an order line."""
    # Distinct ids are aggregated inside each task before the shuffle, so the
    # anti join moves one row per product, not one per line.
    sold = lines.select("product_id").where(F.col("product_id").isNotNull()).distinct()
    return products.join(sold, "product_id", "left_anti").select("product_id", "category")


def orphan_order_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orphan_order_lines(t.lines, t.orders)


def orders_without_lines_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orders_without_lines(t.orders, t.lines)


def orders_without_customer_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return orders_without_customer(t.orders, t.customers)


def unsold_products_report(spark: SparkSession, folder: str) -> DataFrame:
    t = load_tables(spark, folder)
    return unsold_products(t.products, t.lines)


ORPHAN_ORDER_LINES_SQL = """
SELECT l.* FROM order_lines l
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = l.order_id)
"""

ORDERS_WITHOUT_LINES_SQL = f"""
WITH {SQL_LATEST_ORDERS}
SELECT order_id, order_status, purchased_at FROM latest_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.order_id = o.order_id)
"""

ORDERS_WITHOUT_CUSTOMER_SQL = """
SELECT DISTINCT order_id, customer_trx_id FROM shop_orders o
WHERE NOT EXISTS (SELECT 1 FROM customer_list c WHERE c.customer_trx_id = o.customer_trx_id)
"""

UNSOLD_PRODUCTS_SQL = """
SELECT product_id, category FROM product_catalog p
WHERE NOT EXISTS (SELECT 1 FROM order_lines l WHERE l.product_id = p.product_id)
"""
