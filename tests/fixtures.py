"""A hand-sized shop, small enough to work out every report by hand.

All ids, names and values are made up for the tests. It holds the awkward
cases: an order re-sent in two states, an order without a customer, a NULL
transaction id, a junk purchase time, a repeated catalogue row, a NULL
product, NULL freight, and review scores that are NULL, junk, out of range
or written with decimals and spaces.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

from basketry.sources import schemas as S
from basketry.sources.tables import ShopTables


def ts(text: str | None):
    return None if text is None else dt.datetime.strptime(text, "%Y-%m-%d %H:%M")


def day(text: str | None):
    return None if text is None else dt.date.fromisoformat(text)


ORDERS = [
    # order_id, customer_trx_id, status, purchased, approved, carrier, delivered, estimated, updated
    ("o1", "t1", "delivered", "2024-01-05 10:00", "2024-01-05 11:00", "2024-01-07 10:00", "2024-01-10 09:00", "2024-01-12 00:00", "2024-01-10 09:00"),
    ("o1", "t1", "shipped", "2024-01-05 10:00", "2024-01-05 11:00", "2024-01-07 10:00", None, "2024-01-12 00:00", "2024-01-07 10:00"),
    ("o2", "t2", "canceled", "2024-02-01 00:00", None, None, None, None, "2024-02-01 00:00"),
    ("o3", "t3", " DELIVERED", "2023-12-31 23:59", "2023-12-31 23:00", "2024-01-02 00:00", "2024-01-20 12:00", "2024-01-15 00:00", "2024-01-20 12:00"),
    ("o4", "t9", "delivered", None, None, None, None, None, "2024-03-01 00:00"),
]

CUSTOMERS = [
    # customer_trx_id, subscriber_id, subscribe_date, first_order_date, postal, city, country, code, age, gender
    ("t1", "s1", "2023-01-01", "2024-01-05", "00501", "Berlin", "Germany", "DE", 30, "F"),
    ("t2", "s2", "2023-02-01", "2024-02-02", "75001", "Paris", "France", "FR", 70, None),
    ("t3", "s1", "2023-01-01", "2023-12-31", "00501", "Berlin", "Germany", "de ", 30, "female "),
    (None, "s3", "2023-03-01", None, "28001", "Madrid", "Spain", "ES", 999, "M"),
]

LINES = [
    # order_id, item_no, product_id, seller_id, ship_limit_at, price, freight
    ("o1", 1, "p1", "v1", "2024-01-06 10:00", 10.00, 1.00),
    ("o1", 2, "p1", "v1", "2024-01-07 10:00", 10.00, 1.00),
    ("o2", 1, "p2", "v2", "2024-02-03 00:00", 20.00, 2.00),
    ("o2", 2, "p9", "v3", "2024-02-03 00:00", 5.00, None),
    ("o3", 1, "p1", "v4", "2024-01-03 00:00", 7.00, 0.50),
    ("o3", 2, None, "v4", "2024-01-03 00:00", 1.25, 0.25),
]

PRODUCTS = [
    ("p1", "Toys", 100.0, 10.0, 10.0, 10.0),
    ("p2", "#N/A", None, 1.0, 2.0, 3.0),
    ("p3", None, 50.0, None, 1.0, 1.0),
]

REVIEWS = [
    # review_id, order_id, score, title, message, created_at, answered_at
    ("r1", "o1", "5", None, "fine", "2024-01-11 00:00", "2024-01-11 06:00"),
    ("r2", "o1", " 3 ", "meh", "ok;\n\"quoted\"", "2024-01-11 00:00", "2024-01-12 00:00:30"),
    ("r3", "o3", "1.5", None, None, "2024-01-21 00:00", "2024-01-21 01:00"),
    ("r4", "o2", "9", None, None, "2024-02-02 00:00", None),
    ("r5", "o2", None, None, None, "2024-02-02 00:00", None),
    ("r6", "o2", "oops", None, None, "2024-02-30 03:04", "2024"),
    ("r7", "o9", "4,5", None, "  ", "junk", ""),
]


def make_tables(spark: SparkSession) -> ShopTables:
    orders = [(o, c, s, *[ts(v) for v in rest]) for o, c, s, *rest in ORDERS]
    customers = [(a, b, day(c), day(d), *rest) for a, b, c, d, *rest in CUSTOMERS]
    lines = [(o, i, p, s, ts(t), pr, fr) for o, i, p, s, t, pr, fr in LINES]
    return ShopTables(
        spark.createDataFrame(orders, S.ORDERS_SCHEMA),
        spark.createDataFrame(customers, S.CUSTOMERS_SCHEMA),
        spark.createDataFrame(lines, S.LINES_SCHEMA),
        spark.createDataFrame(PRODUCTS, S.PRODUCTS_SCHEMA),
        spark.createDataFrame(REVIEWS, S.REVIEWS_SCHEMA),
    )
