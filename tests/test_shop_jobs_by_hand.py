"""Customer, sales, import and overdue jobs against values worked out by hand.

All shop data here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
from collections import Counter, defaultdict
import random

import pytest

from basketry.operators.latest import first_match
from basketry.plans import orders, reviews, sales_mart, sellers
from basketry.plans.customer_master import customer_master
from basketry.plans.delivery import approval_lag_stats
from basketry.plans.raw_import import import_raw_files
from basketry.plans.recommendations import partner_products, product_recommendations
from basketry.sources import schemas as S
from basketry.streaming.overdue import stream_overdue_orders
from tests.fixtures import day, make_tables, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def order_rows(spark, *states):
    """States of (order, transaction, status, purchased, approved, delivered, estimated, updated)."""
    return spark.createDataFrame(
        [(o, c, s, ts(p), ts(a), None, ts(d), ts(e), ts(u)) for o, c, s, p, a, d, e, u in states], S.ORDERS_SCHEMA)


def line_rows(spark, baskets):
    return spark.createDataFrame([(o, i, p, "v", None, 1.0, 0.0) for o, products in baskets.items()
                                  for i, p in enumerate(products)], S.LINES_SCHEMA)


def customer_rows(spark, *links):
    return spark.createDataFrame([(t, s, *[None] * 8) for t, s in links], S.CUSTOMERS_SCHEMA)


def test_recommendations_add_up_strengths_and_leave_out_what_is_bought(spark):
    lines = line_rows(spark, {"o1": ["a", "b", "b"], "o2": ["a", "b", "c"], "o3": ["c", "d"], "o4": ["a", None]})
    bought = order_rows(spark, *[(o, t, None, None, None, None, None, None)
                                 for o, t in (("o3", "t3"), ("o4", "t4"), ("o4", "t4"), ("o1", None))])
    people = customer_rows(spark, ("t3", "s3"), ("t3", "s3"), ("t4", "s4"), (None, "s5"))
    assert rows(product_recommendations(people, bought, lines)) == [
        ("s3", 1, "a", 1), ("s3", 2, "b", 1), ("s4", 1, "b", 2), ("s4", 2, "c", 1)]


def test_partners_of_large_orders_match_counting_all_pairs(spark):
    rnd = random.Random(1)
    baskets = {f"o{i}": rnd.sample([f"p{n:02}" for n in range(40)], rnd.choice([1, 2, 5, 25])) for i in range(25)}
    together = defaultdict(Counter)
    for products in baskets.values():
        for p in products:
            together[p].update(set(products) - {p})
    want = {(p, q, n) for p, found in together.items() for q, n in sorted(found.items(), key=lambda x: (-x[1], x[0]))[:4]}
    assert set(rows(partner_products(line_rows(spark, baskets), partners=4))) == want


def test_sales_mart_keeps_every_line_once(spark, scratch):
    shop = make_tables(spark)
    for _ in range(2):
        mart = sales_mart.store_sales_mart(spark, shop, f"{scratch}/mart")
    assert mart.count() == shop.lines.count()
    first = next(r for r in mart.collect() if (r.order_id, r.item_no) == ("o1", 2))
    assert tuple(first)[3:] == ("v1", 11.0, "delivered", dt.datetime(2024, 1, 5, 10), -2, "s1", "DE", "Toys", 4.0)
    months = sorted(f for f in os.listdir(f"{scratch}/mart") if f.startswith("purchase_month"))
    assert months == ["purchase_month=2023-12-01", "purchase_month=2024-01-01", "purchase_month=2024-02-01"]


def test_first_match_puts_nulls_last(spark):
    table = spark.createDataFrame([("k", None, 1), ("k", "b", 9), ("k", "b", None), ("k", "c", 0), (None, "a", 0)],
                                  "key string, x string, y int")
    assert rows(first_match(table, "key")) == [("k", "b", 9)]


def test_customer_master_takes_the_majority(spark):
    people = spark.createDataFrame([
        ("t1", "s", day("2024-02-01"), None, " 01 ", "Rome", None, "it", 30, "F"),
        ("t1", "s", day("2024-01-01"), day("2024-03-01"), "01", "Bonn", None, "IT ", 9, "female"),
        ("t2", "s", None, day("2024-04-01"), "02", "", None, "DE", 100, " "),
        (None, "e", None, None, None, " ", None, None, 17, None),
    ], S.CUSTOMERS_SCHEMA)
    assert rows(customer_master(people)) == [
        ("e", None, None, None, None, None, None, None, 0, 0),
        ("s", "01", "Bonn", "IT", 30, "female", dt.date(2024, 1, 1), dt.date(2024, 3, 1), 2, 4)]


def test_complaint_words_split_by_letters_digits_and_marks(spark):
    messages = [("1", "Größe FALSCH, größe falsch!"), ("2.5", "falsch_n2 été"), ("5", "gut"), ("5", None), ("x", "nie"),
                ("4", "größe")]
    table = spark.createDataFrame([("r", "o", s, None, m, None, None) for s, m in messages], S.REVIEWS_SCHEMA)
    got = {r[0]: r[1:] for r in rows(reviews.complaint_words(table))}
    assert got == {"größe": (2, 1, 0.5, 1.0), "falsch": (2, 2, 1.0, 2.0), "n2": (1, 1, 1.0, 2.0),
                   "été": (1, 1, 1.0, 2.0), "gut": (1, 0, 0.0, 0.0)}
    happy = reviews.complaint_words(table.where("score = '5'"))
    assert rows(happy) == [("gut", 1, 0, 0.0, None)]


def test_seller_scorecard(spark):
    shop = make_tables(spark)
    got = {r[0]: r[1:] for r in rows(sellers.seller_scorecard(shop.orders, shop.lines, shop.reviews))}
    assert got == {"v1": (2, 1, 22.0, 0.0, 0.5, 4.0), "v2": (1, 1, 22.0, 1.0, None, None), "v3": (1, 1, None, 1.0, None, None),
                   "v4": (2, 1, 9.0, 0.0, 0.0, 1.0)}


def test_country_mix_counts_an_order_once_in_its_month(spark):
    bought = order_rows(spark, *[(o, t, None, "2024-01-05 10:00", None, None, None, "2024-01-06 10:00")
                                 for o, t in (("o1", "t1"), ("o1", "t1"), ("o2", "t2"), ("o3", "t9"))])
    people = spark.createDataFrame([(t, "s", *[None] * 5, code, None, None) for t, code in
                                    (("t1", "de"), ("t1", "DE "), ("t1", "FR"), ("t2", None))], S.CUSTOMERS_SCHEMA)
    assert rows(orders.country_mix_by_month(bought, people)) == [
        (2024, 1, "DE", 1, 2, 0.5), (2024, 1, "FR", 1, 2, 0.5), (2024, 1, None, 1, 2, 0.5)]


def test_approval_lags_keep_seconds(spark):
    start = dt.datetime(2024, 1, 5, 10)
    lags = (-30, 90, 0)
    states = spark.createDataFrame([(f"o{i}", None, None, start, start + dt.timedelta(seconds=s), None, None, None, start)
                                    for i, s in enumerate(lags)], S.ORDERS_SCHEMA)
    assert rows(approval_lag_stats(states)) == [(2024, 1, 3, pytest.approx(1 / 3), 1, 1)]


RAW_FILES = {
    S.ORDERS: "Customer_Trx_ID;﻿Order_ID ;Order_Status;Order_Purchase_Timestamp;Order_Approved_At;Order_Delivered_Carrier_Date;"
              "Order_Delivered_Customer_Date;Order_Estimated_Delivery_Date\nt1;o1; shipped ;2024-05-06 07:08;;;;2024-05-20 00:00\n",
    S.CUSTOMERS: "Customer_Trx_ID;Subscriber_ID;Subscribe_Date;First_Order_Date;Customer_Postal_Code;Customer_City;Customer_Country;"
                 "Customer_Country_Code;Age;Gender\nt1;s1;2024-01-01;;00501;\"\";Spain;ES;30;F\n",
    S.LINES: "Order_ID;Order_Item_ID;Product_ID;Seller_ID;Shipping_Limit_Date;Price;Freight_Value\no1;1;p1;v1;;9.99;junk\n",
    S.PRODUCTS: "Product_ID;Product_Category_Name;Product_Weight_Gr;Product_Length_Cm;Product_Height_Cm;Product_Width_Cm\n",
    S.REVIEWS: "Review_ID;Order_ID;Review_Score;Review_Comment_Title_En;Review_Comment_Message_En;Review_Creation_Date;"
               "Review_Answer_Timestamp\nr1;o1;4.5;\"a \"\"b\"\"; c\";\"one\r\ntwo\n\nthree \";2024-05-21 00:00;never\n",
}


def write_raw_files(folder, files):
    for name, text in files.items():
        os.makedirs(f"{folder}/{name}", exist_ok=True)
        with open(f"{folder}/{name}/part.csv", "w", encoding="utf-8", newline="") as f:
            f.write(text)


def test_raw_files_become_typed_tables(spark, scratch):
    write_raw_files(f"{scratch}/raw", RAW_FILES)
    for _ in range(2):
        facts = {(r.dataset, r.column_name): tuple(r)[1:2] + tuple(r)[3:]
                 for r in import_raw_files(spark, f"{scratch}/raw", f"{scratch}/typed").collect()}
    assert len(facts) == 8 + 10 + 7 + 6 + 7
    assert facts[S.ORDERS, "order_id"] == ("Order_ID", 1, 0, 1)
    assert facts[S.LINES, "freight"] == ("Freight_Value", 1, 1, 0)
    assert facts[S.PRODUCTS, "width_cm"] == ("Product_Width_Cm", 0, 0, 0)
    review = spark.read.parquet(f"{scratch}/typed/{S.REVIEWS}").collect()
    assert [tuple(r)[2:] for r in review] == [(4, 'a "b"; c', "one\r\ntwo\n\nthree ", dt.datetime(2024, 5, 21), None)]
    person = spark.read.parquet(f"{scratch}/typed/{S.CUSTOMERS}").first()
    assert (person.postal_code, person.city, person.first_order_date) == ("00501", "", None)
    assert spark.read.parquet(f"{scratch}/typed/{S.ORDERS}").first().order_status == " shipped "


def test_raw_import_fails_without_a_column(spark, scratch):
    write_raw_files(f"{scratch}/raw", RAW_FILES | {S.LINES: RAW_FILES[S.LINES].replace("Price;", "Prices;")})
    with pytest.raises(ValueError, match="price"):
        import_raw_files(spark, f"{scratch}/raw", f"{scratch}/typed")
    assert not os.path.exists(f"{scratch}/typed")


def test_overdue_orders_come_and_go(spark, scratch):
    landing, out, progress = (f"{scratch}/{x}" for x in ("landing", "out", "progress"))

    def after(*states):
        order_rows(spark, *[(o, "t", s, None, None, d, e, u) for o, s, d, e, u in states]).write.mode("append").parquet(landing)
        return [r[::3] for r in rows(stream_overdue_orders(spark, landing, out, progress))]

    due = "2024-01-10 00:00"
    assert after(("a", "shipped", None, due, "2024-01-05 00:00"), ("b", None, None, due, "2024-01-06 00:00")) == []
    # Another order moves today past the day promised for both.
    assert after(("c", "created", None, "2024-02-01 00:00", "2024-01-12 09:00")) == [("a", 2), ("b", 2)]
    assert after(("a", "shipped", "2024-01-12 10:00", due, "2024-01-12 11:00"), ("b", " Canceled", None, due, "2024-01-12 11:00"),
                 ("d", "approved", None, due, "2024-01-01 00:00")) == [("d", 2)]
    # An old state of a delivered order arrives late and doesn't bring it back.
    assert after(("a", "approved", None, due, "2024-01-04 00:00")) == [("d", 2)]
