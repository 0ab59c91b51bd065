"""Order history and book, consistent tables, erasure, promises and daily figures against values worked out by hand.

All shop data here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random

from basketry.plans import consistent, order_history
from basketry.plans.daily_orders import daily_order_alerts, order_backlog_by_day
from basketry.plans.erasure import erase_inactive_customers
from basketry.plans.promise import delivery_promise
from basketry.sources import schemas as S
from basketry.sources.runs import new_run, newest_run
from basketry.sources.tables import ShopTables
from basketry.streaming.order_book import stream_order_book
from tests.fixtures import day, make_tables, ts


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple((v is None, str(v)) for v in r))


def order_rows(spark, *states):
    """States of (order, transaction, status, purchased, carrier, delivered, estimated, updated)."""
    return spark.createDataFrame(
        [(o, t, s, ts(p), None, ts(c), ts(d), ts(e), ts(u)) for o, t, s, p, c, d, e, u in states], S.ORDERS_SCHEMA)


def stored(spark, run, tables=S.TABLE_NAMES):
    return ShopTables(*(spark.read.schema(S.SCHEMAS[name]).parquet(f"{run}/{name}") for name in tables))


def test_history_does_not_depend_on_batches(spark, scratch):
    states = [("o", "t", status, "2024-01-01 00:00", None, None, None, at) for status, at in (
        ("created", "2024-01-01 00:00"), ("shipped", "2024-01-02 00:00"), ("created", "2024-01-03 00:00"),
        ("created", "2024-01-04 00:00"))]
    # The late state stands between two equal ones, so the second becomes a state of its own.
    early = order_history.extend_history(spark, order_rows(spark, states[0], states[2], states[3]), f"{scratch}/a")
    assert [(r.version, r.order_status, r.valid_to) for r in early.collect()] == [(1, "created", None)]
    late = order_history.extend_history(spark, order_rows(spark, states[1]), f"{scratch}/a")
    want = [("o", 1, "created", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)),
            ("o", 2, "shipped", dt.datetime(2024, 1, 2), dt.datetime(2024, 1, 3)), ("o", 3, "created", dt.datetime(2024, 1, 3), None)]
    columns = ("order_id", "version", "order_status", "valid_from", "valid_to")
    assert rows(late.select(*columns)) == want
    again = order_history.extend_history(spark, order_rows(spark, *random.Random(1).sample(states, 4)), f"{scratch}/a")
    assert rows(again.select(*columns)) == want


def test_failed_runs_are_not_read(spark, scratch):
    assert newest_run(spark, f"{scratch}/runs", "last") is None
    first = new_run(spark, f"{scratch}/runs")
    spark.range(1).write.parquet(f"{first}/last")
    broken = new_run(spark, f"{scratch}/runs")
    spark.range(1).write.parquet(f"{broken}/other")
    assert newest_run(spark, f"{scratch}/runs", "last") == first
    assert new_run(spark, f"{scratch}/runs") not in (first, broken)


def test_consistent_tables_set_rows_aside_and_stay_the_same(spark, scratch):
    shop = make_tables(spark)
    doubled = ShopTables(shop.orders, shop.customers.unionByName(shop.customers), shop.lines, shop.products, shop.reviews)
    got = {r[0]: r[1:] for r in rows(consistent.build_consistent_tables(spark, doubled, f"{scratch}/c"))}
    # o4 names an unknown transaction, o2's second line an unknown product, r7 an unknown order.
    assert got == {S.CUSTOMERS: (8, 2, 3, 0, 3), S.PRODUCTS: (3, 0, 0, 0, 3), S.ORDERS: (5, 0, 1, 1, 3), S.LINES: (6, 0, 0, 1, 5),
                   S.REVIEWS: (7, 0, 0, 1, 6)}
    run = newest_run(spark, f"{scratch}/c", "summary")
    assert rows(spark.read.parquet(f"{run}/set_aside/{S.ORDERS}").select("order_id", "order_status", "outcome")) == [
        ("o1", "shipped", "repeated"), ("o4", "delivered", "broken_reference")]
    again = consistent.build_consistent_tables(spark, stored(spark, run), f"{scratch}/c")
    assert all(r.rows_in == r.kept for r in again.collect())


def test_rows_are_judged_without_uncompressed_copies(spark, monkeypatch):
    table = spark.createDataFrame([("a", 1, "x"), ("a", 1, "x"), ("a", 1, "b"), ("b", 1, "x"), ("b", 2, None), ("c", 1, "y"), ("c", None, "x")],
                                  "k string, n int, ref string")
    valid = spark.createDataFrame([("x",), ("b",)], "ref string")

    def checkpoint(*args, **kwargs):
        raise AssertionError("stored uncompressed")

    monkeypatch.setattr(type(table), "checkpoint", checkpoint)
    got = consistent.judged_rows(table, ("k", "n"), {"ref": valid})
    assert sorted(tuple(map(str, r)) for r in got.collect()) == [
        ("a", "1", "b", "kept"), ("a", "1", "x", "repeated"), ("a", "1", "x", "repeated"), ("b", "1", "x", "kept"),
        ("b", "2", "None", "kept"), ("c", "1", "y", "broken_reference"), ("c", "None", "x", "no_key")]


def test_erasure_leaves_no_inactive_subscriber(spark, scratch):
    orders = order_rows(spark, ("o1", "t1", None, "2021-05-01 00:00", None, None, None, "2021-05-01 00:00"),
                        ("o2", "t2", None, "2022-02-28 00:00", None, None, None, "2024-02-29 12:00"),
                        ("o3", "t3", None, None, None, None, None, "2021-05-01 00:00"))
    people = spark.createDataFrame([
        ("t1", "old", day("2020-01-01"), None, "01", "Bonn", "Germany", "DE", 30, "F"),
        ("t2", "buyer", day("2020-01-01"), None, "02", "Rome", "Italy", "IT", None, "M"),
        ("t3", "new", day("2022-02-28"), None, "03", None, None, None, 40, None)], S.CUSTOMERS_SCHEMA)
    reviews = spark.createDataFrame([("r1", "o1", "5", "a", "b", None, None), ("r2", "o2", "5", None, "c", None, None)], S.REVIEWS_SCHEMA)
    shop = make_tables(spark)
    counts = erase_inactive_customers(spark, ShopTables(orders, people, shop.lines, shop.products, reviews), f"{scratch}/e")
    assert {r[1]: r[2:] for r in rows(counts)} == {
        "subscriber_id": (1, 2), "subscribe_date": (1, 2), "first_order_date": (0, 0), "postal_code": (1, 2), "city": (1, 1),
        "age": (1, 1), "gender": (1, 1), "title": (1, 0), "message": (1, 1)}
    run = newest_run(spark, f"{scratch}/e", "summary")
    people, reviews = (spark.read.parquet(f"{run}/{name}") for name in (S.CUSTOMERS, S.REVIEWS))
    assert rows(people)[0] == ("t1", "erased", None, None, None, None, "Germany", "DE", None, None)
    assert rows(reviews)[0] == ("r1", "o1", "5", None, None, None, None)
    again = erase_inactive_customers(spark, ShopTables(orders, people, shop.lines, shop.products, reviews), f"{scratch}/e")
    assert all(r.erased == 0 for r in again.collect())
    assert rows(spark.read.parquet(f"{newest_run(spark, f'{scratch}/e', 'summary')}/{S.CUSTOMERS}")) == rows(people)
    assert len(os.listdir(f"{scratch}/e")) == 2


def test_backlog_counts_open_orders(spark):
    orders = order_rows(
        spark, ("a", None, "delivered", "2024-01-01 10:00", "2024-01-02 09:00", "2024-01-04 01:00", "2024-01-02 00:00", "2024-01-04 01:00"),
        ("b", None, " Canceled", "2024-01-02 10:00", None, None, "2024-01-09 00:00", "2024-01-02 12:00"),
        ("c", None, "shipped", "2024-01-04 10:00", "2024-01-03 00:00", None, None, "2024-01-05 00:00"))
    assert [tuple(r)[1:] for r in order_backlog_by_day(orders).orderBy("day").collect()] == [
        (1, 0, 1, 0, 0), (1, 1, 1, 1, 0), (0, 0, 1, 1, 1), (1, 1, 1, 1, 0), (0, 0, 1, 1, 0)]


def test_alerts_compare_with_the_same_weekday(spark):
    start = dt.datetime(2024, 1, 1)
    sizes = {0: 1, 7: 1, 14: 1, 21: 1, 28: 2, 35: 2, 42: 9, 49: 9, 56: 6, 57: 4}
    orders = spark.createDataFrame(
        [(f"{d}-{i}", "t", None, start + dt.timedelta(days=d), *[None] * 4, start) for d, n in sizes.items() for i in range(n)], S.ORDERS_SCHEMA)
    people = spark.createDataFrame([("t", "s", *[None] * 5, code, None, None) for code in (" de", "DE", None)], S.CUSTOMERS_SCHEMA)
    got = daily_order_alerts(orders, people)
    assert got.count() == 2 * 58
    last = [r for r in rows(got) if r[1] >= dt.date(2024, 2, 26)]
    assert last == [(code, dt.date(2024, 2, 26 + i), n, usual, alert) for code in ("DE", None)
                    for i, n, usual, alert in ((0, 6, 1.5, "high"), (1, 4, 0.0, "high"))]
    assert {r.usual for r in got.where("day < '2024-02-26'").collect()} == {None}


def test_promise_is_kept_for_nineteen_in_twenty(spark):
    start = dt.datetime(2024, 1, 1, 12)
    # A hundred orders of one country take 1 to 100 days; those not settled, or updated too late, teach nothing.
    known = [(f"k{n}", "t", None, start, None, None, start + dt.timedelta(days=n), None, start + dt.timedelta(days=n)) for n in range(1, 101)]
    young = [(f"y{n}", "t", None, dt.datetime(2024, 6, 1), None, None, dt.datetime(2024, 6, 2), None, dt.datetime(2024, 6, 2)) for n in range(99)]
    late = [(f"l{n}", "t", None, start, None, None, start, None, dt.datetime(2024, 7, 2)) for n in range(99)]
    asked = [("a", "u", None, dt.datetime(2024, 7, 1), None, None, dt.datetime(2024, 7, 9, 1), None, dt.datetime(2024, 7, 9)),
             ("b", None, None, dt.datetime(2024, 7, 2), None, None, None, None, dt.datetime(2024, 7, 9))]
    people = spark.createDataFrame([(t, "s", *[None] * 5, "DE", None, None) for t in ("t", "t", "u")], S.CUSTOMERS_SCHEMA)
    orders = spark.createDataFrame(known + young + late + asked, S.ORDERS_SCHEMA)
    assert rows(delivery_promise(orders, people)) == [("a", 95, 8), ("b", 95, None)]
    assert rows(delivery_promise(spark.createDataFrame(asked, S.ORDERS_SCHEMA), people)) == [("a", None, 8), ("b", None, None)]


def test_order_book_takes_news_from_all_streams(spark, scratch):
    shop = make_tables(spark)
    landings = {name: f"{scratch}/{name}" for name in (S.ORDERS, S.LINES, S.REVIEWS)}

    def arrive(orders, lines, reviews):
        for name, table in zip(landings, (orders, lines, reviews)):
            table.write.mode("append").parquet(landings[name])
        return rows(stream_order_book(spark, landings, f"{scratch}/out", f"{scratch}/checkpoint"))

    first = arrive(shop.orders.where("order_status = 'shipped'"), shop.lines, shop.reviews.where("order_id = 'o9'"))
    assert first == [("o1", "shipped", dt.datetime(2024, 1, 5, 10), 2, 22.0, 0, None), ("o2", None, None, 2, 22.0, 0, None),
                     ("o3", None, None, 2, 9.0, 0, None), ("o9", None, None, 0, None, 0, None)]
    last = arrive(shop.orders.where("order_status <> 'shipped'"), shop.lines.where("order_id = 'o3'"), shop.reviews.where("order_id <> 'o9'"))
    assert last == [("o1", "delivered", dt.datetime(2024, 1, 5, 10), 2, 22.0, 2, 3), ("o2", "canceled", dt.datetime(2024, 2, 1), 2, 22.0, 0, None),
                    ("o3", "delivered", dt.datetime(2023, 12, 31, 23, 59), 4, 18.0, 1, 1), ("o4", "delivered", None, 0, None, 0, None),
                    ("o9", None, None, 0, None, 0, None)]
