"""Writing jobs: CSV round trips, overwrite, typed copies and the order state table."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketry.plans import order_state, orders, publish, sellers
from basketry.sources import csv
from basketry.sources import schemas as S
from basketry.sources.tables import load_csv_tables, load_tables
from tests.conftest import extract, same_bag
from tests.fixtures import make_tables, ts


def test_report_round_trip_keeps_text_exactly(spark, scratch):
    # Made-up values with the characters CSV quoting has to survive.
    rows = [("plain", 1.5), ("  padded  ", None), ("", 2.0), (None, 3.0), ('say "hi", ok', 4.25),
            ("two\nlines;semi", -0.1)]
    df = spark.createDataFrame(rows, "name string, value double")
    path = os.path.join(scratch, "report")
    back = publish.export_report(spark, df, path).collect()
    assert same_bag(back, rows)


def test_writing_twice_leaves_only_the_second(spark, scratch):
    path = os.path.join(scratch, "report")
    csv.write_report(spark.createDataFrame([(1,), (2,), (3,)], "n int"), path)
    csv.write_report(spark.createDataFrame([(9,)], "n int"), path)
    assert [r[0] for r in csv.read_report(spark, path, spark.createDataFrame([], "n int").schema).collect()] == [9]


def test_seller_ranking_survives_export(spark, scratch):
    shop = make_tables(spark)
    report = sellers.seller_ranking(shop.lines)
    back = publish.export_report(spark, report, os.path.join(scratch, "ranking"))
    assert back.dtypes == report.dtypes
    assert same_bag(back.collect(), report.collect())


def test_text_extract_reads_back_by_header(spark, scratch):
    shop = make_tables(spark)
    for name, df in shop.by_name().items():
        # Columns reversed on disk: the reader matches them by header name.
        csv.write_text_table(df.select(*reversed(df.columns)), os.path.join(scratch, name))
    loaded = load_csv_tables(spark, scratch)
    for name, df in shop.by_name().items():
        assert same_bag(getattr(loaded, {"shop_orders": "orders", "customer_list": "customers",
                                         "order_lines": "lines", "product_catalog": "products",
                                         "order_reviews": "reviews"}[name]).collect(), df.collect()), name


def test_header_names_are_cleaned(spark, scratch):
    path = os.path.join(scratch, "bom.csv")
    with open(path, "w", encoding="utf-8") as f:
        f.write("\ufeffOrder_ID ; score\no1;4.5\no2;00501\n")
    df = csv.read_raw_text(spark, path)
    assert df.columns == ["Order_ID", "score"]
    assert [tuple(r) for r in df.collect()] == [("o1", "4.5"), ("o2", "00501")]


def test_ingest_typed_tables_drops_nothing(spark, scratch):
    shop = make_tables(spark)
    got = {r["table_name"]: tuple(r)[1:] for r in publish.ingest_typed_tables(spark, shop, scratch).collect()}
    assert got["order_reviews"] == (7, 7, 6)
    assert all(v[0] == v[1] and v[2] == 0 for k, v in got.items() if k != "order_reviews")
    typed = spark.read.parquet(os.path.join(scratch, "order_reviews"))
    assert dict(typed.dtypes)["score"] == "int"


def test_full_report_run_publishes_nine_reports(spark, scratch):
    shop = make_tables(spark)
    got = dict(tuple(r) for r in publish.full_report_run(spark, shop, scratch).collect())
    assert len(got) == 9 and got["seller_ranking"] == 4 and got["dataset_profile"] == 5
    assert sorted(os.listdir(scratch)) == sorted(got)


def test_published_reports_keep_their_order_over_several_files(spark, scratch):
    shop = load_tables(spark, extract("sf0.001"))
    setting = "spark.sql.adaptive.coalescePartitions.enabled"
    spark.conf.set(setting, "false")
    try:
        publish.full_report_run(spark, shop, scratch)
    finally:
        spark.conf.unset(setting)
    folder = os.path.join(scratch, "orders_by_month")
    parts = sorted(f for f in os.listdir(folder) if f.startswith("part-"))
    assert len(parts) > 1
    published = []
    for part in parts:
        with open(os.path.join(folder, part)) as lines:
            published += [tuple(map(int, line.split(",")[:2])) for line in list(lines)[1:]]
    assert published == [tuple(r)[:2] for r in orders.orders_by_month(shop.orders).collect()]


def test_order_state_upsert_is_idempotent_and_order_free(spark, scratch):
    shop = make_tables(spark)
    feed = shop.orders
    a = os.path.join(scratch, "a")
    order_state.upsert_orders(spark, feed, a)
    once = order_state.current_state(spark, a).collect()
    order_state.upsert_orders(spark, feed.where(F.col("order_id") == "o1"), a)
    assert same_bag(order_state.current_state(spark, a).collect(), once)
    b = os.path.join(scratch, "b")
    for status in ("delivered", "shipped", "canceled", " DELIVERED"):
        order_state.upsert_orders(spark, feed.where(F.col("order_status") == status), b)
    order_state.upsert_orders(spark, feed.where(F.col("order_id") == "o4"), b)
    assert same_bag(order_state.current_state(spark, b).collect(), once)
    assert {r["order_id"]: r["order_status"] for r in once}["o1"] == "delivered"


def test_older_row_never_replaces_state(spark, scratch):
    newer = [("o1", "t", "delivered", None, None, None, ts("2024-01-03 00:00"), None, ts("2024-01-05 00:00"))]
    older = [("o1", "t", "shipped", None, None, None, None, None, ts("2024-01-01 00:00"))]
    order_state.upsert_orders(spark, spark.createDataFrame(newer, S.ORDERS_SCHEMA), scratch)
    state = order_state.upsert_orders(spark, spark.createDataFrame(older, S.ORDERS_SCHEMA), scratch)
    assert [r["order_status"] for r in state.collect()] == ["delivered"]


def test_failed_run_leaves_published_reports_alone(spark, scratch):
    shop = make_tables(spark)
    publish.full_report_run(spark, shop, scratch)
    before = {name: sorted(os.listdir(os.path.join(scratch, name))) for name in os.listdir(scratch)}
    # Reviews without their score column make one report fail during staging.
    broken = shop.__class__(shop.orders, shop.customers, shop.lines, shop.products,
                            shop.reviews.drop("score"))
    try:
        publish.full_report_run(spark, broken, scratch)
    except Exception:
        pass
    else:
        raise AssertionError("the run should fail")
    after = {name: sorted(os.listdir(os.path.join(scratch, name))) for name in os.listdir(scratch)}
    assert after == before


def test_compaction_keeps_the_state(spark, scratch):
    from basketry.sources.tables import load_tables
    from tests.conftest import extract

    feed = load_tables(spark, extract("odd")).orders
    want = order_state.current_state(spark, scratch)
    assert want.count() == 0
    parts = feed.randomSplit([1.0, 1.0, 1.0, 1.0], seed=5)
    for part in parts:
        order_state.upsert_orders(spark, part, scratch, compact_after=2)
    order_state.upsert_orders(spark, parts[0], scratch, compact_after=2)
    from basketry.operators.latest import latest_orders
    assert same_bag(order_state.current_state(spark, scratch).collect(), latest_orders(feed).collect())
    order_state.compact(spark, scratch)
    assert same_bag(order_state.current_state(spark, scratch).collect(), latest_orders(feed).collect())


def test_inferred_text_scan_reads_every_row(spark, scratch):
    from basketry.sources.tables import load_tables
    from tests.conftest import extract

    orders = load_tables(spark, extract("odd")).orders
    path = os.path.join(scratch, "orders")
    csv.write_text_table(orders, path)
    back = csv.read_inferred(spark, path)
    assert back.columns == orders.columns
    assert dict(back.dtypes)["purchased_at"].startswith("timestamp")
    got = back.select("order_id", F.col("purchased_at").cast("string"), "order_status").collect()
    want = orders.select("order_id", F.date_format("purchased_at", "yyyy-MM-dd HH:mm:ss"), "order_status").collect()
    assert same_bag(got, want)


def test_quarantine_splits_every_review(spark, scratch):
    shop = make_tables(spark)
    bad = publish.quarantine_reviews(spark, shop.reviews, scratch)
    good = spark.read.parquet(os.path.join(scratch, "reviews"))
    assert good.count() + bad.count() == shop.reviews.count()
    assert dict(good.dtypes)["score"] == "int" and dict(good.dtypes)["created_at"] == "timestamp_ntz"
    assert sorted(r["review_id"] for r in good.collect()) == ["r1", "r2", "r3"]
    # Running again replaces both tables rather than adding to them.
    publish.quarantine_reviews(spark, shop.reviews, scratch)
    assert spark.read.parquet(os.path.join(scratch, "reviews")).count() == 3
