"""Reports over the hand-sized shop, against values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from basketry.plans import delivery, orders, products, profile, reviews, sellers
from tests.fixtures import make_tables


@pytest.fixture(scope="module")
def shop(spark):
    return make_tables(spark)


def rows(df):
    return [tuple(r) for r in df.collect()]


def sorted_rows(df):
    """Rows of a report that promises no order, in a fixed order for comparison."""
    return sorted(rows(df), key=lambda r: tuple((v is None, str(v)) for v in r))


def test_entity_totals_count_null_as_a_value(shop):
    got = dict(rows(profile.entity_totals(shop)))
    assert got == {"Total Orders": 4, "Total Customers": 4, "Total Sellers": 4}


def test_orders_by_country_keeps_stored_spelling(shop):
    got = rows(orders.orders_by_country(shop.orders, shop.customers))
    assert got == [("France", "FR", 1), ("Germany", "DE", 1), ("Germany", "de ", 1)]


def test_orders_by_month_drops_missing_times(shop):
    assert rows(orders.orders_by_month(shop.orders)) == [(2023, 12, 1), (2024, 2, 1), (2024, 1, 1)]


def test_review_scores_are_read_as_truncated_decimals(shop):
    assert rows(reviews.review_distribution(shop.reviews)) == [(1, 1, 1.0), (3, 1, 3.0), (5, 1, 5.0)]
    assert rows(reviews.review_summary(shop.reviews)) == [(3, 3.0, 4)]


def test_review_summary_of_no_reviews_is_one_row(spark, shop):
    empty = shop.reviews.limit(0)
    assert rows(reviews.review_summary(empty)) == [(0, None, 0)]


def test_review_coercion_keeps_every_row(shop):
    got = {r["review_id"]: r for r in reviews.coerce_reviews(shop.reviews).collect()}
    assert len(got) == 7
    assert got["r2"]["score"] == 3 and got["r3"]["score"] == 1 and got["r4"]["score"] == 9
    assert got["r5"]["score"] is None and got["r6"]["score"] is None and got["r7"]["score"] is None
    assert got["r2"]["answered_at"] == dt.datetime(2024, 1, 12, 0, 0, 30)
    assert got["r6"]["created_at"] is None and got["r6"]["answered_at"] is None
    assert got["r7"]["created_at"] is None and got["r7"]["answered_at"] is None
    assert got["r2"]["message"] == 'ok;\n"quoted"'


def test_quarantine_reasons(shop):
    got = sorted(rows(reviews.quarantined_reviews(shop.reviews)))
    assert [(r[0], r[4]) for r in got] == [("r4", "score"), ("r5", "score"), ("r6", "score"), ("r7", "score")]


def test_product_performance_weights_scores_by_item(shop):
    got = rows(products.product_performance(shop.lines, shop.products, shop.reviews))
    # p1: o1's two lines each pair with two reviews (5, 3), o3's line with one (1).
    assert got[0] == ("p1", "Toys", 3, 29.5, 3.4, 5)
    assert ("p2", "#N/A", 1, 22.0, None, 0) in got
    assert ("p9", "Unknown", 1, None, None, 0) in got
    assert (None, "Unknown", 1, 1.5, None, None) in got
    assert rows(products.top_product(shop.lines, shop.products, shop.reviews)) == [got[0]]


def test_seller_ranking_shares_ranks_and_puts_null_last(shop):
    got = rows(sellers.seller_ranking(shop.lines))
    assert got == [(1, "v1", 22.0, 1, 2, 11.0), (1, "v2", 22.0, 1, 1, 22.0),
                   (2, "v4", 9.0, 1, 2, 4.5), (3, "v3", None, 1, 1, None)]


def test_delivery_delays_classes(shop):
    got = sorted(rows(delivery.delivery_delays(shop.orders, shop.lines).select("order_id", "item_no", "delay_seconds", "delivery_status")),
                 key=lambda r: (r[0], r[1], r[2] is None, r[2]))
    assert got == [("o1", 1, 86400, "late"), ("o1", 1, 86400, "late"), ("o1", 2, 0, "on_time"),
                   ("o1", 2, 0, "on_time"), ("o2", 1, None, "unknown"), ("o2", 2, None, "unknown"),
                   ("o3", 1, -86400, "on_time"), ("o3", 2, -86400, "on_time")]


def test_lifecycle_anomalies(shop):
    got = sorted_rows(orders.lifecycle_anomalies(shop.orders))
    assert got == [("o3", "approved_before_purchase", 59)]


def test_stratified_sample_counts_and_repeatability(spark):
    from basketry.sources.tables import load_tables
    from tests.conftest import extract
    t = load_tables(spark, extract("odd"))
    sample = reviews.sample_reviews_by_score(t.reviews, k=50, seed=3)
    counts = dict(rows(sample.groupBy("valid_score").count()))
    valid = dict(rows(reviews.valid_reviews(t.reviews).groupBy("valid_score").count()))
    assert counts == {s: min(50, n) for s, n in valid.items()}
    again = reviews.sample_reviews_by_score(t.reviews, k=50, seed=3)
    assert sorted_rows(sample) == sorted_rows(again)
    source = set(rows(reviews.valid_reviews(t.reviews)))
    assert all(r in source for r in rows(sample))


def test_dataset_schema_lists_cleaned_names(spark):
    from pyspark.sql import types as T
    schema = T.StructType([T.StructField("\ufeffOrder_ID ", T.IntegerType()), T.StructField("score", T.StringType())])
    df = spark.createDataFrame([(1, "a")], schema)
    from basketry.sources.tables import ShopTables
    shop = ShopTables(df, df, df, df, df)
    got = rows(profile.dataset_schema(spark, shop))
    assert got[:2] == [("shop_orders", 1, "Order_ID", "int", True), ("shop_orders", 2, "score", "string", True)]


def test_top_products_preview_follows_the_report(spark):
    from basketry.sources.tables import load_tables
    from tests.conftest import extract
    t = load_tables(spark, extract("sf0.01"))
    full = rows(products.product_performance(t.lines, t.products, t.reviews))
    preview = rows(products.top_products_preview(t.lines, t.products, t.reviews, n=50))
    assert [(r[2], r[3]) for r in preview] == [(r[2], r[3]) for r in full[:50]]
    assert [(r[2], r[3]) for r in rows(products.top_product(t.lines, t.products, t.reviews))] == [(full[0][2], full[0][3])]


def test_orders_by_status_normalises_the_current_status(shop):
    assert sorted_rows(orders.orders_by_status(shop.orders)) == [("canceled", 1), ("delivered", 3)]
