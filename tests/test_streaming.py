"""Streaming jobs: stopped and restarted over waves of files, they end equal to the batch reports."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from basketry.plans import orders, reviews, sellers
from basketry.plans.order_state import current_state
from basketry.sources.tables import load_tables
from basketry.streaming import order_ingest, reports
from tests.conftest import extract, same_bag


def _waves(df, landing, waves=3):
    """Land ``df`` in ``waves`` appends of two files each (rows split at random)."""
    for w in range(waves):
        df.where(F.floor(F.rand(3) * waves) == w).repartition(2).write.mode("append").parquet(landing)
        yield w


def _paths(scratch):
    return (os.path.join(scratch, "landing"), os.path.join(scratch, "out"), os.path.join(scratch, "ckpt"))


def test_stream_orders_by_month_equals_batch(spark, scratch):
    t = load_tables(spark, extract("odd"))
    landing, out, ckpt = _paths(scratch)
    for _ in _waves(t.orders, landing):
        got = reports.stream_orders_by_month(spark, landing, out, ckpt)
    assert same_bag(got.collect(), orders.orders_by_month(t.orders).collect())


def test_stream_seller_revenue_equals_ranking_columns(spark, scratch):
    t = load_tables(spark, extract("odd"))
    landing, out, ckpt = _paths(scratch)
    for _ in _waves(t.lines, landing):
        got = reports.stream_seller_revenue(spark, landing, out, ckpt)
    want = sellers.seller_ranking(t.lines).select("seller_id", "total_revenue", "total_orders", "total_items_sold")
    assert same_bag(got.collect(), want.collect())


def test_stream_review_summary_equals_batch(spark, scratch):
    t = load_tables(spark, extract("odd"))
    landing, out, ckpt = _paths(scratch)
    for _ in _waves(t.reviews, landing):
        got = reports.stream_review_summary(spark, landing, out, ckpt)
    assert same_bag(got.collect(), reviews.review_summary(t.reviews).collect())


def test_stream_dedup_emits_each_distinct_row_once(spark, scratch):
    t = load_tables(spark, extract("odd"))
    landing, out, ckpt = _paths(scratch)
    # Every row lands twice, in different waves: replays across batches.
    for _ in _waves(t.orders.unionByName(t.orders), landing):
        got = reports.stream_order_dedup(spark, landing, out, ckpt)
    assert same_bag(got.collect(), t.orders.distinct().collect())


def test_incremental_ingest_equals_one_merge(spark, scratch):
    t = load_tables(spark, extract("odd"))
    landing, state, ckpt = _paths(scratch)
    for _ in _waves(t.orders, landing):
        order_ingest.ingest_orders(spark, landing, state, ckpt)
    from basketry.operators.latest import latest_orders
    want = latest_orders(t.orders).select(*order_ingest.STATE_COLUMNS)
    assert same_bag(current_state(spark, state).select(*order_ingest.STATE_COLUMNS).collect(), want.collect())


def test_daily_window_counts_late_rows(spark, scratch):
    t = load_tables(spark, extract("sf0.001"))
    landing, out, ckpt = _paths(scratch)
    # Newest rows first, oldest last: every early day receives rows very late.
    ordered = t.orders.withColumn("_late", F.col("updated_at") < F.lit("2023-06-01").cast("timestamp_ntz"))
    ordered.where(~F.col("_late")).drop("_late").write.mode("append").parquet(landing)
    reports.stream_daily_order_window(spark, landing, out, ckpt)
    ordered.where(F.col("_late")).drop("_late").write.mode("append").parquet(landing)
    got = reports.stream_daily_order_window(spark, landing, out, ckpt)
    want = (t.orders.where(F.col("purchased_at").isNotNull()).groupBy(F.to_date("purchased_at").alias("day"))
            .agg(F.count(F.lit(1)), F.count_distinct("order_id")))
    assert same_bag(got.collect(), want.collect())
