"""Invariants: totals that must agree, and results that must not depend on settings."""

from __future__ import annotations

from pyspark.sql import functions as F

from basketry.plans import products, reviews, sellers
from basketry.sources.tables import load_tables
from tests.conftest import extract, same_bag


def test_counts_add_up(spark):
    t = load_tables(spark, extract("odd"))
    n_lines = t.lines.count()
    summary = reviews.review_summary(t.reviews).first()
    assert summary["valid_reviews"] + summary["rejected_reviews"] == t.reviews.count()
    assert sellers.seller_ranking(t.lines).agg(F.sum("total_items_sold")).first()[0] == n_lines
    # Every line is counted once per matching catalogue row, and once when none matches.
    paired = t.lines.join(t.products.select("product_id"), "product_id", "left").count()
    assert products.product_performance(t.lines, t.products, t.reviews) \
        .agg(F.sum("quantity_sold")).first()[0] == paired


def test_weighted_delivery_summary_equals_summary_of_pairs(spark):
    from basketry.plans import delivery

    t = load_tables(spark, extract("odd"))
    # Every order state three times over: the weights must account for the copies.
    orders = t.orders.unionByName(t.orders).unionByName(t.orders)
    pairs = delivery.summarise_delays(delivery.delivery_delays(orders, t.lines))
    assert same_bag(delivery.delivery_summary(orders, t.lines).collect(), pairs.collect())
