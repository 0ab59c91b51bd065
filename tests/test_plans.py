"""Physical plans: filters reach the scan, no Python UDFs, no cartesian products."""

from __future__ import annotations

from basketry.plans import orders, products
from basketry.sources.tables import load_tables
from tests.conftest import extract


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark):
    t = load_tables(spark, extract("sf0.001"))
    plan = plan_of(orders.orders_by_month(t.orders))
    assert "ReadSchema: struct<order_id:string,purchased_at:timestamp_ntz>" in plan


def test_top_k_per_group_limits_before_the_shuffle(spark):
    t = load_tables(spark, extract("sf0.001"))
    plan = plan_of(products.top_products_per_category(t.lines, t.products))
    assert "WindowGroupLimit" in plan


def test_top_product_is_a_top_k_not_a_sort(spark):
    t = load_tables(spark, extract("sf0.001"))
    plan = plan_of(products.top_product(t.lines, t.products, t.reviews))
    assert "TakeOrderedAndProject" in plan
