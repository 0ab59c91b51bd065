"""Command line for running the jobs with ``spark-submit`` (or ``python -m basketry``).

Examples, with the package zipped as ``basketry.zip``::

    spark-submit --py-files basketry.zip basketry/__main__.py report seller_ranking --input /data/shop --output /out/seller_ranking
    spark-submit --py-files basketry.zip basketry/__main__.py full-run --input /data/shop --output /out/reports
    spark-submit --py-files basketry.zip basketry/__main__.py ingest --input /data/shop --output /out/typed
    spark-submit --py-files basketry.zip basketry/__main__.py ingest-orders --landing /landing/orders --state /state/orders \\
        --checkpoint /ckpt/orders

``--input`` is a folder holding ``<table>.parquet`` for the five tables, or
``;``-separated text folders with ``--text``. Reports are published as CSV
folders with a header.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import DataFrame

from basketry.plans import (approx, customers, delivery, integrity, orders, products, profile, reviews, sales,
                            sellers)
from basketry.sources.tables import ShopTables, load_csv_tables, load_tables

# Reports that are a function of the five tables alone, by name.
REPORTS: dict[str, Callable[[ShopTables], DataFrame]] = {
    "dataset_profile": profile.dataset_profile,
    "entity_totals": profile.entity_totals,
    "entity_totals_strict": profile.entity_totals_strict,
    "duplicate_key_report": profile.duplicate_key_report,
    "null_profile": profile.null_profile,
    "orders_by_country": lambda t: orders.orders_by_country(t.orders, t.customers),
    "orders_by_month": lambda t: orders.orders_by_month(t.orders),
    "orders_by_country_month": lambda t: orders.orders_by_country_month(t.orders, t.customers),
    "orders_by_status": lambda t: orders.orders_by_status(t.orders),
    "order_size_distribution": lambda t: orders.order_size_distribution(t.lines),
    "lifecycle_anomalies": lambda t: orders.lifecycle_anomalies(t.orders),
    "review_distribution": lambda t: reviews.review_distribution(t.reviews),
    "review_summary": lambda t: reviews.review_summary(t.reviews),
    "order_review_scores": lambda t: reviews.order_review_scores(t.reviews),
    "review_response_time": lambda t: reviews.review_response_time(t.reviews),
    "review_message_length": lambda t: reviews.review_message_length(t.reviews),
    "category_revenue": lambda t: sales.category_revenue(t.orders, t.lines, t.products),
    "category_revenue_by_month": lambda t: sales.category_revenue_by_month(t.orders, t.lines, t.products),
    "category_month_pivot": lambda t: sales.category_month_pivot(t.orders, t.lines, t.products),
    "revenue_by_month": lambda t: sales.revenue_by_month(t.orders, t.lines),
    "revenue_by_country": lambda t: sales.revenue_by_country(t.orders, t.lines, t.customers),
    "revenue_rollup_country_category": lambda t: sales.revenue_rollup_country_category(
        t.orders, t.lines, t.customers, t.products),
    "freight_share_by_category": lambda t: sales.freight_share_by_category(t.lines, t.products),
    "product_volume_stats": lambda t: sales.product_volume_stats(t.products),
    "product_performance": lambda t: products.product_performance(t.lines, t.products, t.reviews),
    "top_product": lambda t: products.top_product(t.lines, t.products, t.reviews),
    "top_products_preview": lambda t: products.top_products_preview(t.lines, t.products, t.reviews),
    "top_products_per_category": lambda t: products.top_products_per_category(t.lines, t.products),
    "seller_ranking": lambda t: sellers.seller_ranking(t.lines),
    "seller_ranking_by_year": lambda t: sellers.seller_ranking_by_year(t.orders, t.lines),
    "seller_revenue_share": lambda t: sellers.seller_revenue_share(t.lines),
    "seller_cumulative_revenue": lambda t: sellers.seller_cumulative_revenue(t.orders, t.lines),
    "monthly_seller_growth": lambda t: sellers.monthly_seller_growth(t.orders, t.lines),
    "seller_review_scores": lambda t: sellers.seller_review_scores(t.lines, t.reviews),
    "top_sellers_per_country": lambda t: sellers.top_sellers_per_country(t.orders, t.lines, t.customers),
    "delivery_delays": lambda t: delivery.delivery_delays(t.orders, t.lines),
    "delivery_summary": lambda t: delivery.delivery_summary(t.orders, t.lines),
    "delivery_vs_estimate": lambda t: delivery.delivery_vs_estimate(t.orders),
    "delivery_by_seller": lambda t: delivery.delivery_by_seller(t.orders, t.lines),
    "late_rate_by_month": lambda t: delivery.late_rate_by_month(t.orders),
    "approval_lag_stats": lambda t: delivery.approval_lag_stats(t.orders),
    "review_score_by_delay": lambda t: delivery.review_score_by_delay(t.reviews, t.orders),
    "customer_segments": lambda t: customers.customer_segments(t.orders, t.lines, t.customers),
    "customer_lifetime_value": lambda t: customers.customer_lifetime_value(t.orders, t.lines, t.customers),
    "customer_first_order_check": lambda t: customers.customer_first_order_check(t.customers, t.orders),
    "subscriber_order_history": lambda t: customers.subscriber_order_history(t.customers, t.orders),
    "cohort_retention": lambda t: customers.cohort_retention(t.customers, t.orders),
    "repeat_purchase_rate": lambda t: customers.repeat_purchase_rate(t.customers, t.orders),
    "revenue_by_age_gender": lambda t: customers.revenue_by_age_gender(t.customers, t.orders, t.lines),
    "orphan_order_lines": lambda t: integrity.orphan_order_lines(t.lines, t.orders),
    "orders_without_lines": lambda t: integrity.orders_without_lines(t.orders, t.lines),
    "orders_without_customer": lambda t: integrity.orders_without_customer(t.orders, t.customers),
    "unsold_products": lambda t: integrity.unsold_products(t.products, t.lines),
    "order_status_funnel": lambda t: orders.order_status_funnel(t.orders),
    "seller_category_mix": lambda t: sellers.seller_category_mix(t.lines, t.products),
    "basket_value_by_country": lambda t: sales.basket_value_by_country(t.orders, t.lines, t.customers),
    "review_answer_rate": lambda t: reviews.review_answer_rate(t.reviews),
    "category_review_scores": lambda t: products.category_review_scores(t.lines, t.products, t.reviews),
    "seller_delivery_sla_by_month": lambda t: delivery.seller_delivery_sla_by_month(t.orders, t.lines),
    "approx_order_value_median": lambda t: approx.approx_order_value_median(t.lines),
    "approx_revenue_quantiles": lambda t: approx.approx_revenue_quantiles(t.lines, t.products),
    "approx_delay_percentiles": lambda t: approx.approx_delay_percentiles(t.orders),
    "approx_customers_by_country": lambda t: approx.approx_customers_by_country(t.customers),
    "approx_heavy_sellers": lambda t: approx.approx_heavy_sellers(t.lines),
}


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="basketry", description="Shop analytics jobs on Spark.")
    sub = p.add_subparsers(dest="command", required=True)
    r = sub.add_parser("report", help="compute one report and publish it as CSV")
    r.add_argument("name", choices=sorted(REPORTS))
    for cmd in (r, sub.add_parser("full-run", help="publish every standard report"),
                sub.add_parser("ingest", help="write typed Parquet copies of the five tables")):
        cmd.add_argument("--input", required=True)
        cmd.add_argument("--output", required=True)
        cmd.add_argument("--text", action="store_true", help="input is ';'-separated text")
    s = sub.add_parser("ingest-orders", help="merge landed order files into the state table")
    s.add_argument("--landing", required=True)
    s.add_argument("--state", required=True)
    s.add_argument("--checkpoint", required=True)
    return p


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    from basketry.session import build_session

    spark = build_session(app_name=f"basketry-{args.command}")
    if args.command == "ingest-orders":
        from basketry.streaming.order_ingest import ingest_orders
        ingest_orders(spark, args.landing, args.state, args.checkpoint)
        return
    tables = load_csv_tables(spark, args.input) if args.text else load_tables(spark, args.input)
    if args.command == "report":
        from basketry.sources.csv import write_report
        write_report(REPORTS[args.name](tables), args.output)
    elif args.command == "full-run":
        from basketry.plans.publish import full_report_run
        full_report_run(spark, tables, args.output).show(truncate=False)
    elif args.command == "ingest":
        from basketry.plans.publish import ingest_typed_tables
        ingest_typed_tables(spark, tables, args.output).show(truncate=False)
