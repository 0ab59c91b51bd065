"""The command line publishes a report as a CSV folder."""

from __future__ import annotations

import os

from basketry import cli
from basketry.plans import sellers
from basketry.sources import csv
from basketry.sources.tables import load_tables
from tests.conftest import extract, same_bag


def test_report_command_publishes_csv(spark, scratch):
    out = os.path.join(scratch, "ranking")
    cli.main(["report", "seller_ranking", "--input", extract("sf0.001"), "--output", out])
    want = sellers.seller_ranking(load_tables(spark, extract("sf0.001")).lines)
    got = csv.read_report(spark, out, want.schema)
    assert same_bag(got.collect(), want.collect())


def test_every_listed_report_builds(spark):
    tables = load_tables(spark, extract("sf0.001"))
    for name, build in cli.REPORTS.items():
        assert build(tables).columns, name


def test_full_run_and_ingest_commands(spark, scratch):
    reports = os.path.join(scratch, "reports")
    cli.main(["full-run", "--input", extract("sf0.001"), "--output", reports])
    assert len([d for d in os.listdir(reports) if not d.startswith(".")]) == 9
    typed = os.path.join(scratch, "typed")
    cli.main(["ingest", "--input", extract("sf0.001"), "--output", typed])
    assert dict(spark.read.parquet(os.path.join(typed, "order_reviews")).dtypes)["score"] == "int"
