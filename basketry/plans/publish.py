"""Batch jobs that write: typed copies, quarantine, published reports.

Each job writes with overwrite semantics, so running it again on the same
location leaves only the new result, and returns a DataFrame read back from
what it wrote, so callers see what is actually on storage.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.coerce import parse_minute_timestamp, parse_score
from basketry.plans import orders as order_reports
from basketry.plans import products, profile, reviews, sales, sellers
from basketry.sources import csv
from basketry.sources import schemas as S
from basketry.sources.tables import ShopTables, load_tables
from basketry.sources.workspace import job_folder


def standard_reports(tables: ShopTables, delivered: ShopTables | None = None, year: int = 2024) -> dict[str, DataFrame]:
    """The project's standard reports, by name, as lazy DataFrames.

    The profile describes ``delivered``, the tables with all columns of their files, where given.
    """
    t = tables
    return {
        "dataset_profile": profile.dataset_profile(delivered or t),
        "entity_totals": profile.entity_totals(t),
        "orders_by_country": order_reports.orders_by_country(t.orders, t.customers),
        "orders_by_month": order_reports.orders_by_month(t.orders),
        "review_distribution": reviews.review_distribution(t.reviews),
        "review_summary": reviews.review_summary(t.reviews),
        "category_revenue": sales.category_revenue(t.orders, t.lines, t.products, year),
        "product_performance": products.product_performance(t.lines, t.products, t.reviews),
        "seller_ranking": sellers.seller_ranking(t.lines),
    }


def full_report_run(spark: SparkSession, tables: ShopTables, out_root: str,
                    delivered: ShopTables | None = None) -> DataFrame:
    """Compute every standard report and publish each as a CSV folder under ``out_root``.

    All reports are first computed into a staging folder under the session's
    checkpoint folder; only when every one of them has succeeded are they
    copied over the published folders (overwrite mode). A report that fails
    therefore fails the run before anything published is touched, and a
    rerun leaves exactly its own output. Returns one row per report with the
    number of rows read back from its published folder.
    """
    staging = job_folder(spark, "report_staging")
    staged = {}
    for name, df in standard_reports(tables, delivered).items():
        # Files are not read back in the order they were written, so rows carry their place.
        df.withColumn("_place", F.monotonically_increasing_id()).write.parquet(f"{staging}/{name}")
        staged[name] = df.schema
    counts = []
    for name, schema in staged.items():
        path = f"{out_root}/{name}"
        csv.write_report(spark.read.parquet(f"{staging}/{name}").orderBy("_place").drop("_place"), path)
        counts.append(csv.read_report(spark, path, schema)
                      .agg(F.count(F.lit(1)).alias("rows"))
                      .select(F.lit(name).alias("report"), "rows"))
    return reduce(lambda a, b: a.unionByName(b), counts)


def typed_table(name: str, df: DataFrame) -> DataFrame:
    """The typed copy of one raw table: names cleaned, review text coerced."""
    df = csv.clean_header(df)
    if name == S.REVIEWS:
        return reviews.coerce_reviews(df)
    return df


def _coercion_nulls(name: str, df: DataFrame):
    """Cells that hold text but become NULL when the table is typed."""
    if name != S.REVIEWS:
        return F.lit(0).cast("long")
    lost = [F.col(c).isNotNull() & parser(c).isNull()
            for c, parser in (("score", parse_score), ("created_at", parse_minute_timestamp),
                              ("answered_at", parse_minute_timestamp))]
    return sum((F.count_if(x) for x in lost[1:]), F.count_if(lost[0]))


def ingest_typed_tables(spark: SparkSession, tables: ShopTables, out_root: str) -> DataFrame:
    """Write a typed Parquet copy of each table under ``out_root``; report rows and NULLs added.

    No row is dropped or deduplicated: ``rows_out`` is counted from the
    written copy and equals ``rows_in``.
    """
    stats = []
    for name, df in tables.by_name().items():
        path = f"{out_root}/{name}"
        typed_table(name, df).write.mode("overwrite").parquet(path)
        written = spark.read.parquet(path).agg(F.count(F.lit(1))).scalar()
        stats.append(df.agg(F.count(F.lit(1)).alias("rows_in"), _coercion_nulls(name, df).alias("null_added"))
                     .select(F.lit(name).alias("table_name"), "rows_in", written.alias("rows_out"),
                             "null_added"))
    return reduce(lambda a, b: a.unionByName(b), stats)


def quarantine_reviews(spark: SparkSession, raw_reviews: DataFrame, out_root: str) -> DataFrame:
    """Write good reviews (typed) and failing ones (text, with reason) to two tables.

    Returns the quarantine table as written.
    """
    reviews.good_reviews(raw_reviews).write.mode("overwrite").parquet(f"{out_root}/reviews")
    reviews.quarantined_reviews(raw_reviews).write.mode("overwrite").parquet(f"{out_root}/review_quarantine")
    return spark.read.parquet(f"{out_root}/review_quarantine")


def export_report(spark: SparkSession, report: DataFrame, path: str, single_file: bool = False) -> DataFrame:
    """Publish ``report`` as CSV at ``path`` (replacing it) and read it back under its schema."""
    csv.write_report(report, path, single_file)
    return csv.read_report(spark, path, report.schema)


# --- jobs over an extract folder -------------------------------------------

def full_report_run_report(spark: SparkSession, folder: str) -> DataFrame:
    return full_report_run(spark, load_tables(spark, folder), job_folder(spark, "full_report_run"),
                           profile.tables_as_delivered(spark, folder))


def ingest_typed_tables_report(spark: SparkSession, folder: str) -> DataFrame:
    return ingest_typed_tables(spark, load_tables(spark, folder), job_folder(spark, "ingest_typed_tables"))


def review_quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    return quarantine_reviews(spark, load_tables(spark, folder).reviews, job_folder(spark, "review_quarantine"))


def report_export_overwrite_report(spark: SparkSession, folder: str) -> DataFrame:
    """Seller ranking published twice to one path, then read back."""
    lines = load_tables(spark, folder).lines
    path = job_folder(spark, "report_export") + "/seller_ranking"
    export_report(spark, sellers.seller_ranking(lines), path)
    return export_report(spark, sellers.seller_ranking(lines), path)


def seller_scorecard_report(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard of all sellers, published as one file and read back."""
    t = load_tables(spark, folder)
    return export_report(spark, sellers.seller_scorecard(t.orders, t.lines, t.reviews),
                         job_folder(spark, "seller_scorecard") + "/seller_scorecard", single_file=True)


# --- statements of the same results for DuckDB -----------------------------

def _count_of(sql: str) -> str:
    return f"(SELECT COUNT(*) FROM ({sql}))"


FULL_REPORT_RUN_SQL = "\nUNION ALL\n".join(
    f"SELECT '{name}' AS report, {_count_of(sql)} AS rows"
    for name, sql in (
        ("dataset_profile", profile.DATASET_PROFILE_SQL),
        ("entity_totals", profile.ENTITY_TOTALS_SQL),
        ("orders_by_country", order_reports.ORDERS_BY_COUNTRY_SQL),
        ("orders_by_month", order_reports.ORDERS_BY_MONTH_SQL),
        ("review_distribution", reviews.REVIEW_DISTRIBUTION_SQL),
        ("review_summary", reviews.REVIEW_SUMMARY_SQL),
        ("category_revenue", sales.CATEGORY_REVENUE_SQL),
        ("product_performance", products.PRODUCT_PERFORMANCE_SQL),
        ("seller_ranking", sellers.SELLER_RANKING_SQL),
    ))

_REVIEW_NULLS_SQL = " + ".join(
    f"COUNT(*) FILTER (WHERE {c} IS NOT NULL AND {parsed} IS NULL)"
    for c, parsed in (("score", reviews.sql_score("score")),
                      ("created_at", reviews.sql_timestamp("created_at")),
                      ("answered_at", reviews.sql_timestamp("answered_at"))))

INGEST_TYPED_TABLES_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{name}' AS table_name, COUNT(*) AS rows_in, COUNT(*) AS rows_out, CAST(0 AS BIGINT) AS null_added FROM {name}"
     for name in S.TABLE_NAMES if name != S.REVIEWS]
    + [f"SELECT 'order_reviews', COUNT(*), COUNT(*), CAST({_REVIEW_NULLS_SQL} AS BIGINT) FROM order_reviews"])
