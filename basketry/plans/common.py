"""Shared building blocks of the reports: valid reviews, paired lines.

Also holds the DuckDB text of the same building blocks, used by the SQL
statements that state what each report returns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.coerce import valid_score
from basketry.functions.money import line_revenue
from basketry.operators.latest import latest_orders


def valid_reviews(reviews: DataFrame) -> DataFrame:
    """Review rows whose score is valid, with the integer ``valid_score``."""
    return (reviews.withColumn("valid_score", valid_score("score"))
            .where(F.col("valid_score").isNotNull()))


def order_review_totals(reviews: DataFrame) -> DataFrame:
    """Per order: the sum and the number of its valid review scores.

    Joining this to order lines pairs every line with every valid review of
    its order without multiplying rows: the pair count and score sum ride on
    the line.
    """
    return (valid_reviews(reviews).groupBy("order_id")
            .agg(F.sum("valid_score").alias("_score_sum"),
                 F.count(F.lit(1)).alias("_score_pairs")))


def lines_with_revenue(lines: DataFrame) -> DataFrame:
    return lines.withColumn("revenue", line_revenue("price", "freight"))


def lines_of_latest_orders(orders: DataFrame, lines: DataFrame, *order_cols: str) -> DataFrame:
    """Each line paired once with its order's latest state; orphan lines drop."""
    latest = latest_orders(orders, order_cols).select("order_id", *order_cols)
    return lines_with_revenue(lines).join(latest, on="order_id", how="inner")


# DuckDB text of the same rules, spliced into the statements that specify
# the reports. Score: trimmed, read as a decimal, truncated toward zero.
SQL_SCORE = "TRY_CAST(TRUNC(TRY_CAST(TRIM({c}) AS DECIMAL(38,18))) AS INTEGER)"
SQL_VALID_SCORE = f"CASE WHEN {SQL_SCORE} BETWEEN 1 AND 5 THEN {SQL_SCORE} END"
SQL_TIMESTAMP = ("CASE WHEN regexp_full_match(TRIM({c}), "
                 "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}(:[0-9]{{2}})?') "
                 "THEN TRY_CAST(TRIM({c}) AS TIMESTAMP) END")
SQL_REVENUE = "(CAST(price AS DECIMAL(18,2)) + CAST(freight AS DECIMAL(18,2)))"


def sql_revenue(alias: str = "") -> str:
    """Line revenue in DuckDB, optionally on columns of table ``alias``."""
    p = f"{alias}." if alias else ""
    return f"(CAST({p}price AS DECIMAL(18,2)) + CAST({p}freight AS DECIMAL(18,2)))"
# Latest state of each order: greatest updated_at, then delivered_at (NULL lowest).
SQL_LATEST_ORDERS = """latest_orders AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id
                                 ORDER BY updated_at DESC NULLS LAST, delivered_at DESC NULLS LAST) AS _rn
    FROM shop_orders WHERE order_id IS NOT NULL) WHERE _rn = 1)"""


def sql_score(c: str) -> str:
    return SQL_SCORE.format(c=c)


def sql_valid_score(c: str) -> str:
    return SQL_VALID_SCORE.format(c=c)


def sql_timestamp(c: str) -> str:
    return SQL_TIMESTAMP.format(c=c)


def sql_rounded_mean(total: str, count: str, places: int) -> str:
    """Half-away-from-zero mean in integer units, as in ``rounded_mean``."""
    u = f"CAST(({total}) * {10 ** places} AS HUGEINT)"
    n = f"CAST(({count}) AS HUGEINT)"
    return (f"CASE WHEN {n} > 0 THEN sign({u}) * ((2 * abs({u}) + {n}) // (2 * {n})) "
            f"/ {float(10 ** places)} END")
