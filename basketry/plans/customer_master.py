"""One clean record per subscriber, merged from all their transaction rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.labels import country_code_key
from basketry.sources.schemas import CUSTOMERS
from basketry.sources.tables import read_table

LOWEST_AGE, HIGHEST_AGE = 18, 120
VOTED = ("postal_code", "city", "country_code", "age", "gender")


def _clean_values() -> dict[str, Column]:
    def text(c: Column) -> Column:
        return F.nullif(c, F.lit(""))

    gender = F.lower(F.trim("gender"))
    return {
        "postal_code": text(F.trim("postal_code")), "city": text(F.trim("city")), "country_code": text(country_code_key()),
        "age": F.when(F.col("age").between(LOWEST_AGE, HIGHEST_AGE), F.col("age")),
        "gender": text(F.when(gender == "f", "female").when(gender == "m", "male").otherwise(gender)),
    }


def customer_master(customers: DataFrame) -> DataFrame:
    """Each subscriber's most frequent postal code, city, country code, age and gender.

    Every row has one vote per column, NULLs have none, and ties go to the smallest value. Votes
    are counted per value before they meet at their subscriber, so one with very many rows costs no more
    than their different values. ``conflicts`` counts the columns whose rows disagree.
    """
    clean = customers.select("subscriber_id", "customer_trx_id", "subscribe_date", "first_order_date",
                             *[value.alias(name) for name, value in _clean_values().items()])
    # Numbers and texts stand in columns of their own, so that each is compared in its own order.
    ballots = F.array(*[F.struct(
        F.lit(name).alias("field"), (F.col(name) if name == "age" else F.lit(None)).cast("int").alias("number"),
        (F.lit(None) if name == "age" else F.col(name)).cast("string").alias("text")) for name in VOTED])
    votes = (clean.select("subscriber_id", F.inline(ballots)).where("number IS NOT NULL OR text IS NOT NULL")
             .groupBy("subscriber_id", "field", "number", "text").agg(F.count(F.lit(1)).alias("_votes")))
    winners = votes.groupBy("subscriber_id").agg(
        *[F.min(F.when(F.col("field") == name, F.struct(-F.col("_votes"), "number", "text"))).alias(f"_{name}") for name in VOTED],
        *[F.count_if(F.col("field") == name).alias(f"_values_{name}") for name in VOTED])
    facts = clean.groupBy("subscriber_id").agg(
        F.min("subscribe_date").alias("subscribe_date"), F.min("first_order_date").alias("first_order_date"),
        F.count_distinct("customer_trx_id").alias("transactions"))
    conflicts = sum((F.coalesce(F.col(f"_values_{name}") > 1, F.lit(False)).cast("int") for name in VOTED), F.lit(0))
    return (facts.join(winners.withColumnRenamed("subscriber_id", "_subscriber"),
                       F.col("subscriber_id").eqNullSafe(F.col("_subscriber")), "left")
            .select("subscriber_id", *[F.col(f"_{name}.{'number' if name == 'age' else 'text'}").alias(name) for name in VOTED],
                    "subscribe_date", "first_order_date", "transactions", conflicts.alias("conflicts")))


def customer_master_report(spark: SparkSession, folder: str) -> DataFrame:
    return customer_master(read_table(spark, folder, CUSTOMERS))


# The same result for DuckDB.
CUSTOMER_MASTER_SQL = f"""
WITH c AS (SELECT subscriber_id, customer_trx_id, subscribe_date, first_order_date,
    nullif(trim(postal_code), '') AS postal_code, nullif(trim(city), '') AS city,
    nullif(upper(trim(country_code)), '') AS country_code, CASE WHEN age BETWEEN 18 AND 120 THEN age END AS age,
    nullif(CASE lower(trim(gender)) WHEN 'f' THEN 'female' WHEN 'm' THEN 'male' ELSE lower(trim(gender)) END, '') AS gender
  FROM customer_list),
{", ".join(f'''{v}_votes AS (SELECT subscriber_id, {v}, COUNT(*) AS n FROM c WHERE {v} IS NOT NULL GROUP BY ALL),
{v}_best AS (SELECT subscriber_id, {v}, COUNT(*) OVER (PARTITION BY subscriber_id) AS options FROM {v}_votes
  QUALIFY row_number() OVER (PARTITION BY subscriber_id ORDER BY n DESC, {v}) = 1)''' for v in VOTED)},
f AS (SELECT subscriber_id, MIN(subscribe_date) AS subscribe_date, MIN(first_order_date) AS first_order_date,
             COUNT(DISTINCT customer_trx_id) AS transactions FROM c GROUP BY 1)
SELECT f.subscriber_id, {", ".join(VOTED)}, subscribe_date, first_order_date, transactions,
       CAST({" + ".join(f"COALESCE(({v}_best.options > 1)::INT, 0)" for v in VOTED)} AS INTEGER) AS conflicts
FROM f {" ".join(f"LEFT JOIN {v}_best ON f.subscriber_id = {v}_best.subscriber_id" for v in VOTED)}
"""
