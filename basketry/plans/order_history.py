"""Every state an order has had, with the time it was valid."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.operators.latest import ascending, newest_first
from basketry.sources.runs import new_run, newest_run
from basketry.sources.schemas import ORDERS, ORDERS_SCHEMA
from basketry.sources.tables import read_table
from basketry.sources.workspace import job_folder

COLUMNS = ORDERS_SCHEMA.fieldNames()
FACTS = [c for c in COLUMNS if c not in ("order_id", "updated_at")]


def order_moments(feed: DataFrame) -> DataFrame:
    """One row per order and ``updated_at``: that with the latest delivery, then the first by all columns."""
    order = F.struct(*newest_first(["delivered_at"]), *ascending(COLUMNS))
    return feed.groupBy("order_id", "updated_at").agg(F.min(order).alias("_row")).select(*[F.col(f"_row.{c}").alias(c) for c in COLUMNS])


def state_periods(moments: DataFrame) -> DataFrame:
    """Numbered states with ``valid_from`` and ``valid_to``; a row that changes nothing adds no state."""
    in_time = Window.partitionBy("order_id").orderBy("updated_at")
    facts = F.struct(*FACTS)
    return (moments.withColumn("_same", facts.eqNullSafe(F.lag(facts).over(in_time))).where("NOT _same")
            .select("order_id", F.row_number().over(in_time).alias("version"), F.col("updated_at").alias("valid_from"),
                    F.lead("updated_at").over(in_time).alias("valid_to"), *FACTS))


def extend_history(spark: SparkSession, feed: DataFrame, root: str) -> DataFrame:
    """Add the rows of ``feed`` to the history stored under ``root`` and return it.

    The rows are kept beside the periods, also those that add no state: a late
    row can come between two equal ones and make the second a state. The history thus
    depends on which rows came, not on their order, batches or repeats. Each run reads and writes the
    whole table, so it is meant for large batches such as a day's.
    """
    before, run = newest_run(spark, root, "history"), new_run(spark, root)
    known = feed.select(*COLUMNS)
    if before:
        known = known.unionByName(spark.read.schema(ORDERS_SCHEMA).parquet(f"{before}/moments"))
    order_moments(known).write.parquet(f"{run}/moments")
    state_periods(spark.read.schema(ORDERS_SCHEMA).parquet(f"{run}/moments")).write.parquet(f"{run}/history")
    return spark.read.parquet(f"{run}/history")


def order_state_history(spark: SparkSession, folder: str) -> DataFrame:
    return extend_history(spark, read_table(spark, folder, ORDERS), job_folder(spark, "order_history"))


# The same rows for DuckDB.
ORDER_STATE_HISTORY_SQL = f"""
WITH moments AS (SELECT * FROM shop_orders QUALIFY row_number() OVER (PARTITION BY order_id, updated_at
    ORDER BY delivered_at DESC NULLS LAST, {", ".join(f"{c} NULLS LAST" for c in COLUMNS)}) = 1),
compared AS (SELECT *, row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in FACTS)} AS changed
  FROM moments WINDOW w AS (PARTITION BY order_id ORDER BY updated_at))
SELECT order_id, CAST(row_number() OVER w AS INTEGER) AS version, updated_at AS valid_from, lead(updated_at) OVER w AS valid_to,
       {", ".join(FACTS)}
FROM compared WHERE changed WINDOW w AS (PARTITION BY order_id ORDER BY updated_at)
"""
