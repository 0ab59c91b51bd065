"""A current list of open orders past their promised day, kept up to date from streamed order states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between
from basketry.functions.labels import status_key
from basketry.sources import schemas as S
from basketry.sources.workspace import path_exists
from basketry.streaming.runner import read_landing, run_batches

CLOSED = ("delivered", "canceled", "unavailable")
OPEN_SCHEMA = "order_id string, order_status string, estimated_at timestamp_ntz"
OVERDUE_SCHEMA = "order_id string, order_status string, estimated_at timestamp_ntz, days_overdue int"


def latest_states(rows: DataFrame) -> DataFrame:
    """The latest state of every order, as a streaming aggregation.

    Without a watermark no row is too late. In update mode a batch returns the orders that it
    has rows of; a state that arrives late changes nothing, and the newer one is returned again.
    """
    state = F.struct("updated_at", "delivered_at", "order_status", "estimated_at")
    return (rows.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.max(state).alias("_latest"))
            .select("order_id", "_latest.*"))


def stream_overdue_orders(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Process the order states that have landed and return the list of overdue orders.

    Spark's state store holds each order's latest state. ``out`` holds the open orders and the
    latest time seen, which only grow with the orders that are open. Each batch merges its orders into the open ones of
    the batch before and writes them to the other of two folders, so a batch that is repeated after a
    failure finds what it started from. It then replaces ``<out>/overdue``: "today" moves with the data, so
    orders that the batch doesn't mention can become overdue too.
    """

    def merge(batch: DataFrame, batch_id: int) -> None:
        before, after = (f"{out}/open-{(batch_id + i) % 2}" for i in (1, 0))
        # Written down first, as the stream's state can only be read once for each batch.
        batch.write.mode("overwrite").parquet(f"{after}/changed")
        changed = spark.read.schema(batch.schema).parquet(f"{after}/changed")
        still_open = changed.where(F.col("delivered_at").isNull() & ~F.coalesce(status_key().isin(*CLOSED), F.lit(False)))
        rows = still_open.select("order_id", status_key().alias("order_status"), "estimated_at")
        seen = changed.agg(F.max("updated_at").alias("seen_until"))
        if batch_id > 0:
            old = spark.read.schema(OPEN_SCHEMA).parquet(f"{before}/orders")
            rows = rows.unionByName(old.join(changed.select("order_id"), "order_id", "left_anti"))
            seen = seen.unionAll(spark.read.parquet(f"{before}/clock")).agg(F.max("seen_until").alias("seen_until"))
        rows.write.mode("overwrite").parquet(f"{after}/orders")
        seen.write.mode("overwrite").parquet(f"{after}/clock")
        today = F.broadcast(spark.read.parquet(f"{after}/clock"))
        (spark.read.schema(OPEN_SCHEMA).parquet(f"{after}/orders").crossJoin(today)
         .withColumn("days_overdue", days_between("seen_until", "estimated_at")).where("days_overdue > 0")
         .drop("seen_until").write.mode("overwrite").parquet(f"{out}/overdue"))

    rows = read_landing(spark, landing, S.ORDERS_SCHEMA, max_files_per_trigger=max_files_per_trigger)
    run_batches(latest_states(rows), merge, checkpoint, output_mode="update")
    if not path_exists(spark, f"{out}/overdue"):
        return spark.createDataFrame([], OVERDUE_SCHEMA)
    return spark.read.schema(OVERDUE_SCHEMA).parquet(f"{out}/overdue")
