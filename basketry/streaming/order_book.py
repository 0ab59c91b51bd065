"""A current line per order from three streams: order states, order lines and reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.coerce import valid_score
from basketry.functions.labels import status_key
from basketry.functions.money import line_revenue, rounded_money
from basketry.sources import schemas as S
from basketry.streaming.runner import read_landing, run_batches

COLUMNS = ("order_status", "purchased_at", "lines", "revenue", "valid_reviews", "lowest_score")


def stream_order_book(spark: SparkSession, landings: dict[str, str], out: str, checkpoint: str) -> DataFrame:
    """Status, purchase time, lines, revenue and review figures of every order seen in any stream.

    ``landings`` names the folders in which files of orders, lines and reviews arrive. All three streams
    feed one streaming aggregate by order, so the order of arrival makes no difference and no row is
    late. Each batch writes only the orders of which it brought news, to a folder of its own that a
    repeated batch replaces; readers take each order's newest line.
    """
    def rows(name: str) -> DataFrame:
        return read_landing(spark, landings[name], S.SCHEMAS[name])

    states = rows(S.ORDERS).select("order_id", F.struct("updated_at", "delivered_at", status_key().alias("order_status"),
                                                        "purchased_at").alias("_state"))
    lines = rows(S.LINES).select("order_id", line_revenue().alias("_revenue"), F.lit(1).alias("_line"))
    reviews = rows(S.REVIEWS).select("order_id", valid_score("score").alias("_score"))
    book = (states.unionByName(lines, allowMissingColumns=True).unionByName(reviews, allowMissingColumns=True)
            .where("order_id IS NOT NULL").groupBy("order_id")
            .agg(F.max("_state").alias("_state"), F.count("_line").alias("lines"), rounded_money(F.sum("_revenue")).alias("revenue"),
                 F.count("_score").alias("valid_reviews"), F.min("_score").alias("lowest_score"))
            .select("order_id", "_state.order_status", "_state.purchased_at", "lines", "revenue", "valid_reviews", "lowest_score"))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out}/batch={batch_id}")

    run_batches(book, write, checkpoint, output_mode="update")
    newest = spark.read.parquet(out).groupBy("order_id").agg(F.max(F.struct("batch", *COLUMNS)).alias("_line"))
    return newest.select("order_id", *[f"_line.{c}" for c in COLUMNS])
