"""Erasing the personal data of customers who have long been inactive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.sources.runs import new_run
from basketry.sources.schemas import CUSTOMERS, REVIEWS
from basketry.sources.tables import ShopTables, load_tables
from basketry.sources.workspace import ensure_checkpoint_dir, job_folder

ERASED = "erased"
INACTIVE_MONTHS = 24
PERSONAL = {
    CUSTOMERS: ("subscriber_id", "subscribe_date", "first_order_date", "postal_code", "city", "age", "gender"),
    REVIEWS: ("title", "message"),
}


def active_subscribers(tables: ShopTables) -> DataFrame:
    """Subscribers who bought or subscribed in the two years before the newest order update."""
    cutoff = tables.orders.agg(F.add_months(F.to_date(F.max("updated_at")), -INACTIVE_MONTHS)).scalar()
    recent = tables.orders.where(F.to_date("purchased_at") >= cutoff).select("customer_trx_id")
    return (tables.customers.join(recent, "customer_trx_id", "left_semi").select("subscriber_id")
            .unionByName(tables.customers.where(F.col("subscribe_date") >= cutoff).select("subscriber_id")).distinct())


def _written(rows: DataFrame, name: str, path: str) -> DataFrame:
    """Write ``rows`` without the personal data of those marked ``_inactive``; count values per column."""
    def kept(column: str):
        gone = F.lit(ERASED if column == "subscriber_id" else None)
        return F.when(F.col("_inactive"), gone).otherwise(F.col(column)).cast(rows.schema[column].dataType)

    columns = [c for c in rows.columns if c != "_inactive"]
    rows.select(*[kept(c).alias(c) if c in PERSONAL[name] else c for c in columns]).write.parquet(path)
    counts = []
    for column in PERSONAL[name]:
        value = F.col(column).isNotNull() & ((F.col(column) != ERASED) if column == "subscriber_id" else F.lit(True))
        counts.append(F.struct(F.lit(name).alias("table_name"), F.lit(column).alias("column_name"),
                               F.count_if(value & F.col("_inactive")).alias("erased"),
                               F.count_if(value & ~F.col("_inactive")).alias("remaining")))
    return rows.agg(F.array(*counts).alias("counts")).select(F.inline("counts"))


def erase_inactive_customers(spark: SparkSession, tables: ShopTables, root: str) -> DataFrame:
    """Write customers and reviews without the personal data of inactive subscribers; count what was erased.

    No row goes and sales facts stay. Texts of reviews go where their order reaches an
    inactive subscriber. Each run writes to a folder of its own under ``root`` (see ``basketry.sources.runs``)
    and leaves the tables that it read whole; retire those once the run is complete. Only
    ids of active subscribers and of orders are stored on the way.
    """
    ensure_checkpoint_dir(spark)
    run = new_run(spark, root)
    active = active_subscribers(tables).checkpoint().withColumn("_active", F.lit(True))
    people = (tables.customers.join(active, "subscriber_id", "left").withColumn("_inactive", F.col("_active").isNull())
              .select(*tables.customers.columns, "_inactive"))
    silent = people.where("_inactive").select("customer_trx_id")
    orders = tables.orders.join(silent, "customer_trx_id", "left_semi").select("order_id").distinct().checkpoint()
    reviews = (tables.reviews.join(orders.withColumn("_silent", F.lit(True)), "order_id", "left")
               .withColumn("_inactive", F.col("_silent").isNotNull()).select(*tables.reviews.columns, "_inactive"))
    counts = _written(people, CUSTOMERS, f"{run}/{CUSTOMERS}").unionByName(_written(reviews, REVIEWS, f"{run}/{REVIEWS}"))
    counts.coalesce(1).write.parquet(f"{run}/summary")
    return spark.read.parquet(f"{run}/summary")


def inactive_customer_erasure(spark: SparkSession, folder: str) -> DataFrame:
    return erase_inactive_customers(spark, load_tables(spark, folder), job_folder(spark, "erasure"))


# The same counts for DuckDB.
INACTIVE_CUSTOMER_ERASURE_SQL = """
WITH cutoff AS (SELECT (MAX(updated_at)::DATE - INTERVAL 2 YEAR)::DATE AS day FROM shop_orders),
active AS (SELECT subscriber_id FROM customer_list WHERE subscribe_date >= (SELECT day FROM cutoff)
  UNION SELECT subscriber_id FROM customer_list JOIN shop_orders USING (customer_trx_id)
  WHERE purchased_at >= (SELECT day FROM cutoff)),
c AS (SELECT *, subscriber_id NOT IN (SELECT subscriber_id FROM active) AS inactive FROM customer_list),
r AS (SELECT *, order_id IN (SELECT order_id FROM shop_orders JOIN c USING (customer_trx_id) WHERE inactive) AS inactive
  FROM order_reviews)
""" + "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, COUNT({column}) FILTER (WHERE inactive) AS erased, "
    f"COUNT({column}) FILTER (WHERE NOT inactive) AS remaining FROM {source}"
    for table, source in ((CUSTOMERS, "c"), (REVIEWS, "r")) for column in PERSONAL[table])
