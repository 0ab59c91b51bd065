"""The delivery day to promise at checkout."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.calendar import days_between
from basketry.functions.labels import country_code_key
from basketry.operators.latest import first_match, latest_orders
from basketry.plans.learning import SPLIT_DAY
from basketry.sources.schemas import CUSTOMERS, ORDERS
from basketry.sources.tables import read_table

# A day after the promise costs as much as so many days before it.
LATE_COST = 19
# Orders younger than this when learning ends are left out: of these, only the fast ones have arrived.
SETTLED_DAYS = 60
# Countries with fewer delivered orders get the promise that suits all.
LEAST_ORDERS = 1_000


def _with_country(orders: DataFrame, customers: DataFrame) -> DataFrame:
    people = first_match(customers.select("customer_trx_id", country_code_key().alias("country_code")), "customer_trx_id")
    return orders.join(people, "customer_trx_id", "left").withColumn("country_code", F.coalesce("country_code", F.lit("")))


def cheapest_promises(delivered: DataFrame) -> DataFrame:
    """``promise_days`` for each ``country_code`` with enough orders, and under NULL for all together.

    With early and late days weighed, the cheapest promise is the day by which
    ``LATE_COST`` of ``LATE_COST + 1`` orders have arrived. It is read from counts per day, so no
    country's orders are gathered in one place.
    """
    per_day = delivered.rollup("days", "country_code").agg(F.count(F.lit(1)).alias("n"), F.grouping("country_code").alias("_all"))
    per_day = per_day.where("days IS NOT NULL")
    group = Window.partitionBy("_all", "country_code")
    arrived = F.sum("n").over(group.orderBy("days")) * (LATE_COST + 1) >= F.col("_orders") * LATE_COST
    return (per_day.withColumn("_orders", F.sum("n").over(group)).withColumn("_enough", arrived)
            .where(F.col("_enough") & ((F.col("_all") == 1) | (F.col("_orders") >= LEAST_ORDERS)))
            .groupBy("_all", "country_code").agg(F.min("days").cast("int").alias("promise_days")).drop("_all"))


def delivery_promise(orders: DataFrame, customers: DataFrame, today: str = SPLIT_DAY) -> DataFrame:
    """The promised and the actual days to delivery of each order purchased from ``today`` on.

    Promises are learned from what was known before ``today`` and depend on the customer's country alone: sellers,
    categories and weekdays made no difference in the shop's data. They are NULL if nothing had been delivered yet.
    """
    start = F.lit(today).cast("timestamp_ntz")
    facts = ["customer_trx_id", "purchased_at", "delivered_at"]
    days = days_between("delivered_at", "purchased_at")
    known = latest_orders(orders.where(F.col("updated_at") < start), facts)
    settled = known.where((F.col("purchased_at") < F.date_sub(F.lit(today).cast("date"), SETTLED_DAYS)) & F.col("delivered_at").isNotNull())
    promises = cheapest_promises(_with_country(settled, customers).select("country_code", F.greatest(days, F.lit(0)).alias("days")))
    overall = promises.where("country_code IS NULL").agg(F.max("promise_days")).scalar()
    asked = latest_orders(orders, facts).where(F.col("purchased_at") >= start)
    return (_with_country(asked, customers).join(promises, "country_code", "left")
            .select("order_id", F.coalesce("promise_days", overall).alias("promise_days"), days.alias("actual_days")))


def delivery_promise_report(spark: SparkSession, folder: str) -> DataFrame:
    return delivery_promise(read_table(spark, folder, ORDERS), read_table(spark, folder, CUSTOMERS))
