"""Orders day by day: how many stand open, and which days are out of the ordinary."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basketry.functions.labels import country_code_key, status_key
from basketry.operators.latest import latest_orders
from basketry.plans.common import SQL_LATEST_ORDERS
from basketry.sources.schemas import CUSTOMERS, ORDERS
from basketry.sources.tables import read_table

# States in which an order ends without a delivery time.
FINAL_STATES = ("delivered", "canceled", "unavailable")
WEEKS = 8
# An alert needs a distance of so many times the square root of the usual number.
ALERT_DISTANCE = 3.0


def order_backlog_by_day(orders: DataFrame) -> DataFrame:
    """Per calendar day: orders that entered and closed, and those open, with the carrier and overdue at its end.

    An order is open from its purchase date until the day it is delivered or ends otherwise. Each
    order adds to the day on which it enters a state and takes off on the day it leaves, so the
    days are running sums and no order is repeated for every day that it is open.
    """
    last = orders.agg(F.to_date(F.max("updated_at"))).scalar()
    latest = latest_orders(orders, ["order_status", "purchased_at", "carrier_at", "delivered_at", "estimated_at", "updated_at"])
    entry = F.to_date("purchased_at")
    ended = F.coalesce(F.to_date("delivered_at"), F.when(status_key().isin(*FINAL_STATES), F.to_date("updated_at")))
    spans = latest.where("purchased_at IS NOT NULL").select(
        entry.alias("entry"), F.when(ended.isNotNull(), F.greatest(ended, entry)).alias("closed_on"),
        F.when(F.col("carrier_at").isNotNull(), F.greatest(F.to_date("carrier_at"), entry)).alias("carrier"),
        F.when(F.col("estimated_at").isNotNull(), F.greatest(F.date_add(F.to_date("estimated_at"), 1), entry)).alias("late"))

    def change(day: str, entered: int = 0, closed: int = 0, carrier: int = 0, late: int = 0):
        numbers = {"entered": entered, "closed": closed, "carrier": carrier, "late": late}
        return F.struct(F.col(day).alias("day"), *[F.lit(n).alias(f"_{name}") for name, n in numbers.items()])

    # A state that begins when the order has closed never counts.
    carried, overdue = (F.col(c).isNotNull() & (F.col("closed_on").isNull() | (F.col(c) < F.col("closed_on"))) for c in ("carrier", "late"))
    changes = F.array(change("entry", entered=1), change("closed_on", closed=1),
                      F.when(carried, change("carrier", carrier=1)), F.when(carried, change("closed_on", carrier=-1)),
                      F.when(overdue, change("late", late=1)), F.when(overdue, change("closed_on", late=-1)))
    changed = (spans.select(F.explode(changes).alias("c")).select("c.*").where("day IS NOT NULL")
               .groupBy("day").agg(*[F.sum(c).alias(c) for c in ("_entered", "_closed", "_carrier", "_late")]))
    calendar = (spans.agg(F.min("entry").alias("first")).where(F.col("first") <= last)
                .select(F.explode(F.sequence("first", last)).alias("day")))
    # One row per day is left here, few enough for one running sum.
    so_far = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (calendar.join(changed, "day", "left").fillna(0)
            .select("day", F.col("_entered").alias("entered"), F.col("_closed").alias("closed"),
                    F.sum(F.col("_entered") - F.col("_closed")).over(so_far).alias("open_orders"),
                    F.sum("_carrier").over(so_far).alias("with_carrier"), F.sum("_late").over(so_far).alias("overdue")))


def daily_order_alerts(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Each country code's orders per day against the median of the same weekday in the eight weeks before.

    Days without orders count as 0. ``usual`` is NULL until eight weeks have passed, and
    ``alert`` is 'low' or 'high' on days far from it.
    """
    bought = latest_orders(orders, ["customer_trx_id", "purchased_at"]).where("purchased_at IS NOT NULL")
    # One row per transaction and code, so each order counts once under each code.
    codes = customers.select("customer_trx_id", country_code_key().alias("country_code")).distinct()
    counts = (bought.join(codes, "customer_trx_id").groupBy("country_code", F.to_date("purchased_at").alias("day"))
              .agg(F.count(F.lit(1)).alias("orders")))
    days = F.sequence(counts.agg(F.min("day")).scalar(), counts.agg(F.max("day")).scalar())
    quiet = counts.select("country_code").distinct().select("country_code", F.explode(days).alias("day"), F.lit(0).alias("orders"))
    every_day = counts.unionByName(quiet).groupBy("country_code", "day").agg(F.sum("orders").alias("orders"))
    by_day = Window.partitionBy("country_code").orderBy("day")
    before = F.array_sort(F.array(*[F.lag("orders", 7 * week).over(by_day) for week in range(1, WEEKS + 1)]))
    middle = (before[WEEKS // 2 - 1] + before[WEEKS // 2]) / 2
    far = F.abs(F.col("orders") - F.col("usual")) > ALERT_DISTANCE * F.sqrt(F.greatest("usual", F.lit(1.0)))
    return (every_day.withColumn("usual", F.when(F.lag("orders", 7 * WEEKS).over(by_day).isNotNull(), middle))
            .withColumn("alert", F.when(far, F.when(F.col("orders") < F.col("usual"), "low").otherwise("high"))))


def order_backlog_by_day_report(spark: SparkSession, folder: str) -> DataFrame:
    return order_backlog_by_day(read_table(spark, folder, ORDERS))


def daily_order_alerts_report(spark: SparkSession, folder: str) -> DataFrame:
    return daily_order_alerts(read_table(spark, folder, ORDERS), read_table(spark, folder, CUSTOMERS))


# The same results for DuckDB, counted afresh for each day.
ORDER_BACKLOG_BY_DAY_SQL = f"""
WITH {SQL_LATEST_ORDERS},
o AS (SELECT purchased_at::DATE AS entry, carrier_at::DATE AS carrier, estimated_at::DATE AS promised,
    CASE WHEN delivered_at IS NOT NULL THEN greatest(delivered_at::DATE, purchased_at::DATE)
         WHEN lower(trim(order_status)) IN ('delivered', 'canceled', 'unavailable')
         THEN greatest(updated_at::DATE, purchased_at::DATE) END AS closed_on
  FROM latest_orders WHERE purchased_at IS NOT NULL),
days AS (SELECT unnest(generate_series((SELECT MIN(entry) FROM o)::TIMESTAMP,
    (SELECT MAX(updated_at)::DATE FROM shop_orders)::TIMESTAMP, INTERVAL 1 DAY))::DATE AS day)
SELECT day, COUNT(*) FILTER (WHERE entry = day) AS entered, COUNT(*) FILTER (WHERE closed_on = day) AS closed,
  COUNT(*) FILTER (WHERE closed_on IS NULL OR closed_on > day) AS open_orders,
  COUNT(*) FILTER (WHERE (closed_on IS NULL OR closed_on > day) AND carrier <= day) AS with_carrier,
  COUNT(*) FILTER (WHERE (closed_on IS NULL OR closed_on > day) AND promised < day) AS overdue
FROM days LEFT JOIN o ON entry <= day GROUP BY day
"""

DAILY_ORDER_ALERTS_SQL = f"""
WITH {SQL_LATEST_ORDERS},
o AS (SELECT upper(trim(country_code)) AS country_code, purchased_at::DATE AS day, COUNT(DISTINCT order_id) AS orders
  FROM latest_orders JOIN customer_list USING (customer_trx_id) WHERE purchased_at IS NOT NULL GROUP BY ALL),
days AS (SELECT unnest(generate_series((SELECT MIN(day) FROM o)::TIMESTAMP, (SELECT MAX(day) FROM o)::TIMESTAMP,
    INTERVAL 1 DAY))::DATE AS day),
grid AS (SELECT c.country_code, d.day, COALESCE(o.orders, 0) AS orders
  FROM (SELECT DISTINCT country_code FROM o) c CROSS JOIN days d
  LEFT JOIN o ON o.day = d.day AND o.country_code IS NOT DISTINCT FROM c.country_code),
judged AS (SELECT g.country_code, g.day, ANY_VALUE(g.orders) AS orders,
    CASE WHEN g.day - 56 >= (SELECT MIN(day) FROM o) THEN median(b.orders)::DOUBLE END AS usual
  FROM grid g LEFT JOIN grid b ON b.country_code IS NOT DISTINCT FROM g.country_code AND b.day < g.day
    AND b.day >= g.day - 56 AND (g.day - b.day) % 7 = 0 GROUP BY 1, 2)
SELECT *, CASE WHEN orders < usual - 3 * sqrt(greatest(usual, 1)) THEN 'low'
               WHEN orders > usual + 3 * sqrt(greatest(usual, 1)) THEN 'high' END AS alert FROM judged
"""
