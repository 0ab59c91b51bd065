"""A current-state orders table kept up to date from the order feed.

"Latest state per order" is a maximum (greatest ``updated_at``, then the
later ``delivered_at``), so merging is commutative and idempotent: the state
of a set of feed rows does not depend on batch boundaries, order or
repeats. The table is therefore kept like a log-structured store:

- a merge appends the incoming rows as one *delta* folder (``deltas/<name>``),
  costing the size of the batch, not of the table;
- a read takes the newest *base* snapshot plus the deltas it does not cover
  and keeps the latest row per order;
- compaction writes a new base (``base/v<n>/data``) with the list of deltas
  it covers (``base/v<n>/covers``); it runs when enough deltas are pending.

A folder counts only once its ``_SUCCESS`` marker exists, so a merge or
compaction cut short leaves the table as it was; merging the same rows
again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.latest import latest_orders
from basketry.sources import schemas as S
from basketry.sources.tables import read_table
from basketry.sources.workspace import job_folder, list_folders, path_exists

COLUMNS = S.ORDERS_SCHEMA.fieldNames()
# Deltas pending before a merge compacts them into a new base.
COMPACT_AFTER = 16


def _complete(spark: SparkSession, path: str) -> bool:
    return path_exists(spark, f"{path}/_SUCCESS")


def _bases(spark: SparkSession, root: str) -> list[str]:
    return [name for name in list_folders(spark, f"{root}/base")
            if _complete(spark, f"{root}/base/{name}/data") and _complete(spark, f"{root}/base/{name}/covers")]


def _deltas(spark: SparkSession, root: str) -> list[str]:
    return [name for name in list_folders(spark, f"{root}/deltas") if _complete(spark, f"{root}/deltas/{name}")]


def _layout(spark: SparkSession, root: str) -> tuple[str | None, set[str], list[str]]:
    """Newest base, the deltas it covers, and the deltas still pending."""
    bases = _bases(spark, root)
    base = bases[-1] if bases else None
    covered: set[str] = set()
    if base:
        # One row per covered delta: the table's own metadata, not its data.
        covered = {r[0] for r in spark.read.parquet(f"{root}/base/{base}/covers").collect()}
    pending = [d for d in _deltas(spark, root) if d not in covered]
    return base, covered, pending


def current_state(spark: SparkSession, root: str) -> DataFrame:
    """One row per order: the latest state over the base and pending deltas."""
    base, _, pending = _layout(spark, root)
    paths = ([f"{root}/base/{base}/data"] if base else []) + [f"{root}/deltas/{d}" for d in pending]
    if not paths:
        return spark.createDataFrame([], S.ORDERS_SCHEMA)
    rows = spark.read.schema(S.ORDERS_SCHEMA).parquet(*paths)
    return latest_orders(rows).select(*COLUMNS)


def append_delta(feed: DataFrame, root: str, name: str) -> None:
    """Write ``feed`` as delta ``name``; writing the same name again replaces it."""
    feed.select(*COLUMNS).write.mode("overwrite").parquet(f"{root}/deltas/{name}")


def compact(spark: SparkSession, root: str, at_least: int = 1) -> None:
    """Fold the pending deltas into a new base snapshot, if there are ``at_least`` so many."""
    base, covered, pending = _layout(spark, root)
    if len(pending) < max(1, at_least):
        return
    number = int(base[1:]) + 1 if base else 1
    target = f"{root}/base/v{number:08d}"
    current_state(spark, root).write.mode("overwrite").parquet(f"{target}/data")
    names = sorted(covered | set(pending))
    spark.createDataFrame([(n,) for n in names], "delta string").write.mode("overwrite").parquet(f"{target}/covers")


def upsert_orders(spark: SparkSession, feed: DataFrame, root: str, delta_name: str | None = None,
                  compact_after: int = COMPACT_AFTER) -> DataFrame:
    """Merge ``feed`` rows into the state table at ``root``; return the new state.

    ``delta_name`` makes the merge replace-on-retry (a stream passes its
    batch id); by default every merge gets a fresh name.
    """
    append_delta(feed, root, delta_name or f"m-{uuid.uuid4().hex}")
    compact(spark, root, compact_after)
    return current_state(spark, root)


def order_state_upsert_report(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the whole order feed into a fresh state table, then merge it again.

    The second merge must change nothing; the returned table is the final
    state, compacted into one base snapshot.
    """
    feed = read_table(spark, folder, "shop_orders")
    root = job_folder(spark, "order_state")
    upsert_orders(spark, feed, root)
    upsert_orders(spark, feed, root)
    compact(spark, root)
    return current_state(spark, root)


# The state table after merging the whole feed: each order's latest row.
ORDER_STATE_UPSERT_SQL = """
SELECT order_id, customer_trx_id, order_status, purchased_at, approved_at, carrier_at, delivered_at,
       estimated_at, updated_at
FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                   ORDER BY updated_at DESC NULLS LAST, delivered_at DESC NULLS LAST) AS rn
      FROM shop_orders WHERE order_id IS NOT NULL) WHERE rn = 1
"""
