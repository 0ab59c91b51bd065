"""Incremental ingest of the order feed into the current-state orders table."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from basketry.plans.order_state import COMPACT_AFTER, append_delta, compact, current_state
from basketry.sources import schemas as S
from basketry.streaming.runner import read_landing, run_batches

STATE_COLUMNS = ("order_id", "order_status", "purchased_at", "delivered_at", "updated_at")


def ingest_orders(spark: SparkSession, landing: str, state_root: str, checkpoint: str,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """Merge every order file that has landed into the state table; return the state.

    Each micro-batch is appended to the state table as one delta (the cost of
    the batch, not of the table). Pending deltas are compacted into a new base
    only once there are ``COMPACT_AFTER`` of them. A replayed batch rewrites its own delta, and a row
    older than the stored state never wins, so stops, restarts and late
    files are all safe.
    """
    stream = read_landing(spark, landing, S.ORDERS_SCHEMA, max_files_per_trigger=max_files_per_trigger)

    stream_key = hashlib.sha1(checkpoint.rstrip("/").encode()).hexdigest()[:16]

    def merge(batch: DataFrame, batch_id: int) -> None:
        # The delta is named after the checkpoint and batch id: a replayed
        # batch rewrites its own delta instead of adding another.
        append_delta(batch, state_root, f"s-{stream_key}-{batch_id:012d}")

    run_batches(stream, merge, checkpoint, name=None)
    compact(spark, state_root, COMPACT_AFTER)
    return current_state(spark, state_root).select(*STATE_COLUMNS)
