"""Current state of each order from a feed of order states."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ORDER_KEY = "order_id"


def ascending(columns: Sequence[str]) -> list[Column]:
    """Fields of a struct that sorts by ``columns`` from left to right, NULLs last."""
    return [part for c in columns for part in (F.col(c).isNull().alias(f"_no_{c}"), F.col(c))]


def newest_first(columns: Sequence[str]) -> list[Column]:
    """Fields of a struct that sorts by times without zone, the latest first and NULLs last."""
    return [part for c in columns for part in (
        F.col(c).isNull().alias(f"_never_{c}"), (F.lit("1970-01-01").cast("timestamp_ntz") - F.col(c)).alias(f"_before_{c}"))]


def latest_orders(orders: DataFrame, columns: Sequence[str] | None = None, key: str = ORDER_KEY,
                  version: str = "updated_at", tie_break: str = "delivered_at") -> DataFrame:
    """One row per non-NULL ``key``: the row with the greatest ``version``.

    Rows sharing the greatest ``version`` are ordered by ``tie_break`` (NULL
    lowest), then by the remaining columns, so the choice is deterministic and
    exact replays collapse. The pick is one ``max`` over a struct whose leading
    fields are the ordering, which Spark aggregates partially before the
    shuffle: an order with very many states costs one row per map task, not a
    hot partition.

    ``columns`` names the columns wanted besides the key; only those (and
    the ordering columns) are read and carried through the shuffle. Rows that
    tie on both ordering columns are then told apart by the wanted columns.
    """
    wanted = [c for c in (columns if columns is not None else orders.columns) if c != key]
    rest = [c for c in wanted if c not in (version, tie_break)]
    ordered = [version, tie_break] + rest
    picked = (orders.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(F.struct(*[F.col(c) for c in ordered])).alias("_latest")))
    return picked.select(key, *[F.col(f"_latest.{c}").alias(c) for c in wanted])


def first_match(rows: DataFrame, key: str) -> DataFrame:
    """One row per non-NULL ``key``: the first in ascending order of all columns.

    Columns count from left to right and NULLs come last, so a lookup table
    with repeated keys always answers with the same row. Like :func:`latest_orders` it
    is one aggregate that needs no sorting window.
    """
    picked = rows.where(F.col(key).isNotNull()).groupBy(key).agg(F.min(F.struct(*ascending(rows.columns))).alias("_first"))
    return picked.select(*[F.col(f"_first.{c}").alias(c) for c in rows.columns])
