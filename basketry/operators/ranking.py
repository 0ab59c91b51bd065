"""Dense ranks and per-group top-k that stay distributed.

A window without ``partitionBy`` sorts every row in one task. ``dense_rank_by``
instead ranks the distinct sort keys: they are range-partitioned, sorted inside
each partition and numbered there, and each partition's numbers are shifted by
the count of keys in earlier partitions, so only the per-partition counts (one
row per partition) meet in one place. Equal keys
are one row of the key table, so ties never make a hot partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.sources.workspace import ensure_checkpoint_dir

# (column, descending) pairs; descending keys put NULL last, ascending first.
SortKey = tuple[str, bool]


def sort_spec(key: SortKey) -> Column:
    name, descending = key
    return F.col(name).desc_nulls_last() if descending else F.col(name).asc_nulls_first()


def global_positions(df: DataFrame, key_cols: Sequence[str], specs: Sequence[Column],
                     buckets: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1..n in ``specs`` order, as column ``_global``.

    Rows are range-partitioned on the sort, sorted within each partition and
    numbered there; each partition's numbers are then shifted
    by the count of rows in earlier partitions. That numbered table is
    checkpointed once so its range partitioning, which Spark samples at run
    time, is fixed before the offsets are derived from it. Rows with equal
    sort keys get distinct, arbitrary consecutive numbers.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id().cast("long")
    numbered = (df.repartitionByRange(n, *specs)
                .sortWithinPartitions(*specs)
                .select(*key_cols, part.alias("_bucket"),
                        (F.monotonically_increasing_id() - F.shiftleft(part, 33) + 1).alias("_local"))
                .checkpoint())
    # One row per range partition: a bounded table, safe to gather and broadcast.
    counts = numbered.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    return (numbered.join(F.broadcast(offsets), on="_bucket")
            .select(*key_cols, (F.col("_offset") + F.col("_local")).alias("_global")))


def _within_partition(positions: DataFrame, partition_by: Sequence[str], col: str) -> DataFrame:
    """Turn global positions into positions within each partition group.

    Partition columns lead the sort, so each group's rows are contiguous and
    its first position is the group's minimum.
    """
    if not partition_by:
        return positions.withColumn(col, F.col("_global"))
    firsts = positions.groupBy(*partition_by).agg(F.min("_global").alias("_first"))
    return (positions.join(firsts.withColumnsRenamed({p: f"_p_{p}" for p in partition_by}),
                           on=[positions[p].eqNullSafe(F.col(f"_p_{p}")) for p in partition_by])
            .withColumn(col, F.col("_global") - F.col("_first") + 1)
            .drop("_first", *[f"_p_{p}" for p in partition_by]))


def dense_rank_by(df: DataFrame, order_by: Sequence[SortKey], partition_by: Sequence[str] = (),
                  rank_col: str = "rank", buckets: int | None = None) -> DataFrame:
    """Add ``rank_col``: the dense rank of each row's sort key.

    Within each ``partition_by`` group, rows are ranked by ``order_by``; rows
    with equal keys share a rank and ranks have no gaps. Only the distinct
    keys are numbered, so a key shared by many rows is one row of the
    numbered table and never a hot partition.
    """
    key_cols = list(partition_by) + [name for name, _ in order_by]
    specs = [F.col(p).asc_nulls_first() for p in partition_by] + [sort_spec(k) for k in order_by]
    positions = global_positions(df.select(*key_cols).distinct(), key_cols, specs, buckets)
    ranked = _within_partition(positions, partition_by, rank_col)
    ranked = ranked.select(*[F.col(c).alias(f"_k_{c}") for c in key_cols],
                           F.col(rank_col).cast("int").alias(rank_col))
    cond = [df[c].eqNullSafe(ranked[f"_k_{c}"]) for c in key_cols]
    return df.join(ranked, on=cond, how="inner").drop(*[f"_k_{c}" for c in key_cols])


def sequence_by(df: DataFrame, partition_by: Sequence[str], order_by: Sequence[SortKey],
                seq_col: str = "seq") -> DataFrame:
    """Number rows 1..n within each group and attach the previous row's sort values.

    ``partition_by`` plus ``order_by`` must identify each row. The previous
    row of a group is found by an equi-join on the global position, a key
    that is unique, so no group is ever handled by a single task. Adds
    ``seq_col`` and ``_prev_<c>`` for the first ``order_by`` column ``c``
    (NULL on each group's first row).
    """
    order_names = [name for name, _ in order_by]
    key_cols = list(partition_by) + order_names
    specs = [F.col(p).asc_nulls_first() for p in partition_by] + [sort_spec(k) for k in order_by]
    positions = global_positions(df.select(*key_cols), key_cols, specs)
    numbered = _within_partition(positions, partition_by, seq_col)
    first = order_names[0]
    prev = numbered.select((F.col("_global") + 1).alias("_global"),
                           *[F.col(p).alias(f"_q_{p}") for p in partition_by],
                           F.col(first).alias(f"_prev_{first}"))
    same_group = [F.col(p).eqNullSafe(F.col(f"_q_{p}")) for p in partition_by]
    linked = numbered.join(prev, "_global", "left")
    if same_group:
        test = same_group[0]
        for extra in same_group[1:]:
            test = test & extra
        linked = linked.withColumn(f"_prev_{first}", F.when(test, F.col(f"_prev_{first}")))
    return linked.drop("_global", *[f"_q_{p}" for p in partition_by])


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column],
                    k: int, position_col: str = "position") -> DataFrame:
    """The first ``k`` rows of each group in ``order_by`` order, numbered 1..k.

    ``row_number`` followed by a ``<= k`` filter lets Spark cut each group to
    ``k`` rows inside every map task before the shuffle, so a huge group
    never reaches one task whole.
    """
    w = Window.partitionBy(*group_by).orderBy(*order_by)
    return (df.withColumn(position_col, F.row_number().over(w))
            .where(F.col(position_col) <= k))
