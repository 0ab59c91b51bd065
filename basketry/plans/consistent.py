"""One consistent data set from the five raw extracts: each key once, every reference resolved."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators.latest import ascending, newest_first
from basketry.sources import schemas as S
from basketry.sources.runs import new_run
from basketry.sources.tables import ShopTables, load_tables
from basketry.sources.workspace import job_folder

OUTCOMES = ("no_key", "repeated", "broken_reference", "kept")
# Table, its key, and for each reference the column and the table whose key it names. Tables follow those they refer to.
RULES = (
    (S.CUSTOMERS, ("customer_trx_id",), {}),
    (S.PRODUCTS, ("product_id",), {}),
    (S.ORDERS, ("order_id",), {"customer_trx_id": S.CUSTOMERS}),
    (S.LINES, ("order_id", "item_no"), {"product_id": S.PRODUCTS, "order_id": S.ORDERS}),
    (S.REVIEWS, ("review_id", "order_id"), {"order_id": S.ORDERS}),
)


def judged_rows(rows: DataFrame, key: Sequence[str], references: dict[str, DataFrame], newest: Sequence[str] = ()) -> DataFrame:
    """``rows`` with their ``outcome``.

    For each key the first row stands, by the times ``newest`` (latest first), then by all columns. Only
    rows that share their key are compared, by an aggregate that is joined back, so a key with very many
    rows fills no task. ``references`` maps columns to tables that hold each valid value once.
    """
    has_key = reduce(lambda a, b: a & b, (F.col(c).isNotNull() for c in key))
    sizes = rows.where(has_key).groupBy(*key).agg(F.count(F.lit(1)).alias("_sharing"))
    found, broken = rows.join(sizes, list(key), "left"), F.lit(False)
    for column, valid in references.items():
        found = found.join(valid.select(column, F.lit(True).alias(f"_found_{column}")), column, "left")
        broken = broken | (F.col(column).isNotNull() & F.col(f"_found_{column}").isNull())
    # Rows may be equal in every column, so each gets a number, stored to stay the same in all uses.
    stored = job_folder(rows.sparkSession, "judged_rows")
    found.select(*rows.columns, "_sharing", broken.alias("_broken"), F.monotonically_increasing_id().alias("_row")).write.parquet(stored)
    found = rows.sparkSession.read.parquet(stored)
    sharing = found.where("_sharing > 1")
    order = F.struct(*newest_first(newest), *ascending(rows.columns), "_row")
    standing = sharing.groupBy(*key).agg(F.min(order).alias("_first")).select(F.col("_first._row").alias("_row"), F.lit(True).alias("_stands"))
    judged = (found.where("_sharing IS NULL OR _sharing = 1").withColumn("_stands", F.lit(True))
              .unionByName(sharing.join(standing, "_row", "left")))
    outcome = (F.when(~has_key, "no_key").when(F.col("_stands").isNull(), "repeated")
               .when(F.col("_broken"), "broken_reference").otherwise("kept"))
    return judged.select(*rows.columns, outcome.alias("outcome"))


def build_consistent_tables(spark: SparkSession, tables: ShopTables, root: str) -> DataFrame:
    """Write the consistent tables and, under ``set_aside``, all other rows with their outcome.

    Each run has a folder of its own under ``root``, which counts once its ``summary`` is complete (see
    ``basketry.sources.runs``). Returns that summary: for each table its rows and how many had each outcome.
    """
    run, counts = new_run(spark, root), []
    for name, key, references in RULES:
        valid = {column: spark.read.parquet(f"{run}/{table}") for column, table in references.items()}
        newest = ("updated_at", "delivered_at") if name == S.ORDERS else ()
        judged = judged_rows(tables.by_name()[name], key, valid, newest)
        judged.where("outcome = 'kept'").drop("outcome").write.parquet(f"{run}/{name}")
        judged.where("outcome <> 'kept'").write.parquet(f"{run}/set_aside/{name}")
        counts.append(judged.agg(F.count(F.lit(1)).alias("rows_in"), *[F.count_if(F.col("outcome") == o).alias(o) for o in OUTCOMES])
                      .select(F.lit(name).alias("table_name"), "*"))
    reduce(DataFrame.unionByName, counts).coalesce(1).write.parquet(f"{run}/summary")
    return spark.read.parquet(f"{run}/summary")


def consistent_dataset_build(spark: SparkSession, folder: str) -> DataFrame:
    return build_consistent_tables(spark, load_tables(spark, folder), job_folder(spark, "consistent_tables"))


def _judged_sql(name: str, key: Sequence[str], references: dict[str, str]) -> str:
    newest = "updated_at DESC, delivered_at DESC NULLS LAST, " if name == S.ORDERS else ""
    order = newest + ", ".join(f"{c} NULLS LAST" for c in S.SCHEMAS[name].fieldNames())
    broken = " OR ".join(f"({c} IS NOT NULL AND {c} NOT IN (SELECT {c} FROM {t}_judged WHERE outcome = 'kept'))"
                         for c, t in references.items()) or "FALSE"
    return f"""{name}_judged AS (SELECT *, CASE WHEN {" OR ".join(f"{c} IS NULL" for c in key)} THEN 'no_key'
    WHEN row_number() OVER (PARTITION BY {", ".join(key)} ORDER BY {order}) > 1 THEN 'repeated'
    WHEN {broken} THEN 'broken_reference' ELSE 'kept' END AS outcome FROM {name})"""


# The same summary for DuckDB.
CONSISTENT_DATASET_SQL = f"WITH {', '.join(_judged_sql(*rule) for rule in RULES)}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS table_name, COUNT(*) AS rows_in, "
    + ", ".join(f"COUNT(*) FILTER (WHERE outcome = '{o}') AS {o}" for o in OUTCOMES) + f" FROM {name}_judged" for name, _, _ in RULES)
