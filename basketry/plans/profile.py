"""Profiles of the input tables: sizes, schemas, entity counts, keys and NULLs.

Each table is scanned once per report.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.coerce import clean_column_name
from basketry.sources import schemas as S
from basketry.sources.tables import ShopTables, load_tables, required_columns, table_path

BLANK_CHARS = " \t\n\r"


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def dataset_profile(tables: ShopTables) -> DataFrame:
    """One row per table: rows, columns and the column list."""
    frames = []
    for name, df in tables.by_name().items():
        cols = [clean_column_name(c) for c in df.columns]
        frames.append(df.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("dataset"), "rows", F.lit(len(cols)).cast("int").alias("columns"),
            F.lit(", ".join(cols)).alias("column_list")))
    return _union(frames)


def dataset_schema(spark: SparkSession, tables: ShopTables, required: dict[str, set[str]] | None = None) -> DataFrame:
    """One row per column of each table: position, cleaned name, type, nullability.

    Built from the tables' schemas (metadata the reader already holds), so no
    data is scanned. ``required`` names columns of each table that are never NULL.
    """
    never = required or {}
    rows = [(name, i + 1, clean_column_name(f.name), f.dataType.simpleString(),
             f.nullable and f.name not in never.get(name, ()))
            for name, df in tables.by_name().items() for i, f in enumerate(df.schema.fields)]
    schema = T.StructType([
        T.StructField("dataset", T.StringType()), T.StructField("position", T.IntegerType()),
        T.StructField("column_name", T.StringType()), T.StructField("data_type", T.StringType()),
        T.StructField("nullable", T.BooleanType())])
    return spark.createDataFrame(rows, schema)


def _distinct_with_null(c: str) -> Column:
    """Distinct values of ``c`` where NULL, if present, counts as one more."""
    return F.count_distinct(c) + F.coalesce(F.max(F.when(F.col(c).isNull(), 1).otherwise(0)), F.lit(0))


def entity_totals(tables: ShopTables) -> DataFrame:
    """Distinct orders, customers and sellers; NULL counts as a value."""
    parts = [
        ("Total Orders", tables.orders, "order_id"),
        ("Total Customers", tables.customers, "customer_trx_id"),
        ("Total Sellers", tables.lines, "seller_id"),
    ]
    return _union([df.agg(_distinct_with_null(c).cast("long").alias("value"))
                   .select(F.lit(metric).alias("metric"), "value") for metric, df, c in parts])


def entity_totals_strict(tables: ShopTables) -> DataFrame:
    """Distinct non-NULL orders, customer transactions, subscribers, sellers, products."""
    customers = tables.customers.agg(F.count_distinct("customer_trx_id").alias("customers"),
                                     F.count_distinct("subscriber_id").alias("subscribers"))
    frames = [
        tables.orders.agg(F.count_distinct("order_id").alias("value")).select(F.lit("orders").alias("metric"), "value"),
        customers.select(F.lit("customers").alias("metric"), F.col("customers").alias("value")),
        customers.select(F.lit("subscribers").alias("metric"), F.col("subscribers").alias("value")),
        tables.lines.agg(F.count_distinct("seller_id").alias("value")).select(F.lit("sellers").alias("metric"), "value"),
        tables.products.agg(F.count_distinct("product_id").alias("value")).select(F.lit("products").alias("metric"), "value"),
    ]
    return _union(frames)


def duplicate_keys(name: str, df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Key health of one table: NULL keys, distinct and repeated keys, replayed rows.

    The table is scanned once: equal rows are counted first, then the counts per key.
    """
    any_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in keys])
    per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = per_row.groupBy(*keys).agg(F.sum("_copies").alias("_rows"), F.count(F.lit(1)).alias("_distinct"))

    def total(c: Column) -> Column:
        return F.coalesce(F.sum(c), F.lit(0))

    return per_key.agg(
        total(F.col("_rows")).alias("rows"), total(F.when(any_null, F.col("_rows"))).alias("null_keys"),
        F.count_if(~any_null).alias("distinct_keys"),
        F.count_if(~any_null & (F.col("_rows") > 1)).alias("repeated_keys"),
        total(F.col("_rows") - F.col("_distinct")).alias("duplicate_rows"),
    ).select(F.lit(name).alias("dataset"), F.lit(", ".join(keys)).alias("key_columns"), "rows", "null_keys",
             "distinct_keys", "repeated_keys", "duplicate_rows")


def duplicate_key_report(tables: ShopTables) -> DataFrame:
    """``duplicate_keys`` for every table under its natural key."""
    return _union([duplicate_keys(name, df, S.NATURAL_KEYS[name])
                   for name, df in tables.by_name().items()])


def null_counts(name: str, df: DataFrame) -> DataFrame:
    """NULL and blank cells per column of one table, in one scan.

    Blanks are counted for text columns only (NULL for other types).
    """
    aggs = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(df.schema.fields):
        aggs.append(F.count_if(F.col(f.name).isNull()).alias(f"_n{i}"))
        if isinstance(f.dataType, T.StringType):
            aggs.append(F.count_if(F.trim(F.col(f.name), F.lit(BLANK_CHARS)) == "").alias(f"_b{i}"))
    counted = df.agg(*aggs)
    per_column = F.array(*[
        F.struct(F.lit(clean_column_name(f.name)).alias("column_name"), F.col(f"_n{i}").alias("nulls"),
                 (F.col(f"_b{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("long"))
                 .alias("blanks"))
        for i, f in enumerate(df.schema.fields)])
    return counted.select(F.lit(name).alias("dataset"), F.col("_rows").alias("rows"), F.inline(per_column)) \
        .select("dataset", "column_name", "rows", "nulls", "blanks")


def null_profile(tables: ShopTables) -> DataFrame:
    return _union([null_counts(name, df) for name, df in tables.by_name().items()])


# --- jobs over an extract folder -------------------------------------------

def tables_as_delivered(spark: SparkSession, folder: str) -> ShopTables:
    """The tables with the columns their files have, not the declared ones."""
    return ShopTables(*(spark.read.parquet(table_path(folder, n)) for n in S.TABLE_NAMES))


def dataset_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return dataset_profile(tables_as_delivered(spark, folder))


def dataset_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """The schemas as the files declare them."""
    required = {n: required_columns(spark, table_path(folder, n)) for n in S.TABLE_NAMES}
    return dataset_schema(spark, tables_as_delivered(spark, folder), required)


def entity_totals_report(spark: SparkSession, folder: str) -> DataFrame:
    return entity_totals(load_tables(spark, folder))


def entity_totals_strict_report(spark: SparkSession, folder: str) -> DataFrame:
    return entity_totals_strict(load_tables(spark, folder))


def duplicate_key_report_report(spark: SparkSession, folder: str) -> DataFrame:
    return duplicate_key_report(load_tables(spark, folder))


def null_profile_report(spark: SparkSession, folder: str) -> DataFrame:
    return null_profile(load_tables(spark, folder))


# --- statements of the same results for DuckDB -----------------------------

DATASET_PROFILE_SQL = """
SELECT 'shop_orders' AS dataset, COUNT(*) AS rows, 9 AS columns,
       'order_id, customer_trx_id, order_status, purchased_at, approved_at, carrier_at, delivered_at, estimated_at, updated_at' AS column_list
FROM shop_orders
UNION ALL SELECT 'customer_list', COUNT(*), 10,
       'customer_trx_id, subscriber_id, subscribe_date, first_order_date, postal_code, city, country, country_code, age, gender'
FROM customer_list
UNION ALL SELECT 'order_lines', COUNT(*), 7,
       'order_id, item_no, product_id, seller_id, ship_limit_at, price, freight' FROM order_lines
UNION ALL SELECT 'product_catalog', COUNT(*), 6,
       'product_id, category, weight_g, length_cm, height_cm, width_cm' FROM product_catalog
UNION ALL SELECT 'order_reviews', COUNT(*), 7,
       'review_id, order_id, score, title, message, created_at, answered_at' FROM order_reviews
"""

ENTITY_TOTALS_SQL = """
SELECT 'Total Orders' AS metric, CAST(COUNT(DISTINCT order_id) + COALESCE(MAX(CASE WHEN order_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) AS value FROM shop_orders
UNION ALL SELECT 'Total Customers', CAST(COUNT(DISTINCT customer_trx_id) + COALESCE(MAX(CASE WHEN customer_trx_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) FROM customer_list
UNION ALL SELECT 'Total Sellers', CAST(COUNT(DISTINCT seller_id) + COALESCE(MAX(CASE WHEN seller_id IS NULL THEN 1 ELSE 0 END), 0) AS BIGINT) FROM order_lines
"""

ENTITY_TOTALS_STRICT_SQL = """
SELECT 'orders' AS metric, COUNT(DISTINCT order_id) AS value FROM shop_orders
UNION ALL SELECT 'customers', COUNT(DISTINCT customer_trx_id) FROM customer_list
UNION ALL SELECT 'subscribers', COUNT(DISTINCT subscriber_id) FROM customer_list
UNION ALL SELECT 'sellers', COUNT(DISTINCT seller_id) FROM order_lines
UNION ALL SELECT 'products', COUNT(DISTINCT product_id) FROM product_catalog
"""


def _duplicate_sql(table: str, keys: tuple[str, ...]) -> str:
    null_test = " OR ".join(f"{k} IS NULL" for k in keys)
    key_list = ", ".join(keys)
    return f"""SELECT '{table}' AS dataset, '{key_list}' AS key_columns, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE {null_test}) AS null_keys,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {key_list} FROM {table} WHERE NOT ({null_test}))) AS distinct_keys,
       (SELECT COUNT(*) FROM (SELECT {key_list} FROM {table} WHERE NOT ({null_test})
                              GROUP BY {key_list} HAVING COUNT(*) > 1)) AS repeated_keys,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table})) AS duplicate_rows
FROM {table}"""


DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    _duplicate_sql(name, S.NATURAL_KEYS[name]) for name in S.TABLE_NAMES)


def _null_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        blanks = (f"COUNT(*) FILTER (WHERE TRIM({f.name}, ' ' || chr(9) || chr(10) || chr(13)) = '')"
                  if isinstance(f.dataType, T.StringType) else "CAST(NULL AS BIGINT)")
        parts.append(f"SELECT '{table}' AS dataset, '{f.name}' AS column_name, COUNT(*) AS rows, "
                     f"COUNT(*) FILTER (WHERE {f.name} IS NULL) AS nulls, {blanks} AS blanks FROM {table}")
    return "\nUNION ALL\n".join(parts)


NULL_PROFILE_SQL = "\nUNION ALL\n".join(_null_sql(name, S.SCHEMAS[name]) for name in S.TABLE_NAMES)

# DuckDB type names mapped to Spark's short names for the types the tables use.
DATASET_SCHEMA_SQL = """
SELECT table_name AS dataset, CAST(column_index AS INTEGER) AS position,
       trim(replace(column_name, chr(65279), '')) AS column_name,
       CASE data_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'BIGINT' THEN 'bigint'
                      WHEN 'DOUBLE' THEN 'double' WHEN 'DATE' THEN 'date' WHEN 'TIMESTAMP' THEN 'timestamp_ntz'
                      WHEN 'BOOLEAN' THEN 'boolean' ELSE lower(data_type) END AS data_type,
       is_nullable AS nullable
FROM duckdb_columns()
WHERE table_name IN ('shop_orders', 'customer_list', 'order_lines', 'product_catalog', 'order_reviews')
"""
