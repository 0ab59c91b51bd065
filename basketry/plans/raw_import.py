"""Loading the shop's own raw text files into the typed tables that the reports read."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.plans.publish import typed_table
from basketry.sources import csv
from basketry.sources import schemas as S


def column_facts(table: DataFrame) -> DataFrame:
    """``column_name``, ``rows``, ``nulls`` and ``distinct_values`` of every column.

    Cells are counted by column and value first, so all columns take one pass
    and a value that fills most of a column is one row for each task.
    """
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in table.columns])
    return (table.select(F.inline(cells)).groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("_n"))
            .groupBy("column_name").agg(
                F.sum("_n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("_n")).otherwise(0)).alias("nulls"),
                F.count("value").alias("distinct_values")))


def import_raw_files(spark: SparkSession, files: str, out_root: str, sep: str = ";") -> DataFrame:
    """Write a typed table under ``out_root`` for each of the five text folders ``<files>/<table>``.

    Columns are found by header name, in the shop's spelling or ours, whatever their order; a
    missing one is an error before anything is written. Quoted text keeps its line breaks, so one task reads a
    file as a whole: large tables should arrive in several files. Running it again replaces the
    tables. Returns a row for each file column: where it went, its rows, NULLs and distinct values as stored.
    """
    loaded = {}
    for name in S.TABLE_NAMES:
        path = f"{files}/{name}"
        headers = S.match_headers(csv.read_raw_text(spark, path, sep, multi_line=True).columns, S.SCHEMAS[name])
        loaded[name] = headers, csv.read_typed(spark, path, S.SCHEMAS[name], sep, multi_line=True)
    facts = []
    for name, (headers, table) in loaded.items():
        in_file = {column: header for column, header in headers.items() if header is not None}
        typed = typed_table(name, table.select(*in_file))
        typed.write.mode("overwrite").parquet(f"{out_root}/{name}")
        stored = spark.read.schema(typed.schema).parquet(f"{out_root}/{name}")
        found = F.create_map(*[F.lit(text) for pair in in_file.items() for text in pair])
        # An empty table has no cells, but its columns are listed all the same.
        columns = spark.createDataFrame([(column,) for column in in_file], "column_name string")
        facts.append(F.broadcast(columns).join(column_facts(stored), "column_name", "left").select(
            F.lit(name).alias("dataset"), found[F.col("column_name")].alias("source_column"), "column_name",
            *[F.coalesce(c, F.lit(0)).alias(c) for c in ("rows", "nulls", "distinct_values")]))
    return reduce(DataFrame.unionByName, facts)
