"""Loading the five shop tables as one bundle of lazy DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from basketry.sources import schemas as S


@dataclass(frozen=True)
class ShopTables:
    """The five inputs every report reads from.

    Each field is a DataFrame whose columns follow ``basketry.sources.schemas``;
    any source (Parquet, CSV, a catalog table, a stream micro-batch) works as
    long as it has those columns.
    """

    orders: DataFrame
    customers: DataFrame
    lines: DataFrame
    products: DataFrame
    reviews: DataFrame

    def by_name(self) -> dict[str, DataFrame]:
        return {
            S.ORDERS: self.orders,
            S.CUSTOMERS: self.customers,
            S.LINES: self.lines,
            S.PRODUCTS: self.products,
            S.REVIEWS: self.reviews,
        }


def table_path(folder: str, name: str, fmt: str = "parquet") -> str:
    return os.path.join(folder, f"{name}.{fmt}") if fmt == "parquet" else os.path.join(folder, name)


def read_table(spark: SparkSession, folder: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one shop table under its declared types, its columns matched by name.

    A column that the files lack is an error, not a column of NULLs.
    """
    path, schema = table_path(folder, name, fmt), S.SCHEMAS[name]
    headers = S.match_headers(spark.read.format(fmt).load(path).columns, schema)
    in_files = T.StructType([T.StructField(headers[f.name] or f.name, f.dataType) for f in schema.fields])
    return spark.read.schema(in_files).format(fmt).load(path).toDF(*schema.names)


def required_columns(spark: SparkSession, path: str) -> set[str]:
    """Columns that a Parquet table declares as never NULL.

    Spark's reader reports every column as nullable, so the footer of the
    first file is asked.
    """
    files = spark.read.parquet(path).inputFiles()
    if not files:
        return set()
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(min(files)))
    reader = jvm.org.apache.parquet.hadoop.ParquetFileReader.open(
        jvm.org.apache.parquet.hadoop.util.HadoopInputFile.fromPath(file, conf))
    try:
        fields = reader.getFileMetaData().getSchema().getFields()
        return {f.getName() for f in fields if f.getRepetition().toString() == "REQUIRED"}
    finally:
        reader.close()


def load_tables(spark: SparkSession, folder: str, fmt: str = "parquet") -> ShopTables:
    """Read the five tables of one extract folder (``<folder>/<name>.parquet``)."""
    return ShopTables(*(read_table(spark, folder, name, fmt) for name in S.TABLE_NAMES))


def load_csv_tables(spark: SparkSession, folder: str, sep: str = ";") -> ShopTables:
    """Read the five tables from ``;``-separated text folders (``<folder>/<name>``).

    Columns are matched by header name and coerced to the declared types.
    Reviews are read in multi-line mode because messages may hold quoted
    newlines; that file is then read by one task per file, not split.
    """
    from basketry.sources import csv

    return ShopTables(*(csv.read_typed(spark, os.path.join(folder, name), S.SCHEMAS[name], sep=sep,
                                       multi_line=(name == S.REVIEWS))
                        for name in S.TABLE_NAMES))
