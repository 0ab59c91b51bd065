"""Delimited text in and out.

Raw extracts arrive as ``;``-separated text with a header. They are read as
text by header name (never by position), header names are cleaned, and each
declared column is coerced by name, so a reordered or padded header still
lands in the right column and junk becomes NULL instead of failing the job.
Reports are published as comma-separated CSV with a header; the reader and
writer use the same quoting so a published report reads back unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.coerce import clean_column_name, parse_date, parse_minute_timestamp
from basketry.sources.schemas import match_headers

# Quoting shared by the report writer and reader: RFC 4180 doubled quotes,
# values never trimmed, NULL as an empty field. Spark writes empty text as a
# quoted empty field ("") and reads that back as empty text.
REPORT_OPTIONS = {
    "header": "true",
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
    "dateFormat": "yyyy-MM-dd",
}


# Marker the reader gives a quoted empty field, so empty text can be told
# apart from NULL (an unquoted empty field) and restored afterwards.
_EMPTY_MARK = "\u0001"


def clean_header(df: DataFrame) -> DataFrame:
    """Remove byte-order marks and surrounding white space from every column name."""
    return df.toDF(*[clean_column_name(c) for c in df.columns])


def read_raw_text(spark: SparkSession, path: str, sep: str = ";", multi_line: bool = False,
                  encoding: str = "UTF-8") -> DataFrame:
    """Every column as text, named by the (cleaned) header."""
    reader = (spark.read.option("header", "true").option("sep", sep).option("encoding", encoding)
              .option("inferSchema", "false").option("quote", '"').option("escape", '"')
              .option("multiLine", str(multi_line).lower())
              .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
              .option("emptyValue", _EMPTY_MARK))
    raw = clean_header(reader.csv(path))
    return raw.select(*[F.when(F.col(c) == _EMPTY_MARK, F.lit("")).otherwise(F.col(c)).alias(c)
                        for c in raw.columns])


def read_inferred(spark: SparkSession, path: str, sep: str = ";", encoding: str = "UTF-8",
                  multi_line: bool = False) -> DataFrame:
    """Header and types inferred from the file (one extra pass), names cleaned.

    Set ``multi_line`` for files whose quoted text holds line breaks.
    """
    df = (spark.read.option("header", "true").option("sep", sep).option("encoding", encoding)
          .option("quote", '"').option("escape", '"').option("multiLine", str(multi_line).lower())
          .option("inferSchema", "true").csv(path))
    return clean_header(df)


def coerce_text(c: Column, dtype: T.DataType) -> Column:
    """Text -> ``dtype``; unparseable values become NULL."""
    if isinstance(dtype, T.StringType):
        return c
    if isinstance(dtype, (T.TimestampNTZType, T.TimestampType)):
        return parse_minute_timestamp(c)
    if isinstance(dtype, T.DateType):
        return parse_date(c)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return F.trim(c).try_cast("decimal(38,18)").try_cast(dtype)
    return F.trim(c).try_cast(dtype)


def read_typed(spark: SparkSession, path: str, schema: T.StructType, sep: str = ";",
               multi_line: bool = False) -> DataFrame:
    """Read delimited text and coerce each declared column by header name.

    A column missing from the header is an error; extra columns are dropped.
    """
    raw = read_raw_text(spark, path, sep=sep, multi_line=multi_line)
    headers = match_headers(raw.columns, schema)
    return raw.select(*[
        (coerce_text(F.col(f"`{headers[f.name]}`"), f.dataType) if headers[f.name] else F.lit(None).cast(f.dataType))
        .alias(f.name) for f in schema.fields])


def write_report(df: DataFrame, path: str, single_file: bool = False) -> None:
    """Publish a report as CSV with a header, replacing anything at ``path``.

    Partitions are written in parallel; ``single_file`` merges them into one
    part file, which makes the last stage serial and is meant for small
    reports only.
    """
    out = df.coalesce(1) if single_file else df
    out.write.mode("overwrite").options(**REPORT_OPTIONS).csv(path)


def read_report(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a published report back under its known schema.

    NULL and empty text stay distinct: the writer leaves NULL fields empty
    and quotes empty text as ``""``.
    """
    df = (spark.read.schema(schema).options(**REPORT_OPTIONS).option("multiLine", "true")
          .option("emptyValue", _EMPTY_MARK).csv(path))
    return df.select(*[
        (F.when(F.col(f.name) == _EMPTY_MARK, F.lit("")).otherwise(F.col(f.name))
         if isinstance(f.dataType, T.StringType) else F.col(f.name)).alias(f.name)
        for f in schema.fields])


def write_text_table(df: DataFrame, path: str, sep: str = ";") -> None:
    """Write a table as delimited text with a header, the layout raw extracts use."""
    (df.write.mode("overwrite").option("header", "true").option("sep", sep)
     .option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss").option("dateFormat", "yyyy-MM-dd")
     .csv(path))
