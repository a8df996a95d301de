"""Typed scans of the stored tables.

Each table is a Parquet dataset named ``<name>.parquet`` under a source
location (local, HDFS or object store). Scans declare their schema, so no
inference pass runs, and return lazy DataFrames: later ``select`` and
``filter`` calls reach the Parquet reader as column pruning and pushed
filters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

QUOTES_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("date", T.DateType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("ticker", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("name", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("industry", T.StringType()),
    ]
)

QUOTE_LINES_SCHEMA = T.StructType(
    [
        T.StructField("line_id", T.LongType()),
        T.StructField("file", T.StringType()),
        T.StructField("line_no", T.IntegerType()),
        T.StructField("line", T.StringType()),
    ]
)

SCHEMAS = {
    "quotes": QUOTES_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "quote_lines": QUOTE_LINES_SCHEMA,
}


def table_path(source: str, name: str) -> str:
    return f"{source.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(source, name))


def read_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Daily bars as delivered: repeats, revisions and late loads included."""
    return read_table(spark, source, "quotes")


def read_listings(spark: SparkSession, source: str) -> DataFrame:
    """Company rows as the company file gives them (raw, uncleaned)."""
    return read_table(spark, source, "listings")


def read_quote_lines(spark: SparkSession, source: str) -> DataFrame:
    """Raw text lines of incoming files, one row per line."""
    return read_table(spark, source, "quote_lines")
