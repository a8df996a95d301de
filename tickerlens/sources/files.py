"""Delimited-file sources and named views.

Price and company files come as comma-separated text with a header. They are
read with declared schemas (no inference pass) and CSV quote handling, so a
company name such as ``"Yorven Partners, Inc."`` stays one field. Header
lines repeated inside concatenated files are dropped after the read, and
unreadable values become null instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.columns import MISSING_TOKENS, missing_to_null, parse_double, parse_iso_date, parse_long
from tickerlens.operators.companies import clean_companies, drop_header_rows
from tickerlens.operators.settle import settle_quotes
from tickerlens.sources.sinks import write_table
from tickerlens.sources.tables import LISTINGS_SCHEMA, QUOTES_SCHEMA, read_listings, read_quote_lines, read_quotes, table_path

PRICE_TEXT_SCHEMA = (
    "ticker string, open string, close string, adj_close string, low string, high string, volume string, date string"
)
COMPANY_TEXT_SCHEMA = "ticker string, exchange string, name string, sector string, industry string"
INDEXED_COMPANY_TEXT_SCHEMA = "id string, " + COMPANY_TEXT_SCHEMA


def _csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_prices_csv(spark: SparkSession, path: str) -> DataFrame:
    """Daily prices from 8-column CSV files (local, HDFS or object store) as typed quotes.

    Rows without a ticker or a valid date are dropped; other unreadable values
    become null. A row's ``loaded_at`` is the time its file was last modified,
    so settling prefers newer files.
    """
    loaded = _csv(spark, path, PRICE_TEXT_SCHEMA).select("*", F.col("_metadata.file_modification_time").alias("loaded_at"))
    raw = drop_header_rows(loaded.withColumn("ticker", F.trim("ticker")))
    typed = raw.select(
        "ticker",
        *[parse_double(missing_to_null(F.trim(c), MISSING_TOKENS)).alias(c) for c in ("open", "close", "adj_close", "low", "high")],
        parse_long(missing_to_null(F.trim("volume"), MISSING_TOKENS)).alias("volume"),
        parse_iso_date(F.trim("date")).alias("date"),
        "loaded_at",
    )
    return typed.where(F.col("ticker").isNotNull() & (F.col("ticker") != "") & F.col("date").isNotNull())


def read_companies_csv(spark: SparkSession, path: str, indexed: bool = False) -> DataFrame:
    """Company rows from CSV: raw (5 columns, quoted names may hold commas) or cleaned
    with a leading row index (6 columns). Missing-value spellings become null."""
    schema = INDEXED_COMPANY_TEXT_SCHEMA if indexed else COMPANY_TEXT_SCHEMA
    rows = drop_header_rows(_csv(spark, path, schema))
    rows = rows.withColumns({c: missing_to_null(c, MISSING_TOKENS) for c in ("exchange", "name", "sector", "industry")})
    if indexed:
        rows = rows.withColumn("id", parse_long("id"))
    return rows


def store_files(spark: SparkSession, prices: str, companies: str, location: str) -> str:
    """Stores raw price and company files as the tables that jobs read; returns ``location``."""
    write_table(read_prices_csv(spark, prices).select(*QUOTES_SCHEMA.names), table_path(location, "quotes"))
    write_table(read_companies_csv(spark, companies).select(*LISTINGS_SCHEMA.names), table_path(location, "listings"))
    return location


def register_views(spark: SparkSession, source: str, prefix: str = "") -> list[str]:
    """Registers the stored tables and the main intermediate results as temporary views.

    Views: ``quotes``, ``listings``, ``quote_lines`` (as stored),
    ``settled_quotes`` (one row per ticker and date) and ``companies``
    (cleaned, sectors filled). SQL over them is planned by the same optimizer
    as the DataFrame jobs. Returns the view names.
    """
    quotes = read_quotes(spark, source)
    listings = read_listings(spark, source)
    views = {
        "quotes": quotes,
        "listings": listings,
        "quote_lines": read_quote_lines(spark, source),
        "settled_quotes": settle_quotes(quotes),
        "companies": clean_companies(listings),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(prefix + name)
    return [prefix + n for n in views]
