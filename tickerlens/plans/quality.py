"""Data-quality jobs: duplicates, revisions, invalid prices, lateness, gaps and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import audits
from tickerlens.operators.companies import drop_header_rows, known_sectors, null_counts
from tickerlens.plans.inputs import cleaned_companies, delivered_quotes, settled_quotes
from tickerlens.sources.tables import read_listings, read_quotes


def duplicate_quote_audit(spark: SparkSession, source: str) -> DataFrame:
    """Keys delivered more than once, with copies, loads, distinct closes and conflicts."""
    return audits.duplicate_keys(read_quotes(spark, source))


def revision_audit(spark: SparkSession, source: str) -> DataFrame:
    """Revised keys: first delivered close, settled close and the change between them."""
    return audits.revisions(read_quotes(spark, source))


def invalid_quote_audit(spark: SparkSession, source: str) -> DataFrame:
    """Distinct delivered rows breaking a price rule, one row per broken rule."""
    return audits.invalid_quotes(read_quotes(spark, source))


def late_quote_report(spark: SparkSession, source: str) -> DataFrame:
    """Per ticker and load month: quotes loaded more than three days after their date."""
    return audits.late_quotes(read_quotes(spark, source), grace_days=3)


def missing_trading_days(spark: SparkSession, source: str) -> DataFrame:
    """Trading days inside each ticker's quoted span on which it has no quote."""
    calendar = audits.indexed_calendar(read_quotes(spark, source))
    return audits.missing_days(settled_quotes(spark, source), calendar)


def ticker_freshness(spark: SparkSession, source: str) -> DataFrame:
    """Per ticker: latest date, latest load and trading days behind the newest date."""
    calendar = audits.indexed_calendar(read_quotes(spark, source))
    return audits.freshness(settled_quotes(spark, source), calendar)


def orphan_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Tickers with quotes but no company row, with their settled quote count and span."""
    listed = drop_header_rows(read_listings(spark, source)).select("ticker")
    return audits.quote_spans(settled_quotes(spark, source)).join(listed, "ticker", "left_anti")


def listings_without_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Company rows (as given) whose ticker never appears in the quotes."""
    quoted = read_quotes(spark, source).select("ticker").distinct()
    return (
        drop_header_rows(read_listings(spark, source))
        .join(quoted, "ticker", "left_anti")
        .select("ticker", "exchange", "name", "sector")
    )


def active_tickers_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Distinct tickers quoted per year, overall and per cleaned sector."""
    quotes = delivered_quotes(spark, source).where(F.col("date").isNotNull())
    ticker_years = quotes.select("ticker", F.year("date").alias("year")).distinct()
    return audits.active_tickers(ticker_years, known_sectors(cleaned_companies(spark, source)))


def null_counts_quotes(spark: SparkSession, source: str) -> DataFrame:
    """True nulls per column of the delivered quotes, with the row count."""
    return null_counts(read_quotes(spark, source), audits.QUOTE_COLUMNS).select(
        "column", F.col("nulls").cast("bigint").alias("nulls"), F.col("rows").cast("bigint").alias("rows")
    )


def distinct_counts_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Distinct tickers, dates, ticker-date keys and whole rows, and the row count.

    Each measure is its own grouping (partial aggregation shrinks it before
    the shuffle); a null counts as one value because grouping keeps it.
    """
    quotes = read_quotes(spark, source)

    def groups(label, cols):
        distinct = quotes.select(*cols).distinct()
        return distinct.agg(F.count(F.lit(1)).alias("n")).select(F.lit(label).alias("measure"), "n")

    rows = quotes.agg(F.count(F.lit(1)).alias("n")).select(F.lit("rows").alias("measure"), "n")
    return (
        groups("ticker", ["ticker"])
        .unionByName(groups("date", ["date"]))
        .unionByName(groups("ticker_date", ["ticker", "date"]))
        .unionByName(rows)
        .unionByName(groups("distinct_rows", list(audits.QUOTE_COLUMNS)))
    )


