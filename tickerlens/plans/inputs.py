"""Inputs shared by the jobs: settled quotes, cleaned companies and calendars."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import calendar as cal
from tickerlens.operators.companies import clean_companies
from tickerlens.operators.settle import settle_quotes
from tickerlens.sources.tables import read_listings, read_quotes


def settled_quotes(spark: SparkSession, source: str, years: tuple[int, int] | None = None) -> DataFrame:
    """Settled quotes, optionally restricted to an inclusive year range before settling.

    The range is a filter on date literals applied to the scan, so it reaches
    the Parquet reader; settling works per (ticker, date), so filtering first
    changes nothing but the amount of data read.
    """
    quotes = read_quotes(spark, source)
    if years is not None:
        quotes = cal.filter_years(quotes, *years)
    return settle_quotes(quotes)


def delivered_quotes(spark: SparkSession, source: str, years: tuple[int, int] | None = None) -> DataFrame:
    quotes = read_quotes(spark, source)
    return cal.filter_years(quotes, *years) if years is not None else quotes


def settled_edges(spark: SparkSession, source: str, period: str = "year", years=None) -> DataFrame:
    """Settled quotes of the first and last trading date of every year or month.

    Settling works per (ticker, date), so the other dates are dropped before
    it: a year shuffles two trading days instead of about 250.
    """
    quotes = delivered_quotes(spark, source, years)
    bounds = cal.period_bounds(quotes, period)
    edges = bounds.select(F.explode(F.array("first_date", "last_date")).alias("date")).distinct()
    return settle_quotes(quotes.join(F.broadcast(edges), "date", "left_semi"))


def cleaned_companies(spark: SparkSession, source: str, missing_votes: bool = True) -> DataFrame:
    return clean_companies(read_listings(spark, source), missing_votes)


def market_bounds(spark: SparkSession, source: str, period: str = "year", years=None) -> DataFrame:
    """Period bounds over every ticker's quotes (the ``market`` calendar)."""
    return cal.period_bounds(delivered_quotes(spark, source, years), period)
