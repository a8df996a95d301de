"""Sector and industry jobs: yearly report, its variants, levels, returns and leaders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import calendar as cal
from tickerlens.operators import market, restatements
from tickerlens.operators import sectors as sx
from tickerlens.operators.companies import known_sectors
from tickerlens.plans.inputs import cleaned_companies, delivered_quotes, market_bounds, settled_edges, settled_quotes

REPORT_YEARS = (2009, 2018)


def year_bounds(spark: SparkSession, source: str, years: tuple[int, int], calendar: str, companies: DataFrame) -> DataFrame | None:
    """Year bounds of a calendar rule: over all tickers (``market``), over tickers with
    a known sector (``classified``), or none (``own``: each ticker's own dates)."""
    if calendar == "own":
        return None
    quotes = delivered_quotes(spark, source, years)
    if calendar == "classified":
        quotes = quotes.join(known_sectors(companies).select("ticker"), "ticker", "left_semi")
    return cal.period_bounds(quotes, "year")


def sector_report(
    spark: SparkSession,
    source: str,
    years: tuple[int, int] = REPORT_YEARS,
    calendar: str = "market",
    ties: str = "first",
    dense: bool = False,
    group: str = "sector",
) -> DataFrame:
    """Per sector and year: return of summed closes, top gainer and most traded ticker.

    Year bounds are taken before any sector is attached: over every ticker
    (``market``), over tickers with a known sector (``classified``), or per
    ticker and sector (``own``). ``ties="all"`` keeps every tied leader and
    ``dense`` reports the full grid of known sectors and years.
    """
    companies = cleaned_companies(spark, source)
    return sx.sector_report(
        settled_quotes(spark, source, years),
        companies,
        year_bounds(spark, source, years, calendar, companies),
        group=group,
        calendar=calendar,
        ties=ties,
        dense=dense,
        years=years,
    )


def sector_report_classified(spark: SparkSession, source: str, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Sector report whose year bounds come only from tickers with a known sector."""
    return sector_report(spark, source, years, calendar="classified")


def sector_report_own(spark: SparkSession, source: str, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Sector report where tickers and sectors run between their own first and last usable dates."""
    return sector_report(spark, source, years, calendar="own")


def sector_report_all_ties(spark: SparkSession, source: str, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Sector report keeping every tied top gainer and every tied volume leader."""
    return sector_report(spark, source, years, ties="all")


def sector_report_dense(spark: SparkSession, source: str, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Sector report over every known sector and every year of the range."""
    return sector_report(spark, source, years, dense=True)


def industry_report(spark: SparkSession, source: str, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """The sector report's yearly measures per cleaned (unfilled) industry."""
    return sector_report(spark, source, years, group="industry")


def attach_sector(spark: SparkSession, source: str) -> DataFrame:
    """Settled quotes of tickers with a known cleaned sector, with that sector."""
    sectors = known_sectors(cleaned_companies(spark, source))
    return sx.attach_sector(settled_quotes(spark, source), sectors).select("ticker", "date", "close", "volume", "sector")


def sector_daily_levels(spark: SparkSession, source: str) -> DataFrame:
    """Per sector and date: the sum of its tickers' closes and how many closes it sums."""
    return sx.sector_daily_levels(attach_sector(spark, source))


def _edges_with_sector(spark: SparkSession, source: str, period: str) -> DataFrame:
    """Settled quotes of each period's first and last trading date, with their known sector."""
    return sx.attach_sector(settled_edges(spark, source, period), known_sectors(cleaned_companies(spark, source)))


def sector_yearly_returns(spark: SparkSession, source: str) -> DataFrame:
    """Return of each sector's summed closes between the market's year bounds."""
    return sx.group_period_returns(_edges_with_sector(spark, source, "year"), market_bounds(spark, source, "year"), "year").select(
        "sector", "year", "start_level", "end_level", "pct"
    )


def sector_monthly_returns(spark: SparkSession, source: str) -> DataFrame:
    """Return of each sector's summed closes between the market's month bounds."""
    return sx.group_period_returns(_edges_with_sector(spark, source, "month"), market_bounds(spark, source, "month"), "month").select(
        "sector", "year", "month", "start_level", "end_level", "pct"
    )


def sector_ticker_volume(spark: SparkSession, source: str) -> DataFrame:
    """Total volume and settled quote count per sector, year and ticker."""
    return sx.sector_ticker_volume(settled_quotes(spark, source), known_sectors(cleaned_companies(spark, source)))


def top_volume_tickers(spark: SparkSession, source: str) -> DataFrame:
    """Per sector and year: the most traded ticker, its volume and share."""
    return sx.top_volume_tickers(sector_ticker_volume(spark, source))


def top_gainers(spark: SparkSession, source: str) -> DataFrame:
    """Per sector and year over all years: the ticker with the greatest yearly return."""
    returns = cal.market_returns(settled_edges(spark, source, "year"), market_bounds(spark, source, "year"), "year")
    sectors = known_sectors(cleaned_companies(spark, source))
    return sx.top_gainers(returns.join(sectors, "ticker"))


def exchange_year_activity(spark: SparkSession, source: str) -> DataFrame:
    """Per exchange and year: tickers quoted, total volume and median yearly ticker return."""
    settled = settled_quotes(spark, source)
    exchanges = cleaned_companies(spark, source).where(F.col("exchange").isNotNull()).select("ticker", "exchange")
    facts = sx.ticker_year_facts(settled, market_bounds(spark, source, "year")).join(exchanges, "ticker")
    return facts.groupBy("exchange", "year").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.sum("volume_sum").cast("bigint").alias("volume"),
        F.median("pct").alias("median_pct"),
    )


def sector_year_grid(spark: SparkSession, source: str, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Every known sector and year of the range, with quote and ticker counts (zero if none)."""
    sectors = known_sectors(cleaned_companies(spark, source))
    counts = (
        sx.sector_ticker_volume(settled_quotes(spark, source, years), sectors)
        .groupBy("sector", "year")
        .agg(F.sum("quotes").cast("bigint").alias("quotes"), F.count(F.lit(1)).alias("tickers"))
    )
    grid = sx.year_grid(sectors.select("sector").distinct(), *years)
    return grid.join(counts, ["sector", "year"], "left").select(
        "sector",
        F.col("year").cast("int").alias("year"),
        F.coalesce(F.col("quotes"), F.lit(0)).cast("bigint").alias("quotes"),
        F.coalesce(F.col("tickers"), F.lit(0)).cast("bigint").alias("tickers"),
    )


def sector_index(spark: SparkSession, source: str) -> DataFrame:
    """Daily price index per sector that tickers joining or leaving it don't move."""
    return market.sector_index(settled_quotes(spark, source), known_sectors(cleaned_companies(spark, source)))


def sector_report_restatements(spark: SparkSession, source: str, years: tuple[int, int] = REPORT_YEARS) -> DataFrame:
    """Each year's sector report as known on 1 February of the next year, beside today's."""
    known = restatements.loaded_by_deadline(month=2, day=1)
    return restatements.sector_report_restatements(delivered_quotes(spark, source, years), cleaned_companies(spark, source), known)
