"""Jobs over each ticker's own price history.

Every function takes a session and the location holding the stored tables,
and returns a lazy DataFrame; nothing runs until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.functions.columns import epoch_seconds, iso_date, iso_weekday
from tickerlens.operators import calendar as cal
from tickerlens.operators import drawdowns
from tickerlens.operators import market
from tickerlens.operators import signals
from tickerlens.operators import summary
from tickerlens.operators import volatility
from tickerlens.plans.inputs import delivered_quotes, market_bounds, settled_edges, settled_quotes
from tickerlens.operators.similarity import monthly_returns


def settle_quotes(spark: SparkSession, source: str) -> DataFrame:
    """One settled quote per (ticker, date), the latest revision winning."""
    return settled_quotes(spark, source)


def ticker_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per ticker: first and last date, percent change of close, lowest low, highest high."""
    return summary.ticker_summary(settled_quotes(spark, source))


def ticker_year_summary(spark: SparkSession, source: str) -> DataFrame:
    """Per ticker and year: endpoints, percent change, extremes, volume and quote count."""
    return summary.ticker_year_summary(settled_quotes(spark, source))


def quote_calendar_fields(spark: SparkSession, source: str) -> DataFrame:
    """Calendar fields of every settled quote, fixed to UTC."""
    return settled_quotes(spark, source).select(
        "ticker",
        "date",
        F.year("date").alias("year"),
        F.month("date").alias("month"),
        iso_weekday("date").alias("weekday"),
        epoch_seconds("date").alias("epoch_seconds"),
        iso_date("date").alias("iso"),
    )


def trading_calendar(spark: SparkSession, source: str) -> DataFrame:
    """First and last trading date, trading days and tickers of every year and month.

    Distinct (ticker, year, month) keys are reduced first with partial
    aggregation; yearly and monthly rows both derive from them and from the
    distinct trading dates, both tiny next to the quotes.
    """
    quotes = delivered_quotes(spark, source).where(F.col("date").isNotNull())
    dates = cal.with_periods(quotes.select("date").distinct())
    ticker_months = cal.with_periods(quotes.select("ticker", "date")).select("ticker", "year", "month").distinct()

    def rows(keys, label):
        d = dates.groupBy(*keys).agg(
            F.min("date").alias("first_date"), F.max("date").alias("last_date"), F.count(F.lit(1)).alias("days")
        )
        t = ticker_months.select("ticker", *keys).distinct().groupBy(*keys).agg(F.count(F.lit(1)).alias("tickers"))
        month = F.col("month") if "month" in keys else F.lit(None).cast("int")
        return d.join(t, list(keys)).select(
            F.lit(label).alias("period"),
            "year",
            month.alias("month"),
            "first_date",
            "last_date",
            "days",
            "tickers",
        )

    return rows(["year"], "year").unionByName(rows(["year", "month"], "month"))


def boundary_quotes(spark: SparkSession, source: str) -> DataFrame:
    """Settled quotes dated on their year's first or last trading date."""
    return cal.boundary_quotes(settled_edges(spark, source, "year"), market_bounds(spark, source, "year")).select(
        "ticker", "date", "year", "edge", "close", "volume"
    )


def ticker_yearly_returns(spark: SparkSession, source: str) -> DataFrame:
    """Each ticker's return over each year between the market's first and last trading dates."""
    return cal.market_returns(settled_edges(spark, source, "year"), market_bounds(spark, source, "year"), "year").select(
        "ticker", "year", "start_close", "end_close", "pct"
    )


def ticker_monthly_returns(spark: SparkSession, source: str) -> DataFrame:
    """Each ticker's return within each month between the market's month bounds."""
    return monthly_returns(settled_edges(spark, source, "month"), market_bounds(spark, source, "month"), "market")


def ticker_yearly_returns_own(spark: SparkSession, source: str) -> DataFrame:
    """Each ticker's return over each year between its own first and last usable closes."""
    return cal.own_returns(settled_quotes(spark, source), "year").select(
        "ticker", "year", "first_date", "last_date", "start_close", "end_close", "pct"
    )


def ticker_drawdowns(spark: SparkSession, source: str) -> DataFrame:
    """Per ticker and year: the deepest fall of the close from a running peak, with its dates."""
    return drawdowns.yearly_drawdowns(settled_quotes(spark, source))


def ticker_market_risk(spark: SparkSession, source: str) -> DataFrame:
    """Per ticker and year: volatility of its daily returns and its beta to the whole market."""
    return market.ticker_market_risk(settled_quotes(spark, source))


def winner_persistence(spark: SparkSession, source: str) -> DataFrame:
    """Next-year returns of five groups of tickers ranked by this year's return."""
    return market.winner_persistence(ticker_yearly_returns(spark, source))


def market_breadth(spark: SparkSession, source: str) -> DataFrame:
    """Per trading date: how many tickers rose, fell, stood still, or reached a one-year high or low."""
    return signals.market_breadth(settled_quotes(spark, source))


def trend_trades(spark: SparkSession, source: str) -> DataFrame:
    """Every trade of a rule that follows the 50-day average against the 200-day one, with its result."""
    return signals.trend_trades(settled_quotes(spark, source))


def volume_event_study(spark: SparkSession, source: str) -> DataFrame:
    """Returns beyond the market's in the days before and after a ticker's volume jumps."""
    return signals.volume_event_study(settled_quotes(spark, source))


def volatility_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Each ticker's volatility, forecast for every month from what was known before it."""
    return volatility.volatility_forecast(market.daily_returns(settled_quotes(spark, source)))
