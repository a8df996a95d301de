"""Daily measures against the market and their persistence.

A ticker's day-to-day steps come from a window over its own trading days, which
the calendar bounds. Everything that concerns the whole market has one row per
trading date or sector and date, and is small enough to broadcast or to order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.columns import pct_change
from tickerlens.operators.ordering import global_positions
from tickerlens.operators.sectors import level_sum

BASE_LEVEL = 100.0


def with_previous_close(settled: DataFrame) -> DataFrame:
    """(ticker, date, close, previous_date, previous_close) of quotes with a close above 0.

    The previous quote is the ticker's latest earlier one with such a close,
    however long ago.
    """
    days = Window.partitionBy("ticker").orderBy("date")
    return (
        settled.where(F.col("close") > 0)
        .select("ticker", "date", "close")
        .withColumn("previous_date", F.lag("date").over(days))
        .withColumn("previous_close", F.lag("close").over(days))
    )


def sector_index(settled: DataFrame, sectors: DataFrame) -> DataFrame:
    """(sector, date, tickers, index_level): a chained price index that joining and leaving tickers don't move.

    Each day's level is that of the day before times the change of the summed
    closes of tickers that have a previous close. The sector's first day has 100.
    """
    steps = with_previous_close(settled).join(sectors.select("ticker", "sector"), "ticker")
    joined = F.col("previous_close").isNotNull()
    days = steps.groupBy("sector", "date").agg(
        F.count(F.lit(1)).alias("tickers"),
        level_sum(F.when(joined, F.col("close"))).alias("now"),
        level_sum("previous_close").alias("before"),
    )
    so_far = Window.partitionBy("sector").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    factor = F.coalesce(F.when(F.col("before") > 0, F.col("now") / F.col("before")), F.lit(1.0))
    return days.select("sector", "date", "tickers", (F.lit(BASE_LEVEL) * F.product(factor).over(so_far)).alias("index_level"))


def trading_days(settled: DataFrame) -> DataFrame:
    """(date, number): the dates on which any ticker has a close above 0, counted from 1."""
    dates = settled.where(F.col("close") > 0).select("date").distinct()
    return dates.select("date", F.row_number().over(Window.orderBy("date")).alias("number"))


def daily_returns(settled: DataFrame) -> DataFrame:
    """(ticker, date, close, previous_close, pct) where a ticker has a close on the trading date just before.

    Trading dates are those on which any ticker has a close above 0.
    """
    steps = with_previous_close(settled)
    calendar = settled.where(F.col("close") > 0).select("date").distinct()
    calendar = calendar.select("date", F.lag("date").over(Window.orderBy("date")).alias("day_before"))
    return (
        steps.join(F.broadcast(calendar), "date")
        .where(F.col("previous_date") == F.col("day_before"))
        .select("ticker", "date", "close", "previous_close", pct_change("previous_close", "close").alias("pct"))
    )


def market_returns(returns: DataFrame) -> DataFrame:
    """(date, market): percent change of the summed closes of all tickers that have a return that day."""
    sums = returns.groupBy("date").agg(level_sum("close").alias("now"), level_sum("previous_close").alias("before"))
    return sums.select("date", pct_change("before", "now").alias("market"))


def ticker_market_risk(settled: DataFrame) -> DataFrame:
    """(ticker, year, returns, volatility, beta) of tickers with two daily returns or more in the year.

    The moments are merged from each task's own means, so large prices and
    long series lose no precision.
    """
    returns = daily_returns(settled)
    spread = F.var_samp("market")
    return (
        returns.join(F.broadcast(market_returns(returns)), "date")
        .groupBy("ticker", F.year("date").alias("year"))
        .agg(
            F.count(F.lit(1)).alias("returns"),
            F.stddev_samp("pct").alias("volatility"),
            F.when(spread != 0, F.covar_samp("pct", "market") / spread).alias("beta"),
        )
        .where(F.col("returns") >= 2)
    )


def winner_persistence(returns: DataFrame, groups: int = 5) -> DataFrame:
    """(year, rank_group, tickers, pct, followed, next_pct): how each year's winners and losers did a year later.

    ``returns`` has one row per (ticker, year). Ranks come from one sort of all
    rows: a rank is the row's position less that of its year's first row, so no
    task needs a whole year.
    """
    placed = global_positions(returns.select("ticker", "year", "pct"), [F.col("year"), F.col("pct").desc(), F.col("ticker")])
    years = placed.groupBy("year").agg(F.min("position").alias("first"), F.count(F.lit(1)).alias("n"))
    ranked = placed.join(F.broadcast(years), "year").withColumn(
        "rank_group", F.expr(f"int(1 + {int(groups)} * (position - first) div n)")
    )
    later = returns.select("ticker", (F.col("year") - 1).alias("year"), F.col("pct").alias("next"))
    return (
        ranked.join(later, ["ticker", "year"], "left")
        .groupBy("year", "rank_group")
        .agg(
            F.count(F.lit(1)).alias("tickers"), F.avg("pct").alias("pct"), F.count("next").alias("followed"), F.avg("next").alias("next_pct")
        )
    )
