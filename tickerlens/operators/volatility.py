"""Forecasts of each ticker's volatility in the coming month.

Volatility returns to what is usual for a ticker. How fast it does is learned
from all tickers, for each month from the months before it only. The model works
on logarithms, so a few wild tickers don't dominate it and no forecast is
negative.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.columns import month_start

#: A volatility below this (in percent) counts as this much where logarithms are taken.
LEAST = 0.01
#: With fewer known outcomes than this, the forecast is the preceding month's volatility.
LEAST_OUTCOMES = 20


def monthly_volatility(returns: DataFrame, least_returns: int = 10) -> DataFrame:
    """(ticker, month, volatility) of months with ``least_returns`` daily returns or more."""
    months = returns.groupBy("ticker", month_start("date").alias("month"))
    return (
        months.agg(F.stddev_samp("pct").alias("volatility"), F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= least_returns)
        .drop("n")
    )


def volatility_forecast(returns: DataFrame) -> DataFrame:
    """(ticker, month, previous, actual, forecast) of every month that follows one with a known volatility.

    ``returns`` has ticker, date and pct. The outcomes are summed per month, and
    a line is fitted to the sums of all earlier months: by how much a ticker
    leaves its usual level, given by how much it did the month before.
    """
    months = Window.partitionBy("ticker").orderBy("month")
    following = F.add_months("month", 1)
    level = lambda c: F.ln(F.greatest(F.col(c), F.lit(LEAST)))
    rows = (
        monthly_volatility(returns)
        .withColumn("actual", F.when(F.lead("month").over(months) == following, F.lead("volatility").over(months)))
        .withColumn("usual", F.avg(level("volatility")).over(months))
        .select("ticker", following.alias("month"), F.col("volatility").alias("previous"), "actual", "usual")
        .withColumn("x", level("previous") - F.col("usual"))
        .withColumn("y", F.when(F.col("actual").isNotNull(), level("actual") - F.col("usual")))
    )
    known = lambda value: F.coalesce(F.sum(F.when(F.col("y").isNotNull(), value)), F.lit(0.0))
    x, y = F.col("x"), F.col("y")
    sums = rows.groupBy("month").agg(
        F.count("y").alias("n"), known(x).alias("sx"), known(y).alias("sy"), known(x * x).alias("sxx"), known(x * y).alias("sxy")
    )
    earlier = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("month", *[F.sum(c).over(earlier).alias(c) for c in ("n", "sx", "sy", "sxx", "sxy")])
    spread = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / spread
    lines = sums.where((F.col("n") >= LEAST_OUTCOMES) & (spread > 1e-9)).select(
        "month", slope.alias("slope"), ((F.col("sy") - slope * F.col("sx")) / F.col("n")).alias("shift")
    )
    learned = F.exp(F.col("usual") + F.col("shift") + F.col("slope") * x)
    return rows.join(F.broadcast(lines), "month", "left").select(
        "ticker", "month", "previous", "actual", F.coalesce(learned, "previous").alias("forecast")
    )
