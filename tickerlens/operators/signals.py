"""Studies of price and volume signals over each ticker's own trading days.

Every study orders a ticker's days once; the calendar bounds how many there
are. Long averages are differences of running sums, so that their cost does not
grow with their length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickerlens.functions.columns import pct_change
from tickerlens.operators.market import daily_returns, market_returns, trading_days

def days() -> WindowSpec:
    """A ticker's days in order."""
    return Window.partitionBy("ticker").orderBy("date")


def latest_sum(running: str, size: int) -> Column:
    """Sum over a ticker's latest ``size`` rows, from the column of its running sum."""
    return F.col(running) - F.coalesce(F.lag(running, size).over(days()), F.lit(0))


def market_breadth(settled: DataFrame, span_days: int = 365) -> DataFrame:
    """Per date: tickers, advances, declines, unchanged, new_highs and new_lows, from closes above 0.

    A close is compared with the ticker's previous one, however long ago, and
    with all of its closes in the ``span_days`` calendar days before. Tickers
    quoted for less time than that have no highs or lows.
    """
    day = F.unix_date("date")
    before = Window.partitionBy("ticker").orderBy(day).rangeBetween(-span_days, -1)
    closes = (
        settled.where(F.col("close") > 0)
        .select("ticker", "date", "close")
        .withColumn("previous", F.lag("close").over(days()))
        .withColumn("long_known", F.datediff("date", F.min("date").over(days())) >= span_days)
        .withColumn("high", F.max("close").over(before))
        .withColumn("low", F.min("close").over(before))
    )
    return closes.groupBy("date").agg(
        F.count(F.lit(1)).alias("tickers"),
        F.count_if(F.col("close") > F.col("previous")).alias("advances"),
        F.count_if(F.col("close") < F.col("previous")).alias("declines"),
        F.count_if(F.col("close") == F.col("previous")).alias("unchanged"),
        F.count_if(F.col("long_known") & (F.col("close") > F.col("high"))).alias("new_highs"),
        F.count_if(F.col("long_known") & (F.col("close") < F.col("low"))).alias("new_lows"),
    )


def trend_trades(settled: DataFrame, short: int = 50, long: int = 200) -> DataFrame:
    """(ticker, buy_date, buy_close, sell_date, sell_close, pct): trades of a moving-average rule.

    A ticker is bought when the mean of its latest ``short`` closes rises above
    that of its latest ``long`` ones, and sold on the next day when it is no
    longer above. Means are compared exactly, on closes of four decimals. A
    trade still open on the ticker's last day has no sale.
    """
    exact = F.col("close").cast("decimal(28,4)")
    signals = (
        settled.where(F.col("close") > 0)
        .select("ticker", "date", "close")
        .withColumn("total", F.sum(exact).over(days()))
        .withColumn("above", latest_sum("total", short) * long > latest_sum("total", long) * short)
        .withColumn("above", F.when(F.row_number().over(days()) >= long, F.col("above")))
        .withColumn("was_above", F.lag("above").over(days()))
    )
    return (
        signals.where(F.col("above") != F.col("was_above"))
        .withColumn("sell_date", F.lead("date").over(days()))
        .withColumn("sell_close", F.lead("close").over(days()))
        .where("above")
        .select(
            "ticker",
            F.col("date").alias("buy_date"),
            F.col("close").alias("buy_close"),
            "sell_date",
            "sell_close",
            pct_change("close", "sell_close").alias("pct"),
        )
    )


def volume_jumps(settled: DataFrame, times: int = 3, span: int = 20) -> DataFrame:
    """(ticker, date, number) where volume exceeds ``times`` its mean over the ``span`` trading dates before.

    ``number`` counts the market's trading dates. The ticker needs a close above
    0 and a volume on all of these dates.
    """
    rows = (
        settled.where((F.col("close") > 0) & F.col("volume").isNotNull())
        .select("ticker", "date", F.col("volume").cast("decimal(20,0)").alias("volume"))
        .join(F.broadcast(trading_days(settled)), "date")
        .withColumn("total", F.sum("volume").over(days()))
        .withColumn("before", latest_sum("total", span + 1) - F.col("volume"))
    )
    unbroken = F.lag("number", span).over(days()) == F.col("number") - span
    return (
        rows.withColumn("jump", unbroken & (F.col("volume") * span > F.col("before") * times))
        .where("jump")
        .select("ticker", "date", "number")
    )


def volume_event_study(settled: DataFrame, first: int = -10, last: int = 20) -> DataFrame:
    """(day_offset, events, abnormal, cumulative): returns beyond the market's around jumps in volume.

    Offsets count trading dates from the event. Each return collects the
    ticker's events whose span covers it, so nothing is joined per offset.
    """
    returns = daily_returns(settled)
    beyond = (
        returns.join(F.broadcast(market_returns(returns)), "date")
        .join(F.broadcast(trading_days(settled)), "date")
        .select("ticker", "number", (F.col("pct") - F.col("market")).alias("beyond"), F.lit(None).cast("int").alias("event"))
    )
    events = volume_jumps(settled).select("ticker", "number", F.lit(None).cast("double").alias("beyond"), F.col("number").alias("event"))
    around = Window.partitionBy("ticker").orderBy("number").rangeBetween(-last, -first)
    effects = (
        beyond.unionByName(events)
        .withColumn("events", F.collect_list("event").over(around))
        .where(F.col("beyond").isNotNull())
        .select("number", "beyond", F.explode("events").alias("event"))
        .groupBy((F.col("number") - F.col("event")).alias("day_offset"))
        .agg(F.count(F.lit(1)).alias("events"), F.avg("beyond").alias("abnormal"))
    )
    offsets = settled.sparkSession.range(first, last + 1).select(F.col("id").cast("int").alias("day_offset"))
    return offsets.join(F.broadcast(effects), "day_offset", "left").select(
        "day_offset",
        F.coalesce("events", F.lit(0)).alias("events"),
        "abnormal",
        F.sum(F.coalesce("abnormal", F.lit(0.0))).over(Window.orderBy("day_offset")).alias("cumulative"),
    )
