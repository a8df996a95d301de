"""Largest peak-to-trough falls of settled closes.

Within each (ticker, year) the running peak close is a window maximum over
the rows up to the current date; the drawdown of a day is its close's percent
change from that peak. The window partition holds one row per trading day of
one ticker and year, so its size is bounded by the calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.columns import pct_change


def yearly_drawdowns(settled: DataFrame) -> DataFrame:
    """Per (ticker, year): the deepest drawdown, its trough and the peak it fell from.

    The trough is the earliest day of the deepest drawdown; the peak is the
    earliest day reaching the running peak close at that trough. A year with
    no fall has drawdown 0 on its first usable day. Days are those with a
    non-null close; a zero peak gives no drawdown for the days it covers.
    """
    usable = settled.where(F.col("close").isNotNull()).select("ticker", "date", "close", F.year("date").alias("year"))
    upto = Window.partitionBy("ticker", "year").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # Greatest close so far and, among equal closes, the earliest day that reached it.
    peak = F.max(F.struct(F.col("close").alias("c"), (-F.unix_date("date")).alias("d"))).over(upto)
    days = usable.withColumn("_peak", peak).withColumn("drawdown_pct", pct_change(F.col("_peak.c"), F.col("close")))
    trough = F.min(
        F.when(
            F.col("drawdown_pct").isNotNull(),
            F.struct("drawdown_pct", "date", "close", F.col("_peak.c").alias("peak_close"), F.col("_peak.d").alias("peak_day")),
        )
    )
    return (
        days.groupBy("ticker", "year")
        .agg(trough.alias("_t"))
        .where(F.col("_t").isNotNull())
        .select(
            "ticker",
            "year",
            F.date_from_unix_date(-F.col("_t.peak_day")).alias("peak_date"),
            F.col("_t.peak_close").alias("peak_close"),
            F.col("_t.date").alias("trough_date"),
            F.col("_t.close").alias("trough_close"),
            F.col("_t.drawdown_pct").alias("drawdown_pct"),
        )
    )
