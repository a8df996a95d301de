"""Trading calendars, period boundaries and period returns.

There is no holiday table: a trading date is any date on which some ticker has
a quote. A period's (year's or month's) bounds are its earliest and latest
such date. Three boundary rules exist:

* ``market`` - the bounds over all tickers' quotes;
* ``classified`` - the bounds over tickers that have a known sector;
* ``own`` - each ticker's (or sector's) own earliest and latest usable date.

Bounds tables hold one row per period, so their size is fixed by the
calendar, never by the data; they are the only tables these jobs broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.columns import milli, pct_change

YEAR = ("year",)
MONTH = ("year", "month")


def period_keys(period: str) -> tuple[str, ...]:
    if period == "year":
        return YEAR
    if period == "month":
        return MONTH
    raise ValueError(f"unknown period {period!r}; use 'year' or 'month'")


def with_periods(df: DataFrame, date: str = "date") -> DataFrame:
    """Adds integer ``year`` and ``month`` columns of a DATE column."""
    return df.withColumn("year", F.year(date)).withColumn("month", F.month(date))


def filter_years(df: DataFrame, first: int, last: int, date: str = "date") -> DataFrame:
    """Keeps an inclusive year range with date literals, so Parquet can skip row groups."""
    return df.where(F.col(date).between(F.lit(f"{first}-01-01").cast("date"), F.lit(f"{last}-12-31").cast("date")))


def trading_dates(quotes: DataFrame) -> DataFrame:
    """Distinct dates on which any ticker has a quote.

    Settling never adds or removes a (ticker, date) key, so delivered rows
    with a date give the same calendar as settled quotes, one shuffle sooner.
    """
    return quotes.where(F.col("date").isNotNull()).select("date").distinct()


def period_bounds(quotes: DataFrame, period: str = "year") -> DataFrame:
    """First and last trading date of every year or month seen in ``quotes``."""
    keys = period_keys(period)
    return (
        with_periods(quotes.where(F.col("date").isNotNull()).select("date"))
        .groupBy(*keys)
        .agg(F.min("date").alias("first_date"), F.max("date").alias("last_date"))
    )


def attach_bounds(settled: DataFrame, bounds: DataFrame, period: str = "year") -> DataFrame:
    """Joins each quote to its period's bounds (a broadcast of a calendar-sized table)."""
    keys = list(period_keys(period))
    return with_periods(settled).join(F.broadcast(bounds), keys, "inner")


def boundary_quotes(settled: DataFrame, bounds: DataFrame, period: str = "year") -> DataFrame:
    """Quotes dated exactly on their period's first or last trading date."""
    d = F.col("date")
    return (
        attach_bounds(settled, bounds, period)
        .where((d == F.col("first_date")) | (d == F.col("last_date")))
        .withColumn("edge", F.when(d == F.col("first_date"), F.lit("first")).otherwise(F.lit("last")))
    )


def boundary_closes(settled: DataFrame, bounds: DataFrame, period: str, keys=("ticker",)) -> DataFrame:
    """Per key and period, the close on the period's first and on its last date.

    Quotes are settled, so at most one row per key matches each bound and
    ``max`` only picks it out.
    """
    pk = list(period_keys(period))
    d = F.col("date")
    return (
        boundary_quotes(settled, bounds, period)
        .groupBy(*keys, *pk)
        .agg(
            F.max(F.when(d == F.col("first_date"), F.col("close"))).alias("start_close"),
            F.max(F.when(d == F.col("last_date"), F.col("close"))).alias("end_close"),
        )
    )


def market_returns(settled: DataFrame, bounds: DataFrame, period: str = "year") -> DataFrame:
    """Each ticker's return between the period's market bounds.

    A row exists only where both closes exist and the first is non-zero; a
    missing bound quote is never replaced by a nearby one.
    """
    s, e = F.col("start_close"), F.col("end_close")
    return (
        boundary_closes(settled, bounds, period)
        .where(s.isNotNull() & e.isNotNull() & (s != 0))
        .withColumn("pct", pct_change(s, e))
    )


def own_returns(settled: DataFrame, period: str = "year", keys=("ticker",)) -> DataFrame:
    """Each key's return between its own first and last usable close of the period.

    One usable close gives 0; a zero first close gives null.
    """
    pk = list(period_keys(period))
    usable = with_periods(settled).where(F.col("close").isNotNull())
    return (
        usable.groupBy(*keys, *pk)
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.min_by("close", "date").alias("start_close"),
            F.max_by("close", "date").alias("end_close"),
        )
        .withColumn("pct", pct_change("start_close", "end_close"))
    )


def with_pct_milli(df: DataFrame, pct: str = "pct") -> DataFrame:
    return df.withColumn("pct_milli", milli(pct))
