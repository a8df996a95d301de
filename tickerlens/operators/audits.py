"""Data-quality audits of delivered quotes.

Audits look at quotes as delivered - repeats, revisions and late loads
included - and report the keys or rows that need attention. Each is a short
chain of aggregations; trading-day arithmetic uses a calendar table with one
row per trading date, which is bounded by the calendar and safe to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.columns import month_start, pct_change, utc_date
from tickerlens.operators.calendar import trading_dates
from tickerlens.operators.settle import merge_loads

QUOTE_COLUMNS = ("ticker", "open", "close", "adj_close", "low", "high", "volume", "date", "loaded_at")


def price_rules():
    """Price rules of the quarantine audit: (code, condition that breaks the rule).

    A comparison with a null operand is null, which breaks nothing. A close is
    outside its range only if both ends of the range are known.
    """
    c = F.col
    in_range = c("low").isNotNull() & c("high").isNotNull()
    return (
        ("no_date", c("date").isNull()),
        ("no_close", c("close").isNull()),
        ("bad_close", c("close") <= 0),
        ("low_above_high", c("low") > c("high")),
        ("close_outside", in_range & ((c("close") < c("low")) | (c("close") > c("high")))),
        ("open_outside", (c("open") < c("low")) | (c("open") > c("high"))),
        ("bad_volume", c("volume") < 0),
        ("bad_adjusted", c("adj_close") <= 0),
    )


def indexed_calendar(quotes: DataFrame) -> DataFrame:
    """Trading dates numbered 1..n in date order.

    The table has one row per trading date (a few thousand over decades), so
    a single ordered window over it is cheap and it can be broadcast.
    """
    ordered = Window.orderBy("date")
    return (
        trading_dates(quotes)
        .withColumn("day_index", F.row_number().over(ordered))
        .withColumn("days_after", F.count(F.lit(1)).over(Window.partitionBy()) - F.col("day_index"))
    )


def duplicate_keys(quotes: DataFrame) -> DataFrame:
    """(ticker, date) keys delivered more than once, with copies, loads, closes and conflicts.

    Three aggregation levels - whole rows, loads, keys - each partial on the
    map side, so copies of a row collapse before the first shuffle and the
    later shuffles carry de-duplicated data.
    """
    rows = (
        quotes.where(F.col("date").isNotNull())
        .groupBy(*QUOTE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    loads = rows.groupBy("ticker", "date", "loaded_at").agg(
        F.sum("_n").alias("_rows"),
        F.count(F.lit(1)).alias("_versions"),
        F.collect_set("close").alias("_closes"),
    )
    return (
        loads.groupBy("ticker", "date")
        .agg(
            F.sum("_rows").cast("bigint").alias("rows"),
            F.sum("_versions").cast("bigint").alias("distinct_rows"),
            F.count(F.lit(1)).alias("loads"),
            F.size(F.array_distinct(F.flatten(F.collect_list("_closes")))).cast("bigint").alias("closes"),
            (F.max_by("_versions", "loaded_at") > 1).alias("conflicting"),
        )
        .where(F.col("rows") > 1)
    )


def revisions(quotes: DataFrame) -> DataFrame:
    """Keys with two or more distinct loads: first and settled close and the change between."""
    merged = merge_loads(quotes)
    return (
        merged.groupBy("ticker", "date")
        .agg(
            F.min("loaded_at").alias("first_loaded"),
            F.max("loaded_at").alias("last_loaded"),
            F.min_by("close", "loaded_at").alias("first_close"),
            F.max_by("close", "loaded_at").alias("settled_close"),
            F.count(F.lit(1)).alias("versions"),
        )
        .where(F.col("versions") >= 2)
        .select(
            "ticker",
            "date",
            "first_loaded",
            "last_loaded",
            "first_close",
            "settled_close",
            pct_change("first_close", "settled_close").alias("change_pct"),
            "versions",
        )
    )


def invalid_quotes(quotes: DataFrame) -> DataFrame:
    """One row per distinct delivered row and price rule it breaks.

    Rules are evaluated first and clean rows dropped, so only flagged rows
    are shuffled for de-duplication.
    """
    broken = F.filter(
        F.array(*[F.when(cond, F.lit(code)) for code, cond in price_rules()]), lambda x: x.isNotNull()
    )
    flagged = quotes.withColumn("_rules", broken).where(F.size("_rules") > 0).dropDuplicates(list(QUOTE_COLUMNS))
    return flagged.select("ticker", "date", "loaded_at", "close", F.explode("_rules").alias("rule"))


def late_quotes(quotes: DataFrame, grace_days: int = 3) -> DataFrame:
    """Per (ticker, load month): rows loaded more than ``grace_days`` after their trading date."""
    loaded_on = utc_date("loaded_at")
    delay = F.datediff(loaded_on, F.col("date"))
    return (
        quotes.where(F.col("date").isNotNull())
        .select("ticker", "date", delay.alias("delay"), month_start(loaded_on).alias("load_month"))
        .where(F.col("delay") > grace_days)
        .groupBy("ticker", "load_month")
        .agg(
            F.count(F.lit(1)).alias("late_rows"),
            F.max("delay").cast("int").alias("max_delay_days"),
            F.min("date").alias("oldest_date"),
        )
    )


def missing_days(settled: DataFrame, calendar: DataFrame) -> DataFrame:
    """(ticker, date) for trading days strictly inside a ticker's span without a quote.

    Each ticker's quotes are numbered by trading day; consecutive quotes more
    than one trading day apart enclose the missing days, which are expanded
    from the day numbers. The per-ticker window holds at most one row per
    trading day, so its size is bounded by the calendar, not the data volume.
    """
    days = settled.select("ticker", "date").join(F.broadcast(calendar), "date")
    gaps = (
        days.withColumn("_next", F.lead("day_index").over(Window.partitionBy("ticker").orderBy("day_index")))
        .where(F.col("_next") - F.col("day_index") > 1)
        .select("ticker", F.explode(F.sequence(F.col("day_index") + 1, F.col("_next") - 1)).alias("day_index"))
    )
    return gaps.join(F.broadcast(calendar), "day_index").select("ticker", "date")


def freshness(settled: DataFrame, calendar: DataFrame) -> DataFrame:
    """Per ticker: last trading date, last load, and trading days it trails the newest date."""
    per_ticker = settled.groupBy("ticker").agg(
        F.max("date").alias("last_date"), F.max("loaded_at").alias("last_loaded")
    )
    lag = F.col("days_after").cast("bigint")
    return per_ticker.join(
        F.broadcast(calendar.select(F.col("date").alias("last_date"), "days_after")), "last_date"
    ).select("ticker", "last_date", "last_loaded", lag.alias("lag_days"), (lag == 0).alias("active"))


def quote_spans(settled: DataFrame) -> DataFrame:
    return settled.groupBy("ticker").agg(
        F.count(F.lit(1)).alias("quotes"), F.min("date").alias("first_date"), F.max("date").alias("last_date")
    )


def active_tickers(ticker_years: DataFrame, sectors: DataFrame) -> DataFrame:
    """Distinct tickers per year overall (sector null) and per known sector."""
    overall = ticker_years.groupBy("year").agg(F.count(F.lit(1)).alias("tickers")).select(
        "year", F.lit(None).cast("string").alias("sector"), "tickers"
    )
    by_sector = (
        ticker_years.join(sectors, "ticker")
        .groupBy("year", "sector")
        .agg(F.count(F.lit(1)).alias("tickers"))
        .select("year", "sector", "tickers")
    )
    return overall.unionByName(by_sector)
