"""Per-ticker history summaries.

Everything a summary row needs - first and last date, the closes on the first
and last dates with a usable close, the extreme prices and the volume - comes
out of one ``groupBy(...).agg``: ``min_by``/``max_by`` replace the self-joins a
row-at-a-time design needs, and the aggregation is partial on the map side,
so a hot ticker costs one pre-aggregated row per map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.columns import pct_change

SUMMARY_COLUMNS = ("ticker", "first_date", "last_date", "pct_change", "min_price", "max_price")


def _usable_close_date():
    """The date of a row whose close is usable, else null (ignored by min/max)."""
    return F.when(F.col("close").isNotNull(), F.col("date"))


def endpoint_aggregates():
    """Aggregates for a group's first/last date and its usable endpoint closes."""
    usable = _usable_close_date()
    return [
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.min_by("close", usable).alias("start_close"),
        F.max_by("close", usable).alias("end_close"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
    ]


def summarize(settled: DataFrame, keys: list[str], extra=()) -> DataFrame:
    """Endpoint summary per group of ``keys`` over settled quotes.

    ``min_by(close, usable_date)`` skips rows whose ordering value is null, so
    a null close never becomes an endpoint.
    """
    return (
        settled.groupBy(*keys)
        .agg(*endpoint_aggregates(), *extra)
        .withColumn("pct_change", pct_change("start_close", "end_close"))
    )


def ticker_summary(settled: DataFrame) -> DataFrame:
    """Per ticker over its whole history, newest last quote first."""
    return (
        summarize(settled, ["ticker"])
        .select(*SUMMARY_COLUMNS)
        .orderBy(F.col("last_date").desc(), F.col("ticker").asc())
    )


def ticker_year_summary(settled: DataFrame) -> DataFrame:
    """Per ticker and calendar year: endpoints, extremes, volume and quote count."""
    return summarize(
        settled.withColumn("year", F.year("date")),
        ["ticker", "year"],
        extra=[
            F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
            F.count(F.lit(1)).alias("quotes"),
        ],
    ).select(
        "ticker",
        "year",
        "first_date",
        "last_date",
        "pct_change",
        "min_price",
        "max_price",
        "volume",
        "quotes",
    )
