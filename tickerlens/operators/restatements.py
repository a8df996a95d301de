"""How a yearly report changed after it was first published.

Quotes keep arriving and being revised after a year has ended. The published
version of a year uses only what was loaded by a deadline in the next year.

Both versions are computed side by side: one aggregation settles each quote
twice, one more reduces the quotes to two sets of yearly figures per ticker. The
quotes are read and shuffled once, and only tickers x years rows are doubled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.columns import pct_change
from tickerlens.operators import sectors as sx
from tickerlens.operators.settle import settled_versions

PUBLISHED, CURRENT = "published", "current"


def loaded_by_deadline(month: int = 2, day: int = 1) -> Column:
    """Whether a row was loaded before a day (00:00 UTC) of the year after its trading date."""
    deadline = F.unix_date(F.make_date(F.year("date") + 1, F.lit(month), F.lit(day))).cast("bigint")
    return F.unix_micros("loaded_at") < deadline * F.lit(86_400_000_000)


def version_bounds(quotes: DataFrame, known: Column) -> DataFrame:
    """Each year's first and last trading date, over all rows and over the ``known`` ones (one row per year)."""
    dates = quotes.where(F.col("date").isNotNull()).select("date", F.when(known, F.col("date")).alias("known"))
    return dates.groupBy(F.year("date").alias("year")).agg(
        F.min("date").alias("first"), F.max("date").alias("last"), F.min("known").alias("known_first"), F.max("known").alias("known_last")
    )


def version_facts(quotes: DataFrame, known: Column) -> DataFrame:
    """(version, ticker, year, start_close, end_close, volume, pct), for each version that quotes the ticker that year."""
    date = F.col("date")
    settled = settled_versions(quotes, known).withColumn("year", F.year("date"))
    facts = (
        settled.join(F.broadcast(version_bounds(quotes, known)), "year")
        .groupBy("ticker", "year")
        .agg(
            F.max(F.when(date == F.col("first"), F.col("close"))).alias("start_close"),
            F.max(F.when(date == F.col("last"), F.col("close"))).alias("end_close"),
            F.coalesce(F.sum("volume"), F.lit(0)).cast("bigint").alias("volume"),
            F.max(F.when(date == F.col("known_first"), F.col("known_close"))).alias("known_start"),
            F.max(F.when(date == F.col("known_last"), F.col("known_close"))).alias("known_end"),
            F.coalesce(F.sum("known_volume"), F.lit(0)).cast("bigint").alias("known_volume"),
            F.bool_or("was_known").alias("was_known"),
        )
    )

    def version(name: str, start: str, end: str, volume: str, exists: Column) -> Column:
        values = [F.col(start).alias("start_close"), F.col(end).alias("end_close"), F.col(volume).alias("volume")]
        return F.when(exists, F.struct(F.lit(name).alias("version"), *values))

    versions = F.array_compact(
        F.array(
            version(CURRENT, "start_close", "end_close", "volume", F.lit(True)),
            version(PUBLISHED, "known_start", "known_end", "known_volume", F.col("was_known")),
        )
    )
    return facts.select("ticker", "year", F.inline(versions)).withColumn("pct", pct_change("start_close", "end_close"))


def sector_report_restatements(quotes: DataFrame, companies: DataFrame, known: Column) -> DataFrame:
    """Per sector and year, the report's figures from the ``known`` rows beside those from all rows.

    A version without a return in that sector and year has nulls.
    """
    facts = sx.with_groups(version_facts(quotes, known), sx.known_groups(companies))
    report = sx.group_year_report(facts, keys=("version", "year")).where(F.col("contenders") > 0)
    columns = (("sector_pct", "pct"), ("top_gainer", "gainer"), ("top_volume_ticker", "leader"), ("top_volume", "volume"))
    return report.groupBy("sector", "year").agg(
        *[
            F.max(F.when(F.col("version") == version, F.col(column))).alias(f"{version}_{name}")
            for column, name in columns
            for version in (PUBLISHED, CURRENT)
        ]
    )
