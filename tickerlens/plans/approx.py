"""Fast profiling jobs that trade exactness for a bounded error.

* distinct tickers per year use HyperLogLog++ sketches (``approx_count_distinct``),
  which merge map-side and never hold the distinct values;
* return quartiles use Greenwald-Khanna summaries (``percentile_approx``),
  which report actual values with a bounded rank error;
* volume leaders aggregate volume per (year, ticker) in one pass with
  map-side partial sums - the table is tickers x years, so shares are exact
  and every leader is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerlens.operators import calendar as cal
from tickerlens.operators.companies import known_sectors
from tickerlens.plans.inputs import cleaned_companies, market_bounds, settled_edges
from tickerlens.sources.tables import read_quotes

# Relative standard deviation of the distinct-count sketch (error well inside 5%).
DISTINCT_RSD = 0.01
# Accuracy of the quantile summary: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000
LEADER_SHARE = 0.01


def approx_active_tickers_by_year(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct tickers quoted in each year."""
    quotes = read_quotes(spark, source).where(F.col("date").isNotNull())
    return quotes.groupBy(F.year("date").alias("year")).agg(
        F.approx_count_distinct("ticker", DISTINCT_RSD).cast("bigint").alias("tickers")
    )


def approx_sector_return_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate quartiles of tickers' yearly returns per sector and year."""
    returns = cal.market_returns(settled_edges(spark, source, "year"), market_bounds(spark, source, "year"), "year")
    with_sector = returns.join(known_sectors(cleaned_companies(spark, source)), "ticker")
    q = F.percentile_approx("pct", [0.25, 0.5, 0.75], QUANTILE_ACCURACY)
    return (
        with_sector.groupBy("sector", "year")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("sector", "year", "n", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"), F.col("_q")[2].alias("q3"))
    )


def approx_volume_leaders(spark: SparkSession, source: str, share: float = LEADER_SHARE) -> DataFrame:
    """Per year, tickers holding at least ``share`` of the year's traded volume, as delivered."""
    quotes = read_quotes(spark, source).where(F.col("date").isNotNull() & F.col("volume").isNotNull())
    per_ticker = quotes.groupBy(F.year("date").alias("year"), "ticker").agg(F.sum("volume").alias("_v"))
    total = F.sum("_v").over(Window.partitionBy("year"))
    return (
        per_ticker.withColumn("share_estimate", F.col("_v") / total)
        .where(F.col("share_estimate") >= share)
        .select("year", "ticker", "share_estimate")
    )
