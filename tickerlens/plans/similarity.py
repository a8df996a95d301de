"""Jobs finding tickers whose monthly returns move together within one year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerlens.operators import neighbours
from tickerlens.operators import similarity as sim
from tickerlens.operators.graph import connected_components
from tickerlens.plans.inputs import market_bounds, settled_edges, settled_quotes
from tickerlens.session import checkpoint_root

YEAR = 2017
THRESHOLD = 1.0
COUNT_THRESHOLDS = (0.5, 1.0, 2.0, 5.0)


def _vectors(spark: SparkSession, source: str, year: int, calendar: str = "market") -> DataFrame:
    """Return vectors of the year, written once to the shared checkpoint folder.

    The vectors (one row of twelve numbers per ticker) feed the grid-month
    statistic and both sides of the band join; checkpointing them means the
    year's quotes are scanned and settled once and the lineage is cut there.
    """
    checkpoint_root(spark)
    if calendar == "market":
        settled = settled_edges(spark, source, "month", (year, year))
    else:
        settled = settled_quotes(spark, source, (year, year))
    bounds = market_bounds(spark, source, "month", (year, year))
    return sim.return_vectors(sim.monthly_returns(settled, bounds, calendar)).checkpoint()


def similar_tickers(
    spark: SparkSession,
    source: str,
    year: int = YEAR,
    threshold: float = THRESHOLD,
    calendar: str = "market",
    drop_flat: bool = False,
    both_orders: bool = False,
) -> DataFrame:
    """Pairs within ``threshold`` percentage points in every month of ``year``.

    ``calendar`` is ``market`` (month bounds over all tickers) or ``own``
    (each ticker's own first and last usable close); ``drop_flat`` excludes
    tickers with a month that rounds to 0.000; ``both_orders`` adds the
    mirrored rows.
    """
    vectors = _vectors(spark, source, year, calendar)
    if drop_flat:
        vectors = sim.drop_flat(vectors)
    return sim.similar_pairs(vectors, threshold, both_orders)


def similar_tickers_own(spark: SparkSession, source: str, year: int = YEAR, threshold: float = THRESHOLD) -> DataFrame:
    """Similar pairs where each month runs between the ticker's own first and last usable close."""
    return similar_tickers(spark, source, year, threshold, calendar="own")


def similar_tickers_nonflat(
    spark: SparkSession, source: str, year: int = YEAR, threshold: float = THRESHOLD
) -> DataFrame:
    """Similar pairs of tickers with no month whose return rounds to 0.000."""
    return similar_tickers(spark, source, year, threshold, drop_flat=True)


def similar_pair_counts(spark: SparkSession, source: str, year: int = YEAR, thresholds=COUNT_THRESHOLDS) -> DataFrame:
    """Number of similar pairs at several thresholds, and of qualifying tickers."""
    return sim.pair_counts(_vectors(spark, source, year), thresholds)


def return_vectors(spark: SparkSession, source: str, year: int = YEAR) -> DataFrame:
    """Each qualifying ticker's twelve monthly returns, January first, and its flat months."""
    return sim.vectors_as_returns(_vectors(spark, source, year))


def ticker_month_grid(spark: SparkSession, source: str, year: int = YEAR) -> DataFrame:
    """Every month of the year for every ticker quoted in it, with its return (or null) and quotes."""
    settled = settled_quotes(spark, source, (year, year))
    returns = sim.monthly_returns(settled, market_bounds(spark, source, "month", (year, year)), "market")
    return sim.month_grid(settled, returns)


def similar_ticker_clusters(spark: SparkSession, source: str, year: int = YEAR, threshold: float = THRESHOLD) -> DataFrame:
    """Tickers linked by chains of similar pairs, with their cluster's smallest ticker, size and pairs."""
    pairs = sim.similarity_join(_vectors(spark, source, year), threshold).select(
        F.col("ticker_a").alias("src"), F.col("ticker_b").alias("dst")
    )
    return connected_components(pairs)


def approx_similar_pairs(spark: SparkSession, source: str, year: int = YEAR, threshold: float = THRESHOLD) -> DataFrame:
    """Most similar pairs, with exact values, found by hashing the vectors into a few random grids."""
    return sim.pair_layout(neighbours.hashed_pairs(_vectors(spark, source, year), threshold))


def nearest_tickers(spark: SparkSession, source: str, year: int = YEAR, count: int = 10) -> DataFrame:
    """Each ticker's closest others by monthly returns, however far away they are."""
    return neighbours.nearest_tickers(_vectors(spark, source, year), count)
