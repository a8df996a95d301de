"""Searches over return vectors that don't compare every pair: nearest tickers, and most similar pairs.

Both measure the greatest same-month difference of two vectors, in whole
thousandths of a percentage point (see ``operators.similarity``).
"""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.functions.columns import from_milli
from tickerlens.operators.similarity import MONTHS, max_gap, widest_months, within
from tickerlens.session import checkpoint_root

FIRST_REACH = 1000


def _first_of(df: DataFrame, keys: list[str], order: list[str], count: int) -> DataFrame:
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= count)


def _in_reach(queries: DataFrame, candidates: DataFrame, reach: int, months: tuple[int, ...]) -> DataFrame:
    """(ma, ticker, gap) of the candidates within ``reach`` of each query vector, met in a grid of cells that wide."""
    home = candidates.select("ticker", F.col("milli").alias("mb"), *[F.floor(F.col("milli")[m] / reach).alias(f"c{m}") for m in months])
    near = queries
    for m in months:
        cell = F.floor(F.col("ma")[m] / reach)
        near = near.withColumn(f"c{m}", F.explode(F.array(cell - 1, cell, cell + 1)))
    met = near.join(home, [f"c{m}" for m in months])
    return met.select("ma", "ticker", max_gap().alias("gap")).where(F.col("gap") <= reach)


def nearest_tickers(vectors: DataFrame, count: int = 10) -> DataFrame:
    """(ticker, nearness, neighbour, gap): the ``count`` others closest to each ticker of ``vectors`` (ticker, milli).

    The search starts within a short reach. Vectors that don't find enough
    neighbours try again with twice the reach, until that spans all returns.
    Tickers with equal vectors, such as those whose price never moves, are one
    query, and only the first few of them by name can be anyone's neighbours, so a
    large group of them makes no more pairs than a small one.
    """
    checkpoint_root(vectors.sparkSession)
    wanted = count + 1  # a ticker may find itself
    candidates = _first_of(vectors, ["milli"], ["ticker"], wanted).drop("rank").checkpoint()
    months = widest_months(candidates)
    spans = candidates.agg(*[(F.max(F.col("milli")[m]) - F.min(F.col("milli")[m])).alias(f"s{m}") for m in range(MONTHS)]).first()
    widest = max((s for s in spans if s is not None), default=0)
    waiting, reach, parts = candidates.select(F.col("milli").alias("ma")).distinct(), FIRST_REACH, []
    while True:
        best = _first_of(_in_reach(waiting, candidates, reach, months), ["ma"], ["gap", "ticker"], wanted)
        lists = best.groupBy("ma").agg(F.collect_list(F.struct("gap", "ticker")).alias("near")).checkpoint()
        if reach >= widest:
            parts.append(lists)
            break
        complete = lists.where(F.size("near") == wanted)
        parts.append(complete)
        waiting = waiting.join(complete, "ma", "left_anti").checkpoint()
        if waiting.isEmpty():
            break
        reach *= 2
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    own = vectors.join(found.withColumnRenamed("ma", "milli"), "milli")
    others = F.slice(F.array_sort(F.filter("near", lambda x: x["ticker"] != F.col("ticker"))), 1, count)
    return own.select("ticker", F.posexplode(others).alias("place", "n")).select(
        "ticker", (F.col("place") + 1).alias("nearness"), F.col("n.ticker").alias("neighbour"), from_milli("n.gap").alias("gap")
    )


def hashed_pairs(vectors: DataFrame, threshold: float = 1.0, grids: int = 8, months: int = 4, width: float = 4.0) -> DataFrame:
    """(ticker_a, ticker_b, ma, mb): most pairs within ``threshold`` points in every month, and no others.

    Each of several grids cuts a few randomly chosen months into cells at a random
    offset, ``width`` thresholds wide. Pairs that share a cell in any grid are
    tested. A pair at the threshold in every month shares a given grid's cell with
    probability (1 - 1 / width) ** months and is found with 0.95 by default; closer
    pairs are found more surely.
    """
    reach = int(round(threshold * 1000))
    cell, chance = max(1, int(width * reach)), random.Random(12)
    keys = []
    for grid in range(grids):
        chosen = chance.sample(range(MONTHS), months)
        keys.append(F.xxhash64(F.lit(grid), *[F.floor((F.col("milli")[m] + chance.randrange(cell)) / cell) for m in chosen]))
    placed = vectors.select("ticker", "milli", F.explode(F.array(*keys)).alias("cell"))
    a = placed.select("cell", F.col("ticker").alias("ticker_a"), F.col("milli").alias("ma"))
    b = placed.select("cell", F.col("ticker").alias("ticker_b"), F.col("milli").alias("mb"))
    met = a.join(b, "cell").where((F.col("ticker_a") < F.col("ticker_b")) & within(reach))
    return met.select("ticker_a", "ticker_b", "ma", "mb").dropDuplicates(["ticker_a", "ticker_b"])
