"""Tickers whose monthly returns move together.

A ticker's year is summarised as a vector of twelve monthly returns in whole
thousandths of a percentage point (``m(x)``), so the similarity test is exact
integer arithmetic: a pair is similar when ``|m(a_i) - m(b_i)| <= t`` in every
month, that is, when the Chebyshev distance of the vectors is at most ``t``.

Pairs are found with an exact band join instead of an all-pairs product. Two
months - by default the two whose returns are most spread out, so cells are
sparsest - are cut into cells of width ``w = max(t, 1)``; values within ``t`` of
each other lie in the same or a neighbouring cell. One side is expanded into
its 3 x 3 neighbourhood and equi-joined to the other side's home cell, so each
candidate pair meets exactly once and no ``distinct`` is needed; the other ten
months are then tested on the candidates. The shuffle is keyed by cell, and
adaptive skew-join handling splits a cell that holds many tickers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerlens.functions.columns import from_milli, milli
from tickerlens.operators import calendar as cal

MONTHS = 12
PAIR_VALUE_COLUMNS = tuple(f"{side}_{m:02d}" for m in range(1, MONTHS + 1) for side in ("a", "b"))
PAIR_COLUMNS = ("ticker_a", "ticker_b", *PAIR_VALUE_COLUMNS)


def monthly_returns(settled: DataFrame, bounds: DataFrame, calendar: str = "market") -> DataFrame:
    """(ticker, year, month, start_close, end_close, pct, pct_milli) per calendar rule."""
    if calendar == "own":
        r = cal.own_returns(settled, "month")
    else:
        r = cal.market_returns(settled, bounds, "month")
    return r.select("ticker", "year", "month", "start_close", "end_close", "pct").withColumn(
        "pct_milli", milli("pct")
    )


def return_vectors(returns: DataFrame, periods: int = MONTHS) -> DataFrame:
    """(ticker, milli ARRAY<BIGINT>) for tickers with a return in every month, January first.

    At most twelve values are collected per ticker, so the buffer is bounded.
    Equal values in different months stay separate elements.
    """
    grouped = (
        returns.where(F.col("pct_milli").isNotNull())
        .groupBy("ticker")
        .agg(F.array_sort(F.collect_list(F.struct("month", "pct_milli"))).alias("_m"))
    )
    return grouped.where(F.size("_m") == periods).select(
        "ticker", F.transform("_m", lambda x: x["pct_milli"]).alias("milli")
    )


def drop_flat(vectors: DataFrame) -> DataFrame:
    """Keeps vectors with no month that rounds to 0.000."""
    return vectors.where(F.forall("milli", lambda x: x != 0))


def vectors_as_returns(vectors: DataFrame) -> DataFrame:
    """The public shape: returns as doubles (m / 1000) and the count of flat months."""
    return vectors.select(
        "ticker",
        F.transform("milli", lambda x: from_milli(x)).alias("returns"),
        F.size(F.filter("milli", lambda x: x == 0)).cast("int").alias("flat_months"),
    )


def _cells(values, width: int, months) -> list:
    return [F.floor(values[i] / F.lit(width)).cast("bigint") for i in months]


def widest_months(vectors: DataFrame, count: int = 2) -> tuple[int, ...]:
    """The ``count`` months whose returns are most spread out across tickers.

    Gridding on them puts the fewest tickers in each cell. The statistic is
    one aggregation over the vectors; any choice of months gives the same
    pairs, so this only affects how many candidates are tested.
    """
    row = vectors.agg(
        *[F.stddev_pop(F.col("milli")[i].cast("double")).alias(f"s{i}") for i in range(MONTHS)]
    ).collect()[0]
    spread = [(row[f"s{i}"] if row[f"s{i}"] is not None else -1.0, -i) for i in range(MONTHS)]
    return tuple(sorted(-i for _, i in sorted(spread, reverse=True)[:count]))


def band_join_candidates(vectors: DataFrame, reach: int, months=None) -> DataFrame:
    """Ordered pairs (a < b) whose grid months lie within ``reach`` thousandths.

    ``months`` are the two vector positions that key the grid (by default
    the two with the widest spread). Returns ``ticker_a, ticker_b, ma, mb``
    (the two milli arrays).
    """
    months = tuple(months) if months is not None else widest_months(vectors)
    width = max(int(reach), 1)
    home = vectors.select(
        F.col("ticker").alias("ticker_b"),
        F.col("milli").alias("mb"),
        *[c.alias(f"_c{i}") for i, c in enumerate(_cells(F.col("milli"), width, months))],
    )
    offsets = F.array(*[F.lit(o) for o in (-1, 0, 1)])
    near = vectors.select(
        F.col("ticker").alias("ticker_a"),
        F.col("milli").alias("ma"),
        *[c.alias(f"_h{i}") for i, c in enumerate(_cells(F.col("milli"), width, months))],
    )
    for i in range(len(months)):
        near = near.withColumn(f"_o{i}", F.explode(offsets)).withColumn(f"_c{i}", F.col(f"_h{i}") + F.col(f"_o{i}"))
    keys = [f"_c{i}" for i in range(len(months))]
    return (
        near.join(home, keys, "inner")
        .where(F.col("ticker_a") < F.col("ticker_b"))
        .select("ticker_a", "ticker_b", "ma", "mb")
    )


def max_gap(a: str = "ma", b: str = "mb") -> F.Column:
    """The greatest same-month absolute difference of two milli vectors."""
    return F.array_max(F.zip_with(a, b, lambda x, y: F.abs(x - y)))


def within(threshold_milli: int, a: str = "ma", b: str = "mb") -> F.Column:
    return F.forall(F.zip_with(a, b, lambda x, y: F.abs(x - y)), lambda d: d <= F.lit(threshold_milli))


def similarity_join(vectors: DataFrame, threshold: float = 1.0) -> DataFrame:
    """Every pair (a < b) within ``threshold`` percentage points in all months; milli arrays kept."""
    t = int(round(threshold * 1000))
    return band_join_candidates(vectors, t).where(within(t))


def pair_layout(pairs: DataFrame) -> DataFrame:
    """Both vectors month by month as 24 interleaved columns a_01, b_01 ... a_12, b_12."""
    cols = []
    for m in range(MONTHS):
        cols.append(from_milli(F.col("ma")[m]).alias(f"a_{m + 1:02d}"))
        cols.append(from_milli(F.col("mb")[m]).alias(f"b_{m + 1:02d}"))
    return pairs.select("ticker_a", "ticker_b", *cols)


def similar_pairs(vectors: DataFrame, threshold: float = 1.0, both_orders: bool = False) -> DataFrame:
    out = pair_layout(similarity_join(vectors, threshold))
    if both_orders:
        mirror = out.select(
            F.col("ticker_b").alias("ticker_a"),
            F.col("ticker_a").alias("ticker_b"),
            *[F.col(f"{'b' if c[0] == 'a' else 'a'}{c[1:]}").alias(c) for c in PAIR_VALUE_COLUMNS],
        )
        out = out.unionByName(mirror)
    return out


def pair_counts(vectors: DataFrame, thresholds) -> DataFrame:
    """Similar-pair counts at several thresholds from one band join at the largest.

    Each candidate's greatest monthly gap is computed once; a pair counts at
    every threshold at or above that gap. Pairs and qualifying vectors are
    tagged and counted in a single aggregation.
    """
    ts = sorted(int(round(t * 1000)) for t in thresholds)
    gaps = band_join_candidates(vectors, ts[-1]).select(max_gap().alias("gap"))
    rows = gaps.select("gap", F.lit(False).alias("_vector")).unionByName(
        vectors.select(F.lit(None).cast("bigint").alias("gap"), F.lit(True).alias("_vector"))
    )
    counted = rows.agg(
        *[F.count_if(~F.col("_vector") & (F.col("gap") <= t)).alias(f"_p{i}") for i, t in enumerate(ts)],
        F.count_if(F.col("_vector")).alias("qualifying"),
    )
    parts = ", ".join(f"cast({t / 1000!r} as double), _p{i}" for i, t in enumerate(ts))
    return counted.selectExpr(f"stack({len(ts)}, {parts}) as (threshold, pairs)", "qualifying")


def month_grid(settled_year: DataFrame, returns: DataFrame, periods: int = MONTHS) -> DataFrame:
    """Every month of the year for every ticker quoted that year, with its return or null."""
    quoted = (
        settled_year.withColumn("month", F.month("date"))
        .groupBy("ticker", "month")
        .agg(F.count(F.lit(1)).alias("quotes"))
    )
    tickers = quoted.select("ticker").distinct()
    grid = tickers.withColumn("month", F.explode(F.sequence(F.lit(1), F.lit(periods))))
    return (
        grid.join(quoted, ["ticker", "month"], "left")
        .join(returns.select("ticker", "month", "pct"), ["ticker", "month"], "left")
        .select(
            "ticker",
            F.col("month").cast("int").alias("month"),
            "pct",
            F.coalesce(F.col("quotes"), F.lit(0)).cast("bigint").alias("quotes"),
        )
    )
