"""Quality rules: fixed limits first, then multivariate outliers among documents of one kind.

Each text is summed up by a few statistics. Per language and source, a
minimum-covariance-determinant (MCD) estimate gives the centre and covariance
of the bulk of the documents, untouched by junk; a document whose statistics
lie far from it by Mahalanobis distance is rejected.

The MCD is the half of a group whose covariance has the least determinant. The
search starts from three rough but robust estimates and repeats concentration
steps: measure all documents, keep the closest half of each group, and
estimate anew from those, until the determinant falls no further. The start
that ends lowest wins. A step is one aggregation of all documents into sums per
group and distance band, so a group of any size costs each task one small row
per band.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.columns import free_name, join_small, text_function

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

#: The statistics compared, from the counts, and the spread below which their differences mean nothing.
STATISTICS = {
    "word_length": ("word_chars / n_words", 0.25),
    "symbols": ("ln(1 + 100 * n_symbols / word_chars)", 0.3),
    "repeated_lines": ("ln(1 + n_dup_lines)", 0.4),
    "repeated_words": ("n_repeat_words / n_words", 0.1),
}
SIZE = len(STATISTICS)

KEPT_SHARE = 0.5
LEAST_ROWS = 100
#: The search ends once a step lowers the logarithm of the determinant by less than this.
LEAST_FALL = 0.001
#: Squared distance beyond which a document is rejected: about one clean document in three million at four statistics.
FARTHEST = 36.0


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of three words found twice or more in the text."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
    _, pairs = np.unique(ids[:-2] * len(number) + ids[1:-1], return_inverse=True)
    _, windows, times = np.unique(pairs * len(number) + ids[2:], return_inverse=True, return_counts=True)
    inside = np.zeros(len(words), bool)
    found = times[windows] > 1
    for k in range(3):
        inside[k : len(words) - 2 + k] |= found
    return int(inside.sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts of one text, in the order of ``COUNTS``."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(SPACES)]
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
    )


def text_counts(text: str | Column) -> Column:
    """The counts of a text column as a struct; all 0 for a null or empty text."""

    def count(texts: list) -> pa.Array:
        columns = zip(*map(count_text, texts), strict=True) if texts else ([] for _ in COUNTS)
        return pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], names=list(COUNTS))

    return text_function(count, ", ".join(f"{c} bigint" for c in COUNTS))(F.col(text) if isinstance(text, str) else text)


def base_failed() -> Column:
    """The fixed limits: too few words, or more than half of them in repeated windows."""
    return F.expr("n_words < 50 or 100 * n_repeat_words > 50 * n_words")


def _statistics() -> Column:
    return F.array(*(F.expr(f"cast({e} as double)") for e, _ in STATISTICS.values()))


def _distance() -> Column:
    """Squared Mahalanobis distance of ``x`` to ``center`` under ``inverse``."""
    away = [F.col("x")[i] - F.col("center")[i] for i in range(SIZE)]
    terms = [away[i] * away[j] * F.col("inverse")[i * SIZE + j] * (1 if i == j else 2) for i in range(SIZE) for j in range(i, SIZE)]
    return sum(terms[1:], terms[0])


def _bulk_spread() -> float:
    """By how much the bulk of a normal sample understates its variance (for an even number of statistics)."""
    below = lambda x, size: 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(size // 2))
    low, high = 0.0, 100.0
    for _ in range(60):
        middle = (low + high) / 2
        low, high = (middle, high) if below(middle, SIZE) < KEPT_SHARE else (low, middle)
    return KEPT_SHARE / below(low, SIZE + 2)


FLOOR = np.diag([least**2 for _, least in STATISTICS.values()])
ESTIMATE = "group string, start string, center array<double>, inverse array<double>, determinant double, settled boolean"
PAIRS = [(i, j) for i in range(SIZE) for j in range(i, SIZE)]


def _products(values: list[Column]) -> Column:
    """Means of the products of all pairs of ``values``: the upper half of a matrix."""
    return F.array(*(F.avg(values[i] * values[j]) for i, j in PAIRS))


def _matrix(upper: np.ndarray) -> np.ndarray:
    matrix = np.zeros((SIZE, SIZE))
    matrix[np.triu_indices(SIZE)] = upper
    return matrix + np.triu(matrix, 1).T


def _concentrate(bands: pd.DataFrame) -> pd.DataFrame:
    """The estimate from the closest half of one group, given its sums per distance band.

    The band in which the half ends counts in part.
    """
    bands = bands.sort_values("band")
    n = bands["n"].to_numpy(float)
    half = KEPT_SHARE * n.sum()
    share = np.clip((half - (n.cumsum() - n)) / n, 0, 1)
    center = share @ np.stack(bands["sums"]) / half
    second = _matrix(share @ np.stack(bands["products"]) / half)
    covariance = (second - np.outer(center, center)) * _bulk_spread() + FLOOR
    determinant = np.linalg.slogdet(covariance)[1]
    first = bands.iloc[0]
    return pd.DataFrame(
        {
            "group": [first["group"]],
            "start": [first["start"]],
            "center": [center.tolist()],
            "inverse": [np.linalg.inv(covariance).ravel().tolist()],
            "determinant": [determinant],
            "settled": [bool(first["before"] - determinant < LEAST_FALL)],
        }
    )


def _first_estimates(rows: DataFrame) -> DataFrame:
    """Three estimates for each group of 100 rows or more, which junk can hardly move.

    All lie at the medians. Their shapes come from the quartiles alone, from the
    directions of the rows seen from there, and from values squeezed by tanh.
    """
    quartiles = [F.percentile_approx(F.col("x")[i], [0.25, 0.5, 0.75]).alias(f"q{i}") for i in range(SIZE)]
    spread = [F.sqrt(F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / 1.349, 2) + FLOOR[i, i]) for i in range(SIZE)]
    scales = (
        rows.groupBy("group")
        .agg(*quartiles, F.count(F.lit(1)).alias("n"))
        .where(F.col("n") >= LEAST_ROWS)
        .select("group", F.array(*(F.col(f"q{i}")[1] for i in range(SIZE))).alias("center"), F.array(*spread).alias("spread"))
        .checkpoint()
    )
    away = [(F.col("x")[i] - F.col("center")[i]) / F.col("spread")[i] for i in range(SIZE)]
    length = F.sqrt(sum((a * a for a in away[1:]), away[0] * away[0])) + 1e-9
    shapes = (
        join_small(rows, scales, "group")
        .where("center is not null")
        .groupBy("group")
        .agg(
            F.any_value("center").alias("center"),
            F.any_value("spread").alias("spread"),
            _products([a / length for a in away]).alias("directions"),
            _products([F.tanh(a) for a in away]).alias("squeezed"),
        )
    )

    def estimates(batches):
        for batch in batches:
            found = []
            for row in batch.itertuples():
                scale = np.outer(row.spread, row.spread)
                for start, upper in (("quartiles", None), ("directions", row.directions), ("squeezed", row.squeezed)):
                    shape = np.eye(SIZE) if upper is None else _matrix(upper)
                    shape = shape * SIZE / max(np.trace(shape), 1e-9)
                    inverse = np.linalg.inv(shape * scale + FLOOR)
                    found.append((row.group, start, row.center, inverse.ravel().tolist(), np.inf, False))
            yield pd.DataFrame(found, columns=["group", "start", "center", "inverse", "determinant", "settled"])

    return shapes.mapInPandas(estimates, ESTIMATE)


def least_determinants(rows: DataFrame) -> DataFrame:
    """(group, center, inverse, determinant): the MCD estimate of each group of 100 rows or more.

    ``rows`` has group and x, the list of statistics. ``determinant`` is the
    logarithm of that of the covariance.
    """
    estimates = _first_estimates(rows).checkpoint()
    while not estimates.where("not settled").isEmpty():
        bands = (
            join_small(rows, estimates.where("not settled"), "group")
            .where("center is not null")
            .withColumn("band", F.floor(8 * F.ln(_distance() + 1e-6)))
            .groupBy("group", "start", "band")
            .agg(
                F.count(F.lit(1)).alias("n"),
                F.any_value("determinant").alias("before"),
                F.array(*(F.sum(F.col("x")[i]) for i in range(SIZE))).alias("sums"),
                F.array(*(F.sum(F.col("x")[i] * F.col("x")[j]) for i, j in PAIRS)).alias("products"),
            )
        )
        moved = bands.groupBy("group", "start").applyInPandas(_concentrate, ESTIMATE)
        estimates = estimates.where("settled").unionByName(moved).coalesce(8).checkpoint()
    best = F.min_by(F.struct("center", "inverse", "determinant"), F.struct("determinant", "start"))
    return estimates.groupBy("group").agg(best.alias("best")).select("group", "best.*")


def fit(counted: DataFrame) -> DataFrame:
    """(lang_, source_, center, inverse): the estimate for each language and source.

    ``counted`` holds lang, source and the counts of all documents; those that
    fail the fixed limits don't take part. Sources with under 100 documents
    share an estimate per language, languages with too few of those share one,
    and without 100 documents at all there is none (null).
    """
    rows = counted.where(~base_failed()).select("lang", "source", _statistics().alias("x"))
    kinds = rows.groupBy("lang", "source").agg(F.count(F.lit(1)).alias("n")).checkpoint()
    small = F.col("n") < LEAST_ROWS
    rest = kinds.where(small).groupBy(F.col("lang").alias("rest_lang")).agg(F.sum("n").alias("rest_n"))
    groups = (
        kinds.join(rest, F.col("lang").eqNullSafe(F.col("rest_lang")), "left")
        .select(
            F.col("lang").alias("lang_"),
            F.col("source").alias("source_"),
            F.when(~small, F.to_json(F.array(F.col("lang").cast("string"), F.col("source").cast("string"))))
            .when(F.col("rest_n") >= LEAST_ROWS, F.to_json(F.array(F.col("lang").cast("string"))))
            .otherwise("rest")
            .alias("group"),
        )
        .checkpoint()
    )
    same_kind = F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_"))
    rows = join_small(rows, groups, same_kind).select("group", "x").checkpoint()
    estimates = least_determinants(rows)
    return groups.join(estimates, "group", "left").select("lang_", "source_", "center", "inverse").checkpoint()


def _verdict(counted: DataFrame, estimates: DataFrame) -> DataFrame:
    """``counted`` with base_failed, distance (null without an estimate) and kept."""
    same_kind = F.col("lang").eqNullSafe(F.col("lang_")) & F.col("source").eqNullSafe(F.col("source_"))
    return (
        join_small(counted, estimates, same_kind)
        .withColumn("base_failed", base_failed())
        .withColumn("x", F.when(F.col("n_words") > 0, _statistics()))
        .withColumn("distance", _distance())
        .withColumn("kept", ~F.col("base_failed") & (F.coalesce("distance", F.lit(0.0)) <= FARTHEST))
        .drop("lang_", "source_", "center", "inverse", "x")
    )


def judge(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source, the counts, base_failed, distance and kept for every row of ``docs``.

    A null or empty text has no words and fails the fixed limits; null
    languages and sources form groups of their own; repeated rows are judged
    alike. ``distance`` is null where too few documents allow no estimate.
    """
    counted = docs.select("doc_id", "lang", "source", text_counts("text").alias("counts")).select(
        "doc_id", "lang", "source", "counts.*"
    ).checkpoint()
    return _verdict(counted, fit(counted))


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`judge` keeps, all columns as they were."""
    estimates = fit(docs.select("lang", "source", text_counts("text").alias("counts")).select("lang", "source", "counts.*"))
    whole = free_name(docs, "row_")
    rows = docs.select(F.struct(*docs.columns).alias(whole), "lang", "source", text_counts("text").alias("counts"))
    return _verdict(rows.select(whole, "lang", "source", "counts.*"), estimates).where("kept").select(f"{whole}.*")
