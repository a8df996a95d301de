"""Neighbour searches against numpy on generated return vectors."""

import numpy as np
import pytest

from tickerlens.operators import neighbours, similarity


def generated(count, seed=4):
    """Groups of tickers that move together, independent ones, and many whose price never moves."""
    rng = np.random.default_rng(seed)
    centres = rng.normal(0, 6000, (count // 8, 12))
    grouped = centres[rng.integers(0, len(centres), count)] + rng.normal(0, 450, (count, 12))
    moves = np.where(rng.random((count, 1)) < 0.3, rng.normal(0, 9000, (count, 12)), grouped).astype(int)
    moves[rng.random(count) < 0.1] = 0
    return [f"T{k:05d}" for k in rng.permutation(count)], moves


def as_vectors(spark, names, moves):
    return spark.createDataFrame([(n, m.tolist()) for n, m in zip(names, moves)], "ticker string, milli array<bigint>")


def gaps_from(moves, k):
    return np.abs(moves - moves[k]).max(axis=1)


@pytest.mark.parametrize("count", [2000, 7, 1])
def test_nearest_tickers_equal_brute_force(spark, count):
    names, moves = generated(count) if count > 8 else (list("ABCDEFG")[:count], np.arange(count * 12).reshape(count, 12) ** 3)
    got = {}
    for r in neighbours.nearest_tickers(as_vectors(spark, names, moves)).collect():
        got.setdefault(r.ticker, []).append((r.nearness, r.neighbour, r.gap))
    for k, name in enumerate(names):
        ranked = sorted((g, n) for g, n in zip(gaps_from(moves, k).tolist(), names) if n != name)[:10]
        assert sorted(got.get(name, [])) == [(i + 1, n, g / 1000) for i, (g, n) in enumerate(ranked)]


def test_hashed_pairs_are_true_and_nearly_all(spark):
    names, moves = generated(2000)
    moved = (moves != 0).any(axis=1)
    names, moves = [n for n, m in zip(names, moved) if m], moves[moved]
    true = {tuple(sorted((names[k], names[j]))) for k in range(len(names)) for j in np.flatnonzero(gaps_from(moves, k) <= 1000) if j != k}
    vectors = as_vectors(spark, names, moves)
    found = [(r.ticker_a, r.ticker_b) for r in neighbours.hashed_pairs(vectors).collect()]
    assert len(found) == len(set(found)) and true.issuperset(found)
    assert len(true) > 300 and len(found) >= 0.9 * len(true)
    assert similarity.similarity_join(vectors).count() == len(true)
