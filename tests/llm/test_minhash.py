import random

import numpy as np
import pytest

from tickerlens.llm import minhash
from tickerlens.llm.words import shingle_set


def plain(rows, size, percent):
    """Shingle counts and least reachable ids, from all pairs of texts."""
    sets = []
    for _, text in rows:
        words = (text or "").encode().lower().split()
        size_here = min(size, len(words))
        sets.append({tuple(words[k : k + size_here]) for k in range(len(words) - size_here + 1)} if words else set())
    group = list(range(len(rows)))
    for a, left in enumerate(sets):
        for b in range(a):
            if left and 100 * len(left & sets[b]) >= percent * len(left | sets[b]):
                old, new = group[a], group[b]
                group = [new if g == old else g for g in group]
    least = {g: min(rows[k][0] for k in range(len(rows)) if group[k] == g) for g in group}
    return sorted((rows[k][0], len(s), least[group[k]], rows[k][0] == least[group[k]]) for k, s in enumerate(sets))


def check(spark, rows, size=3, percent=85):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(tuple(r) for r in minhash.near_duplicates(docs, size, percent).collect()) == plain(rows, size, percent)


def test_large_group_of_edited_copies_equals_all_pairs(spark):
    # Made-up words. Every copy differs from the first text, many too much to link with it, some with later copies.
    chance = random.Random(5)
    words = [f"w{chance.randrange(400)}" for _ in range(110)]
    rows = [(1000, " ".join(words))]
    copies = [words]
    for k in range(220):
        copy = list(chance.choice(copies[-30:]) if k % 3 == 0 else words)
        for _ in range(chance.randrange(8)):
            copy[chance.randrange(len(copy))] = f"w{chance.randrange(400)}"
        copies.append(copy)
        rows.append((k, " ".join(copy)))
    rows += [(2000 + k, " ".join(f"w{chance.randrange(400)}" for _ in range(60))) for k in range(40)]
    check(spark, rows)


def test_odd_texts(spark):
    rows = [
        (1, None), (2, ""), (3, " \t\n"), (4, "one"), (5, "ONE"), (6, "one two"), (7, "two one"), (8, "one two three"),
        (9, "one\ttwo\vthree "), (10, "é É"), (11, "é é"), (12, "a a a a a a"), (13, "a a a"), (14, "one two three four"),
        (15, "x y z " * 5000), (16, "x y z " * 4000),
    ]
    rows = [(i, t) for i, t in rows]
    check(spark, rows)


def test_default_limits_repeated_rows_and_other_columns(spark):
    text = " ".join(f"w{k}" for k in range(60))
    near = text.replace("w30", "other")
    docs = spark.createDataFrame(
        [(7, text, 1, 5), (7, text, 2, 5), (8, near, 3, 6), (8, "something else entirely", 4, 6)],
        "doc_id long, text string, set_id int, component_id int",
    )
    got = sorted(tuple(r) for r in minhash.near_duplicates(docs).collect())
    assert got == [(7, 56, 7, True), (7, 56, 7, True), (8, 1, 8, True), (8, 56, 7, False)]
    assert minhash.near_duplicates(docs.limit(0)).collect() == []


def test_sketches_fill_and_agree_as_often_as_sets_are_similar():
    chance = np.random.default_rng(3)
    pool = chance.integers(1, 1 << 62, 60_000).astype(np.uint64)
    for size in (1, 7, 60, 2000):
        shares = []
        for k in range(30):
            part = pool[k * size : (k + 1) * size]
            a, b = minhash.sketches([part, part[: max(1, round(size * 0.8))]])
            assert (a != np.uint64(0xFFFFFFFFFFFFFFFF)).all()
            shares.append((a == b).mean())
        assert np.mean(shares) == pytest.approx(max(1, round(size * 0.8)) / size, abs=0.05)


def test_a_link_beside_the_pivot_shows_in_a_shared_difference():
    chance = random.Random(1)
    pivot = range(40)
    for _ in range(3000):
        x, y = (set(chance.sample(pivot, chance.randint(30, 40))) | set(chance.sample(range(40, 48), chance.randint(0, 6))) for _ in "xy")
        hashed = [np.array(sorted(s), np.uint64) for s in (pivot, x, y)]
        least = min(len(x), len(y))
        (linked, _, *left), (_, _, *right) = (minhash.compare(hashed[0], s, least, 85) for s in hashed[1:])
        if not linked and 100 * len(x & y) >= 85 * len(x | y):
            assert np.intersect1d(np.concatenate(left), np.concatenate(right)).size


def test_members_that_share_few_differences_are_not_compared(spark):
    # Made-up sets: every member has 16 differences from the pivot, 3 of them from a small stock.
    chance, pivot, rows, sets = random.Random(2), np.arange(1000, 1148, dtype=np.uint64), [], {}
    for k in range(300):
        own = [*chance.sample(range(900, 930), 3), *range(5000 + 20 * k, 5013 + 20 * k)]
        if k % 50 == 1:  # linked with the one before
            own = [*sorted(sets[k - 1] - set(pivot.tolist()))[:-1], 4999]
        sets[k] = set(chance.sample(pivot.tolist(), 132)) if k % 50 != 1 else sets[k - 1] & set(pivot.tolist())
        sets[k] |= set(own)
        linked, shared, outside, lacking = minhash.compare(pivot, np.array(sorted(sets[k]), np.uint64), 148, 85)
        rows.append(("p", k, len(sets[k]), 148, bool(linked), shared, outside.tolist(), lacking.tolist()))
    schema = "a string, b long, size long, least long, linked boolean, shared long, outside array<long>, lacking array<long>"
    found = {tuple(sorted((r.a, r.b))) for r in minhash.pairs_beside_pivots(spark.createDataFrame(rows, schema), 85).collect()}
    links = {(a, b) for b in sets for a in range(b) if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])}
    assert len(links) >= 6 and links <= found
    assert len(found) < 600
