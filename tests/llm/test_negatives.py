import math
import random

import numpy as np
from pyspark.sql import functions as F

from tickerlens.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, anchor_id int"


def plain(rows, every, count=5, percent=80):
    """All scores of each anchor, sorted."""
    usable = []
    for vec_id, vector, label, _ in rows:
        if vector is not None and label is not None and all(x is not None and math.isfinite(x) for x in vector):
            usable.append((vec_id, [math.floor(256 * float(np.float32(x))) for x in vector], label))
    out = []
    for anchor, v, label in usable:
        if anchor % every:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), other, mark == label) for other, w, mark in usable if other != anchor)
        for positive in [s for s in scored if s[2]][:count]:
            near = [s for s in scored if not s[2] and percent * -positive[0] <= 100 * -s[0] <= 100 * -positive[0]]
            out += [(anchor, positive[1], k + 1, s[1], -positive[0], -s[0]) for k, s in enumerate(near[:count])]
    return sorted(out)


def made_up(chance, count):
    """Vectors of four labels around two centres, of very different lengths, some equal."""
    rows = []
    for k in range(count):
        centre = [0.5, 0.1, -0.2, 0.3, 0.0, 0.1] if k % 2 else [-0.1, 0.4, 0.4, 0.0, 0.2, 0.0]
        size = chance.choice([0.0, 0.3, 1.0, 1.0, 4.0])
        rows.append((k, [size * (c + chance.gauss(0, 0.1)) for c in centre], chance.randrange(4), 0))
    return rows + [(count + k, rows[7][1], k % 4, 0) for k in range(40)]


def test_equals_all_scores(spark, monkeypatch):
    rows = made_up(random.Random(2), 700)
    rows += [(900, None, 1, 0), (1000, [0.1] * 6, None, 0), (901, [0.1] * 5 + [None], 1, 0), (910, [0.1] * 5 + [math.nan], 1, 0)]
    rows += [(920, [math.inf] * 6, 1, 0), (930, [], 1, 0), (940, [0.2], 2, 0)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    monkeypatch.setattr(negatives, "BLOCK_VECTORS", 200)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", 30)
    got = sorted(tuple(r) for r in negatives.hard_negatives(vectors, F.col("vec_id") % 10 == 0).collect())
    assert got == plain(rows, 10) and len(got) > 500
    assert negatives.hard_negatives(vectors.limit(0), F.lit(True)).collect() == []


def test_pruning_loses_no_score():
    chance = np.random.default_rng(4)
    vectors = np.floor(chance.normal(size=(3000, 8)) * chance.choice([3, 40, 300], 3000)[:, None])
    buckets = negatives.LengthBuckets(vectors, 250)
    pruned = 0
    for anchor in vectors[:60]:
        scores = vectors @ anchor
        for least in (np.quantile(scores, 0.9), np.quantile(scores, 0.999), scores.max()):
            rows, found = negatives.scores_above(anchor, buckets, least)
            assert sorted(rows) == np.flatnonzero(scores >= least).tolist() and (scores[rows] == found).all()
            tested = [buckets.candidates(anchor, b, least) for b in range(len(buckets.members))]
            pruned += len(vectors) - sum(len(t) for t in tested if t is not None)
    assert pruned > 0.5 * 60 * 3 * len(vectors)


def test_repeated_rows_do_not_partner_themselves(spark):
    rows = [(0, [1.0, 0.0], 1, 0)] * 2 + [(1, [0.9, 0.0], 1, 0), (2, [0.85, 0.0], 2, 0)] * 2
    got = negatives.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 0, positives=1).collect()
    assert [(r.positive_id, r.rank, r.negative_id) for r in got] == [(1, 1, 2), (1, 2, 2)]
