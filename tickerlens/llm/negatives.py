"""Hard negatives for contrastive training: vectors of other labels that score nearly as high as a positive.

Scores are inner products. Anchors are searched against all vectors in blocks: each
task compares a block of anchors with a block of vectors, and the best of all
blocks are merged. Within a block, the search prunes by length and coordinates:

* Vectors are sorted by length and cut into length buckets. An anchor stops at
  the first bucket whose longest vector couldn't reach the wanted score even if it
  had the anchor's direction.
* A bucket keeps the directions' values of each coordinate in a sorted list. A
  direction within a certain angle of the anchor's has its value of a coordinate in
  a certain range. The ranges of the anchor's largest coordinates, its focus, are
  cut out of the sorted lists and intersected.
* What is left gets its exact score.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors and anchors that a task compares at a time.
BLOCK_VECTORS, BLOCK_ANCHORS = 16_384, 4_096
BUCKET_VECTORS = 2_048
FOCUS_COORDINATES = 3


def matrix(lists: pa.ChunkedArray) -> np.ndarray:
    """Lists of numbers as rows; shorter ones are filled up with zeros."""
    lists = lists.combine_chunks()
    lists = lists if isinstance(lists, pa.Array) else pa.concat_arrays(lists.chunks)
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(sizes), sizes.max(initial=0)))
    out[np.arange(out.shape[1]) < sizes[:, None]] = np.asarray(lists.flatten(), np.float64)
    return out


class LengthBuckets:
    """Vectors in buckets of decreasing length, with a sorted list of values for each coordinate."""

    def __init__(self, vectors: np.ndarray, size: int = BUCKET_VECTORS):
        lengths = np.sqrt((vectors * vectors).sum(axis=1))
        order = np.argsort(-lengths, kind="stable")
        self.members = [order[k : k + size] for k in range(0, len(order), size)]
        self.longest = [float(lengths[m[0]]) for m in self.members]
        self.vectors, self.lengths = vectors, lengths
        self._lists: dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]] = {}

    def lists(self, bucket: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Directions of a bucket's vectors, and per coordinate their order and sorted values."""
        if bucket not in self._lists:
            rows = self.members[bucket]
            directions = (self.vectors[rows] / np.maximum(self.lengths[rows], 1e-300)[:, None]).T
            order = np.argsort(directions, axis=1)
            self._lists[bucket] = directions, order, np.take_along_axis(directions, order, axis=1)
        return self._lists[bucket]

    def candidates(self, anchor: np.ndarray, bucket: int, least: float) -> np.ndarray | None:
        """Vectors of a bucket that may score ``least`` or more; None if no later bucket has any either."""
        size = float(np.sqrt(anchor @ anchor))
        rows = self.members[bucket]
        if least <= 0:
            return rows
        if size * self.longest[bucket] * (1 + 1e-9) < least:
            return None
        angle = np.arccos(min(1.0, least / (size * self.longest[bucket]))) + 1e-7
        directions, order, values = self.lists(bucket)
        own = anchor / size
        focus = np.argsort(-np.abs(own))[:FOCUS_COORDINATES]
        at = np.arccos(np.clip(own[focus], -1, 1))
        low, high = np.cos(np.minimum(np.pi, at + angle)) - 1e-9, np.cos(np.maximum(0, at - angle)) + 1e-9
        cuts = [np.searchsorted(values[f], (a, b)) for f, a, b in zip(focus, low, high, strict=True)]
        shortest = min(range(len(focus)), key=lambda k: cuts[k][1] - cuts[k][0])
        found = order[focus[shortest], slice(*cuts[shortest])]
        for k, f in enumerate(focus):
            if k != shortest and cuts[k][1] - cuts[k][0] < len(rows):
                found = found[(directions[f, found] >= low[k]) & (directions[f, found] <= high[k])]
        return rows[found]


def _first(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` highest scores, ties by the smaller id."""
    places = np.arange(len(scores))
    if len(scores) > 4 * count:
        places = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def best_partners(anchor: np.ndarray, own_id: int, buckets: LengthBuckets, ids: np.ndarray, count: int):
    """(ids, scores) of the vectors that score highest with an anchor, itself left out."""
    best_ids, best = np.zeros(0, np.int64), np.zeros(0)
    for bucket in range(len(buckets.members)):
        rows = buckets.candidates(anchor, bucket, best[-1] if len(best) == count else 0)
        if rows is None:
            break
        rows = rows[ids[rows] != own_id]
        all_ids, scores = np.append(best_ids, ids[rows]), np.append(best, buckets.vectors[rows] @ anchor)
        first = _first(scores, all_ids, count)
        best_ids, best = all_ids[first], scores[first]
    return best_ids, best


def scores_above(anchor: np.ndarray, buckets: LengthBuckets, least: float) -> tuple[np.ndarray, np.ndarray]:
    """(rows, scores) of all vectors that score ``least`` or more with an anchor."""
    found = [np.zeros(0, np.int64)]
    for bucket in range(len(buckets.members)):
        rows = buckets.candidates(anchor, bucket, least)
        if rows is None:
            break
        found.append(rows)
    rows = np.concatenate(found)
    scores = buckets.vectors[rows] @ anchor
    return rows[scores >= least], scores[scores >= least]


_PARTNERS = pa.schema([("anchor_id", pa.int64()), ("positive_id", pa.int64()), ("positive_score", pa.int64())])
_NEGATIVES = pa.schema([*_PARTNERS, ("negative_id", pa.int64()), ("negative_score", pa.int64())])


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    columns = zip(*rows, strict=True) if rows else [[] for _ in schema]
    return pa.table([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


def _positives(count: int):
    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(anchors) and len(vectors):
            width = max(matrix(t["v"]).shape[1] for t in (anchors, vectors))
            own, others = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix(anchors["v"]), matrix(vectors["v"])))
            labels, ids = np.asarray(vectors["label"]), np.asarray(vectors["vec_id"])
            anchor_labels, anchor_ids = np.asarray(anchors["label"]), anchors["anchor_id"].to_pylist()
            for label in np.unique(anchor_labels):
                alike = np.flatnonzero(labels == label)
                buckets = LengthBuckets(others[alike])
                for k in np.flatnonzero(anchor_labels == label):
                    found, scores = best_partners(own[k], anchor_ids[k], buckets, ids[alike], count)
                    rows += [(anchor_ids[k], int(i), int(s)) for i, s in zip(found, scores, strict=True)]
        return _table(rows, _PARTNERS)

    return search


def _negatives(count: int, percent: int):
    def search(anchors: pa.Table, vectors: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        if len(anchors) and len(vectors):
            width = max(matrix(t["v"]).shape[1] for t in (anchors, vectors))
            own, others = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (matrix(anchors["v"]), matrix(vectors["v"])))
            labels, ids = np.asarray(vectors["label"]), np.asarray(vectors["vec_id"])
            buckets = LengthBuckets(others)
            for anchor, anchor_id, label, positives in zip(
                own, anchors["anchor_id"].to_pylist(), anchors["label"].to_pylist(), anchors["positives"].to_pylist(), strict=True
            ):
                wanted = [(p["positive_id"], p["positive_score"]) for p in positives if p["positive_score"] >= 0]
                if not wanted:  # a share of a negative score is greater than the score
                    continue
                at, scores = scores_above(anchor, buckets, -(-percent * min(s for _, s in wanted) // 100))
                other = labels[at] != label
                at, scores = at[other], scores[other]
                for positive, score in wanted:
                    near = np.flatnonzero((scores <= score) & (100 * scores >= percent * score))
                    for k in near[_first(scores[near], ids[at[near]], count)]:
                        rows.append((anchor_id, positive, score, int(ids[at[k]]), int(scores[k])))
        return _table(rows, _NEGATIVES)

    return search


def _in_blocks(anchors: DataFrame, vectors: DataFrame, blocks: tuple[int, int], search, schema: str) -> DataFrame:
    """``search`` over every pair of an anchor block and a vector block."""
    a, v = (F.pmod(F.xxhash64(c), F.lit(n)) for c, n in zip(("anchor_id", "vec_id"), blocks, strict=True))
    all_a, all_v = (F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1).cast("bigint"))) for n in blocks)
    left = anchors.withColumn("block_a", a).withColumn("block_v", all_v)
    right = vectors.withColumn("block_v", v).withColumn("block_a", all_a)
    keys = ["block_a", "block_v"]
    return left.groupBy(*keys).cogroup(right.groupBy(*keys)).applyInArrow(search, schema)


def _ranked(found: DataFrame, group: list[str], score: str, partner: str, count: int) -> DataFrame:
    """The ``count`` highest scores of each group with their rank, ties by the smaller partner."""
    order = Window.partitionBy(*group).orderBy(F.col(score).desc(), F.col(partner))
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) from (vec_id, embedding, label).

    Components are scaled and rounded down to whole numbers, so scores are exact
    (up to 2**53). An anchor's positives are the ``positives`` others of its label
    that score highest. For each, the ``negatives`` highest vectors of other labels
    follow that score at most as high and at least ``percent`` hundredths of that.

    Rows with a null id, label or vector, or with a null or non-finite component,
    take no part. Ties go to the smaller id. Rows that repeat an id are separate
    vectors, but never partners of an anchor with that id, and only one of them (the
    least by label and components) is an anchor. Shorter vectors count as filled up
    with zeros.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x.cast("double")) < F.lit(float("inf"))))
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite)
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double")).alias("v")
    rows = usable.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), scaled, is_anchor.alias("anchor")).checkpoint()
    least = F.min(F.struct("label", "v")).alias("r")
    anchors = rows.where("anchor").groupBy("vec_id").agg(least).select(F.col("vec_id").alias("anchor_id"), "r.label", "r.v").checkpoint()
    rows = rows.drop("anchor")
    blocks = (1 + anchors.count() // BLOCK_ANCHORS, 1 + rows.count() // BLOCK_VECTORS)
    partners = "anchor_id bigint, positive_id bigint, positive_score bigint"
    found = _in_blocks(anchors, rows, blocks, _positives(positives), partners)
    best = _ranked(found, ["anchor_id"], "positive_score", "positive_id", positives)
    listed = best.groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    searching = anchors.join(listed, "anchor_id")
    found = _in_blocks(searching, rows, blocks, _negatives(negatives, percent), partners + ", negative_id bigint, negative_score bigint")
    ranked = _ranked(found, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives)
    return ranked.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
