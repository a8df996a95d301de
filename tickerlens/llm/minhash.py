"""Near-duplicates by the Jaccard similarity of word shingles, found with fast similarity sketching.

**Sketch.** A document's set gets ``COORDINATES`` numbers. In round ``i`` every
element is hashed into one coordinate with a value between ``i`` and ``i + 1``,
and a coordinate keeps its least value. Once all coordinates are filled, later
rounds could change nothing, so a set of any size stops after about
``t log t`` hashes. From round ``t`` on, every element goes to coordinate
``i - t``, so each coordinate fills for certain. Two sets agree in a coordinate
with a probability equal to their similarity, as with one independent hash per
coordinate, and the share of agreeing coordinates is as concentrated.

**Candidates.** The coordinates form bands; sets that agree in a whole band
share a bucket. A pair at the limit of 0.85 shares no bucket with a probability
of 4 in 10 million.

**Links.** Small buckets are compared pair by pair on the full shingle sets. In a
larger one, only its pivot is compared with every member: the set that meets the
most others, which among edited copies is the original or close to it. Say x isn't
linked with the pivot, but with a member y. Then x and y share a difference from
the pivot: a shingle that it doesn't hold, or one of its own that both lack (else
y would be no closer to x than the pivot is). Differences are rare, so an index of
them yields the pairs that are left. They stand in one order for all members, rare
ones first, so the place of the first that two members share bounds what else they
can share; pairs with too low a bound are left out. No link is lost, and a group of thousands
of edited copies takes few more comparisons than it has members. Only if most
members share a difference from every possible pivot does their number grow faster.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickerlens.llm.columns import text_function
from tickerlens.llm.words import mixed, shingle_set
from tickerlens.operators.graph import component_labels
from tickerlens.session import checkpoint_root

BANDS, BAND_ROWS = 25, 5
COORDINATES = BANDS * BAND_ROWS
#: Buckets up to this size are compared pair by pair.
SMALL_BUCKET = 8
#: A round's number stands above the value's 55 bits, so an earlier round is always less.
_VALUE_BITS = np.uint64(55)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """One row of ``COORDINATES`` numbers for each set of 64-bit hashes; an empty set's stay unfilled."""
    t = COORDINATES
    out = np.full(len(sets) * t, _EMPTY, np.uint64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    items = np.concatenate([*sets, np.zeros(0, np.uint64)])
    for i in range(2 * t):
        if not len(items):
            break
        hashed = mixed(items + np.uint64((i + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF))
        place = (hashed % np.uint64(t)).astype(np.int64) if i < t else i - t
        np.minimum.at(out, owner * t + place, (np.uint64(i) << _VALUE_BITS) | (mixed(hashed) >> np.uint64(9)))
        open_sets = (out.reshape(-1, t) == _EMPTY).any(axis=1)
        left = open_sets[owner]
        if not left.all():
            items, owner = items[left], owner[left]
    return out.reshape(-1, t)


def band_keys(rows: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch; keys of different bands never meet by design."""
    keys = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), (len(rows), BANDS))
    for k in range(BAND_ROWS):
        keys = mixed(keys ^ rows[:, k::BAND_ROWS])
    return keys


_SKETCHED = pa.struct([("set_id", pa.binary()), ("n_shingles", pa.int64()), ("bands", pa.list_(pa.int64()))])


def sketch_column(text: str, shingle_words: int):
    """struct(set_id, n_shingles, bands) of a text column; ``set_id`` is a 128-bit digest of the shingle set."""

    def sketched(texts: list) -> pa.Array:
        sets = [shingle_set(t, shingle_words) for t in texts]
        keys = band_keys(sketches(sets)).view(np.int64)
        found = [
            {"set_id": xxhash.xxh3_128_digest(s.tobytes()), "n_shingles": len(s), "bands": k if len(s) else []}
            for s, k in zip(sets, keys, strict=True)
        ]
        return pa.array(found, _SKETCHED)

    return text_function(sketched, "struct<set_id:binary,n_shingles:bigint,bands:array<bigint>>")(F.col(text))


def _least_shared(a, b, percent: int):
    """Shingles that linked sets of ``a`` and ``b`` shingles share at least."""
    return -(-percent * (a + b) // (100 + percent))


def compare(pivot: np.ndarray, member: np.ndarray, least: int, percent: int) -> tuple[bool, int, np.ndarray, np.ndarray]:
    """Whether two shingle sets are linked, the shingles they share, and the differences by which to find other links.

    ``least`` is a lower bound on the size of the member's other partners. The
    differences are the member's shingles outside the pivot, and those that it
    lacks. The latter matter only if a link may need none outside, and then only
    to unlinked members and to those smaller than the pivot.
    """
    outside = np.setdiff1d(member, pivot, assume_unique=True)
    shared = len(member) - len(outside)
    linked = 100 * shared >= percent * (len(member) + len(pivot) - shared)
    needed = _least_shared(len(member), least, percent) - shared
    lacking = np.zeros(0, np.uint64)
    if needed <= 0 and (not linked or len(member) < len(pivot)):
        lacking = np.setdiff1d(pivot, member, assume_unique=True)
    return linked, shared, outside, lacking


_COMPARED = pa.struct(
    [("linked", pa.bool_()), ("shared", pa.int64()), ("outside", pa.list_(pa.int64())), ("lacking", pa.list_(pa.int64()))]
)


def _verified(texts: DataFrame, pairs: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """``pairs`` (a, b, size, least) with what ``compare`` says; differences only where ``least`` is set."""
    last: list = [None, None]

    def work(rows: list) -> pa.Array:
        out = []
        for row in rows:
            if last[0] != row["a"]:  # the rows of a pivot stand together
                last[:] = row["a"], shingle_set(row["text_a"], shingle_words)
            found = compare(last[1], shingle_set(row["text_b"], shingle_words), row["least"] or 0, percent)
            linked, shared, outside, lacking = found if row["least"] else (*found[:2], *[np.zeros(0, np.uint64)] * 2)
            out.append(
                {"linked": bool(linked), "shared": shared, "outside": outside.view(np.int64), "lacking": lacking.view(np.int64)}
            )
        return pa.array(out, _COMPARED)

    sides = [texts.select(F.col("set_id").alias(s), F.col("text").alias(f"text_{s}")) for s in "ab"]
    returns = "struct<linked:boolean,shared:bigint,outside:array<bigint>,lacking:array<bigint>>"
    compared = text_function(work, returns)(F.struct("a", "text_a", "text_b", "least")).alias("_f")
    return pairs.join(sides[1], "b").join(sides[0], "a").select("a", "b", "size", "least", compared).select(
        "a", "b", "size", "least", "_f.*"
    )


def bucket_pairs(sets: DataFrame) -> DataFrame:
    """(a, b, size, least): the pairs to compare first among ``sets`` (set_id, size, bands).

    Pairs of small buckets have no ``least``. In larger ones ``a`` is the pivot,
    ``size`` that of ``b``, and ``least`` the size of the smallest member.
    """
    buckets = sets.select(F.explode("bands").alias("key"), "set_id", "size")
    kinds = buckets.groupBy("key").agg(F.count(F.lit(1)).alias("members"), F.min("size").alias("least")).where("members > 1")
    members = buckets.join(kinds, "key").checkpoint()
    lists = (
        members.where(F.col("members") <= SMALL_BUCKET).groupBy("key").agg(F.array_sort(F.collect_list(F.struct("set_id", "size"))).alias("m"))
    )
    each = lists.select(F.posexplode("m").alias("n", "x"), "m").select("x", F.explode(F.expr("slice(m, n + 2, size(m))")).alias("y"))
    small = each.select(
        F.col("x.set_id").alias("a"), F.col("y.set_id").alias("b"), F.col("y.size").alias("size"), F.lit(None).cast("bigint").alias("least")
    )
    large = members.where(F.col("members") > SMALL_BUCKET)
    crowds = large.groupBy("set_id").agg(F.sum("members").alias("met"))
    pivots = large.join(crowds, "set_id").groupBy("key").agg(F.max(F.struct("met", "set_id"))["set_id"].alias("a"))
    stars = large.join(pivots, "key").where(F.col("a") != F.col("set_id")).select("a", F.col("set_id").alias("b"), "size", "least")
    return small.unionByName(stars).groupBy("a", "b").agg(F.first("size").alias("size"), F.min("least").alias("least"))


def pairs_beside_pivots(found: DataFrame, percent: int) -> DataFrame:
    """(a, b, size, least): pairs with an unlinked member that share a difference from their pivot."""
    stars = found.where(F.col("least").isNotNull())
    fields = ["a", "linked", "b", "size", "shared"]
    keys = stars.select(*fields, F.explode("outside").alias("key"), F.size("outside").alias("all"), F.lit(False).alias("lacked")).unionByName(
        stars.select(*fields, F.explode("lacking").alias("key"), F.size("lacking").alias("all"), F.lit(True).alias("lacked"))
    )
    # Each member's differences in order, rare ones first; those that lead to no other pair only count.
    holders, member = Window.partitionBy("a", "key", "lacked"), Window.partitionBy("a", "b", "lacked")
    keys = (
        keys.select("*", F.count(F.lit(1)).over(holders).alias("n"), F.min("linked").over(holders).alias("all_linked"))
        .where("n > 1 and not all_linked")
        .select("*", F.count(F.lit(1)).over(member).alias("left"), F.row_number().over(member.orderBy("n", "key")).alias("row"))
        .select(*fields, "key", "lacked", F.expr("all - left + row - 1").alias("place"))
        .checkpoint()
    )
    own = {"b": "x", "size": "size_x", "shared": "shared_x", "place": "place_x", "lacked": "lacked_x"}
    x = keys.where(~F.col("linked")).drop("linked").withColumnsRenamed(own)
    y = keys.withColumnRenamed("b", "y")
    # The most shingles that both can hold if this is the first difference that they share; one they lack counts if none is outside.
    inside = F.least("shared", "shared_x")
    outside = F.least(F.expr("size - shared - place"), F.expr("size_x - shared_x - place_x"))
    most = F.when(F.col("lacked"), F.least(F.expr("shared - place_x"), F.expr("shared_x - place"))).otherwise(inside + outside)
    enough = most * (100 + percent) >= percent * (F.col("size") + F.col("size_x"))
    alike = 100 * F.least("size", "size_x") >= percent * F.greatest("size", "size_x")
    once = (F.col("linked") & (F.col("x") != F.col("y"))) | (F.col("x") < F.col("y"))
    meet = (x["a"] == y["a"]) & (x["key"] == y["key"]) & (F.col("lacked") == F.col("lacked_x")) & once & alike & enough
    return x.join(y, meet).select(
        F.col("x").alias("a"), F.col("y").alias("b"), "size", F.lit(None).cast("bigint").alias("least")
    ).distinct()


def set_links(docs: DataFrame, sets: DataFrame, shingle_words: int, percent: int) -> DataFrame:
    """(src, dst): verified links that connect all distinct sets of ``sets`` (set_id, size, doc_id, bands)."""
    pairs = bucket_pairs(sets).checkpoint()
    needed = pairs.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(sets.select("set_id", "doc_id"), "set_id")
    # A repeated doc_id may stand beside other texts, so the digest tells which text is meant.
    texts = (
        docs.join(needed.select(F.col("doc_id").alias("_id")).distinct(), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")
        .select(sketch_column("text", shingle_words)["set_id"].alias("set_id"), "text")
        .groupBy("set_id")
        .agg(F.first("text").alias("text"))
        .checkpoint()
    )
    first = _verified(texts, pairs, shingle_words, percent).checkpoint()
    rest = _verified(texts, pairs_beside_pivots(first, percent), shingle_words, percent)
    return first.where("linked").unionByName(rest.where("linked")).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) of every row of ``docs`` (doc_id, text).

    Two documents link if the shingles that both hold are at least ``percent``
    hundredths of those that either holds; ``component_id`` is the least doc_id
    reachable over links. Equal sets link. A null text, an empty one and one
    without words have no shingles and link with nothing. ``kept`` marks rows
    whose doc_id is the component's. Repeated rows are all returned. Other
    columns of ``docs`` are ignored.
    """
    checkpoint_root(docs.sparkSession)
    docs = docs.select("doc_id", "text")
    sketched = docs.select("doc_id", sketch_column("text", shingle_words).alias("_s")).select("doc_id", "_s.*").checkpoint()
    sets = (
        sketched.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands"))
    )
    links = set_links(docs, sets, shingle_words, percent)
    labels = component_labels(links).select(F.col("vertex").alias("set_id"), "label")
    rooted = sets.select("set_id", "doc_id").join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    least = rooted.groupBy("label").agg(F.min("doc_id").alias("component_id"))
    members = rooted.join(least, "label").select("set_id", "component_id")
    found = sketched.select("doc_id", "set_id", "n_shingles").join(members, "set_id", "left")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id"), F.equal_null("doc_id", component).alias("kept"))
