"""Near-duplicate detection with 64-bit SimHash fingerprints.

Two fingerprints that differ in at most ``k`` bits agree in at least ``8 - k``
of their eight bytes. An inverted index from byte positions and values to
fingerprints therefore finds every near pair: tally the positional bytes that
two fingerprints share, keep pairs that reach ``8 - k``, and verify those.

One positional byte has only 256 values, so its posting lists would each hold
a good part of a large corpus. The index here lists fingerprints under every
choice of ``8 - k`` positions at once: exactly the pairs whose tally reaches
the minimum meet in a list, and what is left of a fingerprint there is ``k``
bytes, so with ``k = 2`` a list holds at most 65,536 distinct members however
many documents there are. Each list yields the links of a spanning forest, not
all its pairs, which keeps the links linear in the number of fingerprints and
connects the same documents.

Copies share one fingerprint and are collapsed before the index is built.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.columns import free_name, text_function
from tickerlens.operators.graph import component_labels

BYTES = 8
SEED = 42


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text over its word shingles, repeats included; 0 for a text without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    size = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[k:] for k in range(size)), strict=False))
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, SEED) for s in shingles), np.uint64)
    # How often each value of each byte occurs gives the count of set bits without 64 columns.
    seen = np.stack([np.bincount(column, minlength=256) for column in hashes.view(np.uint8).reshape(-1, BYTES).T])
    bits = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little")
    ones = (seen @ bits).reshape(-1)
    return int(np.packbits(ones * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: str | Column, shingle_words: int = 3) -> Column:
    """64-bit fingerprint of a text column as a signed bigint.

    Words are split at ASCII white space after lower-casing A-Z; a text with
    fewer words than a shingle is one shingle, and a text without words (or a
    null) has fingerprint 0.
    """

    def hashed(texts: list) -> pa.Array:
        values = np.array([fingerprint(t, shingle_words) for t in texts], np.uint64)
        return pa.array(values.view(np.int64), pa.int64())

    return text_function(hashed, "bigint")(F.col(text) if isinstance(text, str) else text)


def _forest(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect the members of one posting list lying within ``max_bits`` of each other."""
    links, left = [], members
    while len(left):
        reached, left = [left[0]], left[1:]
        while reached and len(left):
            member = reached.pop()
            # Counted as unsigned: of a negative number bitwise_count takes the magnitude's bits.
            near = np.bitwise_count((left ^ member).view(np.uint64)) <= max_bits
            if near.any():
                links += [(int(member), int(other)) for other in left[near]]
                reached += list(left[near])
                left = left[~near]
    return links


def _list_links(max_bits: int):
    def linked(lists: list) -> pa.Array:
        out = []
        for members in lists:
            if len(members) == 2:
                a, b = members
                found = [(a, b)] if ((a ^ b) & 0xFFFFFFFFFFFFFFFF).bit_count() <= max_bits else []
            else:
                found = _forest(np.array(sorted(members), np.int64), max_bits)
            out.append([{"src": a, "dst": b} for a, b in found])
        return pa.array(out, pa.list_(pa.struct([("src", pa.int64()), ("dst", pa.int64())])))

    return text_function(linked, "array<struct<src:bigint,dst:bigint>>")


def near_links(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(src, dst): links that connect the distinct ``fingerprint`` values at most ``max_bits`` bits apart."""
    keys = []
    for kept in combinations(range(BYTES), BYTES - max_bits):
        mask = sum(0xFF << (8 * k) for k in kept)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.struct(F.lit(signed).alias("positions"), F.col("fingerprint").bitwiseAND(F.lit(signed)).alias("shared")))
    lists = (
        prints.select("fingerprint", F.explode(F.array(*keys)).alias("key"))
        .groupBy("key.positions", "key.shared")
        .agg(F.collect_list("fingerprint").alias("members"))
        .where(F.size("members") > 1)
    )
    return lists.select(F.explode(_list_links(max_bits)("members")).alias("link")).select("link.*").distinct()


def fingerprint_groups(prints: DataFrame, max_bits: int = 2) -> DataFrame:
    """(fingerprint, root): distinct fingerprints that have near ones, with the group they connect to."""
    return component_labels(near_links(prints, max_bits)).select(
        F.col("vertex").alias("fingerprint"), F.col("label").alias("root")
    )


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs`` (doc_id, text).

    Fingerprints link at ``max_bits`` or fewer differing bits; ``component_id``
    is the least doc_id reachable over links, the row's own included. Equal
    texts, empty ones too, have equal fingerprints and link. Repeated rows are
    kept; a group whose ids are all null has a null ``component_id``.
    """
    prints = docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint")).checkpoint()
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least")).checkpoint()
    groups = fingerprint_groups(distinct.select("fingerprint"), max_bits)
    rooted = distinct.join(groups, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    least = rooted.groupBy("root").agg(F.min("least").alias("component_id"))
    members = rooted.join(least, "root").select("fingerprint", "component_id")
    return prints.join(members, "fingerprint").select("doc_id", "fingerprint", "component_id")


def keep_one_per_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, all columns as they were.

    The row with the group's least doc_id stays (a null id only if the group
    has no other); rows that repeat its id and text leave one.
    """
    prints = docs.select("doc_id", fingerprint_column("text", shingle_words).alias("fingerprint"))
    rows = prints.groupBy("doc_id", "fingerprint").agg(F.count(F.lit(1)).alias("rows")).checkpoint()
    place = F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", "fingerprint")
    distinct = rows.groupBy("fingerprint").agg(F.min(place).alias("place")).checkpoint()
    groups = fingerprint_groups(distinct.select("fingerprint"), max_bits)
    kept = (
        distinct.join(groups, "fingerprint", "left")
        .groupBy(F.coalesce("root", "fingerprint").alias("root"))
        .agg(F.min("place").alias("place"))
        .select("place.doc_id", "place.fingerprint")
    )
    ids = rows.groupBy("doc_id").agg(F.sum("rows").alias("rows"))
    if ids.where(F.col("doc_id").isNull() | (F.col("rows") > 1)).isEmpty():
        return docs.join(kept.select("doc_id"), "doc_id", "left_semi").select(*docs.columns)
    mark = free_name(docs, "fingerprint_")
    kept = kept.select(F.col("doc_id").alias("_kept_id"), F.col("fingerprint").alias("_kept_print"))
    return (
        docs.withColumn(mark, fingerprint_column("text", shingle_words))
        .join(kept, F.col("doc_id").eqNullSafe(F.col("_kept_id")) & (F.col(mark) == F.col("_kept_print")), "left_semi")
        .dropDuplicates(["doc_id", mark])
        .select(*docs.columns)
    )
