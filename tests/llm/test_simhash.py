import random

import xxhash

from tickerlens.llm.simhash import fingerprint, keep_one_per_group, near_duplicates, near_links
from tickerlens.operators.graph import component_labels


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = [b" ".join(words[k : k + 3]) for k in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints):
    root = {p: p for p in prints}

    def find(p):
        while root[p] != p:
            p = root[p]
        return p

    for a in prints:
        for b in prints:
            if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
                root[max(find(a), find(b))] = min(find(a), find(b))
    return {p: find(p) for p in prints}


def test_fingerprint_equals_bit_by_bit_count():
    for text in [None, "", " \n", "One", "one Two", "a b c", "a b c d a b c d É", "x " * 500]:
        assert fingerprint(text, 3) == plain_fingerprint(text)


def test_links_connect_exactly_the_near_fingerprints(spark):
    rng = random.Random(3)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    prints = {s ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for s in seeds for _ in range(12)} | set(seeds)
    alone = [rng.getrandbits(64) for _ in range(10)]
    for s in alone:  # one near fingerprint over the sign bit, and one that differs in the whole top byte
        prints |= {s, s ^ (1 << 63 | 1), s ^ 0xFF << 56}
    prints = {p - (1 << 64) if p >> 63 else p for p in prints}
    found = component_labels(near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint bigint")))
    labels = {r.vertex: r.label for r in found.collect()}
    assert {p: labels.get(p, p) for p in prints} == components(sorted(prints))


ROWS = [
    (5, "the same words in the same order", 1),
    (3, "THE same  words in the same order", 2),
    (3, "THE same  words in the same order", 2),
    (9, None, 3),
    (8, "", 4),
    (None, "an entirely different sentence about boats", 5),
    (7, "one more text that nothing else resembles at all", 6),
]


def test_copies_empty_texts_and_repeated_rows(spark):
    docs = spark.createDataFrame(ROWS, "doc_id bigint, text string, fingerprint int")
    got = sorted((r.doc_id or -1, r.component_id or -1) for r in near_duplicates(docs).collect())
    assert got == [(-1, -1), (3, 3), (3, 3), (5, 3), (7, 7), (8, 8), (9, 8)]
    kept = keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or -1) for r in kept.collect()) == [-1, 3, 7, 8]
    unique = docs.where("doc_id in (5, 7, 8, 9)")
    assert sorted(r.doc_id for r in keep_one_per_group(unique).collect()) == [5, 7, 8]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert near_duplicates(docs).count() == 0
    assert keep_one_per_group(docs).count() == 0
