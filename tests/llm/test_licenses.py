import random
import re

from tickerlens.llm.licenses import NOTICES, PHRASES, scan

WORD = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")


def plain_scan(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = WORD.findall(lower)
    places = [(k, label) for k in range(len(words)) for p, label in PHRASES.items() if words[k : k + len(p.split())] == p.split()]
    starts = [k for k, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({n for _, n in places}))


def rows_of(spark, texts, **notices):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    return {r.doc_id: r for r in scan(docs, **notices).collect()}


def test_phrases_equal_plain_search(spark):
    rng = random.Random(6)
    parts = ["mit", "MIT", "License", "license", "apache", "general", "public", "é", " ", "-", "\n", ", ", "4", "K"]
    texts = [None, "", " !", "mit license", "MIT-License mit license"] + ["".join(rng.choices(parts, k=60)) for _ in range(200)]
    found = rows_of(spark, texts)
    assert len(found) == len(texts)
    for k, text in enumerate(texts):
        r = found[k]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == plain_scan(text)


def test_notices_are_found_intact_and_edited(spark):
    around = "some words before it {} and others behind it"
    permission = next(n for n in NOTICES if n.startswith("Permission is hereby granted, free"))
    words = permission.split()
    edited = " ".join([*words[:12], "truly", *words[12:]])
    texts = [around.format(n) for n in NOTICES] + [around.format(edited), " ".join(words[:10]), " ".join(reversed(words))]
    found = rows_of(spark, texts)
    for k, label in enumerate(NOTICES.values()):
        assert label in found[k].labels.split(",") and found[k].score == 1
    assert found[len(NOTICES)].labels == "mit" and 0.8 <= found[len(NOTICES)].score <= 1
    assert [found[len(NOTICES) + k].labels for k in (1, 2)] == ["", ""]


def test_short_notices_are_found_edited_and_told_apart(spark):
    texts = {
        "Licensed under the CC BY 4.0 license": "cc-by",
        "see it: Licensed under the CC BY-SA 4.0": "cc-by-sa",
        "Licensed under CC BY-NC-SA 4.0": "cc-by-nc-sa",
        "under the terms of the new GNU Lesser General Public License": "gpl,lgpl",
        "This Source Code File is subject to the terms of the Mozilla Public License": "mpl",
        "This is free and unencumbered work released into the public domain": "unlicense",
        "licensed under the Creative Commons Attribution 4.0 International License": "cc-by",
        "under the terms of the GNU Affero General Public License, version 3": "agpl,gpl",
        "Distributed under the Boost Software License Version 1.0. See the file": "boost",
        "available under the terms of the Artistic License, 2.0": "artistic",
        "Licensed under the CC0 1.0 Universal": "cc0",
        "Distributed under the Apple Software License, Version 3.1": "",
        "under the terms of the Public License 2.0": "",
        "Released under the BSD License": "",
        "Licensed under the Mozilla License, Version 2.0": "",
        "This work is licensed under the GNU Free Documentation License": "",
    }
    found = rows_of(spark, list(texts))
    assert {t: found[k].labels for k, t in enumerate(texts)} == texts


def test_repeated_rows_null_ids_and_empty_table(spark):
    docs = spark.createDataFrame([(1, "MIT License", 5)] * 2 + [(None, "MIT License", 5)], "doc_id int, text string, row int")
    assert sorted((r.doc_id or 0, r.labels, r.n_base) for r in scan(docs).collect()) == [(0, "mit", 1), (1, "mit", 1), (1, "mit", 1)]
    assert scan(docs.limit(0)).count() == 0
