import random

from tickerlens.llm.decontaminate import ItemIndex, contaminated, drop_contaminated, words_of

WORDS = [f"w{k}" for k in range(4000)]


def plain_distance(a, b):
    last = list(range(len(b) + 1))
    for i, x in enumerate(a):
        row = [i + 1]
        for j, y in enumerate(b):
            row.append(min(row[-1] + 1, last[j + 1] + 1, last[j] + (x != y)))
        last = row
    return last[-1]


def plain_search(text, items, edits=0.2):
    words, found = words_of(text), {}
    for i, item in items:
        own = words_of(item)
        near = [(plain_distance(words[s : s + len(own)], own), s) for s in range(len(words))]
        if near and min(near)[0] <= int(edits * len(own)):
            found[i] = min(near)
    return found


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        place = rng.randrange(len(words))
        words[place : place + rng.randint(0, 1)] = rng.choice([[], [rng.choice(WORDS)]])
    return words


def test_search_equals_brute_force_up_to_the_target_recall():
    rng = random.Random(2)
    items = [(k, " ".join(rng.choices(WORDS[:300], k=rng.choice([6, 15, 30])))) for k in range(40)]
    texts = []
    for _ in range(150):
        item = words_of(rng.choice(items)[1])
        around = rng.choices(WORDS[:300], k=rng.randint(0, 40))
        texts.append(" ".join(w.decode() if isinstance(w, bytes) else w for w in [*around, *edited(rng, item, rng.randint(0, len(item) // 4)), *around]))
    found = ItemIndex(items, 0.2, 0.99).search(texts)
    expected = [plain_search(t, items) for t in texts]
    got = {(d, r["item_id"]): r["edits"] for d, rows in enumerate(found) for r in rows}
    wanted = {(d, i): near[0] for d, rows in enumerate(expected) for i, near in rows.items()}
    assert set(got) <= set(wanted)
    assert len(got) >= 0.97 * len(wanted) > 50


def test_items_that_need_many_repetitions_or_an_exact_search():
    rng = random.Random(5)
    long = ItemIndex([(k, " ".join(rng.choices(WORDS, k=400))) for k in range(5)], 0.2, 0.99)
    assert len(long.repetitions[400]) > 128
    found = ItemIndex([(1, "alpha beta"), (2, "delta beta")], 0.5, 0.99).search(["some alpha gamma", "nothing"])
    assert [[(r["item_id"], r["edits"]) for r in rows] for rows in found] == [[(1, 1)], []]


ITEMS = [(1, "What is the Capital city of the old northern kingdom?"), (2, None), (3, ""), (1, "What is the Capital city of the old northern kingdom?")]


def test_documents_with_odd_rows(spark):
    copy = "so: WHAT, is the capital city\nof the old northern KINGDOM! indeed"
    docs = spark.createDataFrame(
        [(1, copy, "a"), (1, copy, "a"), (None, copy, "b"), (2, "what is the capital", "c"), (3, None, "d"), (4, "", None)],
        "doc_id bigint, text string, items_ string",
    )
    benchmark = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    found = contaminated(docs, benchmark).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.n_words, r.edits) for r in found] == [(1, 1, 1, 10, 0)] * 2 + [(None, 1, 1, 10, 0)]
    kept = drop_contaminated(docs, benchmark)
    assert kept.columns == docs.columns and sorted(r.doc_id for r in kept.collect()) == [2, 3, 4]
    assert contaminated(docs, benchmark.limit(0)).count() == 0
    assert contaminated(docs.limit(0), benchmark).count() == 0
