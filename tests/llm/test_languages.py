import math
import random

import numpy as np
import pytest

from tickerlens.llm.chunks import ChunkSums
from tickerlens.llm.languages import END, START, LanguageModels, fit, keep_known, predicted, word_grams

PARTS = {"aa": ["ka", "lo", "mi", "tu"], "bb": ["sch", "er", "ung", "ach"], "cc": ["ção", "elle", "eau", "ré"]}


def text_in(rng, lang, words):
    return " ".join("".join(rng.choices(PARTS[lang], k=rng.randint(1, 4))) for _ in range(words)).capitalize() + "."


def test_probabilities_sum_to_one():
    rng = random.Random(1)
    models = LanguageModels({lang: word_grams(text_in(rng, lang, 300)) for lang in PARTS})
    letters = sorted({c for parts in PARTS.values() for part in parts for c in part})
    for before in ["", "k", "ka", "kal", "sch", "zz", "xyzk"]:
        costs = [models.character_costs(START + before + c)[-1] for c in [*letters, END, "一"]]
        for sums in zip(*costs, strict=True):
            assert sum(math.exp(-c) for c in sums) == pytest.approx(1)


def test_languages_of_unseen_texts_and_odd_rows(spark):
    rng = random.Random(2)
    rows = [(k, text_in(rng, lang, 60), lang) for k, lang in enumerate(list(PARTS) * 40)]
    models = fit(spark.createDataFrame([*rows, (None, None, "aa"), (900, "ka", None)], "doc_id bigint, text string, lang string"))
    assert models.languages == sorted(PARTS)
    unseen = [(k, text_in(rng, lang, rng.randint(4, 50)), lang, 0.5) for k, lang in enumerate(list(PARTS) * 30)]
    odd = [(1000, None, "und", None), (1001, "", "und", None), (1002, "12 !?", "und", 1.0), (None, "Kalomi tu", "aa", 0.0)]
    # Made-up text in no known language.
    foreign = [(2000, "qwx zzyx wqqz xzwy " * 20, "?", 0.0)]
    docs = spark.createDataFrame([*unseen, *odd, *foreign], "doc_id bigint, text string, lang string, score double")
    found = docs.select("lang", predicted(docs, "text", models).alias("p")).select("lang", "p.*").collect()
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 for r in found if r.lang != "?")
    kept = keep_known(docs, models)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id is None, r.doc_id) for r in kept.collect()) == [*((False, u[0]) for u in unseen), (True, None)]


@pytest.mark.parametrize(("known", "mislabelled"), [(["aa", "bb", "cc"], 5), (["aa"], 0)])
def test_unknown_languages_are_rejected_despite_wrong_labels_or_a_single_language(spark, known, mislabelled):
    rng = random.Random(4)
    rows = [(k, text_in(rng, lang, 60), lang) for k, lang in enumerate(known * 100)]
    # Made-up wrong labels.
    rows += [(1000 + k, text_in(rng, "bb", 60), "aa") for k in range(mislabelled)]
    models = fit(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert all(math.isfinite(limit) for limit in models.rejected_above)
    # Made-up text in no known language.
    assert models.predict(["qwx zzyx wqqz xzwy " * 20])[0]["rejected"]
    own = [p["rejected"] for p in models.predict([text_in(rng, lang, 50) for lang in known * 100])]
    assert sum(own) <= 0.02 * len(own)


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id bigint, text string, lang string")
    models = fit(docs)
    assert docs.select(predicted(docs, "text", models).alias("p")).first().p.lang_pred == "und"
    assert docs.limit(0).select(predicted(docs, "text", models)).count() == 0


def test_many_new_chunks_are_measured_in_parts():
    # Made-up words: a slice of texts with 50,000 distinct ones.
    sizes = []

    def measure(chunks):
        sizes.append(len(chunks))
        return np.array([[len(c), 1] for c in chunks])

    texts = [" ".join(f"w{k}" for k in range(n, n + 100)) for n in range(0, 50_000, 100)] + [None, "W1 w1"]
    totals = ChunkSums(2, measure).totals(texts)
    assert totals.tolist() == [[sum(map(len, (t or "").split())), len((t or "").split())] for t in texts]
    assert sum(sizes) == 50_000 and max(sizes) <= 5000
