import random

from tickerlens.llm.toxicity import fit, toxicity

# Made-up insults.
BAD = ["grubnik", "foulmog", "skelvert"]


def text(rng, bad, words=60):
    chosen = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(words)]
    return " ".join([*chosen, *(rng.choice(BAD) for _ in range(3 if bad else 0))])


def test_held_out_texts_misspellings_and_odd_rows(spark):
    rng = random.Random(8)
    rows = [(k, text(rng, k % 4 == 0), k % 4 == 0) for k in range(600)]
    docs = spark.createDataFrame([(k, t, 0.5) for k, t, _ in rows] + [(None, "x", 0.1), (900, None, 0.1)], "doc_id int, text string, score double")
    labels = spark.createDataFrame([(k, int(bad)) for k, _, bad in rows] + [(0, 1), (None, 1), (900, 0), (5, None)], "doc_id int, toxic int")
    model = fit(docs.where("doc_id < 400 or doc_id is null or doc_id = 900"), labels)
    found = {r.doc_id: r.s for r in docs.select("doc_id", toxicity(docs, "text", model).alias("s")).collect()}
    right = sum((found[k] >= 0.5) == bad for k, _, bad in rows[400:])
    assert right >= 0.97 * 200 and found[900] < 0.5
    plain = text(rng, False)
    assert model.scores([f"{plain} Grubnikk, foulmogg"])[0] > 0.5 > model.scores([plain])[0]


def test_without_labels(spark):
    docs = spark.createDataFrame([(1, "a word")], "doc_id int, text string")
    model = fit(docs, spark.createDataFrame([], "doc_id int, toxic int"))
    assert docs.select(toxicity(docs, "text", model).alias("s")).first().s < 1e-9
    assert docs.limit(0).select(toxicity(docs, "text", model)).count() == 0
