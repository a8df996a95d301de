"""Toxicity scores from subword-bag embeddings.

A word is the average of the embeddings of its character grams, a text the
average of its words, and a linear softmax over that average says whether the
text is toxic. Embeddings and softmax are trained jointly. Misspelt or unseen
words score by the grams they share with known ones.

Most grams say nothing about toxicity, and with far more grams than labelled
texts they would be learned by heart. So only grams whose share of texts
differs clearly between the classes get an embedding; the others are zero.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.chunks import ChunkSums
from tickerlens.llm.columns import text_function

WORDS = regex.compile(r"[\p{L}\p{N}]+")
GRAM_SIZES = (3, 4, 5, 6)
#: Labelled texts to learn from, per class (a hash of doc_id picks about this many).
SAMPLE_PER_CLASS = 2_500
MOST_GRAMS = 2_000
LEAST_TEXTS = 5
#: Standard errors by which a gram's share of texts must differ between the classes.
LEAST_DIFFERENCE = 4.0
DIMENSIONS, ROUNDS, RATE, DECAY = 8, 200, 0.02, 0.01


def subwords(word: str) -> list[str]:
    padded = f"<{word}>"
    return [padded[k : k + size] for size in GRAM_SIZES for k in range(len(padded) - size + 1)]


def bag(text: str | None) -> Counter:
    """The share of each gram in the text's average word."""
    words = Counter(WORDS.findall((text or "").lower()))
    grams: Counter = Counter()
    for word, times in words.items():
        own = subwords(word)
        for gram in own:
            grams[gram] += times / len(own)
    total = sum(words.values())
    return Counter({g: n / total for g, n in grams.items()})


class ToxicityModel:
    """What each gram adds to the softmax, and the bias; scores texts."""

    def __init__(self, grams: dict[str, float], bias: float):
        self.grams, self.bias = grams, bias
        self.totals = ChunkSums(2, self.chunk_sums).totals

    def chunk_sums(self, chunks: list[str]) -> np.ndarray:
        rows = np.zeros((len(chunks), 2))
        for row, chunk in zip(rows, chunks, strict=True):
            for word in WORDS.findall(chunk):
                own = subwords(word)
                row += sum(self.grams.get(g, 0.0) for g in own) / len(own) if own else 0.0, 1
        return rows

    def scores(self, texts: list) -> np.ndarray:
        sums = self.totals(texts)
        return 1 / (1 + np.exp(-np.clip(sums[:, 0] / np.maximum(sums[:, 1], 1) + self.bias, -500, 500)))


def train(bags: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, float]:
    """Embeddings and softmax by Adam on the whole sample; returns each gram's part in the toxic logit, and the bias."""
    rng = np.random.default_rng(0)
    spread = bags.std(axis=0) + 1e-5
    inputs = bags / spread
    weight = np.where(toxic == 1, 0.5 / max(1, toxic.sum()), 0.5 / max(1, (1 - toxic).sum())).astype(np.float32)[:, None]
    target = np.eye(2, dtype=np.float32)[toxic]
    embeddings = rng.normal(0, 0.05, (bags.shape[1], DIMENSIONS)).astype(np.float32)
    softmax, bias = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32), np.zeros(2, np.float32)
    parameters = [embeddings, softmax, bias]
    means, squares = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters]
    for step in range(1, ROUNDS + 1):
        hidden = inputs @ embeddings
        logits = hidden @ softmax + bias
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        error = (chance / chance.sum(axis=1, keepdims=True) - target) * weight
        gradients = [inputs.T @ (error @ softmax.T) + DECAY * embeddings, hidden.T @ error + DECAY * softmax, error.sum(axis=0)]
        for p, g, m, s in zip(parameters, gradients, means, squares, strict=True):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            p -= RATE * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return embeddings @ (softmax[:, 1] - softmax[:, 0]) / spread, float(bias[1] - bias[0])


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(text, toxic) of about ``SAMPLE_PER_CLASS`` labelled documents per class; a document toxic by any label is toxic."""
    known = labels.where("toxic in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.join(docs.select("doc_id").distinct(), "doc_id", "left_semi").checkpoint()
    sizes = {r.toxic: r["count"] for r in known.groupBy("toxic").count().collect()}
    share = F.when(F.col("toxic") == 1, SAMPLE_PER_CLASS / sizes.get(1, 1)).otherwise(SAMPLE_PER_CLASS / sizes.get(0, 1))
    picked = known.where(F.pmod(F.xxhash64("doc_id", F.lit(2)), F.lit(1_000_000)) < share * 1_000_000)
    return docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("text", "toxic").checkpoint()


def fit(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``toxic`` in ``labels`` (doc_id, toxic) from the texts of ``docs`` (doc_id, text).

    Without labels of both classes every text scores 0.
    """
    sample = _sample(docs, labels)
    sizes = {r.toxic: r["count"] for r in sample.groupBy("toxic").count().collect()}
    if len(sizes) < 2:
        return ToxicityModel({}, -500.0)

    def held(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: Counter = Counter()
            for text, toxic in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                texts.update((g, toxic) for g in bag(text))
            grams, classes = zip(*texts, strict=True) if texts else ((), ())
            columns = [pa.array(grams, pa.string()), pa.array(classes, pa.int32()), pa.array(texts.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["gram", "toxic", "n"])

    bad, clean, n = F.col("bad") / sizes[1], F.col("clean") / sizes[0], F.col("bad") + F.col("clean")
    overall = n / (sizes[0] + sizes[1])
    error = F.sqrt(overall * (1 - overall) * (1 / sizes[0] + 1 / sizes[1]))
    chosen = (
        sample.mapInArrow(held, "gram string, toxic int, n bigint")
        .groupBy("gram")
        .agg(F.sum(F.col("n") * F.col("toxic")).alias("bad"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("clean"))
        .where((n >= LEAST_TEXTS) & (F.abs(bad - clean) > LEAST_DIFFERENCE * error) & (error > 0))
        .orderBy(F.desc(F.abs(bad - clean) / error), "gram")
        .limit(MOST_GRAMS)
    )
    grams = [r.gram for r in chosen.select("gram").collect()]
    place = {g: k for k, g in enumerate(grams)}

    def vector(texts: list) -> pa.Array:
        rows = np.zeros((len(texts), len(place)), np.float32)
        for row, text in zip(rows, texts, strict=True):
            for gram, share in bag(text).items():
                if gram in place:
                    row[place[gram]] = share
        return pa.array([row.tobytes() for row in rows], pa.binary())

    rows = sample.select(text_function(vector, "binary")(F.col("text")).alias("bag"), "toxic").toArrow()
    order = np.array(sorted(range(len(rows)), key=lambda k, bags=rows["bag"].to_pylist(): bags[k]))
    bags = np.frombuffer(b"".join(rows["bag"].to_pylist()), np.float32).reshape(len(rows), len(grams))[order]
    weights, bias = train(bags, rows["toxic"].to_numpy()[order])
    return ToxicityModel(dict(zip(grams, weights.tolist(), strict=True)), bias)


def toxicity(docs: DataFrame, text: str, model: ToxicityModel) -> Column:
    """Score (0 to 1, higher: likelier toxic) of a text column; null and empty texts get the score of no words."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return text_function(lambda texts: pa.array(shared.value.scores(texts), pa.float64()), "double")(F.col(text))
