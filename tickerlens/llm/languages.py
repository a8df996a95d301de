"""Language identification with character models.

Each language has an interpolated Kneser-Ney model of the characters of its
words. A text goes to the language whose model needs the fewest nats per
character. It is rejected when even those are nearer to what the model needs
for other languages than for its own.

Character grams are kept as sorted arrays of 64-bit hashes, shared by all
languages, with one column of log-probabilities and one of back-off weights
per language; a lookup is a binary search. Texts are scored by their chunks
between white space, each distinct chunk once per worker.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.chunks import ChunkSums
from tickerlens.llm.columns import free_name, text_function

ORDER = 4
START, END = "\x02", "\x03"
LETTERS = regex.compile(r"\p{L}[\p{L}\p{M}]*")
UNKNOWN = "und"

#: Labelled documents to learn from, per language (a hash of doc_id picks about this many).
SAMPLE_PER_LANGUAGE = 600
#: Characters of average text added to each text before it may be rejected, so that short texts need more proof.
PRIOR_CHARACTERS = 60
#: Nats per character of a language's costliest own texts, as a multiple of their median.
OWN_RANGE = 1.3
#: Chunks whose costs a task remembers, about 20 MB; a worker keeps that memory for later tasks.
REMEMBERED_CHUNKS = 100_000
_STEP = 0x9E3779B97F4A7C15


def word_grams(text: str | None) -> Counter:
    """The longest gram that ends at each character of each word, the word's end included."""
    grams: Counter = Counter()
    for word, times in Counter(LETTERS.findall((text or "").lower())).items():
        padded = START + word + END
        for end in range(2, len(padded) + 1):
            grams[padded[max(0, end - ORDER) : end]] += times
    return grams


class _Smoothed:
    """Interpolated Kneser-Ney estimates of one language, from its longest grams."""

    def __init__(self, longest: dict[str, int], characters: int):
        counts = defaultdict(int)
        for gram, n in longest.items():
            counts[gram] += n
        for order in range(ORDER, 1, -1):  # shorter grams count the distinct characters before them
            for gram in [g for g in counts if len(g) == order]:
                counts[gram[1:]] += 1
        tally = Counter((len(g), n) for g, n in counts.items() if n < 3)
        self.discount = {k: tally[k, 1] / (tally[k, 1] + 2 * tally[k, 2]) if tally[k, 1] else 0.5 for k in range(1, ORDER + 1)}
        self.total, self.kinds = defaultdict(int), defaultdict(int)
        for gram, n in counts.items():
            self.total[gram[:-1]] += n
            self.kinds[gram[:-1]] += 1
        self.counts, self.even = counts, 1 / (characters + 1)
        self.known: dict[str, float] = {}

    def back_off(self, context: str) -> float:
        total = self.total.get(context)
        return self.discount[len(context) + 1] * self.kinds[context] / total if total else 1.0

    def probability(self, gram: str) -> float:
        if not gram:
            return self.even
        if gram not in self.known:
            context = gram[:-1]
            shorter = self.probability(gram[1:]) if len(gram) > 1 else self.even
            own = max(self.counts.get(gram, 0) - self.discount[len(gram)], 0) / self.total[context] if self.total.get(context) else 0.0
            self.known[gram] = own + self.back_off(context) * shorter
        return self.known[gram]


def _keys(codes: np.ndarray) -> list[np.ndarray]:
    """Hashes of the grams of each length (1 to ORDER) that end at each character."""
    keys = [codes.astype(np.uint64) + np.uint64(1)]
    for _ in range(ORDER - 1):
        before = np.concatenate([[np.uint64(0)], keys[-1][:-1]])
        keys.append(before * np.uint64(_STEP) + keys[0])
    return keys


def _codes(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


class LanguageModels:
    """Models of all languages, from each language's counts of longest grams."""

    def __init__(self, grams: dict[str, dict[str, int]]):
        self.languages = sorted(grams)
        characters = {g[-1] for own in grams.values() for g in own}
        models = [_Smoothed(grams[name], len(characters)) for name in self.languages]
        every = sorted({g for m in models for g in m.counts} | {g[:-1] for m in models for g in m.counts if len(g) > 1})
        keys = np.array([_keys(_codes(g))[len(g) - 1][-1] for g in every], np.uint64)
        order = np.argsort(keys)
        shape = (len(every), len(models))
        self.keys = keys[order]
        self.costs = np.array([[-math.log(m.probability(g)) for m in models] for g in every]).reshape(shape)[order]
        self.back_offs = np.array([[-math.log(m.back_off(g)) if len(g) < ORDER else 0.0 for m in models] for g in every]).reshape(shape)[order]
        self.unknown = np.array([-math.log(m.back_off("") * m.even) for m in models])
        self.rejected_above = np.full(len(models), np.inf)
        self.usual = np.zeros(len(models))
        self.totals = ChunkSums(len(models) + 1, self.chunk_costs, REMEMBERED_CHUNKS).totals

    def _find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        row = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return row, self.keys[row] == keys

    def character_costs(self, text: str) -> np.ndarray:
        """Nats of each character of padded words under each language; 0 for the start marks."""
        codes = _codes(text)
        place = np.arange(len(codes))
        depth = place - np.maximum.accumulate(np.where(codes == ord(START), place, 0))
        keys, out = _keys(codes), np.zeros((len(codes), len(self.languages)))
        left = place[depth > 0]
        for length in range(ORDER, 0, -1):
            fits = depth[left] + 1 >= length
            now, later = left[fits], left[~fits]
            row, found = self._find(keys[length - 1][now])
            out[now[found]] += self.costs[row[found]]
            now = now[~found]
            if length > 1:
                row, found = self._find(keys[length - 2][now - 1])
                out[now[found]] += self.back_offs[row[found]]
            else:
                out[now] += self.unknown
            left = np.concatenate([now, later])
        return out

    def chunk_costs(self, chunks: list[str]) -> np.ndarray:
        """Per chunk: its words' nats under each language, then their characters (each word's end counts as one)."""
        words = [LETTERS.findall(c) for c in chunks]
        padded = ["".join(START + w + END for w in own) for own in words]
        sizes = np.fromiter(map(len, padded), np.int64, len(padded))
        costs = self.character_costs("".join(padded))
        costs = np.concatenate([np.zeros((1, costs.shape[1])), np.cumsum(costs, axis=0)])
        ends = np.cumsum(sizes)
        characters = sizes - np.fromiter(map(len, words), np.int64, len(words))
        return np.column_stack([costs[ends] - costs[ends - sizes], characters])

    def predict(self, texts: list) -> list[dict]:
        """Language, confidence and whether it is rejected, per text."""
        unknown = {"lang_pred": UNKNOWN, "score": 0.0, "rejected": True}
        if not self.languages:
            return [unknown] * len(texts)
        out = []
        for *costs, characters in self.totals(texts):
            if not characters:
                out.append(unknown)
                continue
            each = np.array(costs) / characters
            best = int(each.argmin())
            share = 1 / np.exp((each[best] - each) * min(characters, 40)).sum()
            steady = (costs[best] + PRIOR_CHARACTERS * self.usual[best]) / (characters + PRIOR_CHARACTERS)
            out.append({"lang_pred": self.languages[best], "score": float(share), "rejected": bool(steady > self.rejected_above[best])})
        return out


def _sampled(labelled: DataFrame) -> DataFrame:
    """About ``SAMPLE_PER_LANGUAGE`` rows of each language, picked by a hash of doc_id."""
    counts = {r.lang: r["count"] for r in labelled.groupBy("lang").count().collect()}
    if not counts:
        return labelled
    share = F.create_map(*chain.from_iterable((F.lit(k), F.lit(SAMPLE_PER_LANGUAGE / n)) for k, n in counts.items()))
    return labelled.where(F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)


def fit(labelled: DataFrame) -> LanguageModels:
    """Models of every ``lang`` of ``labelled`` (doc_id, text, lang), from a bounded sample of each.

    What reaches the driver are the sample's character grams.
    """
    sample = _sampled(labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")).select("lang", "text").checkpoint()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams: dict[str, Counter] = defaultdict(Counter)
        for batch in batches:
            for lang, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                grams[lang].update(word_grams(text))
        rows = [(lang, g, n) for lang, own in grams.items() for g, n in own.items()]
        columns = list(zip(*rows, strict=True)) or [[], [], []]
        kinds = (pa.string(), pa.string(), pa.int64())
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["lang", "gram", "n"])

    grams: dict[str, dict[str, int]] = defaultdict(dict)
    counted = sample.mapInArrow(count, "lang string, gram string, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    for lang, gram, n in zip(*(c.to_pylist() for c in counted.toArrow().columns), strict=True):
        grams[lang][gram] = n
    models = LanguageModels(grams)
    _calibrate(models, sample)
    return models


def _calibrate(models: LanguageModels, sample: DataFrame) -> None:
    """Set each language's limit halfway between its own texts' nats per character and those of other languages.

    The highest cost of own texts is taken as a multiple of their median, which
    a few texts with a wrong label don't move. It is the limit itself where other
    languages cost no more, or none is known.
    """
    shared = sample.sparkSession.sparkContext.broadcast(models)

    def each(texts: list) -> pa.Array:
        totals = shared.value.totals(texts)
        return pa.array([(t[:-1] / t[-1]).tolist() if t[-1] else None for t in totals], pa.list_(pa.float64()))

    scored = sample.select("lang", F.posexplode(text_function(each, "array<double>")(F.col("text"))).alias("model", "nats"))
    names = F.array(*map(F.lit, models.languages)) if models.languages else F.array(F.lit(""))
    own = names[F.col("model")] == F.col("lang")
    limits = scored.groupBy("model").agg(
        F.percentile_approx(F.when(own, F.col("nats")), 0.5).alias("own"),
        F.percentile_approx(F.when(~own, F.col("nats")), 0.05).alias("other"),
    )
    for row in limits.collect():
        if row.own is not None:
            models.usual[row.model] = row.own
            highest = OWN_RANGE * row.own
            models.rejected_above[row.model] = (highest + max(highest, row.other or 0.0)) / 2


def predicted(docs: DataFrame, text: str, models: LanguageModels) -> Column:
    """lang_pred, score (0 to 1) and rejected of a text column, as a struct.

    A text without letters (null and empty ones too) is ``und``, with score 0,
    and rejected.
    """
    shared = docs.sparkSession.sparkContext.broadcast(models)
    kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])
    return text_function(lambda texts: pa.array(shared.value.predict(texts), kind), "lang_pred string, score double, rejected boolean")(
        F.col(text)
    )


def keep_known(docs: DataFrame, models: LanguageModels) -> DataFrame:
    """The rows of ``docs`` in a language that the models know, all columns as they were."""
    mark = free_name(docs, "language_")
    return docs.withColumn(mark, predicted(docs, "text", models)).where(~F.col(mark)["rejected"]).drop(mark)
