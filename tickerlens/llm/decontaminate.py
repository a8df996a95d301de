"""Find benchmark items in documents, edited copies included.

A document holds an item when a window of as many words as the item is at most
``edits`` word edits (a share of the item's words) away from it. Search:

1. Count filter. An edit breaks at most three word triples, so a window within
   ``k`` edits of an ``n``-word item has at least ``n - 2 - 3k`` triples that
   items of ``n`` words hold. Only such windows go on. Short items, for which
   that number is no bound, count pairs or single words.
2. CGK embedding. A random walk copies a window into a string of fixed length:
   each step writes the current word, and a random function of step and word
   says whether to move on. Strings with few edits fall back into step, so
   their embeddings have a small Hamming distance.
3. Bit sampling. Windows and items that agree at a few random places of the
   embedding are candidates. Independent repetitions raise the recall; their
   number is measured on edited copies of the items until it reaches the target.
   Where more repetitions stop helping, all windows that passed are candidates.
4. Each candidate's edit distance is computed exactly.

Words are compared in lower case, without ASCII punctuation. The items are
taken in blocks of bounded size, with one pass over the documents for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickerlens.llm.columns import free_name, text_function

ITEMS_PER_BLOCK = 20_000
SAMPLED_PLACES = 3
REPETITIONS_PER_TRIAL = 128
_SPACES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_MIX = np.uint64(0x9E3779B97F4A7C15)
FOUND = "array<struct<item_id:bigint,first_word:int,n_words:int,edits:int>>"


def words_of(text: str | None) -> list[bytes]:
    return (text or "").lower().encode().translate(_SPACES).split()


def _mixed(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finalizer of SplitMix64)."""
    values = (values ^ values >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ values >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return values ^ values >> np.uint64(31)


def embedded_keys(windows: np.ndarray, repetitions: range) -> np.ndarray:
    """What the embedding of each row of word ids holds at the sampled places: a key per row and repetition.

    A walk moves on at every other step, so after about twice the row's length
    only padding follows, which says nothing; places are drawn before that.
    """
    rows, size = windows.shape
    end = max(1, 7 * size // 4)
    draws = [np.random.default_rng([r, size]).choice(end, min(SAMPLED_PLACES, end), replace=False) for r in repetitions]
    sampled = np.zeros((end, len(repetitions)), bool)
    sampled[np.array(draws, np.int64).reshape(len(repetitions), -1).T, np.arange(len(repetitions))] = True
    padded = np.concatenate([windows, np.zeros((rows, 1), windows.dtype)], axis=1).astype(np.uint64)
    seeds = np.array(repetitions, np.uint64) << np.uint64(32)
    at, row = np.zeros((rows, len(repetitions)), np.int64), np.arange(rows)[:, None]
    keys = np.zeros(at.shape, np.uint64)
    for step in range(end):
        word = padded[row, at]
        now = sampled[step]
        keys[:, now] = _mixed(keys[:, now] * _MIX + word[:, now] + np.uint64(1))
        moves = _mixed(word * _MIX + seeds + np.uint64(step)) >> np.uint64(63)
        at = np.minimum(at + moves.astype(np.int64), size)
    return keys


def grams(ids: np.ndarray, length: int) -> np.ndarray:
    """A key for each run of ``length`` word ids; 0 where a run has an unknown word."""
    last = ids.shape[-1] - length + 1
    keys, known = np.zeros((*ids.shape[:-1], last), np.uint64), np.ones((*ids.shape[:-1], last), bool)
    for k in range(length):
        part = ids[..., k : k + last]
        keys, known = (keys << np.uint64(21)) * _MIX + part.astype(np.uint64), known & (part > 0)
    return np.where(known, keys | np.uint64(1), np.uint64(0))


def edit_distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Word edit distance of each row of ``a`` to the same row of ``b``; negative ids pad the ends of ``a``."""
    lengths = (a >= 0).sum(1)
    steps = np.arange(b.shape[1] + 1)
    last = np.repeat(steps[None, :], len(a), axis=0)
    out = np.where(lengths == 0, b.shape[1], 0)
    for i in range(a.shape[1]):
        row = last + 1
        row[:, 1:] = np.minimum(row[:, 1:], last[:, :-1] + (a[:, i, None] != b))
        last = np.minimum.accumulate(row - steps, axis=1) + steps  # insertions run along the row
        out = np.where(lengths == i + 1, last[:, -1], out)
    return out


class ItemIndex:
    """The items of one block, by number of words, with the keys of their embeddings."""

    def __init__(self, items: list[tuple[int, str | None]], edits: float, recall: float):
        self.edits = edits
        self.words: dict[bytes, int] = {}
        split = [(i, [self.words.setdefault(w, len(self.words) + 1) for w in words_of(t)]) for i, t in items]
        self.sizes = sorted({len(w) for _, w in split if w})
        self.items = {n: np.array([i for i, w in split if len(w) == n], np.int64) for n in self.sizes}
        self.ids = {n: np.array([w for _, w in split if len(w) == n], np.int64) for n in self.sizes}
        self.known = {}  # by gram length: the grams of the items, and which item sizes hold each
        for length in sorted({self._least_shared(n)[0] for n in self.sizes}):
            sizes = [n for n in self.sizes if self._least_shared(n)[0] == length]
            held = [np.unique(grams(self.ids[n], length)) for n in sizes]
            keys = np.unique(np.concatenate(held))
            self.known[length] = keys, dict(zip(sizes, (np.isin(keys, h) for h in held), strict=True))
        self.repetitions = {n: range(self._needed(n, recall)) for n in self.sizes}
        self.keys = {n: [self._sorted(k) for k in embedded_keys(rows, self.repetitions[n]).T] for n, rows in self.ids.items() if self.repetitions[n]}

    @staticmethod
    def _sorted(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(keys, kind="stable")
        return keys[order], order

    def allowed(self, size: int) -> int:
        return int(self.edits * size)

    def _least_shared(self, size: int) -> tuple[int, int]:
        """Gram length for items of ``size`` words, and how many such grams a matching window shares at least."""
        bounds = [(q, size - q + 1 - q * self.allowed(size)) for q in (3, 2, 1)]
        return next(b for b in bounds if b[1] > 0)

    def _needed(self, size: int, recall: float) -> int:
        """Repetitions that find the target share of this size's items after as many edits as are allowed.

        0 if more of them find no more: every window is then compared with every item of the size.
        """
        rng, rows, most = np.random.default_rng(size), self.ids[size], self.allowed(size)
        if not most:
            return 1
        originals = np.repeat(rows, max(1, 200 // len(rows)), axis=0)[:1000]
        copies = []
        for words in originals.tolist():
            for kind, place in zip(rng.integers(0, 4, most), rng.integers(0, size, most), strict=True):
                if kind == 0 and len(words) > place:
                    words = words[:place] + words[place + 1 :] + [0]
                elif kind == 1:
                    words = (words[:place] + [0] + words[place:])[:size]
                else:
                    words[place] = 0
            copies.append(words[:size])
        copies = np.array(copies, np.int64)
        found, tried, last = np.zeros((len(copies), 1), bool), 0, 0.0
        while True:
            repetitions = range(tried, tried + REPETITIONS_PER_TRIAL)
            same = embedded_keys(originals, repetitions) == embedded_keys(copies, repetitions)
            found = np.logical_or.accumulate(same, axis=1) | found[:, -1:]
            shares = found.mean(axis=0)
            if shares[-1] >= recall:
                return tried + int(np.searchsorted(shares, recall)) + 1
            if shares[-1] == last:
                return 0
            last = shares[-1]
            tried += REPETITIONS_PER_TRIAL

    def _candidates(self, windows: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Distinct (window, item) rows whose sampled places agree in some repetition."""
        if not self.repetitions[size]:
            return np.divmod(np.arange(len(windows) * len(self.ids[size])), len(self.ids[size]))
        found = []
        for own, (keys, order) in zip(embedded_keys(windows, self.repetitions[size]).T, self.keys[size], strict=True):
            low, high = np.searchsorted(keys, own, "left"), np.searchsorted(keys, own, "right")
            window = np.repeat(np.arange(len(own)), high - low)
            item = order[np.arange(len(window)) - np.repeat(np.cumsum(high - low) - high, high - low)]
            found.append(np.unique(window * len(order) + item))
        both = np.unique(np.concatenate(found))
        return both // len(keys), both % len(keys)

    def _windows(self, ids: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Per item size, the starts of the windows that share enough grams with items of that size."""
        for length, (known, holders) in self.known.items():
            if len(ids) < length:
                continue
            keys = grams(ids, length)
            places = np.flatnonzero(keys)
            row = np.minimum(np.searchsorted(known, keys[places]), len(known) - 1)
            hit = known[row] == keys[places]
            places, row = places[hit], row[hit]
            for size, held in holders.items():
                own, least = places[held[row]], self._least_shared(size)[1]
                # Shared grams number `least` from one to the last: windows that cover both qualify.
                first, last = own[: max(0, len(own) - least + 1)], own[least - 1 :]
                low = last - (size - length)
                first, low = first[low <= first], np.maximum(low[low <= first], 0)
                if len(first):
                    spans = first - low + 1
                    yield size, np.unique(np.repeat(low + spans - np.cumsum(spans), spans) + np.arange(spans.sum()))

    def search(self, texts: list) -> list[list[dict]]:
        """Per text, the items it holds, each at its closest (then first) window."""
        split = [words_of(t) for t in texts]
        lengths = np.array([len(w) + 1 for w in split], np.int64)
        ends = np.cumsum(lengths) - 1  # a zero id separates texts
        ids = np.zeros(int(lengths.sum()), np.int64)
        for words, end in zip(split, ends, strict=True):
            ids[end - len(words) : end] = np.fromiter(map(self.words.get, words, repeat(0)), np.int64, len(words))
        best: list[dict[int, tuple]] = [{} for _ in texts]
        for size, starts in self._windows(ids):
            text = np.searchsorted(ends, starts)
            inside = starts[:, None] + np.arange(size)
            windows = np.where(inside < ends[text][:, None], ids[np.minimum(inside, len(ids) - 1)], -1)
            windows, same = np.unique(windows, axis=0, return_inverse=True)  # copies and repeated words
            window, item = self._candidates(np.maximum(windows, 0), size)
            distance = edit_distances(windows[window], self.ids[size][item])
            near = np.flatnonzero(distance <= self.allowed(size))
            for start, k in zip(*np.nonzero(same.reshape(-1, 1) == window[near]), strict=True):
                doc = int(text[start])
                first = int(starts[start] - ends[doc] + lengths[doc] - 1)
                found = (int(distance[near[k]]), first, size)
                key = int(self.items[size][item[near[k]]])
                best[doc][key] = min(best[doc].get(key, found), found)
        return [
            [{"item_id": i, "first_word": first, "n_words": n, "edits": d} for i, (d, first, n) in sorted(items.items())]
            for items in best
        ]


def item_indexes(benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99) -> Iterator[ItemIndex]:
    """Indexes over the items (item_id, text), each of about 20,000 items at most.

    Items without words or id are left out; repeated rows count once.
    """
    items = benchmark.select(F.col("item_id").cast("bigint"), "text").where("item_id is not null and text is not null").distinct()
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    for block in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        yield ItemIndex(sorted((r.item_id, r.text) for r in rows), edits, recall)


def found_items(docs: DataFrame, text: str, index: ItemIndex) -> Column:
    """The items of ``index`` that a text column holds, as an array of (item_id, first_word, n_words, edits)."""
    shared = docs.sparkSession.sparkContext.broadcast(index)
    kind = pa.list_(
        pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("n_words", pa.int32()), ("edits", pa.int32())])
    )
    return text_function(lambda texts: pa.array(shared.value.search(texts), kind), FOUND)(F.col(text))


def contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99) -> DataFrame:
    """(doc_id, item_id, first_word, n_words, edits): one row per item that a row of ``docs`` holds.

    Null and empty texts hold nothing; repeated rows each report their items.
    """
    found = docs.select("doc_id", F.lit(None).cast(FOUND).alias("items")).limit(0)
    for index in item_indexes(benchmark, edits, recall):
        found = found.unionByName(docs.select("doc_id", found_items(docs, "text", index).alias("items")))
    return found.select("doc_id", F.explode("items").alias("item")).select("doc_id", "item.*")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, edits: float = 0.2, recall: float = 0.99) -> DataFrame:
    """The rows of ``docs`` whose text holds no benchmark item, all columns as they were."""
    kept, mark = docs, free_name(docs, "items_")
    for index in item_indexes(benchmark, edits, recall):
        kept = kept.withColumn(mark, found_items(docs, "text", index)).where(F.size(mark) == 0).drop(mark)
    return kept
