"""Periodic runs in word sequences, found on a grammar-compressed text.

A run is a stretch of words that repeats with a period and can't be extended.
Texts are compressed with Re-Pair: pairs of neighbouring symbols that occur
more than once in a text become new symbols, the most frequent first, until
none is left. What remains of each text is joined into a balanced tree, so every
text hangs on one derivation tree.

Every run is complete in the smallest subtree that holds it, and crosses the
boundary between that subtree's halves. So the runs across a symbol's boundary are
computed once per symbol, on its first occurrence, and carried over to all places
where it is derived. A long periodic stretch consists of few symbols, each twice
as long as the one before, which keeps the work near the compressed size. At an
occurrence, a run may reach beyond its symbol; it is then part of the longer run
that a larger symbol yields, and merges with it.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from tickerlens.llm.columns import text_function
from tickerlens.llm.words import mixed


def _ranges(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(owner, 0-based offset) of each element of ranges with the given lengths."""
    owner = np.repeat(np.arange(len(lengths)), lengths)
    return owner, np.arange(len(owner)) - np.repeat(np.cumsum(lengths) - lengths, lengths)


class Grammar:
    """Rules of a binary grammar over numbered words; ``left`` and ``right`` are -1 for words.

    ``start`` is a symbol's first place in the words and ``length`` the number
    of words it derives.
    """

    def __init__(self, symbols: np.ndarray):
        first = np.full(int(symbols.max(initial=-1)) + 1, -1, np.int64)
        first[symbols[::-1]] = np.arange(len(symbols))[::-1]
        self.start, self.length = first, np.ones(len(first), np.int64)
        self.left = self.right = np.full(len(first), -1, np.int64)

    def add(self, left: np.ndarray, right: np.ndarray, start: np.ndarray) -> np.ndarray:
        """New symbols for pairs of symbols, numbered on."""
        numbers = np.arange(len(self.start), len(self.start) + len(left))
        self.length = np.concatenate([self.length, self.length[left] + self.length[right]])
        self.start = np.concatenate([self.start, start])
        self.left, self.right = np.concatenate([self.left, left]), np.concatenate([self.right, right])
        return numbers


def repair(symbols: np.ndarray) -> tuple[Grammar, np.ndarray, np.ndarray]:
    """The grammar of a sequence, what is left of it, and where each symbol left starts.

    A round replaces, at every place, the pair that is more frequent than the
    two that overlap it. Among overlapping occurrences of one pair, as in
    ``a a a``, every second one is replaced.
    """
    grammar = Grammar(symbols)
    places = np.arange(len(symbols))
    maybe = np.arange(max(0, len(symbols) - 1))  # where a pair may occur twice
    while len(maybe):
        codes = (symbols[maybe] << 32) | symbols[maybe + 1]
        distinct, inverse, counts = np.unique(codes, return_inverse=True, return_counts=True)
        again = counts[inverse] > 1
        maybe, inverse = maybe[again], inverse[again]
        if not len(maybe):
            break
        # Ties are broken at random, so that many pairs win their neighbourhood in one round.
        order = np.lexsort((mixed(distinct.view(np.uint64)), -counts))
        rank = np.empty(len(distinct), np.int64)
        rank[order] = np.arange(len(distinct))
        mine = rank[inverse]
        # Neighbouring places with the same pair form a chain, which competes as a whole.
        chained = np.zeros(len(maybe), bool)
        chained[1:] = (np.diff(maybe) == 1) & (np.diff(mine) == 0)
        heads = np.flatnonzero(~chained)
        chain_of = np.cumsum(~chained) - 1
        tails = np.append(heads[1:], len(maybe)) - 1
        best = np.ones(len(heads), bool)
        meets = np.flatnonzero(maybe[heads[1:]] - maybe[tails[:-1]] == 1)
        best[meets] &= mine[heads[meets]] < mine[heads[meets + 1]]
        best[meets + 1] &= mine[heads[meets + 1]] < mine[heads[meets]]
        chosen = best[chain_of] & ((np.arange(len(maybe)) - heads[chain_of]) % 2 == 0)
        at, pair = maybe[chosen], inverse[chosen]
        used, first, number = np.unique(pair, return_index=True, return_inverse=True)
        new = grammar.add(distinct[used] >> 32, distinct[used] & 0xFFFFFFFF, places[at[first]])
        symbols = symbols.copy()
        symbols[at] = new[number]
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        changed = np.zeros(len(symbols) + 1, bool)
        changed[maybe] = True
        changed[at] = True
        changed[np.maximum(at - 1, 0)] = True
        # A pair that begins with a replaced second half now begins with the new symbol before it.
        before = at[at > 1] - 2
        changed[before[~kept[at[at > 1] - 1]]] = True
        symbols, places, changed = symbols[kept], places[kept], changed[:-1][kept]
        maybe = np.flatnonzero(changed[:-1])
    return grammar, symbols, places


def join_texts(grammar: Grammar, symbols: np.ndarray, places: np.ndarray, text_of: np.ndarray) -> None:
    """Joins what is left of each text into a balanced tree of further symbols."""
    owner = text_of[places]
    while len(symbols) > 1:
        _, first = np.unique(owner, return_index=True)
        nth = np.arange(len(owner)) - np.repeat(first, np.diff(np.append(first, len(owner))))
        at = np.flatnonzero((nth[:-1] % 2 == 0) & (owner[:-1] == owner[1:]))
        if not len(at):
            break
        new = grammar.add(symbols[at], symbols[at + 1], places[at])
        symbols = symbols.copy()
        symbols[at] = new
        kept = np.ones(len(symbols), bool)
        kept[at + 1] = False
        symbols, places, owner = symbols[kept], places[kept], owner[kept]


def _agreement(a: np.ndarray, b: np.ndarray) -> int:
    """Number of equal elements at the start of two sequences."""
    size, done, n = 16, 0, min(len(a), len(b))
    while done < n:
        differ = np.flatnonzero(a[done : min(n, done + size)] != b[done : min(n, done + size)])
        if len(differ):
            return done + int(differ[0])
        done, size = done + size, size * 4
    return n


def crossing_runs(words: np.ndarray, grammar: Grammar, min_words: int, repeats: int) -> list[tuple[int, int, int, int]]:
    """(symbol, offset, length, period) of the runs across each symbol's boundary, within the symbol."""
    symbols = np.flatnonzero((grammar.left >= 0) & (grammar.length >= min_words))
    low = grammar.start[symbols]
    high = low + grammar.length[symbols]
    middle = low + grammar.length[grammar.left[symbols]]
    longest = (high - low) // repeats
    found = []
    # A run with four periods has two of them on one side of the boundary.
    for right in (True, False):
        room = (high - middle if right else middle - low) // 2
        owner, period = _ranges(np.minimum(longest, room))
        period += 1
        step, edge = (1, middle) if right else (-1, middle - 1)
        for k in range(4):  # most periods fail on their first words
            at = edge[owner] + step * k
            other = at + step * period
            same = k >= period
            inside = (other < high[owner]) & (other >= low[owner])
            same |= inside & (words[np.where(inside, at, 0)] == words[np.where(inside, other, 0)])
            owner, period = owner[same], period[same]
        explained: list[tuple[int, int, int]] = []
        last = -1
        for n, p in zip(owner.tolist(), period.tolist(), strict=True):
            if n != last:
                last, explained = n, []
            lo, mid, hi = int(low[n]), int(middle[n]), int(high[n])
            far = mid + 2 * p if right else mid - 2 * p
            if any(p % q == 0 and s <= far <= e for s, e, q in explained):
                continue  # a multiple of a known period
            ahead = _agreement(words[mid : hi - p], words[mid + p : hi]) + p
            back = _agreement(words[lo : mid + p][::-1], words[lo:mid][::-1]) if right else 0
            if not right:
                back = _agreement(words[lo : mid - p][::-1], words[lo:mid][::-1]) + p
                ahead = _agreement(words[mid:hi], words[mid - p : hi])
            if back + ahead >= 2 * p:
                explained.append((mid - back, mid + ahead, p))
            if back + ahead >= max(min_words, repeats * p):
                found.append((int(symbols[n]), mid - back - lo, back + ahead, p))
    return found


def derived_places(grammar: Grammar, symbols: set[int], roots: np.ndarray) -> dict[int, list[int]]:
    """All places where each of ``symbols`` is derived, from the roots down."""
    parents: dict[int, list[tuple[int, int]]] = {}
    wanted, frontier = set(symbols), np.array(sorted(symbols), np.int64)
    while len(frontier):
        for side in (grammar.left, grammar.right):
            for parent in np.flatnonzero(np.isin(side, frontier)).tolist():
                child = int(side[parent])
                shift = int(grammar.length[grammar.left[parent]]) if side is grammar.right else 0
                parents.setdefault(child, []).append((parent, shift))
        above = {p for s in frontier.tolist() for p, _ in parents.get(s, ())}
        frontier = np.array(sorted(above - wanted), np.int64)
        wanted |= above
    places: dict[int, list[int]] = {}
    for symbol in sorted(wanted, reverse=True):  # parents have greater numbers
        above = parents.get(symbol, ())
        own = [int(grammar.start[symbol])] if roots[symbol] else []
        places[symbol] = own + [p + shift for parent, shift in dict.fromkeys(above) for p in places[parent]]
    return places


def find_runs(texts: list[list[bytes]], min_words: int = 6, repeats: int = 4) -> list[list[tuple[int, int, int]]]:
    """Each text's runs as (start, length, period), by start and then period.

    A run has its smallest period, at least ``repeats`` (4 or more) times that
    many words, and at least ``min_words``.
    """
    sizes = np.array([len(t) for t in texts], np.int64)
    ends = np.cumsum(sizes)
    out: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    if not len(ends) or not ends[-1]:
        return out
    numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(texts)), np.int64, int(ends[-1]))
    text_of = np.repeat(np.arange(len(texts)), sizes)
    # Texts share no symbols, so pairs are counted within each text.
    _, symbols = np.unique(text_of * len(numbers) + words, return_inverse=True)
    grammar, left, places = repair(symbols.astype(np.int64))
    join_texts(grammar, left, places, text_of)
    crossing = crossing_runs(words, grammar, min_words, repeats)
    if not crossing:
        return out
    roots = np.ones(len(grammar.start), bool)
    roots[grammar.left[grammar.left >= 0]] = roots[grammar.right[grammar.right >= 0]] = False
    at = derived_places(grammar, {s for s, *_ in crossing}, roots)
    periods: dict[tuple[int, int], int] = {}
    for symbol, offset, length, period in crossing:
        for place in at[symbol]:
            stretch = (place + offset, place + offset + length)
            periods[stretch] = min(period, periods.get(stretch, period))
    reached: dict[int, int] = {}
    for (start, end), period in sorted(periods.items(), key=lambda x: (x[0][0], -x[0][1])):
        if end > reached.get(period, -1):  # else it is part of a longer run
            reached[period] = end
            text = int(text_of[start])
            out[text].append((start - int(ends[text] - sizes[text]), end - start, period))
    return [sorted(runs, key=lambda r: (r[0], r[2])) for runs in out]


def without_repeats(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run contains after its first period."""
    if not runs:
        return words
    kept = np.ones(len(words), bool)
    for start, length, period in runs:
        kept[start + period : start + length] = False
    return [words[k] for k in np.flatnonzero(kept).tolist()]


_FOUND = pa.struct(
    [
        ("runs", pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))),
        ("collapsed", pa.string()),
    ]
)


def word_runs(text: str | Column, min_words: int = 6, repeats: int = 4) -> Column:
    """struct(runs array<struct(start, length, period)>, collapsed) of a text column.

    Words are split at ASCII white space and compared letter by letter.
    ``collapsed`` has each run's first period only, its words joined by one
    space. A null text has no words: no runs and an empty ``collapsed``.
    """
    if repeats < 4:
        raise ValueError("runs need at least four periods")

    def work(texts: list) -> pa.Array:
        split = [(t or "").encode().split() for t in texts]
        found = zip(split, find_runs(split, min_words, repeats), strict=True)
        return pa.array(
            [
                {
                    "runs": [{"start": s, "length": n, "period": p} for s, n, p in runs],
                    "collapsed": b" ".join(without_repeats(words, runs)).decode(),
                }
                for words, runs in found
            ],
            _FOUND,
        )

    returns = "struct<runs:array<struct<start:bigint,length:bigint,period:bigint>>,collapsed:string>"
    return text_function(work, returns)(F.col(text) if isinstance(text, str) else text)
