"""Texts as arrays of word and shingle hashes, for operators that compare many texts in numpy."""

from __future__ import annotations

import numpy as np
import xxhash

from tickerlens.llm.columns import emptied_after_tasks

#: Words a task remembers before it starts anew.
TABLE_WORDS = 500_000


class WordHashes(dict):
    """64-bit hash of each word, remembered while a task runs."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= TABLE_WORDS:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found

    def forget(self) -> None:
        self.clear()

    def __hash__(self) -> int:
        return id(self)

    def __eq__(self, other) -> bool:
        return self is other


_HASHES = emptied_after_tasks(WordHashes())


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(_HASHES.__getitem__, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit numbers: every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of a text's distinct word shingles, A-Z lower-cased.

    Words are split at ASCII white space. A text with fewer words than a
    shingle is one shingle; a null text or one without words has none.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.zeros(0, np.uint64)
    hashes = word_hashes(words)
    size = min(size, len(words))
    # The length goes in first, so that a short text never equals a full shingle.
    shingles = np.full(len(words) - size + 1, size, np.uint64)
    for k in range(size):
        shingles = mixed(shingles ^ hashes[k : len(hashes) - size + 1 + k])
    return np.unique(shingles)
