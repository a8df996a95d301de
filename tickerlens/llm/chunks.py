"""Sums over the chunks of texts, with each distinct chunk measured once per task."""

from __future__ import annotations

from collections.abc import Callable
from itertools import chain

import numpy as np

from tickerlens.llm.columns import emptied_after_tasks

#: Chunks a task remembers before it starts anew.
TABLE_ENTRIES = 400_000
#: New chunks are measured in parts, so that the arrays this takes stay small.
MEASURED_AT_ONCE = 4096


class ChunkSums:
    """Adds up what ``measure`` says about each white-space-separated chunk of lower-cased texts.

    ``measure`` takes a list of distinct chunks and returns a row of ``width``
    numbers for each. The table of known chunks stays behind when the object is
    sent to workers. It holds up to ``entries`` chunks and then starts anew.
    """

    def __init__(self, width: int, measure: Callable[[list[str]], np.ndarray], entries: int = TABLE_ENTRIES):
        self.width, self.measure, self.entries = width, measure, entries
        emptied_after_tasks(self)
        self.forget()

    def forget(self) -> None:
        self.rows: dict[str, int] = {}
        self.known = np.zeros((0, self.width), np.float32)

    def __getstate__(self):
        return {"width": self.width, "measure": self.measure, "entries": self.entries}

    def __setstate__(self, state):
        self.__dict__.update(state)
        emptied_after_tasks(self)
        self.forget()

    def totals(self, texts: list) -> np.ndarray:
        """One row of sums per text; null texts count as empty."""
        split = [(t or "").lower().split() for t in texts]
        new = set(chain.from_iterable(split)).difference(self.rows)
        if len(self.rows) + len(new) > self.entries:
            self.forget()
            new = set(chain.from_iterable(split))
        if new:
            first, last = len(self.rows), len(self.rows) + len(new)
            if last > len(self.known):
                self.known = np.concatenate([self.known, np.zeros((max(len(new), last, 1 << 14), self.width), np.float32)])
            chunks = list(new)
            for start in range(0, len(chunks), MEASURED_AT_ONCE):
                part = chunks[start : start + MEASURED_AT_ONCE]
                self.known[first + start : first + start + len(part)] = self.measure(part)
            self.rows.update(zip(chunks, range(first, last), strict=True))
        find, known = self.rows.__getitem__, self.known
        sums = [known[np.fromiter(map(find, s), np.int64, len(s))].sum(axis=0, dtype=np.float64) for s in split]
        return np.array(sums).reshape(len(texts), self.width)
