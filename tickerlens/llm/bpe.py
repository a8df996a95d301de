"""Byte-pair encoding with a tokenization automaton.

The merge list is compiled once into a deterministic automaton whose arcs are
labelled with tokens: a text has exactly one path through it, and the labels
on that path are its encoding. Compilation starts with one state that loops
on every byte and applies one gadget per merge ``(u, v)``, in order:

- the state that ``u``-arcs lead to is copied without its ``v``-arc, and the
  ``u``-arcs are redirected to the copy;
- every state with a ``u``-arc gets an arc ``uv`` to where ``v`` led.

All arcs with one label lead to one state, so a state is stored as a
difference: the label it was split for, the state it was copied from, and the
arcs taken from it. ``_arc`` reads a transition from these tables and keeps
it, so the transitions a corpus uses become a plain lookup table.

Decoding joins the labels of the arcs.
"""

from __future__ import annotations

import functools
import json
from array import array

import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tickerlens.llm.columns import emptied_after_tasks, text_function

#: The split pattern of byte-level BPE vocabularies.
PIECES = regex.compile(r"'(?:[sdmt]|ll|ve|re)| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")

#: Entries a lookup table may hold before it starts anew; bounds a worker's memory.
TABLE_ENTRIES = 300_000


class _Spaced(Exception):
    """A chunk touches more than one white-space character, so its text is split as a whole."""


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabulary files."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 255 and b != 173]
    rest = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class _Table(dict):
    """A lookup table that computes missing entries and restarts when full."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        emptied_after_tasks(self)

    __hash__ = object.__hash__

    def __eq__(self, other):
        return self is other

    def forget(self) -> None:
        self.clear()

    def __missing__(self, key):
        if len(self) >= TABLE_ENTRIES:
            self.clear()
        value = self[key] = self.compute(key)
        return value


class TokenAutomaton:
    """Encoder and decoder for one byte-level BPE vocabulary, given as the text of its JSON file."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        letters = _byte_letters()
        ids = spec["model"]["vocab"]
        self.labels = {i: bytes(letters[c] for c in token) for token, i in ids.items() if all(c in letters for c in token)}
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.labels |= {i: token.encode() for token, i in self.added.items()}
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, self.added)) + ")") if self.added else None
        self._compile(ids, spec["model"]["merges"])
        self.longest = max(map(len, self.tokens))
        self.arcs = _Table(self._arc)
        self.pieces = _Table(self._encode_piece)
        self.chunks = _Table(self._encode_chunk)

    def _compile(self, ids: dict[str, int], merges: list) -> None:
        """Apply the merge gadgets. Per token: when its arcs appeared, what it was made of, arcs its state lost."""
        made = {i: -1 for token, i in ids.items() if len(token) == 1}
        self.born, self.parts, self.lost = made, {}, {i: {} for i in made}
        for step, merge in enumerate(merges):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            u, v, uv = ids[left], ids[right], ids[left + right]
            self.lost[u][v] = step
            self.born[uv], self.parts[uv], self.lost[uv] = step, (u, v), {}
        self.tokens = {self.labels[i]: i for i in self.born}

    def _arc(self, key: tuple[int, int]) -> bool:
        """Whether the state after token ``key[0]`` has an arc labelled ``key[1]``.

        The state after ``uv`` is the one ``v`` led to when ``uv`` was made, so
        it lacks what that state had lost by then; an arc ``uv`` exists where
        the arc ``u`` did.
        """
        after, until = key[0], len(self.born)
        while True:
            lost, label, before = self.lost[after], key[1], until
            while True:
                if lost.get(label, before) < before:
                    return False
                if label not in self.parts:
                    break
                before = min(until, self.born[label] + 1)
                label = self.parts[label][0]
            if after not in self.parts:
                return True
            until = min(until, self.born[after])
            after = self.parts[after][1]

    def _encode_piece(self, piece: str) -> bytes:
        """Follow the one path that spells ``piece``, longest labels first.

        At most one path reaches each position, so a position from which the
        end cannot be reached is ruled out for good.
        """
        data = piece.encode()
        size, longest, tokens, arcs = len(data), self.longest, self.tokens, self.arcs
        path, starts, closed, end = [], [0], set(), min(size, longest)
        while starts[-1] < size:
            start = starts[-1]
            while end > start:
                label = tokens.get(data[start:end])
                if label is not None and end not in closed and (not path or arcs[path[-1], label]):
                    break
                end -= 1
            if end > start:
                path.append(label)
                starts.append(end)
                end = min(size, end + longest)
            else:
                closed.add(starts.pop())
                path.pop()
                end = start - 1
        return array("I", path).tobytes()

    def _encode_chunk(self, chunk: str) -> bytes:
        """Ids of ``chunk`` with the space before it."""
        if not chunk or chunk[0].isspace() or chunk[-1].isspace():
            raise _Spaced
        word = chunk[:-1]
        if word.isalpha() and chunk[-1] in ".,;:!?":  # the usual case, split without the pattern
            return self.pieces[" " + word] + self.pieces[chunk[-1]]
        if chunk.isalpha():
            return self.pieces[" " + chunk]
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(" " + chunk)))

    def _encode_plain(self, text: str) -> bytes:
        # A single space between other characters always starts a piece, so texts split there cheaply.
        first, *chunks = text.split(" ")
        try:
            if first and not first[-1].isspace():
                return b"".join(map(self.pieces.__getitem__, PIECES.findall(first))) + b"".join(
                    map(self.chunks.__getitem__, chunks)
                )
        except _Spaced:
            pass
        return b"".join(map(self.pieces.__getitem__, PIECES.findall(text)))

    def encode(self, text: str) -> bytes:
        """Token ids of ``text`` as little-endian unsigned 32-bit integers."""
        if self.split_added is None or not any(token in text for token in self.added):
            return self._encode_plain(text)
        return b"".join(
            self.added[part].to_bytes(4, "little") if part in self.added else self._encode_plain(part)
            for part in self.split_added.split(text)
            if part
        )

    def decode(self, ids: bytes) -> str:
        return b"".join(map(self.labels.__getitem__, memoryview(ids).cast("I"))).decode("utf-8", "replace")


@functools.lru_cache(maxsize=2)
def automaton(vocabulary: str) -> TokenAutomaton:
    """The compiled vocabulary; a worker compiles it once."""
    return TokenAutomaton(vocabulary)


def encode_column(spark: SparkSession, text: str | Column, vocabulary_path: str) -> Column:
    """Token ids of a text column, as binary of little-endian unsigned 32-bit integers.

    A null text has no ids (an empty value). The vocabulary file is read by
    the driver and broadcast; it holds a few MB.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def encode(texts: list) -> pa.Array:
        model = automaton(vocabulary.value)
        return pa.array([model.encode(t or "") for t in texts], pa.binary())

    return text_function(encode, "binary")(F.col(text) if isinstance(text, str) else text)


def decode_column(spark: SparkSession, ids: str | Column, vocabulary_path: str) -> Column:
    """The text that a column of token ids, as :func:`encode_column` makes them, stands for."""
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = spark.sparkContext.broadcast(file.read())

    def decode(values: list) -> pa.Array:
        model = automaton(vocabulary.value)
        return pa.array([model.decode(v or b"") for v in values], pa.string())

    return text_function(decode, "string")(F.col(ids) if isinstance(ids, str) else ids)
