"""Canonical, length-limited Huffman codes over token ids, encoded and decoded in numpy.

A code is given by its lengths alone. Encoded ids are split into segments of
``SEGMENT`` ids; the bit offset of each segment is its checkpoint, so segments
decode independently, here all at once: one table lookup per step yields the
next id of every segment.
"""

from __future__ import annotations

import numpy as np

MAX_BITS = 18
SEGMENT = 256


def code_lengths(counts: np.ndarray, max_bits: int = MAX_BITS) -> np.ndarray:
    """Optimal code length of each symbol with at most ``max_bits`` bits; 0 for symbols that never occur.

    Package-merge: each level merges the symbols, by weight, with pairs of the
    level before. A symbol's length is the number of levels that use it.
    """
    lengths = np.zeros(len(counts), np.uint8)
    used = np.flatnonzero(counts)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << max_bits:
        raise ValueError(f"{len(used)} symbols need codes of more than {max_bits} bits")
    used = used[np.argsort(counts[used], kind="stable")]
    weights = counts[used].astype(np.float64)
    packages, symbols_before = np.zeros(0), []
    for _ in range(max_bits):
        merged = np.concatenate([weights, packages])
        order = np.argsort(merged, kind="stable")
        symbols_before.append(np.concatenate([[0], np.cumsum(order < len(weights))]))
        merged = merged[order]
        packages = merged[: len(merged) // 2 * 2].reshape(-1, 2).sum(1)
    taken = 2 * len(used) - 2
    for before in reversed(symbols_before):
        symbols = before[taken]
        lengths[used[:symbols]] += 1
        taken = 2 * (taken - symbols)
    return lengths


class Codebook:
    """Codes and decoding table that follow from the code lengths."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths
        self.bits = max(1, int(lengths.max(initial=0)))
        symbols = np.flatnonzero(lengths)
        symbols = symbols[np.lexsort((symbols, lengths[symbols]))]
        spans = np.int64(1) << (self.bits - lengths[symbols].astype(np.int64))
        starts = np.cumsum(spans) - spans
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[symbols] = starts >> (self.bits - lengths[symbols].astype(np.int64))
        self.table = np.zeros(1 << self.bits, np.int64)
        self.table[: spans.sum()] = np.repeat(symbols * 32 + lengths[symbols], spans)

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bits of ``ids`` (most significant first) and the bit offset of each segment."""
        if not len(ids):
            return b"", np.zeros(0, np.uint64)
        sizes = self.lengths[ids].astype(np.uint64)
        ends = np.cumsum(sizes)
        starts = ends - sizes
        words = np.zeros(int(ends[-1] >> np.uint64(6)) + 2, np.uint64)
        index, inside = (starts >> np.uint64(6)).astype(np.int64), starts & np.uint64(63)
        high = self.codes[ids] << (np.uint64(64) - sizes)
        first = np.flatnonzero(np.diff(index, prepend=-1))
        words[index[first]] = np.bitwise_or.reduceat(high >> inside, first)
        over = np.flatnonzero(inside + sizes > 64)  # at most one code crosses into each next word
        words[index[over] + 1] |= high[over] << (np.uint64(64) - inside[over])
        return words.byteswap().tobytes()[: (int(ends[-1]) + 7) // 8], starts[::SEGMENT]

    def decode(self, data: bytes, checkpoints: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """The ids of segments that start at the bit offsets ``checkpoints`` and hold ``sizes`` ids each."""
        out = np.zeros(int(sizes.sum()), np.uint32)
        padded = np.frombuffer(data + bytes(4), np.uint8).astype(np.uint32)
        window = padded[:-3] << 24 | padded[1:-2] << 16 | padded[2:-1] << 8 | padded[3:]
        order = np.argsort(-sizes, kind="stable")
        place, at = (np.cumsum(sizes) - sizes)[order], checkpoints.astype(np.int64)[order]
        active = np.searchsorted(-sizes[order], -np.arange(int(sizes.max(initial=0))), side="left")
        drop, mask = 32 - self.bits, (1 << self.bits) - 1
        for step, segments in enumerate(active):
            now = at[:segments]
            entry = self.table[(window[now >> 3].astype(np.int64) << (now & 7)) >> drop & mask]
            out[place[:segments] + step] = entry >> 5
            now += entry & 31
        return out
