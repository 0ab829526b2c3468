"""Canonical length-limited Huffman codes over token ids, coded and decoded in NumPy.

Codes no longer than ``limit`` bits come from the package-merge method.  A
block stores its codes as one bit string, with the bit offset of every
``STRIDE``-th id; those checkpoints are decoded side by side, one table
lookup per step for all of them.
"""

from __future__ import annotations

import numpy as np

STRIDE = 512


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """Bits per id (0 where the count is 0) that give the shortest text with no code above ``limit`` bits."""
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), dtype=np.uint8)
    if used.size < 2:
        lengths[used] = 1
        return lengths
    if used.size > 1 << limit:
        raise ValueError(f"{used.size} ids do not fit codes of {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    leaves = counts[order].astype(np.float64)
    rows, leaf_rows = leaves, [np.ones(leaves.size, dtype=bool)]
    for _ in range(limit - 1):
        pairs = rows[: rows.size // 2 * 2].reshape(-1, 2).sum(axis=1)
        merged = np.concatenate([leaves, pairs])
        rank = np.argsort(merged, kind="stable")
        rows = merged[rank]
        leaf_rows.append(rank < leaves.size)
    bits, take = np.zeros(leaves.size, dtype=np.int64), 2 * leaves.size - 2
    for is_leaf in reversed(leaf_rows):
        own = int(is_leaf[:take].sum())
        bits[:own] += 1
        take = 2 * (take - own)
    lengths[order] = bits
    return lengths


def canonical_codes(lengths: np.ndarray) -> np.ndarray:
    """The code of each id: ids in order of length, then id, take ascending codes."""
    codes = np.zeros(len(lengths), dtype=np.uint64)
    order = np.lexsort((np.arange(len(lengths)), lengths))
    order = order[lengths[order] > 0]
    if order.size:
        top = int(lengths.max())
        widths = np.uint64(1) << (top - lengths[order].astype(np.int64)).astype(np.uint64)
        starts = np.concatenate([[np.uint64(0)], np.cumsum(widths)[:-1]]).astype(np.uint64)
        codes[order] = starts >> (top - lengths[order].astype(np.int64)).astype(np.uint64)
    return codes


class BlockCoder:
    """Codes blocks of ids with given code lengths, and decodes them again."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.codes = canonical_codes(lengths)
        self.top = max(1, int(lengths.max(initial=1)))
        self._table = None

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """The bit string of ``ids`` and the bit offset of every ``STRIDE``-th of them."""
        if not ids.size:
            return b"", np.zeros(0, dtype=np.int64)
        n = self.lengths[ids]
        ends = np.cumsum(n)
        at = ends - n
        # Each code lies in one 32-bit word or two; their bits never overlap, so sums join them.
        placed = self.codes[ids] << (64 - n - (at & 31)).astype(np.uint64)
        word = at >> 5
        first = np.flatnonzero(np.diff(word, prepend=-1))
        out = np.zeros(int(ends[-1] >> 5) + 2, dtype=np.uint64)
        out[word[first]] += np.add.reduceat(placed >> np.uint64(32), first)
        out[word[first] + 1] += np.add.reduceat(placed & np.uint64(0xFFFFFFFF), first)
        return out.astype(">u4").tobytes()[: int(ends[-1] + 7) // 8], at[::STRIDE]

    def table(self) -> tuple[np.ndarray, np.ndarray]:
        """For each value of the next ``top`` bits, the id that they start with and its length."""
        if self._table is None:
            ids = np.flatnonzero(self.lengths)
            ids = ids[np.argsort(self.codes[ids] << (self.top - self.lengths[ids]).astype(np.uint64))]
            widths = 1 << (self.top - self.lengths[ids])
            symbols = np.zeros(1 << self.top, dtype=np.uint32)
            symbols[: widths.sum()] = np.repeat(ids, widths)
            self._table = symbols, self.lengths[symbols]
        return self._table

    def decode(self, bits: bytes, checkpoints: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` ids of a block."""
        if not count:
            return np.zeros(0, dtype=np.uint32)
        symbols, widths = self.table()
        words = np.frombuffer(bits + bytes(12 - len(bits) % 4), dtype=">u4").astype(np.uint64)
        words = (words[:-1] << np.uint64(32)) | words[1:]  # at each 32-bit word, the 64 bits from there
        at, last = np.array(checkpoints, dtype=np.int64), 32 * (words.size - 1)
        out = np.empty((STRIDE, at.size), dtype=np.uint32)
        drop = np.uint64(64 - self.top)
        for step in range(min(STRIDE, count)):
            value = (words[at >> 5] << (at & 31).astype(np.uint64)) >> drop
            out[step] = symbols[value]
            at = np.minimum(at + widths[value], last)  # the last stretch may be shorter
        return out.T.reshape(-1)[:count]
