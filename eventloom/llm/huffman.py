"""Canonical Huffman codes of limited length, written and read for many symbols at once.

A block of ids is a bit string with a checkpoint, the bit where the next id
begins, every ``LANE`` ids.  All lanes are decoded side by side: one table lookup
gives the next id of every lane and the length of its code.
"""

from __future__ import annotations

import numpy as np

LANE = 256


def code_lengths(counts: np.ndarray, limit: int) -> np.ndarray:
    """The best code lengths up to ``limit`` for symbols with these counts; 0 for those that don't occur.

    Package-merge: in each of ``limit`` rounds, pairs of the cheapest items of
    the last round join the symbols as items.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.uint8)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    if len(used) > 1 << limit:
        raise ValueError(f"{len(used)} symbols need codes longer than {limit} bits")
    order = used[np.argsort(counts[used], kind="stable")]
    weights = counts[order].astype(np.float64)
    packages, rounds = np.zeros(0), []
    for _ in range(limit):
        items = np.r_[weights, packages]
        by_weight = np.argsort(items, kind="stable")
        rounds.append(np.r_[0, np.cumsum(by_weight < len(weights))])
        items = items[by_weight]
        packages = items[:len(items) // 2 * 2].reshape(-1, 2).sum(axis=1)
    taken = 2 * len(used) - 2
    for symbols in reversed(rounds):
        lengths[order[:symbols[taken]]] += 1
        taken = 2 * (taken - symbols[taken])
    return lengths


class Codebook:
    """Canonical codes: shorter codes first, and by symbol among equals, so the lengths say it all."""

    def __init__(self, lengths: np.ndarray):
        self.lengths = lengths.astype(np.int64)
        self.longest = max(1, int(self.lengths.max(initial=0)))
        order = np.lexsort((np.arange(len(lengths)), self.lengths))
        order = order[self.lengths[order] > 0]
        width = 1 << (self.longest - self.lengths[order])
        starts = np.cumsum(width) - width
        self.codes = np.zeros(len(lengths), np.uint64)
        self.codes[order] = starts >> (self.longest - self.lengths[order])
        self.symbol = np.repeat(order, width)
        self.symbol = np.r_[self.symbol, np.zeros((1 << self.longest) - len(self.symbol), np.int64)]

    def encode(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The bits in 32-bit words, first bit highest, and the checkpoints."""
        size = self.lengths[ids]
        end = np.cumsum(size)
        start = end - size
        words = np.zeros((int(end[-1]) if len(ids) else 0) // 32 + 3, np.uint64)
        # A code of up to 32 bits touches two words.
        placed = self.codes[ids] << (64 - size - start % 32).astype(np.uint64)
        np.add.at(words, start // 32, placed >> np.uint64(32))
        np.add.at(words, start // 32 + 1, placed & np.uint64(0xFFFFFFFF))
        return words.astype(np.uint32), start[::LANE]

    def decode(self, words: np.ndarray, checkpoints: np.ndarray, count: int) -> np.ndarray:
        at, wide = checkpoints.astype(np.int64), words.astype(np.uint64)
        pairs = wide[:-1] << np.uint64(32) | wide[1:]
        out = np.zeros((LANE, len(at)), np.int64)
        shift, mask = 64 - self.longest, np.uint64((1 << self.longest) - 1)
        for row in out:
            row[:] = self.symbol[pairs[np.minimum(at >> 5, len(pairs) - 1)] >> (shift - (at & 31)).astype(np.uint64) & mask]
            at += self.lengths[row]
        return out.T.reshape(-1)[:count]
