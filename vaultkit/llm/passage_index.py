"""A compressed full-text index over sequences of word codes, searched for many passages at once.

Sequences are joined, each closed by a separator, and suffix-sorted. The last
column of that order (the Burrows-Wheeler transform) is kept as a wavelet matrix:
one bit vector per binary digit of the code, with ranks by block counts and
population counts. Backward search narrows the interval of suffixes that begin
with a passage, one word at a time from its end; the interval's width is the
number of times the passage occurs.
"""

from __future__ import annotations

import numpy as np


class PassageIndex:
    """Index of ``codes`` (any integers) cut into sequences that end at ``ends``, exact for passages up to ``longest`` words."""

    def __init__(self, codes: np.ndarray, ends: np.ndarray, longest: int):
        self.alphabet, dense = np.unique(codes, return_inverse=True)
        text = np.insert(dense.astype(np.int64) + 1, ends, 0)
        n = len(text)
        rank, step = text, 1
        # Sorting by twice as many words each time, as far as passages reach.
        while True:
            key = rank << 32
            key[:max(n - step, 0)] |= rank[step:] + 1
            order = np.argsort(key, kind="stable")
            ordered = key[order]
            rank = np.empty(n, np.int64)
            rank[order] = np.cumsum(np.append(0, ordered[1:] != ordered[:-1]))
            step *= 2
            if step >= longest or rank[order[-1]] == n - 1:
                break
        last = text[order - 1]
        self.starts = np.searchsorted(text[order], np.arange(len(self.alphabet) + 2))
        self.levels = []
        for digit in range(int(len(self.alphabet)).bit_length() - 1, -1, -1):
            bits = (last >> digit & 1).astype(np.uint8)
            packed = np.packbits(np.append(bits, np.zeros(64 - n % 64, np.uint8)), bitorder="little").view(np.uint64)
            before = np.append(0, np.cumsum(np.bitwise_count(packed)))[:-1].astype(np.int64)
            zeros = n - int(bits.sum())
            self.levels.append((digit, packed, before, zeros))
            last = np.concatenate([last[bits == 0], last[bits == 1]])
        self.size = n
        self.origin = self._descend(np.arange(len(self.alphabet) + 1), np.zeros(len(self.alphabet) + 1, np.int64))

    def _descend(self, code: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Where position ``at`` of the last column arrives below the digits of ``code``."""
        for digit, packed, before, zeros in self.levels:
            block = at >> 6
            below = packed[block] & ((np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1))
            ones = before[block] + np.bitwise_count(below)
            at = np.where(code >> digit & 1, zeros + ones, at - ones)
        return at

    def extend(self, code: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix intervals of passages with one more word in front."""
        first = self.starts[code] - self.origin[code]
        both = self._descend(np.concatenate([code, code]), np.concatenate([low, high]))
        return first + both[:len(code)], first + both[len(code):]

    def repeated(self, codes: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
        """Whether the passages of ``length`` words of ``codes`` from ``starts`` on occur at least twice."""
        at = np.searchsorted(self.alphabet, codes)
        known = self.alphabet[np.minimum(at, len(self.alphabet) - 1)] == codes
        dense = np.where(known, at + 1, 0)
        lanes = np.arange(len(starts))
        low, high = np.zeros(len(starts), np.int64), np.full(len(starts), self.size)
        for k in range(length - 1, -1, -1):
            code = dense[starts[lanes] + k]
            low, high = self.extend(code, low, high)
            # A passage that occurs once, or holds a word the index lacks, is done.
            left = (high - low >= 2) & (code > 0)
            lanes, low, high = lanes[left], low[left], high[left]
        out = np.zeros(len(starts), bool)
        out[lanes] = True
        return out
