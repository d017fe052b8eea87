"""Whole texts as flat numpy arrays: the bytes of an Arrow column, its words and their hashes."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text that is worked on at once; a longer single text is a block of its own.
BLOCK_BYTES = 1 << 20
_BASE = np.uint64(0xD1342543DE82EF95)
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_powers = np.ones((2, 1), np.uint64)


class Block(NamedTuple):
    """Rows ``first`` to ``first + rows`` of a column: their bytes in a row, and where each text begins and the last ends."""

    first: int
    rows: int
    data: np.ndarray
    offsets: np.ndarray


class Words(NamedTuple):
    """Byte ranges of words; the words of row k are those from ``of_row[k]`` to ``of_row[k + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    of_row: np.ndarray


def byte_set(members: bytes) -> np.ndarray:
    """A lookup table that is true for the given bytes."""
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


#: Any byte but the blank and the control characters from tab to carriage return.
NOT_SPACE = ~byte_set(b" \t\n\v\f\r")
SAME = np.arange(256, dtype=np.uint8)
#: A to Z in lower case, all else unchanged.
LOWER = np.where((SAME >= 65) & (SAME <= 90), SAME + 32, SAME).astype(np.uint8)


def blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[Block]:
    """The UTF-8 bytes of a string column, in blocks of rows; NULL counts as empty."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, where, data = column.buffers()
    offsets = np.frombuffer(where, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    low = 0
    while low < len(column):
        high = max(low + 1, int(np.searchsorted(offsets, offsets[low] + limit, "right")) - 1)
        own = offsets[low:high + 1]
        yield Block(low, high - low, data[own[0]:own[-1]], own - own[0])
        low = high


def words(block: Block, inside: np.ndarray = NOT_SPACE) -> Words:
    """The maximal runs of ``inside`` bytes within each row."""
    is_word = inside[block.data]
    edges = block.offsets[(block.offsets > 0) & (block.offsets < len(block.data))]
    begins, ends = is_word.copy(), is_word.copy()
    begins[1:] &= ~is_word[:-1]
    ends[:-1] &= ~is_word[1:]
    begins[edges] = is_word[edges]
    ends[edges - 1] = is_word[edges - 1]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, block.offsets))


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys."""
    keys = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    keys = (keys ^ (keys >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


_BYTE_VALUES = mixed(np.arange(1, 257, dtype=np.uint64))


def word_hashes(block: Block, found: Words, fold: np.ndarray = SAME) -> np.ndarray:
    """A 64-bit hash of each word's bytes after ``fold``, alike wherever the word stands."""
    global _powers
    n = len(block.data) + 1
    if _powers.shape[1] < n:
        steps = np.full((2, n), 1, np.uint64)
        steps[0, 1:], steps[1, 1:] = _BASE, _INVERSE
        _powers = np.multiply.accumulate(steps, axis=1)
    sums = np.zeros(n, np.uint64)
    np.cumsum(_BYTE_VALUES[fold][block.data] * _powers[0, :n - 1], out=sums[1:])
    return mixed((sums[found.ends] - sums[found.starts]) * _powers[1, found.starts])
