"""Vectorised 64-bit hashes of the words and shingles of one text.

A word is a run of bytes other than the six ASCII white-space characters, so
UTF-8 text is hashed from its Arrow buffer without making Python strings.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
_BASE = np.uint64(0x9E3779B97F4A7C15)
_WHITE = np.zeros(256, dtype=bool)
_WHITE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit (two multiply-xorshift steps)."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _byte_values(lower: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
    if lower:
        values[65:91] = values[97:123]
    values[_WHITE] = 0
    return values


_VALUES = {False: _byte_values(False), True: _byte_values(True)}
_ALL_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * _BASE)
_POWERS = np.cumprod(np.full(2 * BLOCK_BYTES, _BASE, dtype=np.uint64))
_INVERSES = np.cumprod(np.full(2 * BLOCK_BYTES, pow(int(_BASE), -1, 1 << 64), dtype=np.uint64))


def word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end offsets of the words in UTF-8 bytes."""
    inside = np.zeros(len(data) + 2, dtype=np.int8)
    inside[1:-1] = ~_WHITE[data]
    edges = np.flatnonzero(np.diff(inside))
    return edges[::2], edges[1::2]


def word_hashes(data: np.ndarray, lower: bool = False) -> np.ndarray:
    """One 64-bit hash a word; with lower, A-Z count as a-z.

    Words are hashed in blocks of a quarter of a megabyte, so a very long text needs
    little more memory than itself; a longer word is hashed on its own.
    """
    starts, ends = word_bounds(data)
    out = np.empty(len(starts), dtype=np.uint64)
    i = 0
    while i < len(starts):
        j = max(i + 1, int(np.searchsorted(ends, starts[i] + BLOCK_BYTES, side="right")))
        block = data[starts[i] : ends[j - 1]]
        if len(block) > BLOCK_BYTES:
            word = block.tobytes()
            word = word.lower() if lower else word
            out[i] = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        else:
            at = starts[i:j] - starts[i]
            sums = np.add.reduceat(_VALUES[lower][block] * _POWERS[: len(block)], at)
            out[i:j] = mix(sums * _INVERSES[at])
        i = j
    return out


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of size words; of the whole sequence if it is shorter; none without words."""
    if not len(words):
        return words
    size = min(size, len(words))
    total = np.full(len(words) - size + 1, size, dtype=np.uint64)
    for k in range(size):
        total = mix(total * _BASE + words[k : len(words) - size + 1 + k])
    return total


class ByteSums:
    """Hashes of any substrings of at most BLOCK_BYTES + 1000 bytes of text, from running sums."""

    def __init__(self, data: np.ndarray):
        self.sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_ALL_VALUES[data] * _POWERS[: len(data)], out=self.sums[1:])

    def hashes(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """One hash for each substring that begins at a start and has the given length."""
        return mix((self.sums[starts + lengths] - self.sums[starts]) * _INVERSES[starts])


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each value of an Arrow string column, without a copy; none for nulls."""
    column = column.cast(pa.large_binary())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset :]
    data = np.frombuffer(column.buffers()[2] or b"", dtype=np.uint8)
    valid = column.is_valid().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield data[offsets[i] : offsets[i + 1]] if valid[i] else data[:0]
