"""Words of many texts at once, as numpy arrays over their UTF-8 bytes.

A batch of texts is joined into one byte array. Word classes are tables of 256 flags, which
is exact for UTF-8 as long as every byte above 0x7F belongs to words. A word's hash is the
polynomial of its bytes modulo 2^64, taken from one running sum, so no Python code runs per
word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

#: Digits, ASCII letters (capitals are lowered first) and everything beyond ASCII.
ALPHANUMERIC = np.array([48 <= b <= 57 or 97 <= b <= 122 or b >= 128 for b in range(256)])
#: Everything but blanks: space, tab, line feed, vertical tab, form feed, carriage return.
NON_BLANK = np.array([not (b == 32 or 9 <= b <= 13) for b in range(256)])

LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
#: Positions whose powers are kept. Those further on are products of two.
_BLOCK = 1 << 16
_STEP = np.uint64(0xD6E8FEB86659FD93)
_MASK = (1 << 64) - 1


@dataclass
class Words:
    """Words of a batch of texts: ``hashes`` in reading order; text ``i`` owns the words
    ``bounds[i]`` to ``bounds[i + 1]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that all bits depend on all bits."""
    x = (x ^ (x >> np.uint64(32))) * _STEP
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=2)
def _powers(base: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64 for the positions in a block."""
    out = np.ones(_BLOCK, dtype=np.uint64)
    size = 1
    while size < _BLOCK:
        out[size:2 * size] = out[:size] * np.uint64(pow(base, size, 1 << 64))
        size *= 2
    return out


def _block_powers(base: int, n: int) -> np.ndarray:
    """Powers of ``base`` modulo 2^64 for the first positions of the blocks that hold ``n`` bytes."""
    return np.array([pow(base, at, 1 << 64) for at in range(0, n, _BLOCK)], dtype=np.uint64)


def joined(texts: list[bytes | None]) -> tuple[np.ndarray, np.ndarray]:
    """The lowered bytes of all texts, each followed by a line feed, and where each begins
    (one more entry closes the last). A null text is empty."""
    parts = [t or b"" for t in texts]
    data = np.frombuffer(b"\n".join([*parts, b""]), dtype=np.uint8)
    begins = np.zeros(len(parts) + 1, dtype=np.int64)
    np.cumsum([len(t) + 1 for t in parts], out=begins[1:])
    return LOWER[data], begins


def words_of(texts: list[bytes | None], word_class: np.ndarray) -> Words:
    """Split lowered texts into maximal runs of bytes of ``word_class``."""
    data, begins = joined(texts)
    inside = np.zeros(len(data) + 1, dtype=bool)
    inside[1:] = word_class[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    for block, power in enumerate(_block_powers(_BASE, len(data))):
        part = data[block * _BLOCK:(block + 1) * _BLOCK]
        total[block * _BLOCK + 1:][:len(part)] = (part + np.uint64(1)) * (_powers(_BASE)[:len(part)] * power)
    np.cumsum(total, out=total)
    inverse = _powers(_INVERSE)[starts % _BLOCK] * _block_powers(_INVERSE, len(data))[starts // _BLOCK]
    return Words(mix((total[ends] - total[starts]) * inverse), np.searchsorted(starts, begins))


def slices(column: pa.Array | pa.ChunkedArray, size: int) -> Iterator[tuple[int, list[bytes | None]]]:
    """Consecutive texts of a column, about ``size`` bytes at a time, with the first row's
    position. A longer text comes whole, alone or last in its slice."""
    first, held, texts = 0, 0, []
    for i, value in enumerate(column):
        text = value.as_buffer().to_pybytes() if value.is_valid else None
        texts.append(text)
        held += len(text or b"")
        if held >= size:
            yield first, texts
            first, held, texts = i + 1, 0, []
    if texts:
        yield first, texts
