"""Vectorised 64-bit hashes of words, shingles and byte ranges, for use inside tasks.

A buffer's prefix sums of ``code(byte) * BASE**i`` (modulo 2**64) give the hash
of any range of it in constant time. Codes are random 64-bit numbers per byte,
and every hash is mixed at the end, so all its bits are usable.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np

BASE = 0x9E3779B97F4A7C15 | 1
_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, for buffers of up to ``size`` bytes."""
    out = []
    for base in (BASE, pow(BASE, -1, 2**64)):
        powers = np.full(size + 1, np.uint64(base))
        powers[0] = 1
        out.append(np.cumprod(powers, dtype=np.uint64))
    return out[0], out[1]


class RangeHash:
    """Hashes of arbitrary ranges of one buffer."""

    def __init__(self, data: np.ndarray):
        size = 1 << max(16, int(len(data)).bit_length())
        up, self._down = _powers(size)
        self._size = len(data)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_CODES[data] * up[: len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hash of ``data[start:end]`` for arrays of starts and ends."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])

    def rolling(self, size: int) -> np.ndarray:
        """Hashes of all ranges of ``size`` bytes, mixed just enough to compare their order."""
        x = (self._sums[size:] - self._sums[: self._size + 1 - size]) * self._down[: self._size + 1 - size]
        x ^= x >> np.uint64(32)
        x *= np.uint64(0xD6E8FEB86659FD93)
        return x


def chunks(texts: list[bytes], size: int = 1 << 19) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold about ``size`` bytes each, so that buffers stay small."""
    start = total = 0
    for i, text in enumerate(texts):
        total += len(text) + 1
        if total >= size:
            yield start, i + 1
            start, total = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def word_hashes(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all white-space separated words, and where each text's words begin and end.

    ``hashes[bounds[i]:bounds[i + 1]]`` are the words of text ``i``. White space
    is the ASCII blank and the characters 9 to 13.
    """
    data = np.frombuffer(b"\n".join(texts) + b"\n", np.uint8)
    word = np.zeros(len(data) + 1, np.int8)
    word[1:] = ~_SPACE[data]
    edges = np.flatnonzero(np.diff(word))
    starts, ends = edges[0::2], edges[1::2]
    offsets = np.concatenate([[0], np.cumsum([len(t) + 1 for t in texts])])
    return RangeHash(data).of(starts, ends), np.searchsorted(starts, offsets)


def shingle_sets(texts: list[bytes], words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words, as sorted 64-bit hashes.

    A text with fewer words has its whole word sequence as its only member; a
    text without words has none.
    """
    hashes, bounds = word_hashes(texts)

    def fold(parts: list[np.ndarray]) -> np.ndarray:
        out = np.full(len(parts[0]), np.uint64(len(parts)))
        for part in parts:
            out = mix(out * np.uint64(BASE) + part)
        return out

    count = max(0, len(hashes) - words + 1)
    runs = fold([hashes[j : j + count] for j in range(words)]) if count else hashes[:0]
    sets = []
    for lo, hi in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        if hi - lo >= words:
            sets.append(np.unique(runs[lo : hi - words + 1]))
        elif hi > lo:
            sets.append(fold([hashes[j : j + 1] for j in range(lo, hi)]))
        else:
            sets.append(hashes[:0])
    return sets
