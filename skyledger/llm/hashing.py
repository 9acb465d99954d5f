"""Words and their hashes for many texts at once, as numpy arrays.

A word is a run of bytes outside ASCII white space, so no multi-byte UTF-8
character is ever cut. Word hashes and hashes of word windows both come from
running sums (Rabin-Karp): the hash of any span is a difference of two sums,
whatever the span's length.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

CHUNK_BYTES = 1 << 20
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)  # odd, so that they have an inverse modulo 2**64
_powers: dict[int, tuple[np.ndarray, np.ndarray]] = {}


def powers(base: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of ``base`` and of its inverse, modulo 2**64."""
    if base not in _powers or len(_powers[base][0]) < n:
        size = max(n, CHUNK_BYTES + 2)
        pair = []
        for value in (base, pow(base, -1, 1 << 64)):
            row = np.full(size, value, np.uint64)
            row[0] = 1
            pair.append(np.multiply.accumulate(row))
        if size > 4 * CHUNK_BYTES:  # one very long text: do not keep its tables
            return pair[0], pair[1]
        _powers[base] = (pair[0], pair[1])
    up, down = _powers[base]
    return up[:n], down[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value (a one-to-one mapping)."""
    h = h ^ (h >> np.uint64(33))
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Hashes of ``values[start:end]`` for every pair of bounds."""
    up, down = powers(base, len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


class Words:
    """The words of several texts: text ``i`` has words ``first[i]`` up to ``first[i + 1]``."""

    def __init__(self, texts: Sequence[bytes]):
        self.buffer = b" " + b" ".join(texts) + b" "
        data = np.frombuffer(self.buffer, np.uint8)
        space = (data == 32) | ((data - np.uint8(9)) < 5)
        edges = np.flatnonzero(space[1:] != space[:-1]) + 1
        self.data, self.starts, self.ends = data, edges[0::2], edges[1::2]
        lengths = np.fromiter(map(len, texts), np.int64, len(texts))
        begins = np.concatenate(([1], 1 + np.cumsum(lengths + 1)))
        self.first = np.searchsorted(self.starts, begins)

    def __len__(self) -> int:
        return len(self.starts)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """A 64-bit hash of every word."""
        return spans(self.data.astype(np.uint64) + np.uint64(1), self.starts, self.ends, _BASES[seed])

    def text_of_word(self) -> np.ndarray:
        """For every word, the index of its text."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))

    def windows(self, size: int) -> np.ndarray:
        """Indexes of the words at which a window of ``size`` words of one text starts."""
        left = np.repeat(self.first[1:], np.diff(self.first)) - np.arange(len(self))
        return np.flatnonzero(left >= size)


def window_hashes(word_hashes: np.ndarray, starts: np.ndarray, size: int, seed: int = 0) -> np.ndarray:
    """Hashes of the ``size`` words from each start."""
    return spans(word_hashes, starts, starts + size, _BASES[1 - seed])


def chunked(texts: Sequence[bytes], limit: int = CHUNK_BYTES) -> Iterator[slice]:
    """Consecutive slices of at most ``limit`` bytes, or of one longer text."""
    begin, held = 0, 0
    for i, text in enumerate(texts):
        if held and held + len(text) > limit:
            yield slice(begin, i)
            begin, held = i, 0
        held += len(text) + 1
    if begin < len(texts):
        yield slice(begin, len(texts))
