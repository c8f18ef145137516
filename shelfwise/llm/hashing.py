"""Hashes of words and word runs of many texts at once, as arrays.

A word's hash is a polynomial over its UTF-8 bytes modulo 2^64, taken from running sums, then
scrambled. Runs of words are hashed the same way over the word hashes. No step loops over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Odd multipliers and their inverses modulo 2^64.
_BYTE, _WORD = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """1, base, base^2, ... modulo 2^64, at least ``n`` of them; kept per worker process."""
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        size = max(n, 1 << 16)
        step = np.full(size, base, np.uint64)
        step[0] = 1
        have = _POWERS[base] = np.multiply.accumulate(step)
    return have[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x = x * np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _runs(values: np.ndarray, base: int, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Scrambled polynomial hashes of ``values[start:end]`` for each pair of bounds."""
    n = len(values)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum(values * _powers(base, n), out=total[1:])
    back = _powers(pow(base, -1, 1 << 64), n + 1)
    length = (ends - starts).astype(np.uint64)
    return mix((total[ends] - total[starts]) * back[starts] + length * np.uint64(0xA0761D6478BD642F))


def run_hashes(words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the word runs ``words[start:end]``."""
    return _runs(words, _WORD, starts, ends)


class Texts:
    """Some texts as one array of word hashes; ``bounds[i]:bounds[i + 1]`` are text i's words."""

    def __init__(self, column: pa.Array, lower: bool = False):
        offsets = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, column.offset * 4).astype(np.int64)
        data = column.buffers()[2]
        begin, end = int(offsets[0]), int(offsets[-1])
        raw = np.frombuffer(data, np.uint8, end - begin, begin) if end > begin else np.zeros(0, np.uint8)
        if lower:
            raw = raw + 32 * ((raw >= 65) & (raw <= 90)).astype(np.uint8)
        cuts = offsets - begin
        word = (raw != 32) & ((raw < 9) | (raw > 13))
        first, last = word.copy(), word.copy()
        first[1:] &= ~word[:-1]
        last[:-1] &= ~word[1:]
        # Texts lie side by side: words also begin and end at their bounds.
        inner = cuts[(cuts > 0) & (cuts < len(raw))]
        first[inner] = word[inner]
        last[inner - 1] = word[inner - 1]
        self.starts, self.ends = np.flatnonzero(first), np.flatnonzero(last) + 1
        self.words = _runs(raw.astype(np.uint64) + np.uint64(1), _BYTE, self.starts, self.ends)
        self.bounds = np.searchsorted(self.starts, cuts)
        self.raw, self.cuts = raw, cuts

    def __len__(self) -> int:
        return len(self.cuts) - 1


def slices(batch: pa.RecordBatch, column: int, limit: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Parts of a batch whose texts have about ``limit`` bytes together; a longer text is a part alone."""
    offsets = np.frombuffer(batch.column(column).buffers()[1], np.int32, batch.num_rows + 1, batch.column(column).offset * 4)
    at = 0
    while at < batch.num_rows:
        stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, side="right")) - 1)
        yield batch.slice(at, stop - at)
        at = stop
