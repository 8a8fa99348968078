"""Vectorised text kernels used inside Arrow batches.

A column of texts becomes one byte buffer with row offsets, so hashing words,
shingles or byte windows costs a few numpy passes instead of a Python step per
word. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; temporary arrays take about 40 times this.
BLOCK_BYTES = 2 << 20
#: White space that separates words: space, and tab to carriage return.
WORD_BREAKS = bytes([0x20, *range(0x09, 0x0E)])
BASE = 0x9E3779B97F4A7C15 | 1
WORD_STEP = 0xC2B2AE3D27D4EB4F
MASK = (1 << 64) - 1


def byte_rows(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes of all rows, offsets of the rows) of a string or binary column."""
    column = column.cast(pa.large_binary() if pa.types.is_binary(column.type) else pa.large_string())
    if column.null_count:
        column = column.fill_null(b"" if pa.types.is_large_binary(column.type) else "")
    _, offsets, data = column.buffers()
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    body = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return body[at[0] : at[-1]], at - at[0]


def row_blocks(offsets: np.ndarray, most: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of rows that hold at most ``most`` bytes, or one longer row."""
    first, rows = 0, len(offsets) - 1
    while first < rows:
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + most, "right")) - 1)
        yield first, min(last, rows)
        first = min(last, rows)


def powers(base: int, n: int) -> np.ndarray:
    out = np.full(max(n, 1), base & MASK, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the information of every bit over all 64 (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


class WordHasher:
    """64-bit hashes of the words of many rows, A-Z read as a-z.

    A word's hash is a polynomial in its bytes; prefix sums give all words of
    a block at once. ``breaks`` are the bytes that separate words. With
    ``stem``, only that many first bytes of a word count.
    """

    def __init__(self, breaks: bytes = WORD_BREAKS, stem: int | None = None):
        self.stem = stem
        rng = np.random.default_rng(20)
        self.symbol = rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
        self.symbol[65:91] = self.symbol[97:123]
        self.is_break = np.zeros(256, bool)
        self.is_break[np.frombuffer(breaks, np.uint8)] = True
        self.up = self.down = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if len(self.up) < n:
            self.up, self.down = powers(BASE, n), powers(pow(BASE, -1, 1 << 64), n)

    def _block(self, body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        self._grow(len(body) + 1)
        total = np.zeros(len(body) + 1, np.uint64)
        np.cumsum(self.symbol[body] * self.up[: len(body)], out=total[1:])
        raw = (total[ends] - total[starts]) * self.down[starts]
        return mix(raw + (ends - starts).astype(np.uint64) * np.uint64(WORD_STEP))

    def bounds(self, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First byte, and byte after the last, of every word."""
        broken = self.is_break[body]
        before = np.ones(len(body), bool)
        before[1:] = broken[:-1]
        inner = offsets[:-1][offsets[:-1] < len(body)]
        before[inner] = True
        after = np.ones(len(body), bool)
        after[:-1] = broken[1:]
        after[inner[inner > 0] - 1] = True
        return np.flatnonzero(before & ~broken), np.flatnonzero(after & ~broken) + 1

    def words(self, body: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(hash of every word in order, offsets of the rows in that array)."""
        starts, ends = self.bounds(body, offsets)
        return self.hashes(body, starts, ends), np.searchsorted(starts, offsets)

    def hashes(self, body: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        if self.stem:
            ends = np.minimum(ends, starts + self.stem)
        out = np.empty(len(starts), np.uint64)
        i = 0
        while i < len(starts):  # a long row is hashed in blocks that end between words
            j = max(i + 1, int(np.searchsorted(ends, starts[i] + 2 * BLOCK_BYTES, "right")))
            a, b = starts[i], ends[j - 1]
            out[i:j] = self._block(body[a:b], starts[i:j] - a, ends[i:j] - a)
            i = j
        return out


def shingles(words: np.ndarray, offsets: np.ndarray, size: int) -> list[np.ndarray]:
    """The distinct hashed runs of ``size`` words of every row, sorted.

    A row with fewer words has its whole sequence as one run; a row without
    words has none.
    """
    n = len(words)
    padded = np.concatenate([words, np.zeros(size, np.uint64)])
    step, rolled = 1, np.zeros(n, np.uint64)
    for j in range(size):
        rolled += padded[j : j + n] * np.uint64(step)
        step = step * WORD_STEP & MASK
    rolled = mix(rolled)
    out = []
    for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
        if b - a >= size:
            out.append(np.unique(rolled[a : b - size + 1]))
        elif b > a:
            value, step = b - a, 1
            for w in words[a:b].tolist():
                value, step = (value + w * step) & MASK, step * WORD_STEP & MASK
            out.append(mix(np.array([value], np.uint64)))
        else:
            out.append(np.zeros(0, np.uint64))
    return out


def list_column(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    """An Arrow list column of numpy arrays."""
    offsets = np.zeros(len(parts) + 1, np.int32)
    np.cumsum([len(p) for p in parts], out=offsets[1:])
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64) if values.dtype == np.uint64 else values, kind))
