"""Sets of hashed word shingles, computed on whole Arrow batches of UTF-8 text."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SPACE = np.zeros(256, bool)
SPACE[[32, *range(9, 14)]] = True
#: Byte values with A-Z in lower case.
FOLDED = np.arange(256, dtype=np.uint64)
FOLDED[65:91] += 32
BASE = np.uint64(0x9E3779B97F4A7C55)
#: Bytes of text taken at a time; a longer text is taken alone.
SLICE_BYTES = 1 << 20


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of a string column, and the offsets of its texts; null counts as empty."""
    column = pa.concat_arrays([column.fill_null("").cast(pa.large_string())])
    _, ends, data = column.buffers()
    ends = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[ends[0]:ends[-1]], ends - ends[0]


def by_size(batches: Iterator[pa.RecordBatch], column: int, size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts hold about ``size`` bytes."""
    for batch in batches:
        ends, start = utf8(batch.column(column))[1], 0
        while start < batch.num_rows:
            stop = max(start + 1, int(np.searchsorted(ends, ends[start] + size, "right")) - 1)
            yield batch.slice(start, stop - start)
            start = stop


def word_hashes(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A hash for each word, and the offsets of each text's words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case.
    """
    if not len(data):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    inner = ~SPACE[data]
    first = inner.copy()
    first[1:] &= ~inner[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    first[begins] = inner[begins]
    starts = np.flatnonzero(first)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(ends), np.int64)
    place = np.arange(len(data)) - starts[np.maximum(np.cumsum(first) - 1, 0)]
    place[~inner] = 0
    powers = np.cumprod(np.full(place.max() + 1, BASE))
    values = np.where(inner, (FOLDED[data] + np.uint64(1)) * powers[place], np.uint64(0))
    return mixed(np.add.reduceat(values, starts)), np.searchsorted(starts, ends)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """For each text its distinct shingles of ``words`` words, as sorted hashes.

    A text with fewer words has one shingle, its whole sequence; one without words has none.
    """
    hashes, ends = word_hashes(*utf8(texts))
    rolled = np.zeros(len(hashes), np.uint64)
    for i in range(words):
        rolled[:len(hashes) - i] = mixed(rolled[:len(hashes) - i] + hashes[i:]) if i < len(hashes) else 0
    sets = []
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= words:
            sets.append(np.unique(rolled[a:b - words + 1]))
        else:
            value = np.zeros(1, np.uint64)
            for h in hashes[a:b]:
                value = mixed(value + h)
            sets.append(mixed(value + np.uint64(b - a)) if b > a else np.zeros(0, np.uint64))
    return sets
