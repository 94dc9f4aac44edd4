"""Small pieces of Arrow batches and texts, so that few texts are Python objects at a time."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: ASCII white space; everything between it is a word.
SPACE = re.compile(rb"[ \t-\r]")


def text_slices(batches: Iterator[pa.RecordBatch], column: int = 1, rows: int = 256, size: int = 1 << 22) -> Iterator[pa.RecordBatch]:
    """Slices of at most ``rows`` rows and about ``size`` bytes (or items, in a column of lists) in ``column``; a longer
    text comes alone."""
    for batch in batches:
        length = pc.list_value_length if pa.types.is_list(batch.schema.types[column]) else pc.binary_length
        ends = np.cumsum(length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False).astype(np.int64))
        start, done = 0, 0
        while start < batch.num_rows:
            stop = min(start + rows, max(start + 1, int(np.searchsorted(ends, done + size, "right"))), batch.num_rows)
            yield batch.slice(start, stop - start)
            start, done = stop, ends[stop - 1]


def words_by_chunk(text: bytes, size: int = 1 << 20) -> Iterator[list[bytes]]:
    """The words of a text of any length, in lists of about ``size`` bytes."""
    start = 0
    while start < len(text):
        border = SPACE.search(text, start + size)
        end = border.start() if border else len(text)
        yield text[start:end].split()
        start = end
