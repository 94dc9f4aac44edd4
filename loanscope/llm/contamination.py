"""Benchmark decontamination by q-gram filtering and banded alignment.

A copy of a benchmark item with at most ``e`` edits shares at least
``m + 1 - q - q * e`` of its ``m + 1 - q`` character q-grams with the document,
and they lie on neighbouring diagonals.  Shared q-grams are counted in
overlapping diagonal bands; only bands that reach the bound are aligned.
The filter loses no copy within the budget.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from loanscope.llm.shingles import by_size
from loanscope.sources import read_table

Q = 8
#: Edits allowed, as a share of an item's characters.
EDIT_SHARE = 0.1
#: Characters of benchmark text that travel with the tasks at once; more items are searched for in further passes.
BLOCK_CHARS = 8_000_000
#: Characters of a document searched at once.
WINDOW = 1 << 20
MARKS = 22


def plain(text: str | None) -> str:
    """Lower case, with single spaces between words."""
    return " ".join((text or "").lower().split())


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)


def q_grams(text: np.ndarray) -> np.ndarray:
    """A hash of the ``Q`` characters from each place on."""
    x = text.astype(np.uint64)
    for step in (1, 2, 4):
        x = x[:-step] * np.uint64(0x9E3779B97F4A7C15) + (x[step:] ^ (x[step:] >> np.uint64(29)))
        if not len(x):
            break
    return x


class Items:
    """An index from q-grams to places in benchmark items."""

    def __init__(self, rows: list[tuple]) -> None:
        texts = [(key, plain(text)) for key, text in rows]
        short = [(key, text) for key, text in texts if 0 < len(text) < Q]
        texts = [(key, code_points(text)) for key, text in texts if len(text) >= Q]
        self.keys, self.texts = [k for k, _ in texts + short], [t for _, t in texts]
        # Items too short for a q-gram have no edits to spend: they are found as they are.
        self.short = ahocorasick.Automaton()
        for item, (_, text) in enumerate(short, len(texts)):
            self.short.add_word(text, (len(text), [*self.short.get(text, (0, []))[1], item]))
        self.short.make_automaton()
        sizes = np.array([len(t) for t in self.texts], np.int64)
        # A budget that leaves at least one q-gram to be shared.
        self.budget = np.minimum((EDIT_SHARE * sizes).astype(np.int64), (sizes - Q) // Q)
        self.bound = sizes + 1 - Q - Q * self.budget
        grams = [q_grams(t) for t in self.texts] or [np.zeros(0, np.uint64)]
        item = np.repeat(np.arange(len(texts)), [len(g) for g in grams] if texts else [])
        place = np.concatenate([np.arange(len(g)) for g in grams])
        grams = np.concatenate(grams)
        order = np.argsort(grams, kind="stable")
        self.grams, first = np.unique(grams[order], return_index=True)
        self.first, self.count = first, np.diff(np.r_[first, len(grams)])
        self.item, self.place = item[order], place[order]
        self.marks = np.zeros(1 << MARKS, bool)
        self.marks[self.grams >> np.uint64(64 - MARKS)] = True
        self.longest = int(sizes.max(initial=0))

    def candidates(self, text: np.ndarray) -> list[tuple[int, int]]:
        """(item, first diagonal of a band) wherever a band reaches its item's bound."""
        grams = q_grams(text)
        at = np.flatnonzero(self.marks[grams >> np.uint64(64 - MARKS)])
        found = np.searchsorted(self.grams, grams[at])
        known = found < len(self.grams)
        known[known] = self.grams[found[known]] == grams[at[known]]
        at, found = at[known], found[known]
        if not len(at):
            return []
        count = self.count[found]
        entry = np.repeat(self.first[found] - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, diagonal = self.item[entry], np.repeat(at, count) - self.place[entry] + self.longest
        width = self.budget[item] + 1  # a copy's q-grams spread over this many diagonals at most
        band = diagonal // width
        bands = len(text) + 2 * self.longest + 2
        keys, hits = np.unique(np.r_[item * bands + band, item * bands + np.maximum(band - 1, 0)], return_counts=True)
        item, band = keys // bands, keys % bands
        good = hits >= self.bound[item]
        order = np.lexsort((-hits[good], item[good]))
        return [(int(i), int(b * (self.budget[i] + 1) - self.longest)) for i, b in zip(item[good][order], band[good][order])]

    def short_items(self, text: str) -> dict[int, int]:
        """End of the first place where each short item stands as whole words."""
        found: dict[int, int] = {}
        for last, (size, items) in self.short.iter(text) if len(self.short) else ():
            before, after = text[max(last - size, 0):last - size + 1], text[last + 1:last + 2]
            if not before.isalnum() and not after.isalnum():
                for item in items:
                    found.setdefault(item, last + 1)
        return found

    def align(self, text: np.ndarray, item: int, diagonal: int, begin: int, end: int) -> tuple[int, int] | None:
        """End and edits of the best copy of an item that starts within a band of two widths, if within the budget.
        Only ``text`` from ``begin`` to ``end`` counts: a copy can't go on in the next document."""
        pattern, budget = self.texts[item], int(self.budget[item])
        width = 2 * (budget + 1) + 2 * budget
        low = diagonal - budget
        padded = np.full(len(pattern) + width, 0xFFFFFFFF, np.uint32)
        a, b = max(low, begin, 0), min(low + len(padded), end, len(text))
        if a >= b:
            return None
        padded[a - low:b - low] = text[a:b]
        # cost[k]: edits of the pattern so far against the text that ends on diagonal low + k.
        steps = np.arange(width)
        cost = np.zeros(width, np.int64)
        for i, character in enumerate(pattern):
            new = cost + (padded[i:i + width] != character)
            new[:-1] = np.minimum(new[:-1], cost[1:] + 1)
            cost = np.minimum.accumulate(new - steps) + steps
            if cost.min() > budget:
                return None
        best = int(cost.argmin())
        return min(low + len(pattern) + best, end), int(cost[best])


def find_items(df: DataFrame, key: str, items: DataFrame, item_key: str, text: str = "text",
               item_text: str = "text") -> DataFrame:
    """One row per document and benchmark item found in it: ``key``, ``item_key``, ``end`` (place in the normalised
    text where the copy ends) and ``edits``.

    Texts are compared in lower case with single spaces.  An item with fewer
    than eight characters must stand in the text exactly, as whole words.
    Null and blank texts hold nothing and match nothing.  The items travel to the documents in blocks of bounded size, so
    documents are never shuffled.  Repeated rows of either table count once.
    """
    spark = df.sparkSession
    items = items.select(F.col(item_key).alias("item"), F.col(item_text).alias("text")).filter("text is not null")
    total = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_CHARS) or 1
    rows = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    kinds = rows.schema["doc"].dataType.simpleString(), items.schema["item"].dataType
    item_type = to_arrow_type(kinds[1])
    result = None
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).distinct().collect()
        shared, name = spark.sparkContext.broadcast([tuple(r) for r in chosen]), uuid4().hex

        def search(batches: Iterator[pa.RecordBatch], shared=shared, name=name) -> Iterator[pa.RecordBatch]:
            own = _index(name, shared.value)
            for batch in by_size(batches, 1):
                found = _search(own, batch.column(1).to_pylist())
                columns = list(zip(*found)) or [()] * 4
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(columns[0], pa.int64())), pa.array([own.keys[i] for i in columns[1]], item_type),
                     pa.array(columns[2], pa.int64()), pa.array(columns[3], pa.int32())], ["doc", "item", "end", "edits"])

        part = rows.mapInArrow(search, f"doc {kinds[0]}, item {kinds[1].simpleString()}, end bigint, edits int")
        result = part if result is None else result.unionByName(part)
    return (result.groupBy("doc", "item").agg(F.min(F.struct("edits", "end")).alias("best"))
            .select(F.col("doc").alias(key), F.col("item").alias(item_key if item_key != key else "item"), "best.end", "best.edits"))


def _search(items: Items, texts: list[str | None]) -> list[tuple[int, int, int, int]]:
    """(row, item, end, edits) of the items found in a few texts, searched as one."""
    texts = [plain(x) for x in texts]
    joined = code_points("\n".join(texts))  # no normalised text holds a line break
    starts = np.cumsum([0, *(len(x) + 1 for x in texts[:-1])])
    found: dict[tuple[int, int], tuple[int, int]] = {}
    if not items.keys:
        return []
    for start in range(0, len(joined), WINDOW):
        window = joined[start:start + WINDOW + 2 * items.longest]
        for item, diagonal in items.candidates(window):
            middle = start + diagonal + items.budget[item] + len(items.texts[item]) // 2
            row = int(np.searchsorted(starts, middle, "right")) - 1
            if found.get((row, item), (0, 1))[1] == 0:
                continue
            begin = int(starts[row]) - start
            copy = items.align(window, item, diagonal, begin, begin + len(texts[row]))
            if copy and copy[1] < found.get((row, item), (0, 1 << 30))[1]:
                found[row, item] = (int(start + copy[0] - starts[row]), copy[1])
    short = [(row, item, end, 0) for row, text in enumerate(texts) for item, end in items.short_items(text).items()]
    return short + [(row, item, end, edits) for (row, item), (end, edits) in found.items()]


_INDEX: dict[str, Items] = {}


def _index(name: str, rows: list[tuple]) -> Items:
    """The index of a block of items; a worker builds it once for all its tasks."""
    if name not in _INDEX:
        _INDEX.clear()
        _INDEX[name] = Items(rows)
    return _INDEX[name]


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every benchmark item found in a document; documents without one don't appear."""
    return find_items(read_table(spark, folder, "documents"), "doc_id", read_table(spark, folder, "benchmark"), "item_id")
