"""Stretches of a text that repeat themselves, found as maximal pairs.

A run is a stretch of words with a smallest period that no neighbouring word
extends.  If its first and second repetition start at ``i`` and ``j``, these two
places agree in all that follows up to the run's end, and their left words
differ: they are a maximal pair whose distance is the period.  So it is enough
to list the maximal pairs that lie close together, and nothing has to be extended.

Equal parts of a text are the intervals of its suffix order in which neighbours
have a long common prefix.  The intervals are joined from the longest prefix to
the shortest.  Each keeps its places in order, in classes by their left words:
when two intervals join, only neighbouring places of different classes are a pair.

Only windows that come back nearby can be part of a run, so the tree is built
over these; most texts have none.  All texts of a slice share one tree.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.slices import text_slices, words_by_chunk

MIN_LENGTH = 6
MIN_REPEATS = 4


def repetitive_stretches(words: np.ndarray, owners: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches in which every window of ``size`` words has an equal one.

    ``owners`` numbers the text of each word.  Windows are compared by hash: a clash only keeps a stretch too many.
    """
    count_ = max(0, len(words) - size + 1)
    windows, factor = np.zeros(count_, np.uint64), np.uint64(0x9E3779B97F4A7C15)
    for i in range(size):
        windows = (windows ^ words[i:i + count_].astype(np.uint64)) * factor
        windows ^= windows >> np.uint64(29)
    at = np.flatnonzero(owners[:count_] == owners[size - 1:])
    blocks, before = owners[at], -1
    while len(at) != before:
        before = len(at)
        keys = (windows[at] ^ blocks.astype(np.uint64)) * factor
        order = np.argsort(keys)
        same = keys[order[1:]] == keys[order[:-1]]
        again = np.zeros(len(at), bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        at, blocks = at[again], blocks[again]
        border = np.ones(len(at), bool)
        border[1:] = (np.diff(at) != 1) | (np.diff(blocks) != 0)
        blocks = np.cumsum(border)
    last = np.ones(len(at), bool)
    last[:-1] = border[1:]
    return at[border], at[last] + size


def suffix_order(words: np.ndarray) -> np.ndarray:
    """Places in the order of the texts that start there, by doubling the compared length."""
    _, ranks = np.unique(words, return_inverse=True)
    size, n = 1, len(words)
    while True:
        following = np.zeros(n, np.int64)
        following[:n - size] = ranks[size:] + 1
        keys = ranks * (n + 1) + following
        order = np.argsort(keys)
        keys = keys[order]
        ranks[order] = np.cumsum(np.concatenate([[False], keys[1:] != keys[:-1]]))
        if ranks[order[-1]] == n - 1:
            return order
        size *= 2


def common_prefixes(words: list[int], order: list[int]) -> list[int]:
    """Words that each place shares with the next one in suffix order.  ``words`` ends with a word found nowhere else."""
    following = [-1] * len(order)
    for i, j in zip(order, order[1:]):
        following[i] = j
    shared, at = [0] * len(order), 0
    for i, j in enumerate(following):
        if j < 0:
            at = 0
            continue
        while words[i + at] == words[j + at]:
            at += 1
        shared[i] = at
        at -= at > 0
    return [shared[i] for i in order]


def find_runs(words: np.ndarray, least: int, repeats: int, size: int) -> dict[tuple[int, int], int]:
    """Period of every run by start and length, of at least ``least`` words and ``repeats`` periods.

    ``words`` starts and ends with a word found nowhere else.  A pair's common prefix has ``size`` words or more.
    """
    order = suffix_order(words).tolist()
    words = words.tolist()
    runs: dict[tuple[int, int], int] = {}
    inner: list[tuple[int, list[int]]] = []  # intervals that still grow: common prefix, places

    def join(few: list[int], many: list[int], shared: int) -> list[int]:
        if len(few) > len(many):
            few, many = many, few
        reach = shared // (repeats - 1)
        for place in few:
            at, left = bisect_left(many, place), words[place - 1]
            for other in many[max(at - 1, 0):at + 1]:
                period = abs(other - place)
                if period <= reach and period + shared >= least and words[other - 1] != left:
                    run = min(place, other), period + shared
                    runs[run] = min(period, runs.get(run, period))
        if len(few) > 8:
            return sorted(many + few)
        for place in few:
            insort(many, place)
        return many

    for place, shared in zip(order, common_prefixes(words, order)):
        places = [place]
        while inner and inner[-1][0] >= shared:
            above, others = inner.pop()
            places = join(places, others, above)
        if shared >= size:
            inner.append((shared, places))
    return runs


def runs_of_texts(texts: list[np.ndarray], least: int = MIN_LENGTH, repeats: int = MIN_REPEATS) -> np.ndarray:
    """Rows of (text, start, length, period), in this order, for all runs of texts given as numbers of words."""
    # Every window of this size inside a run has an equal one a period before or after it.
    size = min(max(least, repeats * period) - 2 * period + 1 for period in range(1, least + 1))
    words = np.concatenate([*texts, np.empty(0, np.int64)])
    sizes = np.array([len(x) for x in texts], np.int64)
    owners, first = np.repeat(np.arange(len(texts)), sizes), np.cumsum(sizes) - sizes
    starts, ends = repetitive_stretches(words, owners, size)
    if not len(starts):
        return np.empty((0, 4), np.int64)
    # One word of its own stands before, between and after the stretches.
    lengths = ends - starts
    offsets = np.cumsum(lengths + 1) - lengths
    joined = -np.arange(1, lengths.sum() + len(starts) + 2)
    within = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    joined[within + np.repeat(offsets, lengths)] = words[within + np.repeat(starts, lengths)]
    found = np.array([(*run, period) for run, period in find_runs(joined, least, repeats, size).items()], np.int64).reshape(-1, 3)
    stretch = np.searchsorted(offsets, found[:, 0], "right") - 1
    places = found[:, 0] - offsets[stretch] + starts[stretch]
    owner = owners[places]
    rows = np.column_stack([owner, places - first[owner], found[:, 1:]])
    return rows[np.lexsort(rows.T[::-1])]


def _collapse(words: np.ndarray, runs: np.ndarray, names: list[bytes]) -> bytes:
    """The text without the repetitions: of each run only the first period stays."""
    change = np.zeros(len(words) + 1, np.int32)
    np.add.at(change, runs[:, 1] + runs[:, 3], 1)
    np.add.at(change, runs[:, 1] + runs[:, 2], -1)
    kept = words[np.cumsum(change[:-1]) == 0] if len(runs) else words
    step = 1 << 18
    return b" ".join(b" ".join(map(names.__getitem__, kept[i:i + step].tolist())) for i in range(0, len(kept), step))


def periodic_runs(df: DataFrame, key: str, text: str = "text", least: int = MIN_LENGTH, repeats: int = MIN_REPEATS) -> DataFrame:
    """One row per input row: ``key``, ``runs`` and ``collapsed``.

    ``runs`` holds (start, length, period) of every run of at least ``least`` words and ``repeats`` (two or more) periods,
    by start and period; words are parted by ASCII white space and numbered from 0.  ``collapsed`` is the text without
    the words that come after the first period of a run, joined by single spaces.  Null and empty texts have no runs
    and collapse to an empty text.  Repeated rows each give their own; other columns are not looked at.
    """
    if repeats < 2 or least < 2:
        raise ValueError("a run has at least two words and two periods")
    kind = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            known: defaultdict[bytes, int] = defaultdict(count().__next__)
            texts = []
            for value in batch.column(1).cast(pa.binary()):
                parts = [np.fromiter(map(known.__getitem__, x), np.int64, len(x)) for x in words_by_chunk(value.as_py() or b"")]
                texts.append(np.concatenate([*parts, np.empty(0, np.int64)]))
            runs, names = runs_of_texts(texts, least, repeats), list(known)
            borders = np.searchsorted(runs[:, 0], np.arange(len(texts) + 1))
            collapsed = [_collapse(x, runs[a:b], names) for x, a, b in zip(texts, borders, borders[1:])]
            items = pa.StructArray.from_arrays([pa.array(runs[:, i]) for i in (1, 2, 3)], fields=list(kind))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(pa.array(borders, pa.int32()), items), pa.array(collapsed, pa.binary()).cast(pa.string())],
                ["row", "runs", "collapsed"])

    rows = df.select(F.col(key).alias("row"), F.col(text).alias("text"))
    own = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(search, f"row {own}, runs array<struct<start:bigint,length:bigint,period:bigint>>, collapsed string"
                           ).withColumnRenamed("row", key)


def run_digests(found: DataFrame, key: str) -> DataFrame:
    """Per text: the number of runs, the one with most repetitions (ties: the first, then the shorter period), and digests
    of all runs and of the collapsed text."""
    longer = lambda a, b: a["length"] * b["period"] > b["length"] * a["period"]
    top = F.aggregate("runs", F.get("runs", F.lit(0)), lambda best, x: F.when(longer(x, best), x).otherwise(best))
    listed = F.array_join(F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"])), "\n")
    listed = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    return found.withColumn("top", top).select(
        key, F.size("runs").cast("long").alias("n_runs"), "top.start", "top.length", "top.period",
        F.expr("1000 * top.length div top.period").alias("exponent_milli"),
        F.sha2(listed.cast("binary"), 256).alias("runs_sha256"), F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
