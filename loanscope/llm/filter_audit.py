"""How filters interact: what each one removes, after which others.

Every filter has a list of the ids that fail it, sorted by part and id.  The
table is cut into ranges of ids, so the lists of a range are short whatever the
size of a part.  Within a range, the lists are merged to the union of every set
of filters: the shorter list looks up its places in the longer one.  A union's
size is all it takes to know what remains after these filters in any order;
sizes are summed over the ranges.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from hashlib import blake2b
from itertools import permutations
from math import factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.slices import text_slices, words_by_chunk
from loanscope.llm.stored import stored
from loanscope.sources import read_table

FILTERS = "ABCDE"
SYMBOLS = b"#$%&*|"
CAPITALS = bytes(range(65, 91))
#: Bytes that continue a code point in UTF-8.
CONTINUED = bytes(range(128, 192))


def text_failures(text: bytes) -> int:
    """Filters that a text fails by itself, as bits: A, short; B, repetitive; C, too many capitals; D, symbols."""
    n_words, distinct = 0, set()
    for words in words_by_chunk(text):
        n_words += len(words)
        distinct.update(words)
    size = lambda gone: len(text) - len(text.translate(None, gone))
    code_points = len(text) - size(CONTINUED)
    return ((n_words < 200) | (100 * len(distinct) < 50 * n_words) << 1 | (100 * size(CAPITALS) > 2 * code_points) << 2
            | (size(SYMBOLS) > 0) << 3)


def document_failures(df: DataFrame, key: str, part: str, text: str = "text", labels: DataFrame | None = None) -> DataFrame:
    """One row per id and part, in ranges of ids and sorted within them: ``part``, ``failed`` (bits of the filters that
    the document fails), ``good`` and ``toxic``.

    Filter E fails a text that a smaller id has too.  Null texts count as empty and null parts as the empty part; rows
    without an id are left out.  A repeated row changes nothing; an id with several texts fails what any of them fails,
    but passes E if one of them is new.  ``labels`` has the same key, and 1 in ``quality`` or ``toxic`` where that holds.
    """
    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 2):
            texts = [x.as_py() or b"" for x in batch.column(2).cast(pa.binary())]
            digests = [blake2b(x, digest_size=16).digest() for x in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(map(text_failures, texts), pa.int32()), pa.array(digests, pa.binary())],
                                             ["id", "part", "failed", "digest"])

    rows = df.filter(F.col(key).isNotNull()).select(F.col(key).alias("id"), F.coalesce(part, F.lit("")).alias("part"), F.col(text).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    found = stored(rows.mapInArrow(judge, f"id {kind}, part string, failed int, digest binary"), "failures")
    # Only the first id of a text passes E, so it is enough to mark that one: copies are never gathered.
    marks = found.select("id", "part", "failed").unionByName(
        found.groupBy("digest").agg(F.min("id").alias("id")).select("id", F.lit(True).alias("first")), allowMissingColumns=True)
    if labels is not None:
        marks = marks.unionByName(labels.select(F.col(key).alias("id"), (F.col("quality") == 1).alias("good"), (F.col("toxic") == 1).alias("toxic")),
                                  allowMissingColumns=True)
    marked = lambda name: F.coalesce(F.bool_or(name), F.lit(False)) if name in marks.columns else F.lit(False)
    each = stored(marks, "marks").repartitionByRange("id").groupBy("id").agg(
        F.collect_set("part").alias("parts"), F.bit_or("failed").alias("failed"), marked("first").alias("first"),
        marked("good").alias("good"), marked("toxic").alias("toxic"))
    copied = F.when(F.col("first"), 0).otherwise(1 << FILTERS.index("E"))
    return each.sortWithinPartitions("id").select(
        F.explode("parts").alias("part"), F.col("failed").bitwiseOR(copied).alias("failed"), "good", "toxic")


def merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """The union of two sorted lists; the shorter one looks up its places in the longer one."""
    few, many = sorted((one, other), key=len)
    if not len(few):
        return many
    at = np.searchsorted(many, few)
    new = many[np.minimum(at, len(many) - 1)] != few
    return np.insert(many, at[new], few[new])


def union_sizes(failures: DataFrame) -> DataFrame:
    """Per ``part``, arrays over all sets of filters (as bits): ``failed``, the documents that fail at least one of them,
    and the ``good`` and ``toxic`` ones among these.  The empty set holds the number of all documents instead."""
    sets = range(1 << len(FILTERS))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:  # a range of ids
            names = batch.column(0).dictionary_encode()
            parts, n_parts = names.indices.to_numpy(), len(names.dictionary)
            order = np.argsort(parts, kind="stable")
            parts, failed, good, toxic = parts[order], *(batch.column(i).to_numpy(zero_copy_only=False)[order] for i in (1, 2, 3))
            lists = [np.flatnonzero(failed >> i & 1) for i in range(len(FILTERS))]
            unions = [np.empty(0, np.int64)]
            for chosen in sets[1:]:
                last = chosen.bit_length() - 1
                unions.append(merged(unions[chosen ^ 1 << last], lists[last]))
            unions[0] = np.arange(len(parts))
            sizes = [np.concatenate([np.bincount(parts[x[of[x]]], minlength=n_parts) for x in unions])
                     for of in (np.ones(len(parts), bool), good, toxic)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.tile(names.dictionary.to_numpy(zero_copy_only=False), len(unions)), pa.string()),
                 pa.array(np.repeat(np.arange(len(unions), dtype=np.int32), n_parts)), *map(pa.array, sizes)],
                ["part", "filters", "failed", "good", "toxic"])

    sizes = failures.mapInArrow(count, "part string, filters int, failed bigint, good bigint, toxic bigint")
    summed = lambda name: F.array(*[F.sum(F.when(F.col("filters") == x, F.col(name)).otherwise(0)) for x in sets]).alias(name)
    return sizes.groupBy("part").agg(*map(summed, ("failed", "good", "toxic")))


def filter_interactions(sizes: DataFrame) -> DataFrame:
    """What every filter removes at its place in every order, one row per part, ``filter_order`` and ``step``.

    Documents of the part: ``kept`` after the step, ``removed`` by it, ``redundant`` (failing its filter, but removed
    before), ``unique_fails`` (failing its filter alone), and the labelled ``good_lost`` and ``toxic_lost`` among those
    removed.  ``shapley`` is what the filter removes summed over all orders: its fair share of the work.
    """
    steps = [{"filter_order": "".join(order), "step": i + 1, "own": FILTERS.index(order[i]), "before": sum(1 << FILTERS.index(x) for x in order[:i])}
             for order in permutations(FILTERS) for i in range(len(order))]
    everything, last = (1 << len(FILTERS)) - 1, len(FILTERS) - 1
    size = lambda name, chosen: F.when(chosen == 0, 0).otherwise(F.get(name, chosen))

    def share(own: int) -> Column:
        others = [x for x in range(everything + 1) if not x >> own & 1]
        return sum(factorial(x.bit_count()) * factorial(last - x.bit_count())
                   * (F.get("failed", F.lit(x | 1 << own)) - (F.get("failed", F.lit(x)) if x else 0)) for x in others)

    rows = sizes.withColumn("shares", F.array(*map(share, range(len(FILTERS))))).select(
        "*", F.inline(F.from_json(F.lit(json.dumps(steps)), "array<struct<filter_order:string,step:int,own:int,before:int>>")))
    own, before = F.expr("shiftleft(1, own)"), F.col("before")
    after = before.bitwiseOR(own)
    lost = lambda name: size(name, after) - size(name, before)
    return rows.select(
        "part", "filter_order", "step", (F.get("failed", F.lit(0)) - size("failed", after)).alias("kept"), lost("failed").alias("removed"),
        (size("failed", own) - lost("failed")).alias("redundant"),
        (F.get("failed", F.lit(everything)) - size("failed", own.bitwiseXOR(F.lit(everything)))).alias("unique_fails"),
        lost("good").alias("good_lost"), lost("toxic").alias("toxic_lost"), F.get("shares", F.col("own")).alias("shapley"))


def source_filter_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The five filters on all documents, audited for every source."""
    failures = document_failures(read_table(spark, folder, "documents"), "doc_id", "source", labels=read_table(spark, folder, "labels"))
    return filter_interactions(union_sizes(failures))
