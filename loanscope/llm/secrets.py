"""Secrets in texts: by known forms, and by what a compressor can't foresee.

Assignments, access keys and long hex strings are found by pattern.  Other
strings in a sensitive context, such as after ``Authorization: Bearer``, are
measured: how many bytes does the string add to the compressed text around it,
when the compressor already knows the identifiers of the whole table?  Names,
paths and words cost few bytes, random strings nearly all of theirs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Callable, Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.slices import text_slices
from loanscope.sources import read_table

#: Forms of known secrets.  An assigned value has 6 characters or more, an access key 20.
ASSIGNMENT = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I)
ACCESS_KEY = re.compile("AKIA[A-Z0-9]{16,}")
HEX_STRING = re.compile("[0-9a-f]{24,}")
#: Kinds of spans, in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")

#: Words that announce a secret, and the characters after them in which it may start.
SENSITIVE = re.compile("passw|pwd|secret|token|api_?key|auth|bearer|credential|private|signature", re.A | re.I)
REACH = 48
LEAST_CHARS = 12
CANDIDATE = re.compile(r"[A-Za-z0-9+/_.~-]{%d,}={0,2}" % LEAST_CHARS)
#: Characters before and after a candidate that the compressor sees with it.
CONTEXT = 160
#: Compressed bytes a character from which a candidate is reported: random strings need about 1, names and paths 0.7 or less.
NOVELTY = 0.85

IDENTIFIER = re.compile("[A-Z]?[a-z]{3,15}")
#: An identifier is known if it comes after at least this many different ones; the dictionary takes the most frequent.
LEAST_CONTEXTS = 3
DICTIONARY_WORDS = 8192


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the secrets with a known form."""
    spans = [(x.start(), 0, x.end()) for x in ASSIGNMENT.finditer(text) if len(x[1]) >= 6]
    spans += [(x.start(), 1, x.end()) for x in ACCESS_KEY.finditer(text)]
    return sorted(spans + [(x.start(), 2, x.end()) for x in HEX_STRING.finditer(text)])


def candidates(text: str) -> Iterator[tuple[int, int]]:
    """Start and end of the long unbroken strings that start shortly after a sensitive word, each once."""
    done = 0
    for word in SENSITIVE.finditer(text):
        at, end = max(done, word.end()), word.end() + REACH
        while at < end and (found := CANDIDATE.search(text, at, end + LEAST_CHARS - 1)):
            at = done = CANDIDATE.match(text, found.start()).end()
            yield found.start(), done


def compressor(identifiers: list[str]) -> Callable[[str], int]:
    """Compressed size of a text for someone who knows the ``identifiers``, the most frequent first."""
    known = " ".join(["password token secret", *identifiers][::-1]).encode()  # recent bytes are the cheapest to refer to
    primed = zstandard.ZstdCompressionDict(known, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    primed.precompute_compress(level=3)
    compress = zstandard.ZstdCompressor(dict_data=primed, write_content_size=False, write_dict_id=False).compress
    return lambda text: len(compress(text.encode()))


def novel_spans(text: str, known: list[tuple[int, int, int]], size: Callable[[str], int]) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the candidates outside the ``known`` spans that hardly compress."""
    starts, reached, found = [x[0] for x in known], list(accumulate((x[2] for x in known), max)), []
    for start, end in candidates(text):
        earlier = bisect_left(starts, end)
        if earlier and reached[earlier - 1] > start:
            continue
        before, after = text[max(start - CONTEXT, 0):start], text[end:end + CONTEXT]
        if size(before + text[start:end] + after) - size(before + after) >= NOVELTY * (end - start):
            found.append((start, 3, end))
    return found


def frequent_identifiers(df: DataFrame, text: str = "text") -> list[str]:
    """The identifiers near sensitive words in all texts, those in most contexts first; at most ``DICTIONARY_WORDS``.

    An identifier counts once for each different one before it.  So part of a secret stays unknown, even if
    thousands of copies of its text are in the table.
    """
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, 0):
            found: set[tuple[str, str]] = set()
            for value in batch.column(0):
                value, done = value.as_py() or "", 0
                for word in SENSITIVE.finditer(value):
                    end = word.end() + CONTEXT
                    near = IDENTIFIER.findall(value, max(done, word.start() - CONTEXT), end)
                    found.update(zip(near[1:], near))
                    done = end
            columns = list(zip(*found)) or [(), ()]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in columns], ["identifier", "before"])

    seen = df.select(F.col(text).alias("text")).mapInArrow(pairs, "identifier string, before string")
    often = seen.distinct().groupBy("identifier").count().filter(F.col("count") >= LEAST_CONTEXTS)
    return [x[0] for x in often.orderBy(F.desc("count"), "identifier").limit(DICTIONARY_WORDS).collect()]


def find_secrets(df: DataFrame, key: str, text: str = "text", identifiers: list[str] | None = None) -> DataFrame:
    """One row per input row: ``key`` and ``spans``, an array of (start, end, kind) by start and kind.

    Places are code points, ends exclusive.  Kinds are ``assign``, ``access`` and ``hex`` for known forms, and ``novel``
    for other strings near sensitive words that hardly compress.  ``identifiers`` are those that the compressor knows;
    by default those of ``df`` itself.  Null and empty texts have no spans, repeated rows the same ones.
    """
    words = frequent_identifiers(df, text) if identifiers is None else identifiers
    kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("kind", pa.string())]))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = compressor(words)
        for batch in text_slices(batches):
            rows = []
            for value in batch.column(1):
                value = value.as_py() or ""
                known = known_spans(value)
                spans = sorted(known + novel_spans(value, known, size))
                rows.append([{"start": start, "end": end, "kind": KINDS[kind]} for start, kind, end in spans])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, kind)], ["row", "spans"])

    rows = df.select(F.col(key).alias("row"), F.col(text).alias("text"))
    own = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(search, f"row {own}, spans array<struct<start:bigint,end:bigint,kind:string>>").withColumnRenamed("row", key)


def span_digests(found: DataFrame, key: str) -> DataFrame:
    """Per text: the number of secrets of each known form, their digest, and all spans as ``kind:start:end``."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    known = F.filter("spans", lambda x: x["kind"] != "novel")
    number = lambda kind: F.size(F.filter("spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select(key, *map(number, KINDS[:3]), F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """The secrets of every document."""
    return span_digests(find_secrets(read_table(spark, folder, "documents"), "doc_id"), "doc_id")
