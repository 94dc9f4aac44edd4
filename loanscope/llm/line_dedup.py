"""Line deduplication by range partitioning and a secondary sort.

Lines become digests of their normalised text, sorted by digest, document
(largest first) and position.  A worker streams through its range and sees the
documents of each digest in order, so it decides with a few counters.  A digest
that crosses the border of two ranges is settled by one summary row from each
range.  The outcome is a compressed bitmap of kept lines per document; texts
are not moved until someone applies the bitmaps.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.slices import text_slices
from loanscope.llm.stored import stored
from loanscope.sources import read_table

#: Rows that a range gives back: a dropped line (no digest), a line of a digest that may go on in another range
#: (with digest), or the summary of such a digest (with its number of documents, and the largest as ``doc``).
OUTCOME = "doc {kind}, line int, high bigint, low bigint, n_docs bigint"


def line_digests(df: DataFrame, key: str, text: str = "text", min_chars: int = 20) -> DataFrame:
    """Digest (``high``, ``low``), ``doc`` and ``line`` number of every line that is long enough.

    A line counts without white space at its ends and with A-Z in lower case.
    """
    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            found, rows, lines = [], [], []
            for row, value in enumerate(batch.column(1).cast(pa.binary()).to_pylist()):
                for number, line in enumerate((value or b"").split(b"\n")):
                    line = line.strip().lower()  # bytes: ASCII white space and letters only
                    if len(line) >= min_chars and (line.isascii() or len(line.decode()) >= min_chars):
                        found.append(blake2b(line, digest_size=16).digest())
                        rows.append(row)
                        lines.append(number)
            halves = np.frombuffer(b"".join(found), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [pa.array(halves[:, 0]), pa.array(halves[:, 1]), batch.column(0).take(pa.array(rows, pa.int64())),
                 pa.array(lines, pa.int32())], ["high", "low", "doc", "line"])

    rows = df.select(F.col(key).alias("doc"), F.col(text).alias("text"))
    return rows.mapInArrow(digests, f"high bigint, low bigint, doc {rows.schema['doc'].dataType.simpleString()}, line int")


def _judge_range(batches: Iterator[pa.RecordBatch], min_docs: int) -> Iterator[pa.RecordBatch]:
    """Stream a sorted range and give its outcome rows."""
    digest, seen, top, last_doc, first = None, 0, None, None, True
    held: list[tuple] = []  # lines of the second and later documents, as long as there are too few documents

    def close(ends_range: bool) -> list[tuple]:
        """Rows due when a digest ends: its summary if it touches the range's border, with the lines still open."""
        if first or ends_range:
            return [(*x[:2], *digest, None) for x in held] + [(top, None, *digest, seen)]
        return []

    kind = None
    for batch in batches:
        kind = batch.schema.field(2).type
        high, low, docs, lines = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
        # Digests found once are the bulk; whole blocks of equal digests are handled one by one.
        starts = np.flatnonzero(np.r_[True, (high[1:] != high[:-1]) | (low[1:] != low[:-1])]) if len(high) else []
        out: list[tuple] = []
        for a, b in zip(starts, [*starts[1:], len(high)]):
            own = (int(high[a]), int(low[a]))
            if own != digest:
                if digest is not None:
                    out.extend(close(False))
                    first = False
                digest, seen, top, last_doc, held = own, 0, docs[a], None, []
            for doc, line in zip(docs[a:b].tolist(), lines[a:b].tolist()):
                if doc != last_doc:
                    seen, last_doc = seen + 1, doc
                    if seen == min_docs and not first:
                        out.extend((*x[:2], None, None, None) for x in held)
                        held = []
                if first:
                    out.append((doc, line, *digest, None))
                elif seen >= min_docs:
                    out.append((doc, line, None, None, None))
                elif seen > 1:
                    held.append((doc, line))
        yield _outcome(out, kind)
    if digest is not None:
        yield _outcome(close(True), kind)


def _outcome(rows: list[tuple], kind: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 5
    types = (kind, pa.int32(), pa.int64(), pa.int64(), pa.int64())
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)],
                                      ["doc", "line", "high", "low", "n_docs"])


def keep_bitmaps(df: DataFrame, key: str, text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """``key``, ``n_dropped`` and ``bitmap`` for every document that loses lines.

    A line found in at least ``min_docs`` documents stays only in the one with
    the largest key.  The bitmap is zlib-compressed, one bit a line, 1 for
    kept; lines beyond its end are kept.  Rows that share a key must share
    their text and count as one document.
    """
    lines = stored(line_digests(df, key, text, min_chars), "lines")
    kind = lines.schema["doc"].dataType.simpleString()
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = (lines.repartitionByRange(parts, "high", "low", F.desc("doc"))
              .sortWithinPartitions("high", "low", F.desc("doc"), "line"))
    outcome = stored(ranges.mapInArrow(lambda x: _judge_range(x, min_docs), OUTCOME.format(kind=kind)), "outcome")
    # At most two digests a range are open, so this table stays small whatever the input.
    crossing = (outcome.filter(F.col("n_docs").isNotNull()).groupBy("high", "low")
                .agg(F.sum("n_docs").alias("docs"), F.max("doc").alias("top")).filter(F.col("docs") >= min_docs))
    dropped = (outcome.filter(F.col("n_docs").isNull() & F.col("high").isNull()).select("doc", "line")
               .unionByName(outcome.filter(F.col("n_docs").isNull() & F.col("high").isNotNull())
                            .join(F.broadcast(crossing), ["high", "low"]).filter(F.col("doc") < F.col("top"))
                            .select("doc", "line")))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            maps = []
            for numbers in batch.column(1):
                numbers = np.array(numbers.as_py())
                kept = np.ones(numbers.max() + 1, bool)
                kept[numbers] = False
                maps.append(zlib.compress(np.packbits(np.append(kept, np.ones(-len(kept) % 8, bool))).tobytes()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(maps, pa.binary())], ["doc", "bitmap"])

    return (dropped.groupBy("doc").agg(F.collect_set("line").alias("lines"))
            .mapInArrow(pack, f"doc {kind}, bitmap binary").withColumnRenamed("doc", key))


def apply_bitmaps(df: DataFrame, bitmaps: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``df`` with ``text`` reduced to its kept lines, and ``n_lines`` (before) and ``n_dropped``.

    Every row stays; one that loses all its lines, and a null text, become empty.  Columns of ``df`` that are called
    ``n_lines`` or ``n_dropped`` are replaced.
    """
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, at):
            texts, totals, losses = [], [], []
            for value, packed in zip(batch.column(at).to_pylist(), batch.column(batch.num_columns - 1).to_pylist()):
                lines = (value or "").split("\n")
                totals.append(len(lines))
                if packed is not None:
                    kept = np.unpackbits(np.frombuffer(zlib.decompress(packed), np.uint8)).tolist()
                    lines = [x for i, x in enumerate(lines) if i >= len(kept) or kept[i]]
                texts.append("\n".join(lines))
                losses.append(totals[-1] - len(lines))
            columns = [*batch.columns[:-1], pa.array(totals, pa.int64()), pa.array(losses, pa.int64())]
            columns[at] = pa.array(texts, pa.string())
            yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[:-1], "n_lines", "n_dropped"])

    plain = df.drop("n_lines", "n_dropped", "_bitmap")
    at = plain.columns.index(text)
    joined = plain.join(bitmaps.select(key, F.col("bitmap").alias("_bitmap")).hint("shuffle_hash"), key, "left").select(*plain.columns, "_bitmap")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in plain.schema)
    return joined.mapInArrow(cut, f"{fields}, n_lines bigint, n_dropped bigint")


def deduplicate_lines(df: DataFrame, key: str, text: str = "text", min_chars: int = 20, min_docs: int = 3) -> DataFrame:
    """Find repeated lines and drop them: see ``keep_bitmaps`` and ``apply_bitmaps``."""
    return apply_bitmaps(df, stored(keep_bitmaps(df, key, text, min_chars, min_docs), "bitmaps"), key, text)


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's lines before and after deduplication, with a digest of the text that stays."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return deduplicate_lines(documents, "doc_id").select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))
