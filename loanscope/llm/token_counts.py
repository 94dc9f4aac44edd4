"""Token counts with a cache keyed by digests.

A count depends on the text and on the tokenizer alone.  Texts are joined by
the digest of their normalised content with counts stored for this tokenizer
version; only distinct texts without a stored count are encoded, and their
counts are appended to the cache.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.bpe import tokenizer_file
from loanscope.llm.slices import text_slices
from loanscope.llm.stored import stored
from loanscope.sources import read_table
from loanscope.storage import job_folder

CACHE_SCHEMA = "digest binary, n_tokens bigint, tokenizer string"


@lru_cache(2)
def _counter(kind: str, content: bytes):
    """A function from texts to token counts."""
    if kind == ".json":
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks already use every core
        own = Tokenizer.from_str(content.decode())
        own.no_truncation()
        own.no_padding()
        return lambda texts: [len(x.ids) for x in own.encode_batch_fast(texts, add_special_tokens=False)]
    from sentencepiece import SentencePieceProcessor

    own = SentencePieceProcessor(model_proto=content)
    return lambda texts: [len(x) for x in own.encode(texts, num_threads=1)]


def normalised(text: Column, kind: str, content: bytes) -> Column:
    """Texts that must have equal counts under the tokenizer become equal: null is empty, and where the tokenizer
    itself turns runs of white space into one space, so does this."""
    text = F.coalesce(text, F.lit(""))
    if kind == ".json":
        rules = (json.loads(content).get("normalizer") or {})
        rules = rules.get("normalizers", [rules])
        if any(r.get("pattern") == {"Regex": r"\s+"} and r.get("content") == " " for r in rules):
            return F.regexp_replace(text, r"[ \t\n\r\f]{2,}|[\t\n\r\f]", " ")
    return text


def count_tokens(df: DataFrame, key: str, tokenizer: str, cache: str, text: str = "text") -> DataFrame:
    """One row per input row: ``key``, ``n_bytes`` (UTF-8) and ``n_tokens``.

    ``tokenizer`` is the path of a ``.json`` or ``.model`` file, ``cache`` a
    folder that further runs may use again.  Null texts count as empty.
    Repeated rows and keys keep their rows.  An append that is interrupted
    leaves the cache as it was.
    """
    spark, kind = df.sparkSession, os.path.splitext(tokenizer)[1]
    with open(tokenizer, "rb") as file:
        content = file.read()
    version = hashlib.sha256(content).hexdigest()
    plain = normalised(F.col("text"), kind, content)
    rows = (df.select(F.col(key).alias("row"), F.coalesce(F.col(text), F.lit("")).alias("text"))
            .select("row", "text", F.unhex(F.sha2(plain.cast("binary"), 256)).alias("digest")))
    digests = stored(rows.select("row", F.octet_length("text").cast("long").alias("n_bytes"), "digest"), "digests")
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").partitionBy("tokenizer").parquet(cache)

    def known() -> DataFrame:
        counts = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("tokenizer") == version)
        return counts.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    # One row stands for each missing digest; texts move once, beside these row keys.
    missing = (digests.join(known(), "digest", "left_anti").groupBy("digest").agg(F.min("row").alias("row")))
    missing = stored(missing, "missing")
    shared = spark.sparkContext.broadcast(content)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = _counter(kind, shared.value)
        for batch in text_slices(batches):
            counts = pa.array(own(batch.column(1).to_pylist()), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), counts], ["digest", "n_tokens"])

    texts = rows.join(missing.hint("shuffle_hash"), ["row", "digest"], "left_semi").select("digest", "text")
    (texts.mapInArrow(count, "digest binary, n_tokens bigint").withColumn("tokenizer", F.lit(version))
     .write.mode("append").partitionBy("tokenizer").parquet(cache))
    return (digests.join(known(), "digest", "left")
            .select(F.col("row").alias(key), "n_bytes", "n_tokens"))


def document_token_counts(spark: SparkSession, folder: str, context: int = 2048, cache: str | None = None) -> DataFrame:
    """Bytes and tokens of every document under the 49k word vocabulary, and whether it exceeds a context window.

    Without ``cache`` the run starts an empty one; name a folder to keep counts between runs.
    """
    counts = count_tokens(read_table(spark, folder, "documents"), "doc_id", tokenizer_file("word_bpe_49k.json"),
                          cache or os.path.join(job_folder(spark, "token_counts"), "cache"))
    return counts.withColumn("over_limit", F.col("n_tokens") > context)
