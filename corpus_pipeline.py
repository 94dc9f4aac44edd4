"""From raw documents to token ids, in stages.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; the next
one reads what it has written.  All stages but the last return the columns of
``documents``: doc_id, text, lang, source, n_chars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.bpe import encode_texts, read_spec, tokenizer_file
from loanscope.llm.contamination import find_items
from loanscope.llm.language import identify_languages
from loanscope.llm.line_dedup import deduplicate_lines
from loanscope.llm.near_duplicates import near_duplicates
from loanscope.llm.stored import stored
from loanscope.sources import read_table


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` without the ids in ``dropped``.  These are written first, so Spark knows their size and moves the texts
    only if the ids are too many to travel to them."""
    return docs.join(stored(dropped.select("doc_id").distinct(), "dropped"), "doc_id", "left_anti").select(*docs.columns)


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are in none of the supported languages."""
    found = identify_languages(docs, "doc_id", declared="lang", host="source")
    return _without(docs, found.filter(~F.col("kept")))


def unique_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that many documents share from all but one of them."""
    cut = deduplicate_lines(docs, "doc_id")
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the first document of each group of near-duplicates, and one row of a document delivered more than once."""
    repeated = stored(docs.groupBy("doc_id").count().filter("count > 1").select("doc_id"), "repeated")
    if not repeated.isEmpty():
        docs = docs.join(repeated, "doc_id", "left_anti").select(*docs.columns).union(
            docs.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id", "text"]))
    found = near_duplicates(docs, "doc_id")
    # A fixed share of all documents goes, so these ids never suit a broadcast.
    return docs.join(found.filter(F.col("doc_id") != F.col("component")).select("doc_id").distinct().hint("shuffle_hash"),
                     "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return _without(docs, find_items(docs, "doc_id", read_table(spark, folder, "benchmark"), "item_id"))


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document that is left."""
    ids = encode_texts(docs, "doc_id", read_spec(tokenizer_file("word_bpe_49k.json")))
    return ids.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("language identification", known_languages),
    ("line deduplication", unique_lines),
    ("near-duplicate removal", one_of_each_group),
    ("benchmark decontamination", without_benchmarks),
    ("BPE encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
