"""Language identification by Bayesian fusion of evidence.

A text's likelihood under each language comes from a character trigram model.
It is combined with the language that the markup declares, with the country
suffix of the address, and with what else its host publishes.  Host priors are
smoothed towards their address suffix, and these towards the whole corpus; all
counts are grouped aggregations over every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.llm.html import extract_pages
from loanscope.llm.shingles import FOLDED, by_size, utf8
from loanscope.llm.stored import stored
from loanscope.llm.urls import url_host
from loanscope.sources import read_table

LANGUAGES = ("en", "es", "fr", "de")
#: Countries' address suffixes and their main language.
SUFFIX_LANGUAGES = {"uk": "en", "us": "en", "au": "en", "ie": "en", "nz": "en", "es": "es", "mx": "es", "ar": "es",
                    "cl": "es", "co": "es", "pe": "es", "fr": "fr", "de": "de", "at": "de"}
#: Labelled rows that the trigram model is fitted on, about; the rest of the corpus is only scored.
TRAINING_ROWS = 20_000
TABLE_BITS = 16
#: Neighbouring trigrams repeat each other's evidence: a text counts as this many independent ones at most.
INDEPENDENT_TRIGRAMS = 60
#: Chance that a document is in none of the languages, and a trigram's chance there.
OTHER_PRIOR, OTHER_TRIGRAM = 0.01, 1 / 100_000
#: Chances that markup and country suffix name the right language.
DECLARED_RIGHT, SUFFIX_RIGHT = 0.9, 0.7
#: Documents' worth of trust in the broader prior: of a suffix in the corpus, of a host in its suffix.
PRIOR_WEIGHT = 20

#: The language that a page's first tag declares.
MARKUP_LANGUAGE = r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)"""
#: Bytes of text scored at a time; each needs some 130 bytes of memory meanwhile.
PART_BYTES = 1 << 18

#: Bytes as the model sees them: letters in lower case, everything else in ASCII a space.
SEEN = FOLDED.astype(np.uint32)
SEEN[[b for b in range(128) if not 97 <= FOLDED[b] <= 122]] = 32


def _parts(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bytes and offsets of the texts.  One long text comes in parts, which share the two bytes that complete a trigram."""
    data, ends = utf8(texts)
    if len(texts) != 1:
        yield data, ends
    else:
        for start in range(0, max(len(data) - 2, 1), PART_BYTES):
            part = data[start:start + PART_BYTES + 2]
            yield part, np.array([0, len(part)])


def _trigrams(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Table places of all byte trigrams, with a mark for those that hold a letter and lie within a text."""
    seen = np.r_[SEEN[data], np.uint32([32, 32])]
    whole = seen[:-2] | seen[1:-1] << np.uint32(8) | seen[2:] << np.uint32(16)
    counts = (seen[1:-1] != 32) & ((seen[:-2] != 32) | (seen[2:] != 32))
    for back in (1, 2):  # trigrams that reach into the next text
        counts[np.maximum(ends[1:] - back, 0)[ends[1:] > 0]] = False
    return (whole * np.uint32(2654435761)) >> np.uint32(32 - TABLE_BITS), counts


def train(df: DataFrame, text: str, label: str, languages: tuple[str, ...] = LANGUAGES,
          rows: int = TRAINING_ROWS) -> np.ndarray:
    """Log-likelihoods of trigrams (table places x languages), fitted on about ``rows`` labelled rows, chosen by a hash
    of their text.  Only the summed counts, of bounded size, reach the driver."""
    labelled = df.select(F.col(text).alias("text"), F.col(label).alias("label")).filter(F.col("label").isin(*languages))
    share = min(1.0, rows / max(1, labelled.select("label").count()))
    chosen = labelled.filter(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)) if share < 1 else labelled

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(languages), 1 << TABLE_BITS), np.int64)
        for batch in by_size(batches, 0, PART_BYTES):
            own = [languages.index(x) for x in batch.column(1).to_pylist()]
            for data, ends in _parts(batch.column(0)):
                places, counts = _trigrams(data, ends)
                np.add.at(table, (np.repeat(own, np.diff(ends))[counts], places[counts]), 1)
        language, place = np.nonzero(table)
        yield pa.RecordBatch.from_arrays([pa.array(language, pa.int32()), pa.array(place, pa.int32()),
                                          pa.array(table[language, place])], ["language", "place", "n"])

    sums = (chosen.mapInArrow(count, "language int, place int, n bigint").groupBy("language", "place")
            .agg(F.sum("n").alias("n")).toPandas())
    table = np.full((1 << TABLE_BITS, len(languages)), 0.05)
    table[sums["place"].astype(int), sums["language"].astype(int)] += sums["n"]
    return np.log(table / np.maximum(table.sum(0), 1)).astype(np.float32)


def _pick(values: list[Column]) -> Column:
    """Position (from 0) of the largest of the columns; the first of equal ones."""
    return (F.array_position(F.array(*values), F.greatest(*values)) - 1).cast("int")


def identify_languages(df: DataFrame, key: str, text: str = "text", declared: str | None = None,
                       host: str | None = None, languages: tuple[str, ...] = LANGUAGES,
                       model: np.ndarray | None = None, least: float = 0.5) -> DataFrame:
    """One row per document: ``key``, ``language``, ``confidence``, ``text_language``, ``kept``.

    ``declared`` and ``host`` name the columns with the markup's language and
    the site's address, where there are any; without ``model`` one is trained
    on the declared languages.  ``text_language`` is the choice from the text
    alone.  A document is kept if one of the languages has a probability of at
    least ``least``.  A text without letters says nothing, so the other
    evidence decides; null counts as empty.  Repeated rows keep their rows.
    """
    n = len(languages)
    model = train(df, text, declared, languages) if model is None else model
    shared = df.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.c_[shared.value, np.full(len(shared.value), log(OTHER_TRIGRAM), np.float32)]
        for batch in by_size(batches, 3, PART_BYTES):
            sums = np.zeros((batch.num_rows, n + 2))
            for data, ends in _parts(batch.column(3)):
                places, counts = _trigrams(data, ends)
                totals = np.zeros((len(counts) + 1, n + 2))
                np.cumsum(np.c_[table[places], np.ones(len(places))] * counts[:, None], axis=0, out=totals[1:])
                sums += totals[ends[1:]] - totals[ends[:-1]]
            seen = np.maximum(sums[:, -1:], 1)
            scores = sums[:, :-1] * (np.minimum(seen, INDEPENDENT_TRIGRAMS) / seen)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:3], pa.FixedSizeListArray.from_arrays(pa.array(scores.ravel()), n + 1).cast(pa.list_(pa.float64())),
                 pa.array(np.where(sums[:, -1] > 0, scores[:, :n].argmax(1), -1), pa.int32())],
                ["doc", "declared", "host", "scores", "best"])

    column = lambda c: F.lower(F.coalesce(F.col(c).cast("string"), F.lit(""))) if c else F.lit("")
    rows = df.select(F.col(key).alias("doc"), F.substring_index(column(declared), "-", 1).alias("declared"),
                     column(host).alias("host"), F.col(text).alias("text"))
    kind = rows.schema["doc"].dataType.simpleString()
    scored = stored(rows.mapInArrow(score, f"doc {kind}, declared string, host string, scores array<double>, best int"), "scores")
    suffix = F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)).otherwise("")

    votes = lambda: [F.sum((F.col("best") == i).cast("long")).alias(f"n{i}") for i in range(n)]
    hosts = stored(scored.groupBy("host").agg(*votes()).withColumn("suffix", suffix), "hosts")
    totals = hosts.agg(*[F.sum(f"n{i}").alias(f"n{i}") for i in range(n)]).first()
    corpus = [((totals[i] or 0) + 1) / (sum(x or 0 for x in totals) + n) for i in range(n)]
    suffixes = hosts.groupBy("suffix").agg(*[F.sum(f"n{i}").alias(f"s{i}") for i in range(n)])
    of_suffix = sum(F.col(f"s{i}") for i in range(n))
    priors = hosts.join(suffixes, "suffix").select("host", *[f"n{i}" for i in range(n)], *[
        ((F.col(f"s{i}") + PRIOR_WEIGHT * corpus[i]) / (of_suffix + PRIOR_WEIGHT)).alias(f"p{i}") for i in range(n)])

    # A document's own vote doesn't count towards its prior.
    others = sum(F.col(f"n{i}") for i in range(n)) - (F.col("best") >= 0).cast("int")
    evidence = []
    for i, language in enumerate(languages):
        prior = (F.col(f"n{i}") - (F.col("best") == i).cast("int") + PRIOR_WEIGHT * F.col(f"p{i}")) / (others + PRIOR_WEIGHT)
        named = F.when(F.col("declared") == language, log(DECLARED_RIGHT)).when(
            F.col("declared").isin(*languages), log((1 - DECLARED_RIGHT) / n)).otherwise(0.0)
        countries = [s for s, x in SUFFIX_LANGUAGES.items() if x == language]
        placed = F.when(suffix.isin(*countries), log(SUFFIX_RIGHT)).when(
            suffix.isin(*SUFFIX_LANGUAGES), log((1 - SUFFIX_RIGHT) / n)).otherwise(0.0)
        evidence.append(F.get("scores", F.lit(i)) + F.log((1 - OTHER_PRIOR) * prior) + named + placed)
    unknown = (F.get("scores", F.lit(n)) + log(OTHER_PRIOR) +
               F.when(F.col("declared").isin(*languages), log((1 - DECLARED_RIGHT) / n)).otherwise(0.0))
    fused = scored.join(priors, "host").select("doc", "best", *[e.alias(f"e{i}") for i, e in enumerate([*evidence, unknown])])
    logs = [F.col(f"e{i}") for i in range(n + 1)]
    top = F.greatest(*logs[:n])
    name = lambda at: F.get(F.array(*map(F.lit, languages)), at)
    return (fused.select("doc", "best", _pick(logs[:n]).alias("choice"),
                         (1 / sum(F.exp(e - top) for e in logs)).alias("confidence"))
            .select(F.col("doc").alias(key), name(F.col("choice")).alias("language"), "confidence",
                    F.when(F.col("best") >= 0, name(F.col("best"))).alias("text_language"),
                    (F.col("confidence") >= least).alias("kept")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, from its text, its declared language and its source."""
    return identify_languages(read_table(spark, folder, "documents"), "doc_id", declared="lang", host="source")


def page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every web page, from its visible text, the language its markup declares, and its address."""
    pages = read_table(spark, folder, "pages").select(
        "page_id", "html", F.regexp_extract(F.coalesce("html", F.lit("")), MARKUP_LANGUAGE, 1).alias("declared"), url_host(F.col("url")).alias("host"))
    return identify_languages(extract_pages(pages, "page_id", keep=("declared", "host")), "page_id", declared="declared", host="host")
