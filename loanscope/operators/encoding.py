"""Vocabularies of the category columns and the codes they give.

A vocabulary is fitted on the historical cohort only, in one scan: the six
category columns are unpivoted, normalised to tokens and de-duplicated with a
partial (map-side) aggregation, so each task ships at most one row per
distinct token.  Codes are one-based positions in token order; code 0 stands
for a blank or unseen token.  The status vocabulary gives the class labels.

A fitted vocabulary is a small stored table, and a column is encoded by a
join with it on the token.  Spark knows the table's size: it sends a few dozen
tokens to every task and shuffles only for a vocabulary that doesn't fit there.
The driver holds no more than the number of tokens per column.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.functions import is_historical, normalize_token
from loanscope.schema import (
    CATEGORY,
    CATEGORY_FEATURES,
    DEFAULT_MAX_BINS,
    FEATURE_SETS,
    MIXED20,
    PINNED_STATUS_TOKENS,
    STATUS,
    VOCABULARY_COLUMNS,
    FeatureSet,
    column_kind,
)
from loanscope.storage import stored

def _unpivot_tokens(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column_name, token) for every row and column, as one expression list."""
    pairs = F.explode(
        F.array(*[F.struct(F.lit(c).alias("column_name"), normalize_token(c).alias("token")) for c in columns])
    )
    return df.select(pairs.alias("p")).select("p.column_name", "p.token")


def category_vocabulary(canonical: DataFrame, columns: tuple[str, ...] = VOCABULARY_COLUMNS) -> DataFrame:
    """(column_name, token, code) for the distinct non-empty tokens of each
    column of the canonical historical rows.

    Codes start at 1 in ascending code-point order, except that the status
    tokens 'fullypaid' and 'late' come first when present, so repaid is class 0
    and late is class 1.
    """
    distinct = (
        _unpivot_tokens(canonical, columns)
        .filter(F.col("token") != "")
        .distinct()
    )
    return rank_tokens(distinct)


def rank_tokens(distinct: DataFrame) -> DataFrame:
    """Codes for distinct non-empty (column_name, token) pairs: from 1 in
    code-point order, the status tokens 'fullypaid' and 'late' first."""
    pinned = F.lit(len(PINNED_STATUS_TOKENS))
    for i, tok in reversed(list(enumerate(PINNED_STATUS_TOKENS))):
        pinned = F.when((F.col("column_name") == STATUS) & (F.col("token") == tok), F.lit(i)).otherwise(pinned)
    # One group per column, holding that column's distinct tokens only.
    w = Window.partitionBy("column_name").orderBy(pinned, F.col("token"))
    return distinct.select("column_name", "token", F.row_number().over(w).cast("int").alias("code"))


def category_cardinality(vocabulary: DataFrame, spark: SparkSession | None = None,
                         columns: tuple[str, ...] = VOCABULARY_COLUMNS) -> DataFrame:
    """Tokens per vocabulary column, 0 for a column without tokens."""
    spark = spark or vocabulary.sparkSession
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    counts = vocabulary.groupBy("column_name").agg(F.count(F.lit(1)).alias("n"))
    return names.join(counts, "column_name", "left").select(
        "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_tokens")
    )


CODE_PREFIX = "_code_"


@dataclass(frozen=True)
class Vocabulary:
    """A fitted vocabulary: the stored table (column_name, token, code) and the number of tokens per column."""

    frame: DataFrame
    sizes: dict[str, int]

    @classmethod
    def of(cls, frame: DataFrame) -> "Vocabulary":
        """A vocabulary whose table is already stored."""
        return cls(frame, {r["column_name"]: r["count"] for r in frame.groupBy("column_name").count().collect()})

    @classmethod
    def fit(cls, canonical: DataFrame, sets: tuple[FeatureSet, ...] = FEATURE_SETS) -> "Vocabulary":
        """Fit the status and the category columns that the feature sets use."""
        return cls.of(stored(category_vocabulary(canonical, (STATUS, *category_columns(sets))), "vocabulary"))

    def size(self, column: str) -> int:
        return self.sizes.get(column, 0)

    @property
    def n_classes(self) -> int:
        return self.size(STATUS)

    def encode_columns(self, df: DataFrame, columns: tuple[str, ...], prefix: str = CODE_PREFIX) -> DataFrame:
        """Add ``<prefix><column>``: the one-based code of the value's token, 0 when it is blank or unseen."""
        for c in columns:
            lookup = self.frame.filter(F.col("column_name") == c).select(
                F.col("token").alias(f"_token_{c}"), F.col("code").alias(f"_found_{c}"))
            df = (df.join(lookup, normalize_token(c) == F.col(f"_token_{c}"), "left")
                  .withColumn(f"{prefix}{c}", F.coalesce(f"_found_{c}", F.lit(0))).drop(f"_token_{c}", f"_found_{c}"))
        return df


def category_columns(sets: tuple[FeatureSet, ...]) -> tuple[str, ...]:
    """The category columns of the feature sets, each once."""
    return tuple(dict.fromkeys(c for fs in sets for c in fs.columns if column_kind(c) == CATEGORY))


def distinct_raw_values(loans: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """(column_name, raw) for the distinct raw values, null included."""
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"))
                                for c in columns]))
    return loans.select(pairs.alias("p")).select("p.column_name", "p.raw").distinct()


def encode_category_table(loans: DataFrame, vocabulary: DataFrame | None = None,
                          columns: tuple[str, ...] = CATEGORY_FEATURES) -> DataFrame:
    """(column_name, raw, code) for every distinct raw value of the category
    columns over the whole loan book; blank or unseen tokens give 0.

    Without a fitted ``vocabulary`` it is fitted from the same distinct pass:
    the tokens of raw values seen in historical rows (the status is not among
    these columns, so its recoding does not matter).  Both sides of the join
    are distinct-value tables; it runs as a join rather than a literal map so
    that any vocabulary size works.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("raw"))
                                for c in columns]))
    raws = (loans.select(is_historical(STATUS).alias("_hist"), pairs.alias("p"))
            .groupBy("p.column_name", "p.raw").agg(F.max("_hist").alias("_hist"))
            .withColumn("token", normalize_token("raw")))
    if vocabulary is None:
        seen = raws.filter(F.col("_hist") & (F.col("token") != "")).select("column_name", "token").distinct()
        vocabulary = rank_tokens(seen)
    return (raws.join(vocabulary, ["column_name", "token"], "left")
            .select("column_name", "raw", F.coalesce("code", F.lit(0)).cast("int").alias("code")))


def encode_label_table(canonical: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """(loan_status, label) for each distinct canonical status: the status
    code minus one, null when the token is blank or unknown.

    Without a fitted ``vocabulary`` the status vocabulary is fitted on the
    distinct statuses themselves, which gives the same codes from one pass
    over the book.
    """
    distinct = canonical.select(STATUS).distinct()
    if vocabulary is None:
        vocabulary = category_vocabulary(distinct, (STATUS,))
    statuses = distinct.withColumn("token", normalize_token(STATUS))
    codes = vocabulary.filter(F.col("column_name") == STATUS).select("token", "code")
    return (statuses.join(codes, "token", "left")
            .select(STATUS, (F.col("code") - 1).cast("double").alias("label")))


def nominal_arities(vocab: Vocabulary, fs: FeatureSet) -> dict[int, int]:
    """Slot -> arity (tokens + 1, since code 0 is a value) of a feature set's
    nominal slots."""
    return {slot: vocab.size(fs.columns[slot]) + 1 for slot in fs.nominal}


def max_bins(vocab: Vocabulary, fs: FeatureSet) -> int:
    """Bins per continuous feature for trees.

    Without nominal slots: 32.  With them, the study sizes the bins by the
    purpose vocabulary; a nominal arity above that would make training fail,
    so the largest arity (and 2) bound it from below.
    """
    if not fs.nominal:
        return DEFAULT_MAX_BINS
    arities = nominal_arities(vocab, fs).values()
    return max(vocab.size("purpose") + 1, max(arities), 2)


def categorical_slots_frame(cardinality: DataFrame, spark: SparkSession, fs: FeatureSet = MIXED20) -> DataFrame:
    """One row per nominal slot of a feature set, derived from the vocabulary
    sizes: feature_set, slot, column_name, arity (tokens + 1) and max_bins
    (the larger of the purpose tokens + 1, the largest arity, and 2)."""
    slots = spark.createDataFrame([(fs.name, s, fs.columns[s]) for s in fs.nominal],
                                  "feature_set string, slot int, column_name string")
    arities = slots.join(cardinality, "column_name", "left").select(
        "feature_set", "slot", "column_name", (F.coalesce("n_tokens", F.lit(0)) + 1).cast("int").alias("arity"))
    purpose = cardinality.filter(F.col("column_name") == "purpose").select(
        F.lit(fs.name).alias("feature_set"), (F.col("n_tokens") + 1).cast("int").alias("purpose_bins"))
    widest = arities.groupBy("feature_set").agg(F.max("arity").alias("widest"))
    return (arities.join(widest, "feature_set").join(purpose, "feature_set", "left")
            .select("feature_set", "slot", "column_name", "arity",
                    F.greatest(F.coalesce("purpose_bins", F.lit(1)), F.col("widest"), F.lit(2))
                    .cast("int").alias("max_bins")))
