"""Cohort, status, encoding and feature jobs over the loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions import normalize_token, parse_numeric, term_months, zip_prefix
from loanscope.operators import cohorts, encoding, features
from loanscope.schema import CORE4, FEATURE_SETS, MIXED20, NUMERIC13, ROW_KEY, STATUS, VOCABULARY_COLUMNS, FeatureSet
from loanscope.sources import read_table

LOANS = "loan_listings"


def loans(spark: SparkSession, folder: str) -> DataFrame:
    """The loan book: one row per loan per export."""
    return read_table(spark, folder, LOANS)


def fitted_vocabulary(spark: SparkSession, folder: str) -> encoding.Vocabulary:
    """The category vocabularies fitted on the historical cohort."""
    return encoding.Vocabulary.fit(cohorts.canonical_loans(loans(spark, folder)))


def current_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Running loans (raw status exactly 'Current'): id, extracted_at, loan_status."""
    return cohorts.current_cohort(loans(spark, folder)).select(*ROW_KEY, STATUS)


def drop_malformed_status(spark: SparkSession, folder: str) -> DataFrame:
    """Rows whose status is neither null nor the misplaced month 'Oct-2015'."""
    return cohorts.drop_malformed_status(loans(spark, folder)).select(*ROW_KEY, STATUS)


def historical_cohort(spark: SparkSession, folder: str) -> DataFrame:
    """Loans with a known outcome, raw status kept."""
    return cohorts.historical_cohort(loans(spark, folder)).select(*ROW_KEY, STATUS)


def canonical_status(spark: SparkSession, folder: str) -> DataFrame:
    """Historical loans with their raw and recoded (Fully Paid / Late) status."""
    return cohorts.canonical_loans(loans(spark, folder), keep_raw="raw_status").select(
        *ROW_KEY, "raw_status", STATUS)


def rename_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Historical (recoded) and running loans under the study's column names, tagged by cohort."""
    return cohorts.cohorts_renamed(loans(spark, folder))


def project_features(spark: SparkSession, folder: str) -> DataFrame:
    """Historical loans projected to the status and the 20 study columns in slot order, unconverted."""
    return cohorts.project_features(loans(spark, folder))


def status_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Historical loans per canonical status, so that unexpected classes show."""
    return cohorts.status_distribution(cohorts.canonical_loans(loans(spark, folder)))


def _distinct_converted(spark: SparkSession, folder: str, column: str, name: str, fn) -> DataFrame:
    raw = loans(spark, folder).select(F.col(column).alias("raw")).distinct()
    return raw.select("raw", fn("raw").alias(name))


def normalize_token_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct raw value of the six category columns with its token."""
    raws = encoding.distinct_raw_values(loans(spark, folder), VOCABULARY_COLUMNS)
    return raws.select("column_name", "raw", normalize_token("raw").alias("token"))


def parse_numeric_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct dti text with the finite number it parses to (or null)."""
    return _distinct_converted(spark, folder, "dti", "value", parse_numeric)


def zip_prefix_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct zip code with its three-digit prefix as a number (or null)."""
    return _distinct_converted(spark, folder, "zip_code", "prefix", zip_prefix)


def term_months_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every distinct term text with its number of months (or null)."""
    return _distinct_converted(spark, folder, "term", "months", term_months)


def category_vocabulary(spark: SparkSession, folder: str) -> DataFrame:
    """The vocabularies of the six category columns: (column_name, token, code)."""
    return encoding.category_vocabulary(cohorts.canonical_loans(loans(spark, folder)))


def category_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary size per category column."""
    return encoding.category_cardinality(category_vocabulary(spark, folder), spark)


def encode_category(spark: SparkSession, folder: str) -> DataFrame:
    """The code of every distinct raw category value over the whole book (0 when blank or unseen)."""
    return encoding.encode_category_table(loans(spark, folder))


def encode_label(spark: SparkSession, folder: str) -> DataFrame:
    """The class label of every distinct canonical status (null when blank or unknown)."""
    return encoding.encode_label_table(cohorts.canonical_loans(loans(spark, folder)))


def categorical_slots(spark: SparkSession, folder: str) -> DataFrame:
    """The nominal slots of mixed20 with their arities and the bins trees use."""
    return encoding.categorical_slots_frame(category_cardinality(spark, folder), spark)


def complete_cases(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature set, historical rows with no null among its columns and the status."""
    return features.complete_cases(cohorts.canonical_loans(loans(spark, folder)))


def _with_vocab(spark: SparkSession, folder: str, *sets: FeatureSet):
    """Canonical loans, and the vocabulary that the feature sets (by default all) need."""
    canonical = cohorts.canonical_loans(loans(spark, folder))
    return canonical, encoding.Vocabulary.fit(canonical, sets or FEATURE_SETS)


def drop_unparseable(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature set, complete rows dropped because a conversion fails."""
    canonical, vocab = _with_vocab(spark, folder)
    return features.drop_unparseable(canonical, vocab)


def features_numeric13(spark: SparkSession, folder: str) -> DataFrame:
    """Usable historical rows with label and the 13 numeric features."""
    canonical, vocab = _with_vocab(spark, folder, NUMERIC13)
    return features.labelled_features(canonical, NUMERIC13, vocab)


def features_mixed20(spark: SparkSession, folder: str) -> DataFrame:
    """Usable historical rows with label and the 20 numeric and coded features."""
    canonical, vocab = _with_vocab(spark, folder, MIXED20)
    return features.labelled_features(canonical, MIXED20, vocab)


def features_core4(spark: SparkSession, folder: str) -> DataFrame:
    """Usable historical rows with label and the four core features."""
    canonical, vocab = _with_vocab(spark, folder, CORE4)
    return features.labelled_features(canonical, CORE4, vocab)


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable row of every feature set with its keyed train/test side."""
    canonical, vocab = _with_vocab(spark, folder)
    return features.train_test_split(canonical, vocab)


def split_class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per feature set, split side and label."""
    canonical, vocab = _with_vocab(spark, folder)
    return features.split_class_balance(canonical, vocab)


def feature_drop_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature set and column, rows lost to a null or to a failed conversion."""
    canonical, vocab = _with_vocab(spark, folder)
    return features.feature_drop_reasons(canonical, vocab)


def row_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts at each stage from the raw book to training rows, in one pass."""
    book = loans(spark, folder)
    vocab = encoding.Vocabulary.fit(cohorts.canonical_loans(book))
    return features.row_funnel(book, vocab)
