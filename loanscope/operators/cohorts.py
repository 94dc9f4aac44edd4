"""Cohorts of the loan book and the recoding of their statuses.

These are row filters and projections only; Catalyst pushes the status
predicates into the Parquet scan and prunes unused columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions import canonical_status, is_current, is_historical, is_malformed
from loanscope.schema import RENAMES, ROW_KEY, STATUS, STUDY_COLUMNS


def current_cohort(loans: DataFrame) -> DataFrame:
    """Running loans: rows whose raw status is exactly 'Current'."""
    return loans.filter(is_current(STATUS))


def drop_malformed_status(loans: DataFrame) -> DataFrame:
    """Rows whose status is neither null nor the misplaced month 'Oct-2015'."""
    s = F.col(STATUS)
    return loans.filter(s.isNotNull() & ~is_malformed(s))


def historical_cohort(loans: DataFrame) -> DataFrame:
    """Loans with a known outcome (raw status kept)."""
    return loans.filter(is_historical(STATUS))


def canonical_loans(loans: DataFrame, keep_raw: str | None = None) -> DataFrame:
    """The historical cohort with its status recoded to Fully Paid / Late.

    With ``keep_raw`` the original status is kept in a column of that name.
    """
    hist = historical_cohort(loans)
    if keep_raw:
        hist = hist.withColumn(keep_raw, F.col(STATUS))
    return hist.withColumn(STATUS, canonical_status(STATUS))


def rename_columns(df: DataFrame) -> DataFrame:
    """Give loan rows the study's column names; absent columns are ignored."""
    present = {old: new for old, new in RENAMES.items() if old in df.columns}
    return df.withColumnsRenamed(present)


def cohorts_renamed(loans: DataFrame) -> DataFrame:
    """Historical rows (canonical status) and current rows together, under the
    study's column names, tagged by ``cohort``.  One scan: each row is
    labelled with its cohort, rows of neither cohort leave, and only
    historical statuses are recoded."""
    s = F.col(STATUS)
    cohort = F.when(is_historical(s), F.lit("historical")).when(is_current(s), F.lit("current"))
    tagged = loans.withColumn("cohort", cohort).filter(F.col("cohort").isNotNull())
    tagged = tagged.withColumn(STATUS, F.when(F.col("cohort") == "historical", canonical_status(s)).otherwise(s))
    return rename_columns(tagged.select("cohort", *loans.columns))


def project_features(loans: DataFrame) -> DataFrame:
    """Canonical historical rows projected to the key, the status and the 20
    study columns in slot order, unconverted."""
    return canonical_loans(loans).select(*ROW_KEY, STATUS, *STUDY_COLUMNS)


def status_distribution(canonical: DataFrame) -> DataFrame:
    """Rows per canonical status; unexpected statuses show up as extra classes."""
    return canonical.groupBy(STATUS).agg(F.count(F.lit(1)).alias("n_rows"))
