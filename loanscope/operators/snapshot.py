"""One row per loan: the latest export, and the newest known status.

Both choose a winner per key with an aggregate of a struct ordered by the
tie-break columns (``max`` compares struct fields left to right).  An
aggregate, unlike a ranking window, is combined map-side first, so a key
repeated in a third of all rows still reaches the shuffle as one row per
task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_by_key(df: DataFrame, key: str, order_cols: list[str]) -> DataFrame:
    """For each ``key`` the row with the greatest ``order_cols`` (compared in
    order); rows equal in all of them are treated as copies.  Columns and
    their order are kept."""
    rest = [c for c in df.columns if c != key and c not in order_cols]
    best = F.max(F.struct(*[F.col(c) for c in order_cols], *[F.col(c) for c in rest])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col(f"_best.{c}").alias(c) for c in order_cols + rest]).select(
        *df.columns)


def latest_loan_snapshot(loans: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The loan book with one row per id: its most recent export.

    Name the ``columns`` needed besides id and extracted_at: the aggregate
    packs whole rows, so columns dropped afterwards would still be read."""
    if columns is not None:
        loans = loans.select("id", "extracted_at", *columns)
    return latest_by_key(loans, "id", ["extracted_at"])


def winning_reports(updates: DataFrame, key: str = "loan_id") -> DataFrame:
    """Per loan, the servicing report with the greatest as_of, then
    received_at, then update_id; reports without a status are ignored.
    Redelivered copies cannot change the winner, and the result does not
    depend on the order or batching of reports."""
    reports = updates.filter(F.col("loan_status").isNotNull())
    return latest_by_key(reports, key, ["as_of", "received_at", "update_id"])


def merge_status(snapshot: DataFrame, winners: DataFrame) -> DataFrame:
    """(id, loan_status, status_time, source): the winning feed report when it
    is at least as recent as the loan's export, else the export's status.
    Reports for loans missing from the snapshot do not appear."""
    w = winners.select(F.col("loan_id").alias("id"), F.col("as_of").alias("_as_of"),
                       F.col("loan_status").alias("_feed_status"))
    joined = snapshot.select("id", "loan_status", "extracted_at").join(w, "id", "left")
    from_feed = F.col("_as_of").isNotNull() & (F.col("_as_of") >= F.col("extracted_at"))
    return joined.select(
        "id",
        F.when(from_feed, F.col("_feed_status")).otherwise(F.col("loan_status")).alias("loan_status"),
        F.when(from_feed, F.col("_as_of")).otherwise(F.col("extracted_at")).alias("status_time"),
        F.when(from_feed, F.lit("feed")).otherwise(F.lit("listing")).alias("source"),
    )
