"""Which status a loan had when, from exports, payment history and servicing feed together."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions import is_malformed, normalize_token
from loanscope.functions.status import POLICY_PREFIX
from loanscope.partitions import partitions_for
from loanscope.schema import STATUS


def monthly_reports(updates: DataFrame) -> DataFrame:
    """(loan_id, as_of, loan_status): the servicing report that counts for each loan and month, the one received last.  Its
    status may be null."""
    newest = F.max(F.struct("received_at", "update_id", STATUS)).alias("report")
    return updates.groupBy("loan_id", "as_of").agg(newest).select("loan_id", "as_of", f"report.{STATUS}")


def dated_statuses(listings: DataFrame, history: DataFrame, updates: DataFrame) -> DataFrame:
    """(loan_id, time, status), one row per loan and time.  At equal times the feed beats the history, and that the exports.

    All three sources meet in one shuffle by loan, which also serves ``status_periods``."""
    usable = lambda status: F.when(~is_malformed(status), F.col(status))
    rows = listings.select(F.col("id").alias("loan_id"), F.col("extracted_at").alias("time"), usable(STATUS).alias("exported"))
    for more in (history.select("loan_id", F.col("as_of").alias("time"), usable(STATUS).alias("recorded")),
                 updates.select("loan_id", F.col("as_of").alias("time"), F.struct("received_at", "update_id", STATUS).alias("reported"))):
        rows = rows.unionByName(more, allowMissingColumns=True)
    rows = rows.repartition(partitions_for(rows), "loan_id")
    best = rows.groupBy("loan_id", "time").agg(*[F.max(c).alias(c) for c in ("exported", "recorded", "reported")])
    status = F.coalesce(usable(f"reported.{STATUS}"), "recorded", "exported")
    plain = F.when(status.startswith(POLICY_PREFIX), F.substr(status, F.lit(len(POLICY_PREFIX) + 1))).otherwise(status)
    return best.filter(status.isNotNull()).select("loan_id", "time", normalize_token(plain).alias("status"))


def status_periods(statuses: DataFrame) -> DataFrame:
    """Successive equal statuses of a loan as one period: loan_id, status, valid_from, valid_to (null: still holds), n_reports."""
    loan = Window.partitionBy("loan_id")
    in_order = loan.orderBy("time")
    changed = F.coalesce(F.col("status") != F.lag("status").over(in_order), F.lit(True))
    numbered = statuses.select("*", changed.alias("changed"), F.row_number().over(in_order).alias("number"), F.count(F.lit(1)).over(loan).alias("n"))
    # The first report of a period stands for it: the next one's number tells how many reports it has.
    following = lambda c: F.lead(c).over(in_order)
    return numbered.filter("changed").select(
        "loan_id", "status", F.col("time").alias("valid_from"), following("time").alias("valid_to"),
        (F.coalesce(following("number"), F.col("n") + 1) - F.col("number")).alias("n_reports"))


def status_on(periods: DataFrame, time: datetime | date) -> DataFrame:
    """(loan_id, status) of every loan at ``time``; a date means its first moment.  Loans first reported later are left out."""
    time = F.lit(time).cast("timestamp")
    return periods.filter((F.col("valid_from") <= time) & (F.col("valid_to").isNull() | (F.col("valid_to") > time))).select("loan_id", "status")
