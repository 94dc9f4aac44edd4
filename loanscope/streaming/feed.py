"""The monthly servicing feed read as a stream.

Reports arrive in any order and batching; some are delivered twice, some
are corrected later with a new update id, and some arrive months late.  The
jobs keep, per key, the report that wins by event time and then arrival:

* newest report per loan: greatest (as_of, received_at, update_id);
* winning report per (loan, month): greatest (received_at, update_id).

Both are a streaming ``max`` of a struct in update mode.  Max is idempotent
and order-free, so a redelivered report changes nothing and the result does
not depend on arrival order; there is no watermark because late reports must
still count, so the state holds one row per key, which is the size of the
result itself.  Each micro-batch's changed keys are written to a keyed table
(``keyed.write_batch``); the checkpoint makes a restarted job resume from
the last committed batch without double counting.

Rejected reports (null status, or a loan the book does not know) go to an
append-only file sink, de-duplicated by update id.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanscope.functions import is_late, normalize_token
from loanscope.partitions import partitions_for
from loanscope.streaming.keyed import BATCH, read_latest, schema_of, write_batch

FEED_SCHEMA = schema_of(
    "update_id bigint, loan_id bigint, as_of timestamp, loan_status string, days_past_due int, "
    "principal_left double, channel string, received_at timestamp")

REPORT_COLUMNS = ["loan_id", "update_id", "as_of", "loan_status", "days_past_due", "principal_left", "received_at"]


@dataclass(frozen=True)
class StreamPaths:
    """Where a streaming job keeps its output table and its checkpoint."""

    root: str

    @property
    def table(self) -> str:
        return os.path.join(self.root, "table")

    @property
    def checkpoint(self) -> str:
        return os.path.join(self.root, "checkpoint")


def read_feed(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream of Parquet files under ``source`` (a folder or glob)."""
    reader = spark.readStream.schema(FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def _winner(keys: list[str], order: list[str], values: list[str]) -> list:
    """Aggregate expressions keeping the row with the greatest ``order``."""
    return [F.max(F.struct(*[F.col(c) for c in order + values])).alias("_w")]


def _run(query_builder, paths: StreamPaths, available_now: bool = True):
    """Start a stream with its checkpoint.  With ``available_now`` it
    processes everything available and returns when done; otherwise it keeps
    running and the caller gets the query handle to await or stop."""
    writer = query_builder.option("checkpointLocation", paths.checkpoint)
    if available_now:
        q = writer.trigger(availableNow=True).start()
        q.awaitTermination()
        return q
    return writer.start()


LATEST_ORDER = ["as_of", "received_at", "update_id"]


def latest_reports_stream(feed: DataFrame) -> DataFrame:
    """Newest report per loan (update mode): loan_id and the report columns."""
    values = [c for c in REPORT_COLUMNS if c not in ["loan_id"] + LATEST_ORDER]
    agg = feed.filter(F.col("loan_status").isNotNull()).groupBy("loan_id").agg(
        *_winner(["loan_id"], LATEST_ORDER, values))
    return agg.select("loan_id", *[F.col(f"_w.{c}").alias(c) for c in LATEST_ORDER + values]).select(*REPORT_COLUMNS)


def run_latest_reports(feed: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Keep the newest report of every loan in a keyed table."""
    stream = latest_reports_stream(feed)
    return _run(stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, paths.table)), paths, available_now)


LATEST_SCHEMA = schema_of(
    "loan_id bigint, update_id bigint, as_of timestamp, loan_status string, days_past_due int, "
    "principal_left double, received_at timestamp")


def read_latest_reports(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.table, "loan_id", LATEST_SCHEMA)


MONTHLY_ORDER = ["received_at", "update_id"]
MONTHLY_SCHEMA = schema_of("loan_id bigint, as_of timestamp, received_at timestamp, update_id bigint, "
                                    "loan_status string")


def monthly_winners_stream(feed: DataFrame) -> DataFrame:
    """Winning report per (loan, month), null statuses included (update mode)."""
    agg = feed.groupBy("loan_id", "as_of").agg(*_winner(["loan_id", "as_of"], MONTHLY_ORDER, ["loan_status"]))
    return agg.select("loan_id", "as_of", "_w.received_at", "_w.update_id", "_w.loan_status")


def run_monthly_winners(feed: DataFrame, paths: StreamPaths, available_now: bool = True):
    stream = monthly_winners_stream(feed)
    return _run(stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, paths.table)), paths, available_now)


def read_monthly_winners(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.table, ["loan_id", "as_of"], MONTHLY_SCHEMA)


def monthly_counts(winners: DataFrame) -> DataFrame:
    """Loans per (month, reported status) among the monthly winners."""
    return winners.groupBy("as_of", "loan_status").agg(F.count(F.lit(1)).alias("n_loans"))


def late_by_grade(winners: DataFrame, snapshot: DataFrame) -> DataFrame:
    """Per (month, grade token): winners and those whose recoded status is Late.
    Loans missing from the book get the grade token ''."""
    grades = snapshot.select(F.col("id").alias("loan_id"), normalize_token("grade").alias("grade_token"))
    joined = winners.join(grades, "loan_id", "left").withColumn(
        "grade_token", F.coalesce("grade_token", F.lit("")))
    return joined.groupBy("as_of", "grade_token").agg(
        F.count(F.lit(1)).alias("n_reported"), F.count_if(is_late("loan_status")).alias("n_late"))


def rejects_stream(feed: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Reports that cannot be applied, once per update id: update_id, loan_id,
    reason ('null_status' first, else 'unknown_loan').  ``known_ids`` is a
    static table of distinct loan ids (column ``id``)."""
    ids = known_ids.select(F.col("id").alias("_known"))
    flagged = feed.join(ids, feed["loan_id"] == ids["_known"], "left")
    reason = (F.when(F.col("loan_status").isNull(), F.lit("null_status"))
              .when(F.col("_known").isNull(), F.lit("unknown_loan")))
    out = flagged.select("update_id", "loan_id", reason.alias("reason")).filter(F.col("reason").isNotNull())
    return out.dropDuplicates(["update_id"])


def run_rejects(feed: DataFrame, known_ids: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Append rejected reports to a Parquet table.  The static id set is
    joined with every micro-batch, so it is computed once and kept (memory,
    spilling to disk) while the stream runs; a continuous stream keeps it
    until the caller releases it."""
    ids = known_ids.select("id").distinct().persist(StorageLevel.MEMORY_AND_DISK)
    stream = rejects_stream(feed, ids)
    q = _run(stream.writeStream.outputMode("append").format("parquet").option("path", paths.table),
             paths, available_now)
    if available_now:
        ids.unpersist()
    return q


REJECT_SCHEMA = "update_id bigint, loan_id bigint, reason string"


def read_rejects(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(REJECT_SCHEMA).parquet(paths.table)


MERGED_SCHEMA = schema_of("id bigint, loan_status string, status_time timestamp, source string, received_at timestamp, "
                          "update_id bigint")
BOOK_BATCH = -1


def run_status_upsert(feed: DataFrame, snapshot: DataFrame, paths: StreamPaths, available_now: bool = True):
    """Maintain every loan's newest known status from the book and the feed.

    The table holds the book's statuses, to which every start adds the exports that are new, and the winning reports of each
    micro-batch.  A loan's status is the row with the latest time, so applying a report needs no join with the book,
    and a loan that joins the book later finds the reports that came before it.  Reports for loans that the book does
    not know are set aside by ``run_rejects``.
    """
    exports = snapshot.select("id", "loan_status", F.col("extracted_at").alias("status_time"), F.lit("listing").alias("source"),
                              F.lit(None).cast("timestamp").alias("received_at"), F.lit(None).cast("bigint").alias("update_id"))
    try:
        known = snapshot.sparkSession.read.schema(MERGED_SCHEMA).parquet(paths.table).filter("source = 'listing'")
        exports = exports.join(known, ["id", "status_time"], "left_anti").select(*MERGED_SCHEMA.names)
    except AnalysisException:
        pass  # the first start: no table yet
    exports.withColumn(BATCH, F.lit(BOOK_BATCH)).write.mode("append").partitionBy(BATCH).parquet(paths.table)
    reports = latest_reports_stream(feed).select(
        F.col("loan_id").alias("id"), "loan_status", F.col("as_of").alias("status_time"), F.lit("feed").alias("source"),
        "received_at", "update_id")
    return _run(reports.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, paths.table)), paths, available_now)


def read_status_table(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    """(id, loan_status, status_time, source) of every loan in the book; at equal times a report beats the book."""
    rows = spark.read.schema(MERGED_SCHEMA).parquet(paths.table)
    from_feed = F.col("source") == "feed"
    newest = F.max(F.struct("status_time", from_feed.alias("from_feed"), "received_at", "update_id", "loan_status", "source"))
    return (rows.repartition(partitions_for(rows), "id")
            .groupBy("id").agg(newest.alias("_w"), F.bool_or(~from_feed).alias("_in_book")).filter("_in_book")
            .select("id", "_w.loan_status", "_w.status_time", "_w.source"))
