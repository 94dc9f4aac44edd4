"""Streaming jobs run to completion over the tables of a folder.

Each job reads its table as a file stream, processes everything available
(``availableNow``) and returns the resulting table.  State and output lie
under the shared checkpoint folder: in a fresh folder, or in that of the named
``run``, which a later call with the same name continues with the files that
have come since.  To keep a job running, call the functions of
``loanscope.streaming`` with ``available_now=False``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from loanscope.models.persistence import save_tree_scorer
from loanscope.operators import snapshot
from loanscope.plans.cleaning import loans
from loanscope.plans.modelling import PreparedData, mixed20_tree
from loanscope.sources import read_table
from loanscope.storage import job_folder
from loanscope.streaming import feed, listings

UPDATES = "status_updates"
LOANS = "loan_listings"


def table_glob(folder: str, name: str) -> str:
    """A glob matching exactly the table's file or folder; file streams need a
    pattern or a directory rather than a single file."""
    return os.path.join(folder, f"{name[:-1]}[{name[-1]}].parquet")


def _feed(spark: SparkSession, folder: str):
    return feed.read_feed(spark, table_glob(folder, UPDATES))


def _paths(spark: SparkSession, job: str, run: str | None) -> feed.StreamPaths:
    return feed.StreamPaths(job_folder(spark, job, run))


def status_feed_latest(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The newest report of every loan, from the servicing feed read as a stream."""
    paths = _paths(spark, "status_feed_latest", run)
    feed.run_latest_reports(_feed(spark, folder), paths)
    return feed.read_latest_reports(spark, paths)


def _monthly(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    paths = _paths(spark, "status_feed_monthly", run)
    feed.run_monthly_winners(_feed(spark, folder), paths)
    return feed.read_monthly_winners(spark, paths)


def status_feed_monthly_counts(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Loans per month and reported status, from the winning report of each loan and month."""
    return feed.monthly_counts(_monthly(spark, folder, run))


def feed_late_by_grade(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Per month and grade token: reported loans and those whose status means late."""
    return feed.late_by_grade(_monthly(spark, folder, run), snapshot.latest_loan_snapshot(loans(spark, folder), ["grade"]))


def feed_rejects(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Feed reports that cannot be applied (null status or unknown loan), once per update id."""
    paths = _paths(spark, "feed_rejects", run)
    feed.run_rejects(_feed(spark, folder), loans(spark, folder).select("id"), paths)
    return feed.read_rejects(spark, paths)


def loan_status_upsert(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """The newest known status of every loan, merged from the book and the feed stream."""
    paths = _paths(spark, "loan_status_upsert", run)
    book = snapshot.latest_loan_snapshot(loans(spark, folder), ["loan_status"])
    feed.run_rejects(_feed(spark, folder), book.select("id"), feed.StreamPaths(os.path.join(paths.root, "rejects")))
    feed.run_status_upsert(_feed(spark, folder), book, paths)
    return feed.read_status_table(spark, paths)


def _loan_stream(spark: SparkSession, folder: str):
    schema = read_table(spark, folder, LOANS).schema
    return listings.read_loan_stream(spark, table_glob(folder, LOANS), schema)


def listing_stream_status_distribution(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Historical loans per canonical status over the loan book read as a stream."""
    paths = _paths(spark, "listing_stream_status_distribution", run)
    listings.run_status_distribution(_loan_stream(spark, folder), paths)
    return listings.read_status_distribution(spark, paths)


def stream_score_new_loans(spark: SparkSession, folder: str, run: str | None = None) -> DataFrame:
    """Train and save the mixed20 tree, then score the loan stream with it."""
    data = PreparedData.from_book(loans(spark, folder))
    model_path = job_folder(spark, "mixed20_tree")
    save_tree_scorer(spark, mixed20_tree(data), data.vocab, model_path)
    paths = _paths(spark, "stream_score_new_loans", run)
    listings.run_scoring(spark, _loan_stream(spark, folder), model_path, paths)
    return listings.read_scores(spark, paths)
