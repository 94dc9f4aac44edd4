"""Streaming jobs give the batch answer whatever the arrival order and
batching, and resume from their checkpoint without double counting."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from loanscope.operators import cohorts, snapshot
from loanscope.plans import cleaning
from loanscope.sources import read_table
from loanscope.streaming import feed, listings
from loanscope.testing import normalized_rows


def _write_in_pieces(df, target, pieces, order_col, descending):
    """Write ``df`` as ``pieces`` Parquet files, rows ordered so that later
    files hold the rows that sort last; file names keep arrival order."""
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    ordered = df.withColumn("_piece", F.ntile(pieces).over(Window.orderBy(order)))
    for i in range(1, pieces + 1):
        ordered.filter(F.col("_piece") == i).drop("_piece").coalesce(1).write.parquet(
            os.path.join(target, f"part{i:03d}"))
    return os.path.join(target, "part*")


def _scratch(name):
    # Scratch folder for one test.
    return tempfile.mkdtemp(prefix=f"loanscope-{name}-")


def test_latest_reports_ignore_order_and_batching(spark, odd):
    updates = read_table(spark, odd, "status_updates")
    expected = normalized_rows(snapshot.winning_reports(updates).select(*feed.REPORT_COLUMNS).collect())
    for descending in (False, True):
        src = _write_in_pieces(updates, _scratch("feed-src"), 4, "received_at", descending)
        paths = feed.StreamPaths(_scratch("feed-out"))
        feed.run_latest_reports(feed.read_feed(spark, src, max_files_per_trigger=1), paths)
        got = normalized_rows(feed.read_latest_reports(spark, paths).collect())
        assert got == expected


def test_monthly_counts_resume_without_double_counting(spark, odd):
    updates = read_table(spark, odd, "status_updates")
    src_root = _scratch("monthly-src")
    pieces = _write_in_pieces(updates, src_root, 3, "update_id", False)
    paths = feed.StreamPaths(_scratch("monthly-out"))
    feed.run_monthly_winners(feed.read_feed(spark, pieces, max_files_per_trigger=1), paths)
    first = normalized_rows(feed.monthly_counts(feed.read_monthly_winners(spark, paths)).collect())
    # A restart with nothing new changes nothing.
    feed.run_monthly_winners(feed.read_feed(spark, pieces, max_files_per_trigger=1), paths)
    again = normalized_rows(feed.monthly_counts(feed.read_monthly_winners(spark, paths)).collect())
    assert first == again
    # Redelivering every report in a new file changes nothing either.
    updates.coalesce(1).write.parquet(os.path.join(src_root, "part999"))
    feed.run_monthly_winners(feed.read_feed(spark, pieces), paths)
    third = normalized_rows(feed.monthly_counts(feed.read_monthly_winners(spark, paths)).collect())
    assert third == first
    total = sum(n for (_, _, n) in first.elements())
    assert total == updates.select("loan_id", "as_of").distinct().count()


def test_listing_status_distribution_counts_copies_once(spark, odd):
    book = cleaning.loans(spark, odd)
    src_root = _scratch("listing-src")
    pieces = _write_in_pieces(book, src_root, 2, "id", False)
    # The same export rows delivered a second time.
    book.coalesce(1).write.parquet(os.path.join(src_root, "part900"))
    paths = feed.StreamPaths(_scratch("listing-out"))
    stream = listings.read_loan_stream(spark, pieces, book.schema, max_files_per_trigger=1)
    listings.run_status_distribution(stream, paths)
    got = normalized_rows(listings.read_status_distribution(spark, paths).collect())
    expected = normalized_rows(cohorts.status_distribution(
        cohorts.canonical_loans(book.dropDuplicates(["id", "extracted_at"]))).collect())
    assert got == expected


def test_status_upsert_resumes_and_applies_new_reports_once(spark, odd):
    from loanscope.operators.snapshot import merge_status, winning_reports

    updates = read_table(spark, odd, "status_updates")
    book = cleaning.loans(spark, odd)
    snap = snapshot.latest_loan_snapshot(book)
    # At the first start the book lacks the second export and every third loan.
    first = snapshot.latest_loan_snapshot(book.filter((F.col("id") % 3 != 0) & (F.col("extracted_at") < F.lit("2019-03-01"))))
    assert 0 < first.count() < snap.count()
    src_root = _scratch("upsert-src")
    early = updates.filter(F.col("received_at") < F.lit("2019-07-01").cast("timestamp"))
    late = updates.filter(~(F.col("received_at") < F.lit("2019-07-01").cast("timestamp")))
    early.coalesce(1).write.parquet(os.path.join(src_root, "part001"))
    paths = feed.StreamPaths(_scratch("upsert-out"))
    feed.run_status_upsert(feed.read_feed(spark, os.path.join(src_root, "part*")), first, paths)
    # The job stops; new loans, new exports, new reports and a redelivered file arrive; it starts again.
    late.coalesce(1).write.parquet(os.path.join(src_root, "part002"))
    early.coalesce(1).write.parquet(os.path.join(src_root, "part003"))
    feed.run_status_upsert(feed.read_feed(spark, os.path.join(src_root, "part*")), snap, paths)
    got = normalized_rows(feed.read_status_table(spark, paths).collect())
    known = updates.join(snap.select(F.col("id").alias("loan_id")), "loan_id", "left_semi")
    expected = normalized_rows(merge_status(snap, winning_reports(known)).collect())
    assert got == expected


def test_compacted_table_reads_the_same(spark, odd):
    from loanscope.streaming.keyed import compact, read_latest

    updates = read_table(spark, odd, "status_updates")
    src = _write_in_pieces(updates, _scratch("compact-src"), 3, "update_id", False)
    paths = feed.StreamPaths(_scratch("compact-out"))
    feed.run_latest_reports(feed.read_feed(spark, src, max_files_per_trigger=1), paths)
    before = normalized_rows(feed.read_latest_reports(spark, paths).collect())
    target = compact(spark, paths.table, "loan_id", feed.LATEST_SCHEMA, os.path.join(_scratch("compact-new"), "t"))
    after = normalized_rows(read_latest(spark, target, "loan_id", feed.LATEST_SCHEMA).collect())
    assert after == before


def test_continuous_run_returns_a_running_query(spark, small):
    from loanscope.plans.streams import table_glob

    paths = feed.StreamPaths(_scratch("continuous"))
    q = feed.run_latest_reports(feed.read_feed(spark, table_glob(small, "status_updates")), paths,
                                available_now=False)
    try:
        q.processAllAvailable()
        assert q.isActive
    finally:
        q.stop()
    expected = normalized_rows(snapshot.winning_reports(read_table(spark, small, "status_updates"))
                               .select(*feed.REPORT_COLUMNS).collect())
    assert normalized_rows(feed.read_latest_reports(spark, paths).collect()) == expected


def test_a_named_run_goes_on_where_it_stopped(spark, odd):
    from loanscope.plans import streams

    folder, name = _scratch("resumed"), os.path.basename(_scratch("run"))
    updates = read_table(spark, odd, "status_updates")
    half = F.col("update_id") % 2 == 0
    updates.filter(half).coalesce(1).write.parquet(os.path.join(folder, "status_updates.parquet"))
    streams.status_feed_latest(spark, folder, run=name)
    updates.filter(~half).coalesce(1).write.mode("append").parquet(os.path.join(folder, "status_updates.parquet"))
    got = streams.status_feed_latest(spark, folder, run=name)
    assert normalized_rows(got.collect()) == normalized_rows(
        snapshot.winning_reports(updates).select(*feed.REPORT_COLUMNS).collect())
    assert {r[0] for r in spark.read.parquet(feed.StreamPaths(streams.job_folder(spark, "status_feed_latest", name)).table)
            .select("_batch").distinct().collect()} == {0, 1}
