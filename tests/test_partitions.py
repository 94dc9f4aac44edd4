"""Tasks get a bounded number of rows, however well these compress.  All rows here are made up for the tests."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanscope import partitions
from loanscope.operators.early_warning import APPLICATION_NUMBERS, warning_cases
from loanscope.operators.timeline import dated_statuses, status_periods
from loanscope.streaming import feed

MONTH_ENDS = "sequence(timestamp'2015-01-31', timestamp'2015-10-31', interval 1 month)"


@pytest.fixture
def tasks(monkeypatch):
    """Counts the tasks that return rows, where each may get about 20."""
    monkeypatch.setattr(partitions, "ROWS_PER_TASK", 20)
    return lambda df: df.select(F.spark_partition_id()).distinct().count()


@pytest.fixture
def reports(spark):
    return spark.range(200).select(F.col("id").alias("loan_id"), F.expr(f"explode({MONTH_ENDS})").alias("as_of"),
                                   F.lit("Current").alias("loan_status"), F.lit(10.0).alias("paid"))


def test_warning_cases(spark, tasks, reports):
    book = spark.range(200).select("id", *[F.lit("1").alias(c) for c in APPLICATION_NUMBERS], F.lit(" 36 months").alias("term"),
                                   F.lit("A").alias("grade"), F.lit("Dec-2014").alias("issue_d"))
    cases = warning_cases(reports, book)
    assert cases.count() == 200 * 7
    assert tasks(cases) > 40


def test_status_periods(spark, tasks, reports):
    listings = spark.range(200).select("id", F.lit("2016-01-01").cast("timestamp").alias("extracted_at"), F.lit("Fully Paid").alias("loan_status"))
    updates = spark.createDataFrame([], feed.FEED_SCHEMA)
    periods = status_periods(dated_statuses(listings, reports, updates))
    assert {(r["status"], r["n_reports"]) for r in periods.collect()} == {("current", 10), ("fullypaid", 1)}
    assert tasks(periods) > 40


def test_status_table(spark, tasks, tmp_path):
    paths = feed.StreamPaths(str(tmp_path))
    row = {"loan_status": "'Current'", "status_time": "timestamp'2016-01-01'", "source": "'listing'", "received_at": "null", "update_id": "null"}
    spark.range(2000).selectExpr("id", *[f"{v} {k}" for k, v in row.items()]).write.parquet(paths.table)
    table = feed.read_status_table(spark, paths)
    assert table.count() == 2000
    assert tasks(table) > 40
