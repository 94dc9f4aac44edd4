"""Forecasts held against what happened, and the loan book as of any day."""

from __future__ import annotations

from datetime import date, datetime, timezone

import pytest
from pyspark.sql import functions as F

from loanscope.operators import decisions as operators
from loanscope.operators import timeline
from loanscope.operators.evaluation import roc_auc, threshold_counts
from loanscope.plans import cleaning, decisions, history
from loanscope.sources import read_table


def test_forecast_does_not_know_later_exports(spark, small, tmp_path):
    columns = ["id", "prediction"]
    known = sorted(map(tuple, decisions.outlook_followup(spark, small).select(columns).collect()))
    early = cleaning.loans(spark, small).filter(F.col("extracted_at") <= F.lit(decisions.FORECAST_TIME))
    early.write.parquet(str(tmp_path / "loan_listings.parquet"))
    read_table(spark, small, "status_updates").write.parquet(str(tmp_path / "status_updates.parquet"))
    assert known == sorted(map(tuple, decisions.outlook_followup(spark, str(tmp_path)).select(columns).collect())) and known


def test_last_years_reserve_ranks_charge_offs_first(spark, medium):
    estimate = decisions.loss_reserve(spark, medium)
    assert estimate.filter("prob_charge_off not between 0 and 1 or expected_loss not between 0 and balance").isEmpty()
    assert [r[0] for r in estimate.select("forecast_month").distinct().sort("forecast_month").collect()] == [date(2017, 12, 1), date(2018, 12, 1)]
    known = estimate.filter("charged_off is not null").select(F.lit(1).alias("run"), "prob_charge_off", F.col("charged_off").cast("double").alias("label"))
    assert roc_auc(threshold_counts(known, ["run"], "prob_charge_off"), ["run"]).first()["roc_auc"] > 0.6


def test_reserve_does_not_know_the_future(spark, small):
    book, reports = cleaning.loans(spark, small).dropDuplicates(["id"]).persist(), history.payment_history(spark, small).persist()
    month, columns = 2015 * 12 + 5, ["loan_id", "balance", *operators.RESERVE_PREDICTORS]
    rounded = lambda df: sorted(tuple(round(x, 6) for x in r) for r in operators.reserve_cases(df, book, [month]).select(columns).collect())
    known = rounded(reports.filter(F.col("as_of") < F.lit(datetime(2015, 7, 1, tzinfo=timezone.utc))))
    assert known == rounded(reports) and known


def test_balance_of_a_made_up_loan(spark):
    book = spark.createDataFrame([(1, 12.0, "10", 5e4, 90.0, 1.0, " 36 months", "B", "Jan-2015", 1000.0)],
                                 "id long, int_rate double, dti string, annual_inc double, installment double, revol_util double, term string, grade string, issue_d string, funded_amnt double")
    rows = [(1, datetime(2015, m, 28, tzinfo=timezone.utc), "Current", paid) for m, paid in ((1, 500.0), (2, 100.0), (4, 50.0), (4, 50.0), (6, None))]
    history_rows = spark.createDataFrame(rows, "loan_id long, as_of timestamp, loan_status string, paid double")
    balance = 1000.0
    for paid in (100.0, 0.0, 50.0, 0.0, 0.0):  # February to June; March and May have no row
        balance = balance * 1.01 - paid
    found = operators.reserve_cases(history_rows, book, [2015 * 12 + 6]).collect()
    assert len(found) == 1 and found[0]["balance"] == pytest.approx(balance) and found[0]["age"] == 5 and not found[0]["charged_off"]


def test_every_loan_has_one_status_on_any_day(spark, odd):
    periods = history.loan_status_timeline(spark, odd).persist()
    for day in (date(2012, 2, 29), date(2018, 12, 31), datetime(2019, 4, 30, 23, tzinfo=timezone.utc)):
        on = timeline.status_on(periods, day)
        assert on.count() == on.select("loan_id").distinct().count() == periods.filter(F.col("valid_from") <= F.lit(day)).select("loan_id").distinct().count()


def test_status_periods_of_made_up_reports(spark):
    at = lambda d: datetime(2019, 1, d, tzinfo=timezone.utc)
    listings = spark.createDataFrame([(1, at(1), "Current"), (1, at(3), "Does not meet the credit policy. Status:Fully Paid"), (2, at(1), "Oct-2015")],
                                     "id long, extracted_at timestamp, loan_status string")
    recorded = spark.createDataFrame([(1, at(2), "current "), (1, at(3), "Charged Off"), (1, at(2), "current ")], "loan_id long, as_of timestamp, loan_status string")
    # At the third time the feed's last word is no status, so the history's counts.
    feed = spark.createDataFrame([(1, 1, at(3), "Default", at(4)), (2, 1, at(3), None, at(5)), (3, 1, at(6), "Charged Off", at(7))],
                                 "update_id long, loan_id long, as_of timestamp, loan_status string, received_at timestamp")
    periods = timeline.status_periods(timeline.dated_statuses(listings, recorded, feed))
    found = [(r["loan_id"], r["status"], r["valid_to"] is None, r["n_reports"]) for r in periods.sort("valid_from").collect()]
    assert found == [(1, "current", False, 2), (1, "chargedoff", True, 2)]
