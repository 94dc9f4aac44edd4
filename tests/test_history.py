"""Payment-history jobs: returns solve their equation, and laws that hold whatever the data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loanscope.operators import history as operators
from loanscope.operators.history_sql import MONTHLY_PAYMENTS_SQL
from loanscope.plans import history
from loanscope.testing import duckdb_rows


def test_returns_discount_payments_to_what_was_invested(spark, medium):
    rows = history.investor_return_by_grade(spark, medium).collect()
    payments: dict[str, list] = {}
    for grade, month, paid in duckdb_rows(MONTHLY_PAYMENTS_SQL, medium, ("loan_listings", "loan_history"))[1]:
        payments.setdefault(grade, []).append((month, paid))
    assert len(rows) >= 7
    for r in rows:
        rate = (1 + r["annual_return"]) ** (1 / 12)
        assert sum(paid / rate ** month for month, paid in payments[r["grade_token"]]) == pytest.approx(r["invested"], rel=1e-9)
        assert (r["annual_return"] > 0) == (r["received"] > r["invested"])


@pytest.mark.parametrize("payments,expected", [
    ([(12, 110.0)], 0.1), ([(12, 100.0)], 0.0), ([(12, 50.0), (24, 0.0)], -0.5), ([(1, 0.0)], None), ([], None), ([(240, 1e-3)], 1e-5 ** 0.05 - 1)])
def test_yearly_return_of_made_up_payments(spark, payments, expected):
    df = spark.createDataFrame([(100.0, payments)], "invested double, payments array<struct<month_no:int,paid:double>>")
    found = df.select(operators.yearly_return(F.col("invested"), F.col("payments")).alias("r")).first()["r"]
    assert found == (expected if expected is None else pytest.approx(expected, abs=1e-12))


def test_forecast_keeps_every_loan(spark, small):
    totals = history.roll_rate_forecast(spark, small).groupBy("months_ahead").agg(F.sum("expected_loans").alias("n")).collect()
    n_loans = history.payment_history(spark, small).filter("loan_status is not null").select("loan_id").distinct().count()
    assert len(totals) == 13 and all(r["n"] == pytest.approx(n_loans) for r in totals)


def test_months_do_not_depend_on_the_session_time_zone(spark, small):
    before = sorted(map(tuple, history.status_roll_rates(spark, small).collect()))
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert sorted(map(tuple, history.status_roll_rates(spark, small).collect())) == before
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_issue_months(spark):
    texts = ["Jan-2015", "Dec-2008", "jan-2015", "Foo-2015", "Jan-15", "2015", None]
    df = spark.createDataFrame([(t,) for t in texts], "issue_d string")
    assert [r[0] for r in df.select(operators.issue_month()).collect()] == [2015 * 12, 2008 * 12 + 11, None, None, None, None, None]
