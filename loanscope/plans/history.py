"""Jobs over the payment history: roll rates, arrears, vintages, outcomes and returns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import history, snapshot, timeline
from loanscope.plans.cleaning import loans
from loanscope.sources import read_table
from loanscope.storage import stored


def payment_history(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "loan_history")


def _book(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return snapshot.latest_loan_snapshot(loans(spark, folder), list(columns))


def status_roll_rates(spark: SparkSession, folder: str) -> DataFrame:
    """How often loans move from one status to another within a month, the basis of loss forecasts."""
    return history.status_roll_rates(payment_history(spark, folder))


def roll_rate_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Loans expected in every status for the next twelve months, from past monthly moves."""
    return history.roll_rate_forecast(payment_history(spark, folder))


def vintage_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each issue month's loans that has ever been late, by months on book."""
    return history.vintage_curves(payment_history(spark, folder), _book(spark, folder, "issue_d"))


def arrears_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Every stretch in which a loan was late, what was still paid, and whether it recovered."""
    return history.arrears_spells(payment_history(spark, folder))


def investor_return_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly return on finished loans per grade, after losses."""
    return history.investor_return_by_grade(payment_history(spark, folder), _book(spark, folder, "grade", "funded_amnt", "issue_d"))


def loan_outcome_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each grade's loans charged off and repaid by each month of life, running loans counted fairly."""
    return history.loan_outcome_curves(payment_history(spark, folder), _book(spark, folder, "grade", "issue_d"))


def loan_status_timeline(spark: SparkSession, folder: str) -> DataFrame:
    """Dated status periods of every loan, written as a table; ``timeline.status_on`` gives the loan book of any day."""
    statuses = timeline.dated_statuses(loans(spark, folder), payment_history(spark, folder), read_table(spark, folder, "status_updates"))
    return stored(timeline.status_periods(statuses), "loan_status_timeline")
