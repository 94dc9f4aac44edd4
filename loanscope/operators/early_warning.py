"""Cases for an early warning: loans in good standing, what was known of them, and whether they turned late soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions import is_late, normalize_token, parse_numeric, term_months
from loanscope.operators.history import issue_month, utc_month
from loanscope.partitions import partitions_for
from loanscope.schema import STATUS

HORIZON = 3
#: Application data used as numbers; a missing or unreadable value is -1.
APPLICATION_NUMBERS = ("int_rate", "dti", "annual_inc", "loan_amnt", "installment", "revol_util", "inq_last_6mths", "delinq_2yrs", "total_acc")
PREDICTORS = (*APPLICATION_NUMBERS, "term", "grade", "months_on_book", "n_late", "late_last_year", "months_since_late", "paid_share", "reports_share")


def warning_cases(history: DataFrame, book: DataFrame) -> DataFrame:
    """One row per loan and month in which it was 'current' and whose next three months lie within the history:
    loan_id, month (a number), label, and the ``PREDICTORS``.

    A month's last report counts.  Predictors come from the application and from reports up to that month; only the label
    looks ahead.  ``book`` has one row per loan.  The history is shuffled once, by loan."""
    history = history.filter(F.col(STATUS).isNotNull()).select("loan_id", "as_of", STATUS, "paid")
    n = partitions_for(history)
    reports = (history.repartition(n, "loan_id")
               .groupBy("loan_id", utc_month("as_of").alias("month")).agg(F.max(F.struct("as_of", STATUS, "paid")).alias("r")))
    number = lambda c: F.coalesce(parse_numeric(F.col(c).cast("string")), F.lit(-1.0)).alias(c)
    loans = book.select(F.col("id").alias("loan_id"), *map(number, APPLICATION_NUMBERS), F.coalesce(term_months("term"), F.lit(-1.0)).alias("term"),
                        F.ascii(normalize_token("grade")).cast("double").alias("grade"), issue_month().alias("issued")).repartition(n, "loan_id")
    known = reports.join(loans, "loan_id").select(
        "*", is_late(f"r.{STATUS}").cast("int").alias("late"), (normalize_token(f"r.{STATUS}") == "current").alias("good"),
        F.coalesce("r.paid", F.lit(0.0)).alias("paid"))

    by_month = Window.partitionBy("loan_id").orderBy("month")
    so_far, year = by_month.rangeBetween(Window.unboundedPreceding, 0), by_month.rangeBetween(-11, 0)
    last_late = F.max(F.when(F.col("late") == 1, F.col("month"))).over(so_far)
    months_seen = F.col("month") - F.min("month").over(so_far) + 1
    cases = known.withColumns({
        "label": F.coalesce(F.max("late").over(by_month.rangeBetween(1, HORIZON)), F.lit(0)).cast("double"),
        "months_on_book": F.coalesce(F.col("month") - F.col("issued"), F.lit(-1)).cast("double"),
        "n_late": F.sum("late").over(so_far).cast("double"), "late_last_year": F.sum("late").over(year).cast("double"),
        "months_since_late": F.coalesce(F.col("month") - last_late, F.lit(999)).cast("double"),
        "paid_share": F.when(F.col("installment") > 0, F.avg("paid").over(by_month.rangeBetween(-2, 0)) / F.col("installment")).otherwise(-1.0),
        "reports_share": F.count(F.lit(1)).over(so_far) / months_seen})
    last = history.agg(F.max(utc_month("as_of"))).first()[0] or 0
    return cases.filter(F.col("good") & (F.col("month") <= last - HORIZON)).select("loan_id", "month", "label", *PREDICTORS)
