"""From scores to money: which loans to fund, what to set aside, and whether forecasts came true."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.functions import finite_double, is_late, normalize_token, parse_numeric, term_months
from loanscope.operators.cumulative import running_totals
from loanscope.operators.history import CHARGED_OFF, REPAID, finished_loans, issue_month, utc_month
from loanscope.operators.timeline import monthly_reports
from loanscope.schema import STATUS
from loanscope.storage import ensure_checkpoint_dir

YEAR = 12
#: What a charge-off is predicted from; a missing or unreadable application value is -1.
RESERVE_APPLICATION = ("int_rate", "dti", "annual_inc", "installment", "revol_util")
RESERVE_PREDICTORS = (*RESERVE_APPLICATION, "term", "grade", "age", "late_now", "n_late", "n_late_recently", "balance_share")


def funding_cutoffs(scores: DataFrame, history: DataFrame, book: DataFrame) -> DataFrame:
    """Per run and distinct probability, what funding only finished loans at or below it would have cost and returned:
    run_id, cutoff, n_funded, invested, received, is_best (the greatest gain, at the lowest such cutoff).

    Scores without a finite probability don't count, and a repeated score counts once."""
    ensure_checkpoint_dir(scores.sparkSession)
    loans, payments = finished_loans(history, book)
    returned = payments.groupBy("loan_id").agg(F.sum("paid").alias("received"))
    loans = loans.join(returned, "loan_id", "left").select("loan_id", F.col("funded_amnt").alias("invested"), F.coalesce("received", F.lit(0.0)).alias("received"))
    scored = scores.select("run_id", "loan_id", finite_double("probability").alias("cutoff")).filter(F.col("cutoff").isNotNull()).distinct()
    at_cutoff = scored.join(loans, "loan_id").groupBy("run_id", "cutoff").agg(
        F.count(F.lit(1)).alias("n_funded"), F.sum("invested").alias("invested"), F.sum("received").alias("received"))
    totals = running_totals(at_cutoff, ["run_id"], "cutoff", ["n_funded", "invested", "received"])
    curve = totals.select("run_id", "cutoff", *[F.col(f"cum_{c}").alias(c) for c in ("n_funded", "invested", "received")]).checkpoint()
    gain = F.struct(F.col("received") - F.col("invested"), -F.col("cutoff"))
    best = curve.groupBy("run_id").agg(F.max_by("cutoff", gain).alias("best"))
    return curve.join(best, "run_id").withColumn("is_best", F.col("cutoff") == F.col("best")).drop("best")


def later_reports(updates: DataFrame, known_at: datetime) -> DataFrame:
    """What the servicing feed says of each loan after ``known_at``: loan_id, n_reports, turned_late, first_late_at."""
    reports = monthly_reports(updates.filter(F.col("as_of") > F.lit(known_at))).filter(F.col(STATUS).isNotNull())
    return reports.groupBy("loan_id").agg(F.count(F.lit(1)).alias("n_reports"), F.bool_or(is_late(STATUS)).alias("turned_late"),
                                          F.min(F.when(is_late(STATUS), F.col("as_of"))).alias("first_late_at"))


def reserve_cases(history: DataFrame, book: DataFrame, months: list[int]) -> DataFrame:
    """Loans still running at the end of each of ``months``: month, loan_id, balance, charged_off (within the twelve months
    after), and the ``RESERVE_PREDICTORS``.

    All but ``charged_off`` come from the application and from rows up to that month.  The balance is the funded amount with
    monthly interest, less the payments with the interest that they saved, so no loan's months need to be put in order.
    ``book`` has one row per loan."""
    number = lambda c: F.coalesce(parse_numeric(F.col(c).cast("string")), F.lit(-1.0)).alias(c)
    loans = book.select(
        F.col("id").alias("loan_id"), *map(number, RESERVE_APPLICATION), F.coalesce(term_months("term"), F.lit(-1.0)).alias("term"),
        F.ascii(normalize_token("grade")).cast("double").alias("grade"), issue_month().alias("issued"), finite_double("funded_amnt").alias("funded"),
        (1 + finite_double("int_rate") / 1200).alias("growth")).filter("issued is not null and funded is not null and growth is not null")
    rows = history.select("loan_id", "as_of", STATUS, "paid").distinct().join(loans, "loan_id").withColumns({
        "month": utc_month("as_of"), "status": F.when(F.col(STATUS).isNotNull(), normalize_token(STATUS)), "late": is_late(STATUS),
        "paid": F.greatest(F.coalesce(finite_double("paid"), F.lit(0.0)), F.lit(0.0))}).filter("month > issued")
    age, wanted = F.col("month") - F.col("issued"), []
    for month in months:
        known = F.col("month") <= month
        wanted.append(F.struct(
            F.lit(month).alias("month"), F.max(F.when(known & F.col("status").isNotNull(), F.struct("as_of", "status", "late"))).alias("newest"),
            F.max(F.when(known, age)).cast("double").alias("age"), F.sum(F.when(known, F.col("paid") * F.pow("growth", -age))).alias("paid"),
            F.count_if(known & F.col("late")).cast("double").alias("n_late"),
            F.count_if(known & F.col("late") & (F.col("month") > month - 6)).cast("double").alias("n_late_recently"),
            F.count_if((F.col("month") > month) & (F.col("month") <= month + YEAR) & (F.col("status") == CHARGED_OFF)).alias("n_ends")))
    own = [c for c in loans.columns if c != "loan_id"]
    states = rows.groupBy("loan_id").agg(F.first(F.struct(*own)).alias("loan"), F.array(*wanted).alias("states")).select("loan_id", "loan.*", F.inline("states"))
    balance = F.greatest(F.pow("growth", "age") * (F.col("funded") - F.col("paid")), F.lit(0.0))
    running = states.filter(~F.col("newest.status").isin(CHARGED_OFF, REPAID)).withColumns({
        "balance": balance, "charged_off": F.col("n_ends") > 0, "late_now": F.col("newest.late").cast("double"),
        "balance_share": F.when(F.col("funded") > 0, balance / F.col("funded")).otherwise(0.0)})
    return running.select("month", "loan_id", "balance", "charged_off", *RESERVE_PREDICTORS)
