"""What happened to loans month by month: moves between statuses, arrears, vintages and returns.

The payment history has one row per loan and month end.  Months are calendar
months in UTC, as whole numbers (year * 12 + month - 1), so that months on book
and neighbouring months are plain arithmetic.  Repeated rows never count twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.functions import finite_double, is_late, normalize_token
from loanscope.schema import STATUS
from loanscope.storage import ensure_checkpoint_dir

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")
CHARGED_OFF = "chargedoff"
REPAID = "fullypaid"


def utc_month(time: Column | str) -> Column:
    """Number of the calendar month of a timestamp, whatever the session's time zone."""
    utc = F.to_utc_timestamp(time, F.current_timezone())
    return F.year(utc) * 12 + F.month(utc) - 1


def issue_month(text: Column | str = "issue_d") -> Column:
    """Number of a month written 'Mon-YYYY'; null for any other text."""
    text = F.col(text) if isinstance(text, str) else text
    name = F.array_position(F.array(*map(F.lit, MONTHS)), F.substring(text, 1, 3)).cast("int")
    return F.when(text.rlike("^[A-Z][a-z]{2}-[0-9]{4}$") & (name > 0), F.substring(text, 5, 4).try_cast("int") * 12 + name - 1)


def first_day(month: Column | str) -> Column:
    month = F.col(month) if isinstance(month, str) else month
    return F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1))


def monthly_moves(history: DataFrame) -> DataFrame:
    """(loan_id, month, from_status, to_status): a loan's statuses in two successive months; months without a report have
    no move.  A month's last report counts.

    Every report stands under its own month as a start and under the month before as an end.  Both meet in one grouping,
    so a loan's reports need neither a sort nor a join."""
    report, kind = F.struct("as_of", normalize_token(STATUS).alias("status")), "struct<as_of:timestamp,status:string>"
    nothing, month = F.lit(None).cast(kind), utc_month("as_of")
    sides = F.array(F.struct(month.alias("month"), report.alias("start"), nothing.alias("end")),
                    F.struct((month - 1).alias("month"), nothing.alias("start"), report.alias("end")))
    rows = history.filter(F.col(STATUS).isNotNull()).select("loan_id", F.inline(sides))
    pairs = rows.groupBy("loan_id", "month").agg(F.max("start").alias("start"), F.max("end").alias("end"))
    return pairs.filter(F.col("start").isNotNull() & F.col("end").isNotNull()).select(
        "loan_id", "month", F.col("start.status").alias("from_status"), F.col("end.status").alias("to_status"))


def status_roll_rates(history: DataFrame) -> DataFrame:
    """How often loans move from one status to another within a month: from_status, to_status, n_moves and their share of
    all moves out of from_status.  Staying is a move too."""
    counts = monthly_moves(history).groupBy("from_status", "to_status").agg(F.count(F.lit(1)).alias("n_moves"))
    leaving = F.sum("n_moves").over(Window.partitionBy("from_status"))
    return counts.withColumn("share", F.col("n_moves") / leaving)


def roll_rate_forecast(history: DataFrame, months: int = 12) -> DataFrame:
    """Expected loans per status for each of the next ``months``: months_ahead, status, expected_loans.

    Every loan starts in its newest status.  Each month, the loans of a status spread by its roll rates; a status that no
    loan ever left keeps its loans.  Only the two tables of statuses are stepped forward, not the loans."""
    ensure_checkpoint_dir(history.sparkSession)
    reports = history.filter(F.col(STATUS).isNotNull()).select("loan_id", "as_of", normalize_token(STATUS).alias("status"))
    rates = status_roll_rates(history).select(F.col("from_status").alias("status"), "to_status", "share").checkpoint()
    newest = reports.groupBy("loan_id").agg(F.max(F.struct("as_of", "status"))["status"].alias("status"))
    # Statuses that are nobody's newest one are part of the forecast too, with 0 loans.
    ahead = (newest.groupBy("status").agg(F.count(F.lit(1)).cast("double").alias("expected_loans"))
             .unionByName(reports.select("status").distinct().withColumn("expected_loans", F.lit(0.0)))
             .groupBy("status").agg(F.sum("expected_loans").alias("expected_loans")).checkpoint())
    statuses, steps = ahead.select("status", F.lit(0.0).alias("expected_loans")), []
    for step in range(months + 1):
        steps.append(ahead.select(F.lit(step).alias("months_ahead"), "status", "expected_loans"))
        moved = ahead.join(rates, "status", "left").select(
            F.coalesce("to_status", "status").alias("status"), (F.col("expected_loans") * F.coalesce("share", F.lit(1.0))).alias("expected_loans"))
        ahead = moved.unionByName(statuses).groupBy("status").agg(F.sum("expected_loans").alias("expected_loans"))
        if step % 4 == 3:
            ahead = ahead.checkpoint()  # a few rows; keeps the plan short
    out = steps[0]
    for step in steps[1:]:
        out = out.unionByName(step)
    return out


def vintage_curves(history: DataFrame, book: DataFrame) -> DataFrame:
    """Per issue month and months on book: the cohort's loans, and those that have ever been late by then.

    ``book`` has one row per loan.  Months in which no loan reported are part of the curve."""
    month = utc_month("as_of")
    seen = history.groupBy("loan_id").agg(F.collect_set(month).alias("months"),
                                          F.collect_set(F.when(is_late(STATUS), month)).alias("late_months"))
    issued = book.select(F.col("id").alias("loan_id"), issue_month().alias("issued")).filter(F.col("issued").isNotNull())
    after_issue = lambda months: F.filter(months, lambda x: x > F.col("issued"))
    loans = seen.join(issued, "loan_id").select(
        "issued", (F.array_max(after_issue("months")) - F.col("issued")).alias("age"),
        (F.array_min(after_issue("late_months")) - F.col("issued")).alias("months_on_book")).filter(F.col("age").isNotNull())
    cohorts = loans.groupBy("issued").agg(F.count(F.lit(1)).alias("n_loans"), F.max("age").alias("oldest"))
    turned = loans.groupBy("issued", "months_on_book").agg(F.count(F.lit(1)).alias("n_turned"))
    grid = cohorts.select("issued", "n_loans", F.explode(F.sequence(F.lit(1), "oldest")).alias("months_on_book"))
    so_far = Window.partitionBy("issued").orderBy("months_on_book")
    n_late = F.coalesce(F.sum("n_turned").over(so_far), F.lit(0)).cast("long")
    return grid.join(turned, ["issued", "months_on_book"], "left").select(
        first_day("issued").alias("issue_month"), "months_on_book", "n_loans", n_late.alias("n_late")).withColumn(
        "late_share", F.col("n_late") / F.col("n_loans"))


def arrears_spells(history: DataFrame) -> DataFrame:
    """One row per stretch of late reports that no other report of the loan interrupts: loan_id, started_at, last_late_at,
    n_reports, paid, recovered (the loan has a later report)."""
    reports = history.filter(F.col(STATUS).isNotNull()).select("loan_id", "as_of", is_late(STATUS).alias("late"), STATUS, "paid").distinct()
    in_order = Window.partitionBy("loan_id").orderBy("as_of")
    starts = F.col("late") & ~F.coalesce(F.lag("late").over(in_order), F.lit(False))
    marked = reports.withColumns({"starts": starts.cast("int"), "followed": F.lead("late").over(in_order).isNotNull()})
    spells = marked.withColumn("spell", F.sum("starts").over(in_order)).filter("late").groupBy("loan_id", "spell")
    return spells.agg(F.min("as_of").alias("started_at"), F.max("as_of").alias("last_late_at"), F.count(F.lit(1)).alias("n_reports"),
                      F.coalesce(F.sum("paid"), F.lit(0.0)).alias("paid"), F.bool_and("followed").alias("recovered")).drop("spell")


def finished_loans(history: DataFrame, book: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Loans whose newest report says repaid or charged off, and their payments.

    First (loan_id, grade_token, funded_amnt), for loans with a positive amount and an issue month.  Then (loan_id,
    month_no, paid): dollars received per month since issue, from month 1; missing and negative payments count 0.
    One shuffle by loan brings everything together."""
    rows = history.select("loan_id", "as_of", STATUS, "paid").repartition("loan_id").distinct()
    newest = rows.filter(F.col(STATUS).isNotNull()).groupBy("loan_id").agg(
        F.max(F.struct("as_of", normalize_token(STATUS).alias("status")))["status"].alias("status"))
    loans = book.select(F.col("id").alias("loan_id"), normalize_token("grade").alias("grade_token"), finite_double("funded_amnt").alias("funded_amnt"),
                        issue_month().alias("issued")).filter((F.col("funded_amnt") > 0) & F.col("issued").isNotNull())
    loans = loans.join(newest.filter(F.col("status").isin(REPAID, CHARGED_OFF)).select("loan_id"), "loan_id")
    paid = F.greatest(F.coalesce(finite_double("paid"), F.lit(0.0)), F.lit(0.0))
    payments = rows.join(loans.select("loan_id", "issued"), "loan_id").select(
        "loan_id", (utc_month("as_of") - F.col("issued")).alias("month_no"), paid.alias("paid")).filter("month_no >= 1")
    return loans.drop("issued"), payments.groupBy("loan_id", "month_no").agg(F.sum("paid").alias("paid"))


def yearly_return(invested: Column, payments: Column) -> Column:
    """The yearly rate at which ``payments``, an array of (month_no, paid), are worth ``invested`` today; null without any.

    Looks for the monthly discount factor by halving an interval: the payments' worth rises with it.  One payment alone
    would need the largest factor, so that bounds the search."""
    worth = lambda factor: F.aggregate(payments, F.lit(0.0), lambda total, x: total + x["paid"] * F.pow(factor, x["month_no"]))
    alone = F.array_min(F.transform(F.filter(payments, lambda x: x["paid"] > 0), lambda x: F.pow(invested / x["paid"], 1 / x["month_no"])))
    start = F.struct(F.lit(0.0).alias("low"), F.greatest(alone, F.lit(1.0)).alias("high"))
    received = F.aggregate(payments, F.lit(0.0), lambda total, x: total + x["paid"])
    start = F.when(received >= invested, F.struct(F.lit(0.0).alias("low"), F.lit(1.0).alias("high"))).otherwise(start)

    def halve(range_: Column, _: Column) -> Column:
        middle = (range_["low"] + range_["high"]) / 2
        return F.when(worth(middle) < invested, F.struct(middle.alias("low"), range_["high"].alias("high"))).otherwise(
            F.struct(range_["low"].alias("low"), middle.alias("high")))

    factor = F.aggregate(F.sequence(F.lit(1), F.lit(64)), start, halve)["high"]
    return F.when(received > 0, F.pow(factor, -12) - 1)


def investor_return_by_grade(history: DataFrame, book: DataFrame) -> DataFrame:
    """Per grade token, what investors put into finished loans, what came back, and the yearly return."""
    loans, payments = finished_loans(history, book)
    by_month = payments.join(loans, "loan_id").groupBy("grade_token", "month_no").agg(F.sum("paid").alias("paid"))
    by_grade = by_month.groupBy("grade_token").agg(F.sort_array(F.collect_list(F.struct("month_no", "paid"))).alias("payments"))
    invested = loans.groupBy("grade_token").agg(F.count(F.lit(1)).alias("n_loans"), F.sum("funded_amnt").alias("invested"))
    rows = invested.join(by_grade, "grade_token", "left").withColumn(
        "payments", F.coalesce("payments", F.array().cast("array<struct<month_no:int,paid:double>>")))
    received = F.aggregate("payments", F.lit(0.0), lambda total, x: total + x["paid"])
    return rows.select("grade_token", "n_loans", "invested", received.alias("received"),
                       yearly_return(F.col("invested"), F.col("payments")).alias("annual_return"))


def loan_outcome_curves(history: DataFrame, book: DataFrame) -> DataFrame:
    """Per grade token and month of life: loans still open, those charged off and repaid in it, and the share of all loans
    that has ended so by then.

    Loans that still run count as open up to their last row and leave the count then, so they don't lower the shares."""
    month, status = utc_month("as_of"), normalize_token(STATUS)
    ended = F.struct("as_of", (status == CHARGED_OFF).alias("charged_off"))
    seen = history.groupBy("loan_id").agg(F.min(F.when(status.isin(CHARGED_OFF, REPAID), ended)).alias("end"), F.max("as_of").alias("last"))
    grades = book.select(F.col("id").alias("loan_id"), normalize_token("grade").alias("grade_token"), issue_month().alias("issued"))
    month = utc_month(F.coalesce("end.as_of", "last")) - F.col("issued")
    counts = seen.join(grades, "loan_id").select("grade_token", month.alias("month_no"), "end.charged_off").filter("month_no >= 1").groupBy(
        "grade_token", "month_no").agg(F.count(F.lit(1)).alias("n_seen"), F.count_if("charged_off").alias("n_charged_off"),
                                       F.count_if(~F.col("charged_off")).alias("n_repaid"))
    # One short array per grade: the shares of a month need those of the month before.
    months = F.sort_array(F.collect_list(F.struct("month_no", "n_seen", "n_charged_off", "n_repaid")))
    grades = counts.groupBy("grade_token").agg(months.alias("months"), F.max("month_no").alias("oldest"), F.sum("n_seen").alias("n_loans"))
    kind = "array<struct<month_no:int,n_at_risk:bigint,n_charged_off:bigint,n_repaid:bigint,charged_off_share:double,repaid_share:double,n_left:bigint>>"
    by_month = F.map_from_arrays(F.transform("months", lambda x: x["month_no"]), "months")

    def step(curve: Column, number: Column) -> Column:
        before, own = F.get(curve, F.size(curve) - 1), F.try_element_at("by_month", number)
        known = lambda value, default: F.coalesce(value, default)
        at_risk = known(before["n_left"], F.col("n_loans"))
        charged_off, repaid = (known(before[x], F.lit(0.0)) for x in ("charged_off_share", "repaid_share"))
        each = (1 - charged_off - repaid) / at_risk
        n_charged_off, n_repaid, n_seen = (known(own[x], F.lit(0)).cast("long") for x in ("n_charged_off", "n_repaid", "n_seen"))
        return F.concat(curve, F.array(F.struct(
            number.alias("month_no"), at_risk.alias("n_at_risk"), n_charged_off.alias("n_charged_off"), n_repaid.alias("n_repaid"),
            (charged_off + each * n_charged_off).alias("charged_off_share"), (repaid + each * n_repaid).alias("repaid_share"),
            (at_risk - n_seen).alias("n_left"))).cast(kind))

    curve = F.aggregate(F.sequence(F.lit(1), "oldest"), F.array().cast(kind), step)
    return grades.withColumn("by_month", by_month).select("grade_token", F.inline(curve)).drop("n_left")
