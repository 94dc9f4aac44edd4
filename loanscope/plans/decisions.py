"""Jobs that turn forecasts into decisions and check them against what happened."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.models.classifiers import MODEL_SEED, label_metadata
from loanscope.operators import cohorts, decisions, features
from loanscope.operators.history import first_day, utc_month
from loanscope.operators.snapshot import latest_loan_snapshot
from loanscope.plans.cleaning import loans
from loanscope.plans.history import payment_history
from loanscope.plans.modelling import LATE_LABEL, PreparedData, mixed20_tree
from loanscope.schema import MIXED20, STATUS
from loanscope.sources import read_table
from loanscope.storage import job_folder, stored

#: The time of the first export of the loan book.
FORECAST_TIME = datetime(2019, 1, 31, 23, tzinfo=timezone.utc)
TREES, DEPTH = 20, 6


def funding_cutoff_study(spark: SparkSession, folder: str) -> DataFrame:
    """What investors would have earned by funding only loans up to each risk score, and which limit pays best."""
    book = latest_loan_snapshot(loans(spark, folder), ["grade", "funded_amnt", "issue_d"])
    return decisions.funding_cutoffs(read_table(spark, folder, "holdout_scores"), payment_history(spark, folder), book)


def outlook_followup(spark: SparkSession, folder: str, known_at: datetime = FORECAST_TIME) -> DataFrame:
    """Running loans as forecast at ``known_at``, and what the feed reported of them later: id, prediction, n_reports,
    turned_late, first_late_at.

    Vocabularies and tree are learned from exports up to ``known_at`` alone.  Recall and precision of the late forecasts are
    written to the job's folder (``quality``)."""
    data = PreparedData.from_book(loans(spark, folder).filter(F.col("extracted_at") <= F.lit(known_at)))
    running = cohorts.current_cohort(latest_loan_snapshot(data.book, [STATUS, *MIXED20.columns]))
    forecast = mixed20_tree(data).predict(features.scorable_features(running, MIXED20, data.vocab)).select("id", "prediction")
    later = decisions.later_reports(read_table(spark, folder, "status_updates"), known_at).withColumnRenamed("loan_id", "id")
    checked = stored(forecast.join(later, "id"), "outlook_followup")
    late, warned = F.col("turned_late"), F.col("prediction") == LATE_LABEL
    checked.agg(F.count(F.lit(1)).alias("n_loans"), F.try_divide(F.count_if(late & warned), F.count_if(late)).alias("recall"),
                F.try_divide(F.count_if(late & warned), F.count_if(warned)).alias("precision")).write.parquet(
        os.path.join(job_folder(spark, "outlook_followup"), "quality"))
    return checked


def loss_reserve(spark: SparkSession, folder: str) -> DataFrame:
    """Money that running loans will probably lose within a year, as estimated in the last month of the history and a year
    before: forecast_month, loan_id, balance, prob_charge_off, expected_loss, charged_off (null: not known yet).

    Each forecast learns from the loans that ran a year before it, whose outcome was known by then.  The reserve per forecast
    month, with expected and actual charge-offs, is written to the job's folder (``reserve``)."""
    history = payment_history(spark, folder)
    last = history.agg(F.max(utc_month("as_of"))).first()[0]
    if last is None:
        raise ValueError("the payment history is empty: nothing to learn from")
    months = [last - 2 * decisions.YEAR, last - decisions.YEAR, last]
    book = latest_loan_snapshot(loans(spark, folder), [*decisions.RESERVE_APPLICATION, "term", "grade", "issue_d", "funded_amnt"])
    cases = stored(decisions.reserve_cases(history, book, months), "loss_reserve_cases")
    forecasts = None
    for learned_from, month in zip(months, months[1:]):
        train = cases.filter(F.col("month") == learned_from).withColumn("label", F.col("charged_off").cast("double")).withMetadata("label", label_metadata(2))
        if train.isEmpty():
            raise ValueError("a forecast needs loans that ran a year before it: the payment history is too short")
        forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=MODEL_SEED)
        model = Pipeline(stages=[VectorAssembler(inputCols=list(decisions.RESERVE_PREDICTORS), outputCol="features"), forest]).fit(train)
        scored = model.transform(cases.filter(F.col("month") == month)).select(
            first_day("month").alias("forecast_month"), "loan_id", "balance", vector_to_array("probability")[1].alias("prob_charge_off"),
            F.when(F.col("month") < last, F.col("charged_off")).alias("charged_off"))
        forecasts = scored if forecasts is None else forecasts.unionByName(scored)
    estimate = stored(forecasts.select("forecast_month", "loan_id", "balance", "prob_charge_off",
                                       (F.col("balance") * F.col("prob_charge_off")).alias("expected_loss"), "charged_off"), "loss_reserve")
    estimate.groupBy("forecast_month").agg(
        F.count(F.lit(1)).alias("n_loans"), F.sum("expected_loss").alias("reserve"), F.sum("prob_charge_off").alias("expected_charge_offs"),
        F.sum(F.col("charged_off").cast("int")).alias("charge_offs"), F.sum(F.when(F.col("charged_off"), F.col("balance"))).alias("balance_charged_off")
    ).write.parquet(os.path.join(job_folder(spark, "loss_reserve"), "reserve"))
    return estimate
