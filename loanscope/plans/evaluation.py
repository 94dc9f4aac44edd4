"""Evaluation jobs over scored hold-out rows (the ``holdout_scores`` table:
one row per model run and test loan with its predicted class, probability
and true label)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanscope.operators import evaluation as ev
from loanscope.sources import read_table

SCORES = "holdout_scores"
RUN = ["run_id"]


def scores(spark: SparkSession, folder: str) -> DataFrame:
    """The scored hold-out table."""
    return read_table(spark, folder, SCORES)


def threshold_confusion(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and distinct predicted class: true and false positives at or above it."""
    c = ev.threshold_counts(scores(spark, folder), RUN)
    return c.select("run_id", "threshold", "tp", "fp", "n_pos", "n_neg")


def _metric(spark: SparkSession, folder: str, name: str) -> DataFrame:
    m = ev.metrics_by_threshold(scores(spark, folder), RUN)
    return m.select("run_id", "threshold", name)


def recall_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Recall per run and distinct predicted class."""
    return _metric(spark, folder, "recall")


def precision_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Precision per run and distinct predicted class."""
    return _metric(spark, folder, "precision")


def f1_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """F1 per run and distinct predicted class."""
    return _metric(spark, folder, "f1")


def half_f1_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Precision x recall over their sum (half of F1) per run and threshold."""
    return _metric(spark, folder, "half_f1")


def metrics_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Recall, precision, F1 and half F1 by threshold for every run, with its feature set and model."""
    m = ev.metrics_by_threshold(scores(spark, folder), RUN, carry=["feature_set", "model"])
    return m.select("feature_set", "model", "run_id", "threshold", "recall", "precision", "f1", "half_f1")


def _probability_counts(spark: SparkSession, folder: str) -> DataFrame:
    return ev.threshold_counts(scores(spark, folder), RUN, score_col="probability")


def probability_curve_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """The precision-recall curve of each run's probability score."""
    m = ev.with_metrics(_probability_counts(spark, folder))
    return m.select("run_id", "threshold", "tp", "fp", "recall", "precision", "f1")


def roc_auc_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Area under each run's ROC curve of the probability score."""
    return ev.roc_auc(_probability_counts(spark, folder), RUN)


def pr_auc_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Area under each run's precision-recall curve of the probability score."""
    return ev.pr_auc(_probability_counts(spark, folder), RUN)


def confusion_matrix_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per run, true label and predicted class."""
    return ev.confusion_matrix(scores(spark, folder), RUN)


def portfolio_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: rows predicted late, the others, and all."""
    return ev.outlook_counts(scores(spark, folder), RUN)


def calibration_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and tenth of the probability range: rows, mean score and observed late share."""
    return ev.calibration(scores(spark, folder), RUN).select(
        "run_id", "band", "n_rows", "mean_probability", "late_share")
