"""Threshold metrics of scored hold-out rows.

For every group (a model run) and every distinct score ``t`` the curve point
counts the positive (label > 0.5) and negative rows scoring at least ``t``.
Rows are first reduced to one row per (group, score) with a partial
aggregation; cumulative counts then come from ``running_totals``, which never
puts a whole group into one task.  Recall, precision, F1 and the study's
"half F1" (precision x recall over their sum, which it printed as R2) are
column expressions over those counts.  The two areas under the curves are
sums of one trapezoid per curve point, so they need no second ordered pass.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.operators.cumulative import running_totals

POSITIVE_ABOVE = 0.5


def _div(a: Column, b: Column) -> Column:
    return F.try_divide(a.cast("double"), b.cast("double"))


def threshold_counts(scored: DataFrame, group_cols: list[str], score_col: str = "prediction",
                     label_col: str = "label", carry: list[str] | None = None) -> DataFrame:
    """One row per (group, distinct score): group columns, threshold, tp, fp,
    n_pos, n_neg, and pos/neg (the rows at exactly that score).

    Rows with a null label or score are left out.  ``carry`` columns are
    copied from the group's rows (their largest value).
    """
    carry = carry or []
    label = F.col(label_col)
    rows = scored.filter(label.isNotNull() & F.col(score_col).isNotNull())
    per_score = rows.groupBy(*group_cols, F.col(score_col).cast("double").alias("threshold")).agg(
        F.count_if(label > POSITIVE_ABOVE).alias("pos"),
        F.count_if(label <= POSITIVE_ABOVE).alias("neg"),
        *[F.max(c).alias(c) for c in carry],
    )
    cum = running_totals(per_score, group_cols, "threshold", ["pos", "neg"], descending=True)
    totals = cum.groupBy(*group_cols).agg(
        F.sum("pos").alias("n_pos"), F.sum("neg").alias("n_neg"), *[F.max(c).alias(f"_run_{c}") for c in carry])
    out = cum.drop(*carry).join(totals, group_cols)
    return out.select(
        *group_cols, *[F.col(f"_run_{c}").alias(c) for c in carry], "threshold",
        F.col("cum_pos").alias("tp"), F.col("cum_neg").alias("fp"), "n_pos", "n_neg", "pos", "neg",
    )


def recall(tp: Column | None = None, n_pos: Column | None = None) -> Column:
    """TP over all positives; 0 when there are none."""
    tp = F.col("tp") if tp is None else tp
    n_pos = F.col("n_pos") if n_pos is None else n_pos
    return F.coalesce(_div(tp, n_pos), F.lit(0.0))


def precision(tp: Column | None = None, fp: Column | None = None) -> Column:
    """TP over all rows at or above the threshold."""
    tp = F.col("tp") if tp is None else tp
    fp = F.col("fp") if fp is None else fp
    return _div(tp, tp + fp)


def f1(p: Column, r: Column) -> Column:
    """2PR / (P + R); 0 when P + R = 0."""
    return F.coalesce(_div(2 * p * r, p + r), F.lit(0.0))


def half_f1(p: Column, r: Column) -> Column:
    """PR / (P + R), half of F1; null (never NaN) when P + R = 0."""
    return _div(p * r, p + r)


def with_metrics(counts: DataFrame) -> DataFrame:
    """Add recall, precision, f1 and half_f1 to a ``threshold_counts`` frame."""
    r, p = recall(), precision()
    return counts.withColumns({"recall": r, "precision": p}).withColumns(
        {"f1": f1(F.col("precision"), F.col("recall")), "half_f1": half_f1(F.col("precision"), F.col("recall"))})


def metrics_by_threshold(scored: DataFrame, group_cols: list[str], score_col: str = "prediction",
                         label_col: str = "label", carry: list[str] | None = None) -> DataFrame:
    """Recall, precision, F1 and half-F1 at each distinct score per group."""
    return with_metrics(threshold_counts(scored, group_cols, score_col, label_col, carry))


def roc_auc(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Area under the ROC curve from (0,0) through each threshold's
    (fp/n_neg, tp/n_pos) to (1,1), by trapezoids; null without positives or
    negatives.  Equals P(positive scores above negative), ties counting half."""
    part = F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos"))
    agg = counts.groupBy(*group_cols).agg(
        F.max("n_pos").alias("n_pos"), F.max("n_neg").alias("n_neg"), F.sum(part).alias("_area"))
    auc = F.when((F.col("n_pos") > 0) & (F.col("n_neg") > 0),
                 F.col("_area") / (2.0 * F.col("n_pos") * F.col("n_neg")))
    return agg.select(*group_cols, "n_pos", "n_neg", auc.alias("roc_auc"))


def pr_auc(counts: DataFrame, group_cols: list[str]) -> DataFrame:
    """Area under the precision-recall curve: the points in descending score
    order, preceded by (0, precision at the highest score), joined by straight
    segments.  Null without positives."""
    tp_prev = F.col("tp") - F.col("pos")
    fp_prev = F.col("fp") - F.col("neg")
    p = precision()
    p_prev = F.when(tp_prev + fp_prev == 0, p).otherwise(_div(tp_prev, tp_prev + fp_prev))
    part = F.col("pos").cast("double") * (p + p_prev) / 2.0
    agg = counts.groupBy(*group_cols).agg(F.max("n_pos").alias("n_pos"), F.sum(part).alias("_area"))
    return agg.select(*group_cols, F.when(F.col("n_pos") > 0, F.col("_area") / F.col("n_pos")).alias("pr_auc"))


def confusion_matrix(scored: DataFrame, group_cols: list[str], label_col: str = "label",
                     prediction_col: str = "prediction") -> DataFrame:
    """Rows per (group, label, prediction); a null label is its own group."""
    return scored.groupBy(*group_cols, label_col, prediction_col).agg(F.count(F.lit(1)).alias("n_rows"))


def outlook_counts(scored: DataFrame, group_cols: list[str], prediction_col: str = "prediction",
                   late_label: float = 1.0, late_name: str = "n_late", other_name: str = "n_not_late",
                   total_name: str = "n_scored") -> DataFrame:
    """Rows predicted late (exactly the late label), the others, and all."""
    late = F.coalesce(F.col(prediction_col) == late_label, F.lit(False))
    agg = scored.groupBy(*group_cols).agg(F.count_if(late).alias(late_name), F.count(F.lit(1)).alias(total_name))
    return agg.select(*group_cols, late_name, (F.col(total_name) - F.col(late_name)).alias(other_name), total_name)


CALIBRATION_BANDS = 10


def calibration(scored: DataFrame, group_cols: list[str], score_col: str = "probability",
                label_col: str = "label", bands: int = CALIBRATION_BANDS) -> DataFrame:
    """Per group and probability band (band b holds scores in [b/bands,
    (b+1)/bands), the top band includes 1): rows, mean score and the share of
    positive rows.  A calibrated score has mean score close to that share."""
    score, label = F.col(score_col), F.col(label_col)
    rows = scored.filter(score.isNotNull() & label.isNotNull())
    band = F.least(F.floor(score * bands), F.lit(bands - 1)).cast("int")
    return rows.groupBy(*group_cols, band.alias("band")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(score).alias("mean_probability"),
        F.avg(F.when(label > POSITIVE_ABOVE, 1.0).otherwise(0.0)).alias("late_share"))
