"""The study of job and loan titles."""

from __future__ import annotations

from pyspark.sql import functions as F

from loanscope.operators.evaluation import roc_auc, threshold_counts
from loanscope.plans import cleaning, text_study


def test_both_models_rank_late_loans_first(spark, medium):
    scored = text_study.text_feature_study(spark, medium)
    expected = cleaning.features_mixed20(spark, medium).select("id", "extracted_at", "label").join(
        cleaning.train_test_split(spark, medium).filter("feature_set = 'mixed20' and split = 'test'").select("id").distinct(), "id")
    rows = scored.select("id", "extracted_at", "label")
    assert rows.exceptAll(expected).isEmpty() and expected.exceptAll(rows).isEmpty()
    for name in ("prob_late_plain", "prob_late_text"):
        assert scored.filter(~F.col(name).between(0, 1)).isEmpty()
        counts = threshold_counts(scored.filter("label in (0, 1)").withColumn("run", F.lit(1)), ["run"], name)
        assert roc_auc(counts, ["run"]).first()["roc_auc"] > 0.6


def test_words_ignore_case_and_outer_space(spark):
    rows = spark.createDataFrame([(" Truck  Driver\n", None), ("truck driver", "  "), (None, "CAR car"), (None, None)], "emp_title string, title string")
    assert [r[0] for r in rows.select(text_study.words_of()).collect()] == [
        ["emp_title:truck", "emp_title:driver"], ["emp_title:truck", "emp_title:driver"], ["title:car", "title:car"], []]
