"""Studies that look ahead in time, and the study of a CSV without keys."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from loanscope.operators.early_warning import PREDICTORS, warning_cases
from loanscope.operators.evaluation import roc_auc, threshold_counts
from loanscope.operators.snapshot import latest_loan_snapshot
from loanscope.plans import cleaning, early_warning, history, study
from loanscope.schema import CATEGORY_FEATURES, STATUS, STUDY_COLUMNS


def test_warnings_rank_late_cases_above_others(spark, medium):
    scored = early_warning.early_warning_study(spark, medium)
    assert scored.count() == scored.select("loan_id", "month").distinct().count() > 10_000
    assert scored.filter("prob_late not between 0 and 1 or label not in (0, 1)").count() == 0
    counts = threshold_counts(scored.withColumn("run", F.lit(1)), ["run"], "prob_late")
    assert roc_auc(counts, ["run"]).first()["roc_auc"] > 0.6


def test_predictors_do_not_know_the_future(spark, small):
    book = latest_loan_snapshot(cleaning.loans(spark, small)).persist()
    reports = history.payment_history(spark, small).persist()
    cut = F.lit("2015-06-15").cast("timestamp")
    month = 2015 * 12 + 1  # February 2015: its label is known in May
    columns = ["loan_id", "label", *PREDICTORS]
    known = sorted(map(tuple, warning_cases(reports.filter(F.col("as_of") < cut), book).filter(F.col("month") == month).select(*columns).collect()))
    later = sorted(map(tuple, warning_cases(reports, book).filter(F.col("month") == month).select(*columns).collect()))
    assert known == later and known


def test_backtest_trains_on_earlier_years_only(spark, small):
    rows = sorted(study.out_of_time_backtest(spark, small).collect())
    assert len(rows) > 3
    for before, after in zip(rows, rows[1:]):
        assert after["n_train"] == before["n_train"] + before["n_test"]
    assert all(r["n_hits"] <= min(r["n_late"], r["n_predicted_late"]) for r in rows)


def test_study_of_a_csv_counts_the_rows_of_the_table(spark, small):
    location = os.path.join(tempfile.mkdtemp(prefix="loanscope-csv-"), "loans")
    columns = ["desc", *reversed(STUDY_COLUMNS), STATUS]
    cleaning.loans(spark, small).select(*columns).repartition(3).write.options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(location)
    found = {(r["feature_set"], r["model"]): r for r in study.csv_loan_study(spark, location).collect()}
    balance = cleaning.split_class_balance(spark, small).collect()
    assert len(found) == 9
    for (name, _), r in found.items():
        own = [x for x in balance if x["feature_set"] == name]
        assert r["n_usable"] == sum(x["n_rows"] for x in own)
        assert r["n_late"] == sum(x["n_rows"] for x in own if x["label"] == 1.0)
        assert 0.2 < r["n_test"] / r["n_usable"] < 0.4
        assert r["recall"] is None or 0 <= r["recall"] <= 1


def test_study_of_a_csv_parses_its_numbers_once(spark, tmp_path, monkeypatch):
    books = []

    def only_keep(book):
        books.append(book)
        raise InterruptedError

    monkeypatch.setattr(study, "_study", only_keep)
    fields = {c: "1" for c in STUDY_COLUMNS} | {"term": " 36 months", "zip_code": "945xx", "grade": "B"}
    lines = [",".join((STATUS, *fields)), *[",".join(("Current", *(fields | {"dti": dti}).values())) for dti in (" 12.5 ", "n/a", "")]]
    (tmp_path / "loans.csv").write_text("\n".join(lines))
    with pytest.raises(InterruptedError):
        study.csv_loan_study(spark, str(tmp_path / "loans.csv"))
    text = {c for c, kind in books[0].dtypes if kind == "string"}
    assert text == {STATUS, "term", "zip_code", *CATEGORY_FEATURES}
    assert [r["dti"] for r in books[0].orderBy("id").collect()] == [12.5, None, None]


def test_study_of_a_csv_names_what_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nothing_here"):
        study.csv_loan_study(spark, str(tmp_path / "nothing_here"))
    (tmp_path / "loans.csv").write_text("loan_status,dti\nCurrent,1\n")
    with pytest.raises(ValueError, match="columns missing.*zip_code"):
        study.csv_loan_study(spark, str(tmp_path / "loans.csv"))
