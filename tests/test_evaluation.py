"""Threshold metrics on small scored sets worked out by hand, and the
blocked running sum against a plain cumulative sum."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from loanscope.operators import evaluation as ev
from loanscope.operators.cumulative import running_totals


def _metrics(spark, pairs):
    df = spark.createDataFrame([("r", float(p), float(lab)) for p, lab in pairs],
                               "run_id string, prediction double, label double")
    rows = ev.metrics_by_threshold(df, ["run_id"]).collect()
    return {r["threshold"]: (r["recall"], r["precision"], r["f1"], r["half_f1"]) for r in rows}


def _close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and abs(x - y) < 1e-6)
               for x, y in zip(a, b))


def test_two_thresholds(spark):
    pairs = [(1, 1)] * 3 + [(1, 0)] + [(0, 1)] * 2 + [(0, 0)] * 4
    m = _metrics(spark, pairs)
    assert _close(m[1.0], (0.6, 0.75, 2 / 3, 1 / 3))
    assert _close(m[0.0], (1.0, 0.5, 2 / 3, 1 / 3))


def test_no_positives(spark):
    m = _metrics(spark, [(1, 0), (0, 0)])
    assert _close(m[1.0], (0.0, 0.0, 0.0, None)) and _close(m[0.0], (0.0, 0.0, 0.0, None))


def test_one_predicted_class(spark):
    assert _close(_metrics(spark, [(0, 1), (0, 0)])[0.0], (1.0, 0.5, 2 / 3, 1 / 3))


def test_three_classes(spark):
    m = _metrics(spark, [(2, 2), (1, 0), (0, 1), (0, 0)])
    assert _close(m[2.0], (0.5, 1.0, 2 / 3, 1 / 3))
    assert _close(m[1.0], (0.5, 0.5, 0.5, 0.25))
    assert _close(m[0.0], (1.0, 0.5, 2 / 3, 1 / 3))


def test_auc_against_pair_counting(spark):
    rng = random.Random(3)
    rows = [("a", round(rng.random(), 2), float(rng.random() < 0.4)) for _ in range(300)]
    df = spark.createDataFrame(rows, "run_id string, probability double, label double")
    counts = ev.threshold_counts(df, ["run_id"], score_col="probability")
    auc = ev.roc_auc(counts, ["run_id"]).first()["roc_auc"]
    pos = [s for _, s, lab in rows if lab > 0.5]
    neg = [s for _, s, lab in rows if lab <= 0.5]
    expected = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))
    assert abs(auc - expected) < 1e-9


@pytest.mark.parametrize("mode", ["range", "fixed"])
def test_running_totals_match_plain_cumsum(spark, mode):
    rng = random.Random(11)
    rows = [(g, k, rng.randint(0, 5)) for g in ("x", "y", "z") for k in rng.sample(range(5000), 700)]
    df = spark.createDataFrame(rows, "g string, k long, v long")
    block = (F.col("k") / 97).cast("long") if mode == "fixed" else None
    out = running_totals(df, ["g"], "k", ["v"], descending=(mode == "range"), block=block, n_blocks=5)
    got = {(r["g"], r["k"]): r["cum_v"] for r in out.collect()}
    for g in ("x", "y", "z"):
        items = sorted(((k, v) for gg, k, v in rows if gg == g), reverse=(mode == "range"))
        total = 0
        for k, v in items:
            total += v
            assert got[(g, k)] == total


def test_metrics_of_runs_without_labels_are_empty(spark):
    df = spark.createDataFrame([("r", 1.0, None), ("r", 0.0, None)],
                               "run_id string, prediction double, label double")
    assert ev.metrics_by_threshold(df, ["run_id"]).count() == 0
    counts = ev.threshold_counts(df, ["run_id"], score_col="prediction")
    assert ev.roc_auc(counts, ["run_id"]).count() == 0 and ev.pr_auc(counts, ["run_id"]).count() == 0


def test_running_totals_of_an_empty_frame(spark):
    df = spark.createDataFrame([], "g string, k long, v long")
    assert running_totals(df, ["g"], "k", ["v"]).count() == 0
