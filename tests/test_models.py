"""Model guarantees: likelihood optimum, tree shape, forest vote, round trip
and stable segments."""

from __future__ import annotations

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from loanscope.models.classifiers import fit_logistic, row_blocks
from loanscope.models.segments import assign_segments, fit_segments
from loanscope.plans import cleaning, modelling, study
from loanscope.plans.modelling import PreparedData, fit_models
from loanscope.schema import CORE4, MIXED20, FeatureSet


def _newton_softmax(x, y, k, iters=100):
    """Maximum-likelihood multinomial logistic regression without intercept,
    by Newton's method with class 0 as reference (brute force for checking)."""
    n, p = x.shape
    b = np.zeros((k - 1) * p)
    for _ in range(iters):
        z = np.hstack([np.zeros((n, 1)), x @ b.reshape(k - 1, p).T])
        z -= z.max(axis=1, keepdims=True)
        pr = np.exp(z) / np.exp(z).sum(axis=1, keepdims=True)
        onehot = np.eye(k)[y]
        g = ((onehot - pr)[:, 1:, None] * x[:, None, :]).reshape(n, -1).sum(axis=0)
        h = np.zeros(((k - 1) * p, (k - 1) * p))
        for a in range(1, k):
            for c in range(1, k):
                w = pr[:, a] * ((a == c) - pr[:, c])
                h[(a - 1) * p:a * p, (c - 1) * p:c * p] = -(x * w[:, None]).T @ x
        step = np.linalg.solve(h - 1e-9 * np.eye(len(b)), g)
        b -= step
        if np.abs(step).max() < 1e-12:
            break
    z = np.hstack([np.zeros((n, 1)), x @ b.reshape(k - 1, p).T])
    pr = np.exp(z - z.max(axis=1, keepdims=True))
    return pr / pr.sum(axis=1, keepdims=True)


@pytest.mark.parametrize("k", [2, 3])
def test_logistic_regression_reaches_the_likelihood_optimum(spark, k):
    rng = np.random.default_rng(5)
    n = 600
    # Made-up features on very different scales, like incomes next to counts.
    x = np.column_stack([rng.normal(50000, 20000, n), rng.integers(0, 5, n), rng.normal(15, 5, n)])
    logits = np.column_stack([np.zeros(n), 1e-5 * x[:, 0] - 0.3 * x[:, 1] + 0.05 * x[:, 2] - 0.5,
                              -0.3 * x[:, 2] + 2.0])[:, :k]
    pr = np.exp(logits) / np.exp(logits).sum(axis=1, keepdims=True)
    y = np.array([rng.choice(k, p=row) for row in pr])
    fs = FeatureSet("test3", ("a", "b", "c"))
    df = spark.createDataFrame([(i, float(lab), [float(v) for v in row]) for i, (lab, row) in enumerate(zip(y, x))],
                               "id long, label double, features array<double>")
    model = fit_logistic(df, fs, k)
    got = np.array([r["prob_late"] for r in model.predict(df).orderBy("id").collect()])
    expected = _newton_softmax(x, y, k)[:, 1]
    assert np.abs(got - expected).max() < 1e-3


def test_logistic_regression_on_real_features_matches_an_independent_fit(fitted):
    data, models = fitted
    rows = data.train(MIXED20)
    got = models["logistic_regression"].predict_into(rows, "prediction", "prob_late").select(
        "features", "label", "prob_late").toPandas()
    x, y = np.stack(got["features"].to_numpy()), got["label"].to_numpy().astype(int)
    x = x / np.sqrt((x ** 2).mean(axis=0)).clip(1e-300)
    expected = _newton_softmax(x, y, data.vocab.n_classes, iters=40)[:, 1]
    assert np.abs(got["prob_late"].to_numpy() - expected).max() < 1e-3


@pytest.fixture(scope="module")
def fitted(spark, medium):
    data = PreparedData.from_book(cleaning.loans(spark, medium))
    return data, fit_models(data, MIXED20)


def test_tree_shape_and_nominal_slots(fitted):
    data, models = fitted
    tree = models["decision_tree"].model
    assert tree.depth <= 5 and tree.numClasses == data.vocab.n_classes
    for slot in MIXED20.nominal:
        assert not re.search(rf"feature {slot} <=", tree.toDebugString)


def test_forest_predicts_the_majority_of_its_trees(fitted):
    data, models = fitted
    forest = models["random_forest"]
    assert len(forest.model.trees) == 5 and all(t.depth <= 5 for t in forest.model.trees)
    test = data.test(MIXED20).limit(400).persist()
    voted = {(r["id"], r["extracted_at"]): r["prediction"] for r in forest.predict(test).collect()}
    from loanscope.models.classifiers import as_ml_frame

    ml = as_ml_frame(test, MIXED20, forest.arities, forest.n_classes)
    votes = {}
    for i, tree in enumerate(forest.model.trees):
        out = tree.copy().setPredictionCol("p").setRawPredictionCol("").setProbabilityCol("").transform(ml)
        for r in out.select("id", "extracted_at", "p").collect():
            votes.setdefault((r["id"], r["extracted_at"]), []).append(r["p"])
    for key, vs in votes.items():
        counts = {c: vs.count(c) for c in set(vs)}
        best = max(counts.values())
        assert voted[key] == min(c for c, n in counts.items() if n == best)


def test_mixed20_tree_beats_the_majority_class(spark, large):
    data = PreparedData.from_book(cleaning.loans(spark, large))
    models = fit_models(data, MIXED20, ("decision_tree",))
    train_labels = [r["label"] for r in data.train(MIXED20).groupBy("label").count().orderBy(F.desc("count")).collect()]
    majority = train_labels[0]
    pred = models["decision_tree"].predict(data.test(MIXED20))
    acc = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    base = pred.agg(F.avg((F.col("label") == majority).cast("double"))).first()[0]
    assert acc > base


def test_model_roundtrip_scores_identically(spark, small):
    rows = study.model_roundtrip(spark, small).collect()
    assert rows and all(r["prediction_before"] == r["prediction_after"] for r in rows)


def test_outlook_counts_every_scorable_running_loan(spark, small):
    outlook = modelling.current_loan_outlook(spark, small).first()
    funnel = {r["stage"]: r["n_rows"] for r in cleaning.row_funnel(spark, small).collect()}
    assert outlook["n_scored"] == funnel["current_scorable"] == outlook["n_late"] + outlook["n_on_time"]


def test_unfinished_segments_are_an_error(spark, small, monkeypatch):
    monkeypatch.setattr("loanscope.models.segments.SEGMENT_MAX_ITER", 1)
    with pytest.raises(RuntimeError, match="not converged"):
        fit_segments(study._core4_rows(spark, small))


def test_segments_are_a_stable_two_means(spark, small):
    canonical = cleaning.loans(spark, small)
    rows = study._core4_rows(spark, small)
    model = fit_segments(rows)
    assigned = assign_segments(model, rows).collect()
    x = np.array([r["features"] for r in assigned])
    seg = np.array([r["segment"] for r in assigned])
    scaled = x / x.std(axis=0, ddof=1)
    assert set(seg) == {0, 1}
    centres = np.array([scaled[seg == s].mean(axis=0) for s in (0, 1)])
    model_centres = np.array(model.stages[-1].clusterCenters())
    assert np.allclose(centres, model_centres, rtol=1e-6, atol=1e-9)
    d = ((scaled[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)
    nearer = d[np.arange(len(seg)), seg] <= d[np.arange(len(seg)), 1 - seg] + 1e-9
    assert nearer.all()
    assert canonical is not None


def test_study_stops_with_a_message_when_the_table_is_missing(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="loan table not found"):
        study.run_study(spark, str(tmp_path / "no_such_table.parquet"))


def test_feature_importances_are_shares(spark, small):
    rows = modelling.feature_importance_by_run(spark, small).collect()
    totals: dict[tuple[str, str], float] = {}
    for r in rows:
        assert r["importance"] >= 0.0
        totals[(r["feature_set"], r["model"])] = totals.get((r["feature_set"], r["model"]), 0.0) + r["importance"]
    assert len(totals) == 6 and all(abs(t - 1.0) < 1e-9 or t == 0.0 for t in totals.values())


def test_study_report_is_complete(spark, small):
    report = study.run_study(spark, f"{small}/loan_listings.parquet")
    stages = {r["stage"]: r["n_rows"] for r in report.row_funnel.collect()}
    statuses = {r["loan_status"]: r["n_rows"] for r in report.status_distribution.collect()}
    assert sum(statuses.values()) == stages["historical"]
    pairs = {(r["feature_set"], r["model"]) for r in report.metrics.collect()}
    assert len(pairs) == 9
    outlook = report.outlook.first()
    assert outlook["n_scored"] == stages["current_scorable"]
    assert report.vocabulary.filter("column_name = 'loan_status'").count() >= 2


def test_cross_validation_covers_every_pair(spark, small):
    rows = study.cross_validated_comparison(spark, small).collect()
    assert len(rows) == 9 and all(r["folds"] == 3 for r in rows)
    for r in rows:
        assert 0.0 <= r["recall"] <= 1.0 and 0.0 <= r["f1"] <= 1.0


def test_fits_read_rows_in_blocks(spark):
    rows = spark.range(0, 1000, 1, 2).selectExpr("array(double(id), 1.0D) features", "double(id % 2) label")
    blocks = row_blocks(rows, np.array([[2.0, 0.0], [0.0, 1.0]])).collect()
    assert len(blocks) == 2
    x, y = np.frombuffer(b"".join(b["x"] for b in blocks)).reshape(-1, 2), np.frombuffer(b"".join(b["y"] for b in blocks), np.int64)
    assert (x[:, 0] == 2 * np.arange(1000)).all() and (x[:, 1] == 1).all() and (y == np.arange(1000) % 2).all()
