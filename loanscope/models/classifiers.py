"""The study's three classifiers on ``pyspark.ml``.

Rows carry ``features`` as array<double> (slot order of the feature set) and
``label`` as a double class.  Before fitting, the features become an ML
vector whose metadata declares the nominal slots and their arities, and the
label gets nominal metadata with the class count, so every model sees all
classes of the vocabulary even when a split lacks one.

* Logistic regression: multinomial, unpenalised, no intercept, fitted to
  maximum likelihood by Newton's method with one distributed pass per step.
  Without centring, the raw features (incomes in millions next to counts)
  make the problem very ill-conditioned, so the passes run on features
  whitened by the inverse square root of their uncentred second moment
  matrix (one aggregate pass; a p x p matrix on the driver).  The fitted
  probabilities do not change under that invertible map, and the
  coefficients are mapped back, so scoring reads the original features.
* Decision tree: Gini, depth at most 5, nominal slots split as unordered
  categories; a node may be as small as one row.
* Random forest: five such trees on bootstrap samples with about sqrt(p)
  candidate features per node, predicting by a majority vote of the trees
  (ties to the lowest class), not by averaged probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanscope.partitions import partitions_for
from loanscope.schema import FeatureSet

# Seed of the tree learners, so reruns on the same partitioning are equal.
MODEL_SEED = 25896
MAX_DEPTH = 5
FOREST_TREES = 5
# Newton iterations of the logistic regression stop when the relative gain in
# log-likelihood falls below this (or the step vanishes).
LR_TOLERANCE = 1e-12
LR_MAX_ITER = 50
# Eigenvalues below this share of the largest are treated as zero when
# whitening (exactly collinear features).
WHITEN_EPS = 1e-12


def vector_metadata(fs: FeatureSet, arities: dict[int, int]) -> dict:
    """ML attribute metadata for a feature vector: nominal slots with their
    arity, the rest numeric."""
    numeric = [{"idx": i, "name": c} for i, c in enumerate(fs.columns) if i not in arities]
    nominal = [{"idx": i, "name": fs.columns[i], "num_vals": int(a)} for i, a in sorted(arities.items())]
    attrs = {"numeric": numeric}
    if nominal:
        attrs["nominal"] = nominal
    return {"ml_attr": {"attrs": attrs, "num_attrs": fs.size}}


def label_metadata(n_classes: int) -> dict:
    return {"ml_attr": {"type": "nominal", "num_vals": int(n_classes)}}


def as_ml_frame(df: DataFrame, fs: FeatureSet, arities: dict[int, int], n_classes: int,
                features: Column | None = None) -> DataFrame:
    """Replace the feature array by an ML vector with attribute metadata and
    tag the label (when present) with the class count."""
    vec = array_to_vector(features if features is not None else F.col("features"))
    out = df.withColumn("features", vec).withMetadata("features", vector_metadata(fs, arities))
    if "label" in df.columns:
        out = out.withMetadata("label", label_metadata(n_classes))
    return out


VECTOR = "_features_vector"


def with_vector(df: DataFrame, fs: FeatureSet, arities: dict[int, int]) -> DataFrame:
    """Add the feature array as an ML vector column with attribute metadata,
    keeping the array."""
    return df.withColumn(VECTOR, array_to_vector("features")).withMetadata(VECTOR, vector_metadata(fs, arities))


def _summed(parts: DataFrame, size: int) -> np.ndarray:
    """Sum the arrays in ``v`` element by element in Spark, so that one value per array slot reaches the driver."""
    total = np.zeros(size)
    for r in parts.select(F.posexplode("v").alias("i", "x")).groupBy("i").agg(F.sum("x").alias("x")).collect():
        total[r["i"]] = r["x"]
    return total


def _matrix(features: pa.Array, p: int) -> np.ndarray:
    """Arrays of ``p`` features as the rows of a matrix."""
    return features.flatten().to_numpy(zero_copy_only=False).reshape(-1, p)


def second_moment(df: DataFrame, p: int) -> np.ndarray:
    """Uncentred second moment matrix E[x x^T] of the feature arrays, from one pass that sums matrices."""

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, g = 0, np.zeros((p, p))
        for batch in batches:
            x = _matrix(batch.column(0), p)
            n, g = n + len(x), g + x.T @ x
        yield pa.RecordBatch.from_arrays([pa.array([[n, *g.ravel()]], pa.list_(pa.float64()))], ["v"])

    n, *g = _summed(df.select("features").mapInArrow(sums, "v array<double>"), 1 + p * p)
    return np.reshape(g, (p, p)) / max(n, 1)


def row_blocks(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    """The rows in blocks: ``x`` with the bytes of their features times ``matrix``, and ``y`` with those of their labels.

    Every step of a fit reads all rows, and a block reaches numpy as it is, without a conversion of each value."""
    p = len(matrix)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = _matrix(batch.column(0), p) @ matrix.T, batch.column(1).to_numpy(zero_copy_only=False)
            yield pa.RecordBatch.from_arrays([pa.array([x.tobytes()]), pa.array([y.astype(np.int64).tobytes()])], ["x", "y"])

    return df.select("features", F.col("label").cast("double")).mapInArrow(pack, "x binary, y binary")


def whitening(g: np.ndarray) -> np.ndarray:
    """A matrix that maps features to uncorrelated ones of unit size.

    Features are first divided by their root mean square, so that their units
    don't matter; then only exactly collinear directions fall below the cutoff
    and are dropped (mapped to zero)."""
    size = np.sqrt(np.diag(g))
    unit = np.where(size > 0, 1.0 / np.where(size > 0, size, 1.0), 0.0)
    lam, v = np.linalg.eigh(g * np.outer(unit, unit))
    keep = lam > WHITEN_EPS * max(lam.max(), 0.0)
    inv = np.zeros_like(lam)
    inv[keep] = 1.0 / np.sqrt(lam[keep])
    return v @ np.diag(inv) @ v.T * unit


@dataclass
class LogisticModel:
    """Multinomial logistic regression without intercept: class 0 is the
    reference (logit 0) and ``coefficients`` holds one row of p weights per
    other class, on the original (unwhitened) features."""

    fs: FeatureSet
    n_classes: int
    coefficients: np.ndarray
    iterations: int = 0

    def logits(self, features: Column) -> list[Column]:
        out = [F.lit(0.0)]
        for row in self.coefficients:
            acc = F.lit(0.0)
            for j, w in enumerate(row):
                if w != 0.0:
                    acc = acc + F.lit(float(w)) * features[j]
            out.append(acc)
        return out

    def predict(self, df: DataFrame) -> DataFrame:
        """Add prob_late (probability of class 1) and prediction (the most
        probable class, the lowest on ties); the feature array is dropped."""
        return self.predict_into(df, "prediction", "prob_late").drop("features")

    def predict_into(self, df: DataFrame, prediction: str, prob_late: str | None = None) -> DataFrame:
        """Add the predicted class (and the late probability) as the given
        columns, keeping the feature array for further models."""
        z = self.logits(F.col("features"))
        top = F.greatest(*z) if len(z) > 1 else z[0]
        expz = [F.exp(zk - top) for zk in z]
        total = expz[0]
        for e in expz[1:]:
            total = total + e
        prob_late_value = expz[1] / total if self.n_classes > 1 else F.lit(0.0)
        best = (F.greatest(*[F.struct(zk.alias("z"), F.lit(-k).alias("neg_class")) for k, zk in enumerate(z)])
                if len(z) > 1 else F.struct(z[0].alias("z"), F.lit(0).alias("neg_class")))
        cols = {prediction: (-best["neg_class"]).cast("double")}
        if prob_late:
            cols[prob_late] = prob_late_value
        return df.withColumns(cols)


@dataclass
class TreeModel:
    fs: FeatureSet
    n_classes: int
    arities: dict[int, int]
    model: DecisionTreeClassificationModel

    def predict(self, df: DataFrame) -> DataFrame:
        """Add prediction; the feature array is dropped."""
        return self.predict_into(df, "prediction").drop("features")

    def predict_into(self, df: DataFrame, prediction: str, prob_late: str | None = None) -> DataFrame:
        """Add the predicted class as ``prediction``, keeping the feature array."""
        ml = with_vector(df, self.fs, self.arities)
        tree = self.model.copy().setFeaturesCol(VECTOR).setPredictionCol(prediction)
        return tree.setRawPredictionCol("").setProbabilityCol("").transform(ml).drop(VECTOR)


@dataclass
class ForestModel:
    fs: FeatureSet
    n_classes: int
    arities: dict[int, int]
    model: RandomForestClassificationModel

    def tree_columns(self) -> list[str]:
        return [f"_tree_{i}" for i in range(len(self.model.trees))]

    def predict(self, df: DataFrame) -> DataFrame:
        """Majority vote of the forest's own trees; ties go to the lowest class."""
        return self.predict_into(df, "prediction").drop("features")

    def predict_into(self, df: DataFrame, prediction: str, prob_late: str | None = None) -> DataFrame:
        out = with_vector(df, self.fs, self.arities)
        cols = self.tree_columns()
        for tree, col in zip(self.model.trees, cols):
            out = (tree.copy().setFeaturesCol(VECTOR).setPredictionCol(col).setRawPredictionCol("")
                   .setProbabilityCol("").transform(out))
        return out.withColumn(prediction, majority_vote([F.col(c) for c in cols], self.n_classes)).drop(
            VECTOR, *cols)


def majority_vote(votes: list[Column], n_classes: int) -> Column:
    """The class most votes name; the lowest class among ties."""
    tallies = []
    for k in range(max(n_classes, 1)):
        count = sum((F.when(v == float(k), F.lit(1)).otherwise(F.lit(0)) for v in votes), F.lit(0))
        tallies.append(F.struct(count.alias("n"), F.lit(-k).alias("neg_class")))
    best = F.greatest(*tallies) if len(tallies) > 1 else tallies[0]
    return (-best["neg_class"]).cast("double")


def _newton_partials(beta: np.ndarray, n_classes: int, p: int):
    """Per-partition log-likelihood, gradient and Hessian of the multinomial
    likelihood at ``beta`` ((K-1) x p, class 0 as reference), as one flat
    array [loglik, gradient, Hessian]."""
    k1 = n_classes - 1
    d = k1 * p

    def partials(batches):
        ll, g, h = 0.0, np.zeros(d), np.zeros((d, d))
        blocks = ((x.as_buffer(), y.as_buffer()) for batch in batches for x, y in zip(*batch.columns))
        for x, y in blocks:
            x, y = np.frombuffer(x).reshape(-1, p), np.frombuffer(y, np.int64)
            z = np.concatenate([np.zeros((len(x), 1)), x @ beta.T], axis=1)
            z -= z.max(axis=1, keepdims=True)
            e = np.exp(z)
            pr = e / e.sum(axis=1, keepdims=True)
            ll += float(np.log(pr[np.arange(len(y)), y]).sum())
            resid = np.eye(n_classes)[y][:, 1:] - pr[:, 1:]
            g += (resid.T @ x).reshape(-1)
            for a in range(k1):
                for c in range(a, k1):
                    w = pr[:, a + 1] * ((1.0 if a == c else 0.0) - pr[:, c + 1])
                    block = (x * w[:, None]).T @ x
                    h[a * p:(a + 1) * p, c * p:(c + 1) * p] -= block
                    if a != c:
                        h[c * p:(c + 1) * p, a * p:(a + 1) * p] -= block.T
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([[ll], g, h.reshape(-1)])], pa.list_(pa.float64()))], ["v"])

    return partials


def _likelihood_terms(blocks: DataFrame, beta: np.ndarray, n_classes: int, p: int):
    """Log-likelihood, gradient and Hessian over all blocks."""
    d = (n_classes - 1) * p
    v = _summed(blocks.mapInArrow(_newton_partials(beta, n_classes, p), "v array<double>"), 1 + d + d * d)
    return v[0], v[1:1 + d], v[1 + d:].reshape(d, d)


def fit_logistic(train: DataFrame, fs: FeatureSet, n_classes: int) -> LogisticModel:
    """Maximum-likelihood multinomial logistic regression without intercept
    and without penalty, by Newton's method with step halving.

    Each Newton step is one pass over the training rows: every partition
    sums its log-likelihood, gradient and Hessian with numpy and Spark adds
    the partial sums; the driver solves a (K-1)p system.  The rows are
    whitened first so that the system is well conditioned; the solution is
    mapped back to the original features.  About ten passes reach the
    optimum where L-BFGS needs about a hundred.  A fit that hasn't converged
    after ``LR_MAX_ITER`` steps is an error.
    """
    p = fs.size
    if n_classes < 2:
        return LogisticModel(fs, n_classes, np.zeros((0, p)))
    # Many small partitions would cost each step more time than their rows do.
    train = train.coalesce(partitions_for(train))
    w = whitening(second_moment(train, p))
    frame = row_blocks(train, w).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        d = (n_classes - 1) * p
        beta = np.zeros(d)
        ll, g, h = _likelihood_terms(frame, beta.reshape(n_classes - 1, p), n_classes, p)
        iterations = 0
        for iterations in range(1, LR_MAX_ITER + 1):
            step = np.linalg.lstsq(-h, g, rcond=None)[0]
            t = 1.0
            while True:
                cand = beta + t * step
                ll_c, g_c, h_c = _likelihood_terms(frame, cand.reshape(n_classes - 1, p), n_classes, p)
                if ll_c >= ll - LR_TOLERANCE * abs(ll) or t < 1e-6:
                    break
                t /= 2
            gain = ll_c - ll
            beta, ll, g, h = cand, ll_c, g_c, h_c
            if np.abs(t * step).max() < 1e-10 or abs(gain) <= LR_TOLERANCE * max(abs(ll), 1.0):
                break
        else:
            raise RuntimeError(f"logistic regression on {fs.name} has not converged after {LR_MAX_ITER} steps")
        return LogisticModel(fs, n_classes, beta.reshape(n_classes - 1, p) @ w, iterations)
    finally:
        frame.unpersist()


def _enough_rows(train: DataFrame, max_bins: int) -> DataFrame:
    """The rows, each repeated equally often if they are fewer than ``max_bins``.

    Spark refuses categories with more values than there are rows; equal copies of all rows leave every split as it is."""
    n = train.count()
    if not 0 < n < max_bins:
        return train
    return train.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.lit(-(-max_bins // n))))).drop("_copy")


def fit_tree(train: DataFrame, fs: FeatureSet, n_classes: int, arities: dict[int, int], max_bins: int) -> TreeModel:
    ml = as_ml_frame(_enough_rows(train, max_bins), fs, arities, n_classes)
    dt = DecisionTreeClassifier(impurity="gini", maxDepth=MAX_DEPTH, maxBins=max_bins, seed=MODEL_SEED)
    return TreeModel(fs, n_classes, arities, dt.fit(ml))


def fit_forest(train: DataFrame, fs: FeatureSet, n_classes: int, arities: dict[int, int],
               max_bins: int) -> ForestModel:
    ml = as_ml_frame(_enough_rows(train, max_bins), fs, arities, n_classes)
    rf = RandomForestClassifier(numTrees=FOREST_TREES, featureSubsetStrategy="auto", impurity="gini",
                                maxDepth=MAX_DEPTH, maxBins=max_bins, seed=MODEL_SEED)
    return ForestModel(fs, n_classes, arities, rf.fit(ml))
