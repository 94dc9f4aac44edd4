"""Model jobs: train the nine (feature set, model) pairs, predict hold-out
rows, score running loans and evaluate.

Training rows are spread round-robin over a fixed number of partitions,
sorted within them and persisted (memory, spilling to disk) while the models
fit, so tree learners see the same partitioning on every rerun;
the cache is released once fitting is done.  Predictions are lazy
DataFrames recomputed from the source tables, so nothing large outlives the
job on the executors or reaches the driver.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.functions import normalize_token
from loanscope.models.classifiers import fit_forest, fit_logistic, fit_tree
from loanscope.operators import cohorts, encoding, evaluation, features
from loanscope.operators.encoding import Vocabulary
from loanscope.schema import FEATURE_SETS, FEATURE_SETS_BY_NAME, MIXED20, MODELS, ROW_KEY, FeatureSet
from loanscope.plans.cleaning import loans

LATE_LABEL = 1.0


@dataclass
class PreparedData:
    """The loan book with its vocabulary; feature rows per set on demand."""

    book: DataFrame
    vocab: Vocabulary
    canonical: DataFrame = field(init=False)

    def __post_init__(self):
        self.canonical = cohorts.canonical_loans(self.book)

    @classmethod
    def from_book(cls, book: DataFrame) -> "PreparedData":
        return cls(book, Vocabulary.fit(cohorts.canonical_loans(book)))

    def labelled(self, fs: FeatureSet) -> DataFrame:
        """Usable rows with their split: id, extracted_at, label, features, split."""
        return features.labelled_features(self.canonical, fs, self.vocab).withColumn(
            "split", features.split_of("id"))

    def train(self, fs: FeatureSet) -> DataFrame:
        return self._part(fs, "train")

    def test(self, fs: FeatureSet) -> DataFrame:
        return self._part(fs, "test")

    def _part(self, fs: FeatureSet, split: str) -> DataFrame:
        """Usable rows of one split.  The key alone decides it, so only these rows are converted."""
        return features.labelled_features(self.canonical.filter(features.split_of("id") == split), fs, self.vocab)

    def cached_train(self, fs: FeatureSet) -> DataFrame:
        """The train rows, kept while models fit."""
        return stable_cache(self.train(fs))

    def current(self, fs: FeatureSet) -> DataFrame:
        """Running loans that pass the set's rules: id, extracted_at, grade, features."""
        return features.scorable_features(cohorts.current_cohort(self.book), fs, self.vocab)

    def arities(self, fs: FeatureSet) -> dict[int, int]:
        return encoding.nominal_arities(self.vocab, fs)

    def max_bins(self, fs: FeatureSet) -> int:
        return encoding.max_bins(self.vocab, fs)


def stable_cache(df: DataFrame) -> DataFrame:
    """Training rows spread evenly over a fixed number of partitions and
    cached.  Round-robin (which Spark makes deterministic by sorting rows
    first) rather than by key, so copies of one loan cannot pile into one
    task of every training pass."""
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    out = df.repartition(n).sortWithinPartitions(*ROW_KEY, "label").persist(StorageLevel.MEMORY_AND_DISK)
    out.count()
    return out


# Model fits submitted to Spark at once.  Each Newton pass or tree level is a
# short job, so a few independent fits overlap their job latency and keep the
# cluster busy, as ``pyspark.ml`` cross-validation does with its
# ``parallelism``; measured, three in flight beat nine, which oversubscribe
# the cores with Python workers.
FIT_PARALLELISM = 3


def _fit_one(data: PreparedData, fs: FeatureSet, model: str, train: DataFrame):
    n_classes = data.vocab.n_classes
    if model == "logistic_regression":
        return fit_logistic(train, fs, n_classes)
    if model == "decision_tree":
        return fit_tree(train, fs, n_classes, data.arities(fs), data.max_bins(fs))
    if model == "random_forest":
        return fit_forest(train, fs, n_classes, data.arities(fs), data.max_bins(fs))
    raise ValueError(f"unknown model {model}")


def fit_many(jobs: list[tuple[PreparedData, FeatureSet, tuple[str, ...]]],
             parallelism: int = FIT_PARALLELISM) -> list[dict[str, object]]:
    """Fit the models of several (data, feature set) pairs concurrently; one
    dict of fitted models per pair, in order.  Training rows are cached for
    the duration of the fits and released afterwards."""
    for data, _, _ in jobs:
        if data.vocab.n_classes < 1:
            raise ValueError("the historical cohort has no status vocabulary: nothing to learn")
    trains: list[DataFrame] = []
    try:
        for data, fs, _ in jobs:
            trains.append(data.cached_train(fs))
        tasks = [(i, data, fs, m) for i, (data, fs, models) in enumerate(jobs) for m in models]
        with ThreadPoolExecutor(max_workers=max(1, min(parallelism, len(tasks)))) as pool:
            futures = {(i, m): pool.submit(_fit_one, data, fs, m, trains[i]) for i, data, fs, m in tasks}
            return [{m: futures[(i, m)].result() for m in models} for i, (_, _, models) in enumerate(jobs)]
    finally:
        for t in trains:
            t.unpersist()


def fit_models(data: PreparedData, fs: FeatureSet, models: tuple[str, ...] = MODELS) -> dict[str, object]:
    """Fit the requested models of one feature set on its train rows."""
    return fit_many([(data, fs, models)])[0]


def holdout(data: PreparedData, sets: tuple[FeatureSet, ...] = FEATURE_SETS,
            models: tuple[str, ...] = MODELS) -> tuple[DataFrame, dict]:
    """Predictions for every test row of every (set, model):
    feature_set, model, id, extracted_at, label, prob_late, prediction."""
    fitted = dict(zip([fs.name for fs in sets], fit_many([(data, fs, models) for fs in sets])))
    parts = [predict_all(data.test(fs), fs.name, fitted[fs.name], ["label"]) for fs in sets]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out, fitted


def predict_all(rows: DataFrame, set_name: str, models: dict[str, object], keep: list[str]) -> DataFrame:
    """Every model's prediction for each row, in one pass over the rows: one
    output row per (row, model) with feature_set, model, id, extracted_at,
    the ``keep`` columns, prob_late (null for trees) and prediction."""
    out = rows
    entries = []
    for i, (m, model) in enumerate(models.items()):
        prob = f"_prob_{i}" if m == "logistic_regression" else None
        out = model.predict_into(out, f"_pred_{i}", prob)
        entries.append(F.struct(F.lit(m).alias("model"),
                                (F.col(prob) if prob else F.lit(None).cast("double")).alias("prob_late"),
                                F.col(f"_pred_{i}").cast("double").alias("prediction")))
    exploded = out.select(F.lit(set_name).alias("feature_set"), *ROW_KEY, *keep,
                          F.explode(F.array(*entries)).alias("p"))
    return exploded.select("feature_set", "p.model", *ROW_KEY, *keep, "p.prob_late", "p.prediction")


def _book(spark: SparkSession, folder: str) -> PreparedData:
    return PreparedData.from_book(loans(spark, folder))


def logistic_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Late probability and predicted class of every test row, per feature set."""
    preds, _ = holdout(_book(spark, folder), models=("logistic_regression",))
    return preds.select("feature_set", *ROW_KEY, "label", "prob_late", "prediction")


def decision_tree(spark: SparkSession, folder: str) -> DataFrame:
    """The Gini tree's predicted class of every test row, per feature set."""
    preds, _ = holdout(_book(spark, folder), models=("decision_tree",))
    return preds.select("feature_set", *ROW_KEY, "label", "prediction")


def random_forest(spark: SparkSession, folder: str) -> DataFrame:
    """The voting forest's predicted class of every test row, per feature set."""
    preds, _ = holdout(_book(spark, folder), models=("random_forest",))
    return preds.select("feature_set", *ROW_KEY, "label", "prediction")


def holdout_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class and true label of every test row for all nine models."""
    preds, _ = holdout(_book(spark, folder))
    return preds.select("feature_set", "model", *ROW_KEY, "label", "prediction")


def score_current(data: PreparedData, fitted: dict) -> DataFrame:
    """n_scored and n_late of the running loans for every fitted model."""
    parts = [predict_all(data.current(FEATURE_SETS_BY_NAME[name]), name, models, [])
             for name, models in fitted.items()]
    preds = parts[0]
    for p in parts[1:]:
        preds = preds.unionByName(p)
    counts = evaluation.outlook_counts(preds, ["feature_set", "model"], late_label=LATE_LABEL)
    return counts.select("feature_set", "model", "n_scored", "n_late")


def score_current_all_models(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature set and model: scorable running loans and those predicted late."""
    data = _book(spark, folder)
    fitted = dict(zip([fs.name for fs in FEATURE_SETS], fit_many([(data, fs, MODELS) for fs in FEATURE_SETS])))
    return score_current(data, fitted)


def mixed20_tree(data: PreparedData):
    """The mixed20 decision tree trained on its train rows."""
    return fit_models(data, MIXED20, ("decision_tree",))["decision_tree"]


def current_predictions(data: PreparedData, model) -> DataFrame:
    """Scorable running loans with the mixed20 tree's prediction."""
    return model.predict(data.current(MIXED20))


def current_loan_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Running loans the mixed20 tree predicts late, on time, and in all."""
    data = _book(spark, folder)
    scored = current_predictions(data, mixed20_tree(data))
    return evaluation.outlook_counts(scored, [], late_label=LATE_LABEL, other_name="n_on_time").select(
        "n_late", "n_on_time", "n_scored")


def score_current_loans(spark: SparkSession, folder: str) -> DataFrame:
    """Each scorable running loan with the class the mixed20 tree predicts."""
    data = _book(spark, folder)
    return current_predictions(data, mixed20_tree(data)).select(*ROW_KEY, "prediction")


def outlook_by_grade(spark: SparkSession, folder: str) -> DataFrame:
    """Per grade token: scorable running loans and those the mixed20 tree predicts late."""
    data = _book(spark, folder)
    scored = current_predictions(data, mixed20_tree(data)).withColumn("grade_token", normalize_token("grade"))
    return evaluation.outlook_counts(scored, ["grade_token"], late_label=LATE_LABEL).select(
        "grade_token", "n_scored", "n_late")


TREE_MODELS = ("decision_tree", "random_forest")


def feature_importance_by_run(spark: SparkSession, folder: str) -> DataFrame:
    """Per feature set and tree model, each slot's share of the impurity
    reduction (``featureImportances``): which borrower attributes drive the
    predictions.  The table has one row per slot, so its size is bounded by
    the feature count, not the data."""
    data = _book(spark, folder)
    fitted = fit_many([(data, fs, TREE_MODELS) for fs in FEATURE_SETS])
    rows = []
    for fs, models in zip(FEATURE_SETS, fitted):
        for m, model in models.items():
            importances = model.model.featureImportances.toArray()
            rows += [(fs.name, m, slot, fs.columns[slot], float(importances[slot])) for slot in range(fs.size)]
    return spark.createDataFrame(
        rows, "feature_set string, model string, slot int, feature string, importance double")
