"""The whole loan-risk study and the jobs built on its fitted models:
save/load round trip, borrower segments and cross-validated comparison."""

from __future__ import annotations

import os
from dataclasses import dataclass
from dataclasses import fields as dataclass_fields
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanscope.functions import parse_numeric
from loanscope.models.persistence import load_tree_scorer, save_tree_scorer
from loanscope.models.segments import assign_segments, fit_segments, segment_profile
from loanscope.operators import cohorts, encoding, evaluation, features
from loanscope.operators.history import issue_month
from loanscope.plans.cleaning import loans
from loanscope.plans.modelling import (
    LATE_LABEL,
    PreparedData,
    current_predictions,
    fit_many,
    holdout,
    mixed20_tree,
    predict_all,
    stable_cache,
)
from loanscope.schema import (
    CORE4,
    FEATURE_SETS,
    MIXED20,
    MODELS,
    NUMBER,
    ROW_KEY,
    SPLIT_SEED,
    STATUS,
    STUDY_COLUMNS,
    column_kind,
)
from loanscope.sources.tables import read_text_columns, table_path
from loanscope.storage import job_folder, stored

LOANS = "loan_listings"


@dataclass
class StudyReport:
    """Everything the study reports, as DataFrames."""

    row_funnel: DataFrame
    status_distribution: DataFrame
    vocabulary: DataFrame
    metrics: DataFrame
    outlook: DataFrame


def read_loan_book(spark: SparkSession, path: str) -> DataFrame:
    """Read the loan table named at start; a clear error when it is missing
    (the reader resolves the path at once, before any job runs)."""
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        raise FileNotFoundError(f"loan table not found or unreadable: {path}") from err


def run_study(spark: SparkSession, path: str) -> StudyReport:
    """Read, clean, encode three feature sets, split them 70/30 by keyed hash,
    train nine models, evaluate them by threshold on their test rows and
    score running loans with the mixed20 tree."""
    return _study(read_loan_book(spark, path))[0]


def _study(book: DataFrame) -> tuple[StudyReport, PreparedData, DataFrame]:
    """The report, with the prepared data and the predictions of the test rows."""
    data = PreparedData.from_book(book)
    funnel = features.row_funnel(book, data.vocab)
    status = cohorts.status_distribution(data.canonical)
    preds, fitted = holdout(data)
    # Every table about the predictions reads them; nine models are costly to apply again for each.
    preds = stored(preds.select("feature_set", "model", "label", "prediction"), "study_predictions")
    metrics = evaluation.metrics_by_threshold(preds, ["feature_set", "model"]).select(
        "feature_set", "model", "threshold", "recall", "precision", "f1", "half_f1")
    scored = current_predictions(data, fitted[MIXED20.name]["decision_tree"])
    outlook = evaluation.outlook_counts(scored, [], late_label=LATE_LABEL, other_name="n_on_time")
    return StudyReport(funnel, status, data.vocab.frame, metrics, outlook), data, preds


def loan_risk_study(spark: SparkSession, folder: str) -> DataFrame:
    """Recall, precision, F1 and half F1 by threshold for all nine models.

    All tables of the study are written to a new job folder: row_funnel,
    status_distribution, vocabulary, metrics and outlook.
    """
    report, target = run_study(spark, table_path(folder, LOANS)), job_folder(spark, "loan_risk_study")
    for table in dataclass_fields(report):
        getattr(report, table.name).write.parquet(os.path.join(target, table.name))
    return spark.read.parquet(os.path.join(target, "metrics"))


def csv_loan_study(spark: SparkSession, location: str) -> DataFrame:
    """The whole study on CSV files of loans that have neither a row key nor an export time.

    Rows are numbered once, when the files are read, and stored with their numbers: so a task that runs again draws the
    same train and test rows.  Returns one row per feature set and model: n_usable, n_late, n_test, recall and precision.
    The row counts, the status distribution and the outlook for running loans are written to the job's folder.
    """
    rows = read_text_columns(spark, location, (STATUS, *STUDY_COLUMNS))
    numbers = {c: parse_numeric(c) for c in STUDY_COLUMNS if column_kind(c) == NUMBER}
    numbered = rows.withColumns(
        numbers | {"id": F.monotonically_increasing_id(), "extracted_at": F.lit(None).cast("timestamp")})
    report, data, preds = _study(stored(numbered, "csv_loan_study_rows"))
    target = job_folder(spark, "csv_loan_study")
    for name in ("row_funnel", "status_distribution", "outlook"):
        getattr(report, name).write.parquet(os.path.join(target, name))

    late, flagged = F.col("label") > evaluation.POSITIVE_ABOVE, F.col("prediction") > evaluation.POSITIVE_ABOVE
    usable = features.usable_rows(data.canonical, data.vocab, extra=[features.label().alias("label")]).groupBy("feature_set").agg(
        F.count(F.lit(1)).alias("n_usable"), F.count_if(F.col("label") == LATE_LABEL).alias("n_late"))
    tested = preds.groupBy("feature_set", "model").agg(
        F.count(F.lit(1)).alias("n_test"), F.count_if(late & flagged).alias("hits"), F.count_if(late).alias("late"),
        F.count_if(flagged).alias("flagged"))
    pairs = spark.createDataFrame([(fs.name, m) for fs in FEATURE_SETS for m in MODELS], "feature_set string, model string")
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return pairs.join(usable, "feature_set", "left").join(tested, ["feature_set", "model"], "left").select(
        "feature_set", "model", count("n_usable"), count("n_late"), count("n_test"),
        F.try_divide("hits", "late").alias("recall"), F.try_divide("hits", "flagged").alias("precision"))


def out_of_time_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """How the mixed20 tree does on later loans: for every issue year, a tree trained on all earlier years predicts it.

    issue_year, n_train, n_test, n_late, n_predicted_late, n_hits.  The rows are cached once for all years."""
    data = PreparedData.from_book(loans(spark, folder))
    year = F.floor(issue_month() / 12).cast("int")
    rows = stable_cache(features.labelled_features(
        data.canonical.withColumn("issue_year", year).filter(F.col("issue_year").isNotNull()), MIXED20, data.vocab, ("issue_year",)))
    try:
        years = [r[0] for r in rows.select("issue_year").distinct().orderBy("issue_year").collect()]
        fits = fit_many([(_EarlierYears(data, rows, y), MIXED20, ("decision_tree",)) for y in years[1:]])
        parts = [fitted["decision_tree"].predict(rows.filter(F.col("issue_year") == y)).select("issue_year", "label", "prediction")
                 for y, fitted in zip(years[1:], fits)]
        if not parts:
            parts = [rows.limit(0).select("issue_year", "label", F.lit(0.0).alias("prediction"))]
        late, flagged = F.col("label") == LATE_LABEL, F.col("prediction") == LATE_LABEL
        tested = reduce(DataFrame.unionByName, parts).groupBy("issue_year").agg(
            F.count(F.lit(1)).alias("n_test"), F.count_if(late).alias("n_late"), F.count_if(flagged).alias("n_predicted_late"),
            F.count_if(late & flagged).alias("n_hits"))
        earlier = Window.orderBy("issue_year").rowsBetween(Window.unboundedPreceding, -1)  # one row per year
        trained = rows.groupBy("issue_year").count().select("issue_year", F.sum("count").over(earlier).alias("n_train"))
        return stored(trained.join(tested, "issue_year").select("issue_year", "n_train", "n_test", "n_late", "n_predicted_late", "n_hits"),
                      "out_of_time_backtest")
    finally:
        rows.unpersist()


def model_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Score running loans with the freshly trained mixed20 tree and with the
    same tree and vocabulary after saving them and loading them in a new
    session."""
    data = PreparedData.from_book(loans(spark, folder))
    tree = mixed20_tree(data)
    path = job_folder(spark, "model_roundtrip")
    save_tree_scorer(spark, tree, data.vocab, path)

    other = spark.newSession()
    loaded, loaded_vocab = load_tree_scorer(other, path)

    # The same rows encoded with both vocabularies.
    current = cohorts.current_cohort(data.book)
    coded = features.with_codes(current, data.vocab, (MIXED20,), with_label=False)
    flags = features.feature_flags(coded, MIXED20, with_label=False)
    coded = coded.filter(flags["converts"]).withColumn("features", flags["features"])
    recoded = features.with_codes(coded.drop(*[c for c in coded.columns if c.startswith(encoding.CODE_PREFIX)]),
                                  loaded_vocab, (MIXED20,), with_label=False)
    recoded = recoded.withColumn("features_after", features.feature_flags(recoded, MIXED20, with_label=False)["features"])
    before = tree.predict(recoded.select(*ROW_KEY, "features", "features_after")).withColumnRenamed(
        "prediction", "prediction_before")
    after = loaded.predict(before.withColumnRenamed("features_after", "features")).withColumnRenamed(
        "prediction", "prediction_after")
    return after.select(*ROW_KEY, "prediction_before", "prediction_after")


def _core4_rows(spark: SparkSession, folder: str) -> DataFrame:
    canonical = cohorts.canonical_loans(loans(spark, folder))
    vocab = encoding.Vocabulary.fit(canonical, (CORE4,))
    return features.labelled_features(canonical, CORE4, vocab)


def borrower_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Two segments of the usable core4 rows; the fitted pipeline is saved."""
    rows = _core4_rows(spark, folder)
    model = fit_segments(rows)
    model.write().overwrite().save(job_folder(spark, "borrower_segments"))
    return assign_segments(model, rows).select(*ROW_KEY, "segment")


def segment_profile_job(spark: SparkSession, folder: str) -> DataFrame:
    """Size, mean unscaled core4 features and late share of each segment."""
    rows = _core4_rows(spark, folder)
    assigned = assign_segments(fit_segments(rows), rows)
    return segment_profile(assigned, CORE4.columns).select(
        "segment", "n_rows", *[f"mean_{c}" for c in CORE4.columns], "late_share")


CV_FOLDS = 3


def fold_of(id_col: str = "id", folds: int = CV_FOLDS, seed: int = SPLIT_SEED):
    """Fold number 0..folds-1 from the loan id alone (md5 of '<seed>:cv:<id>')."""
    digest = F.md5(F.concat(F.lit(f"{seed}:cv:"), F.col(id_col).cast("string")))
    return (F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") % folds).cast("int")


def cross_validated_comparison(spark: SparkSession, folder: str, folds: int = CV_FOLDS) -> DataFrame:
    """k-fold comparison of the nine (feature set, model) pairs.

    Every usable row belongs to one fold by a keyed hash of its loan id; each
    model is trained on the other folds and predicts its own.  Per fold,
    recall, precision and F1 of flagging a loan late (predicted class 1.0 or
    above, the study's informative threshold) are computed; the result gives
    their mean over folds and the spread of F1.  A fold that flags nothing
    has no precision and counts as F1 0.
    """
    data = PreparedData.from_book(loans(spark, folder))
    cached = {fs: stable_cache(data.labelled(fs).drop("split").withColumn("fold", fold_of(folds=folds))) for fs in FEATURE_SETS}
    try:
        rounds = [(_FoldData(data, rows, k), fs, MODELS) for fs, rows in cached.items() for k in range(folds)]
        held = [predict_all(fold.held_out(), fs.name, fitted, ["label", "fold"])
                for (fold, fs, _), fitted in zip(rounds, fit_many(rounds))]
        return stored(_fold_metrics(reduce(DataFrame.unionByName, held)), "cross_validated_comparison")
    finally:
        for rows in cached.values():
            rows.unpersist()


def _fold_metrics(preds: DataFrame) -> DataFrame:
    positive = F.col("label") > evaluation.POSITIVE_ABOVE
    flagged = F.col("prediction") >= LATE_LABEL
    per_fold = preds.groupBy("feature_set", "model", "fold").agg(
        F.count_if(positive & flagged).alias("tp"), F.count_if(~positive & flagged).alias("fp"),
        F.count_if(positive).alias("n_pos"))
    r, p = evaluation.recall(), evaluation.precision()
    m = per_fold.withColumns({"recall": r, "precision": p}).withColumn(
        "f1", evaluation.f1(F.coalesce(F.col("precision"), F.lit(0.0)), F.col("recall")))
    return m.groupBy("feature_set", "model").agg(
        F.count(F.lit(1)).alias("folds"),
        F.avg("recall").alias("recall"), F.avg("precision").alias("precision"), F.avg("f1").alias("f1"),
        F.stddev_samp("f1").alias("f1_stddev"))


class _EarlierYears(PreparedData):
    """Training rows of the years before a given one, from cached rows."""

    def __init__(self, data: PreparedData, rows: DataFrame, year: int):
        self.book, self.vocab, self.canonical = data.book, data.vocab, data.canonical
        self._rows, self._year = rows, year

    def cached_train(self, fs):
        return self._rows.filter(F.col("issue_year") < self._year).drop("issue_year")


class _FoldData(PreparedData):
    """Training rows of one cross-validation round: every fold but one of the cached rows."""

    def __init__(self, data: PreparedData, rows: DataFrame, fold: int):
        self.book, self.vocab, self.canonical = data.book, data.vocab, data.canonical
        self._rows, self._fold = rows, fold

    def cached_train(self, fs):
        return self._rows.filter(F.col("fold") != self._fold).drop("fold")

    def held_out(self) -> DataFrame:
        return self._rows.filter(F.col("fold") == self._fold)
