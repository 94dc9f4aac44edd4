"""Do the borrower's job title and the loan's title improve the late prediction?"""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.operators.evaluation import roc_auc, threshold_counts
from loanscope.operators.features import labelled_features, split_of
from loanscope.plans.cleaning import loans
from loanscope.plans.modelling import LATE_LABEL, PreparedData
from loanscope.schema import MIXED20, ROW_KEY
from loanscope.storage import job_folder, stored

TEXTS = ("emp_title", "title")
#: Slots that words are hashed to, and the penalty that keeps rare words from being learned by heart.
WORD_SLOTS, PENALTY = 1 << 14, 0.002


def words_of(texts: tuple[str, ...] = TEXTS) -> Column:
    """The lower-case words of several text columns, each marked with its column; a null text has none."""
    def marked(column: str) -> Column:
        words = F.array_remove(F.split(F.lower(F.coalesce(column, F.lit(""))), r"\s+"), "")
        return F.transform(words, lambda word: F.concat(F.lit(f"{column}:"), word))

    return F.concat(*map(marked, texts))


def text_feature_study(spark: SparkSession, folder: str) -> DataFrame:
    """Late probability of every mixed20 test row without and with the texts: id, extracted_at, label, prob_late_plain,
    prob_late_text.

    Both are logistic regressions on the same train rows.  Words are hashed, so no vocabulary is learned or held anywhere.
    The areas under both ROC curves, and whether the texts help, are written to the job's folder (``quality``)."""
    data = PreparedData.from_book(loans(spark, folder))
    rows = stored(labelled_features(data.canonical, MIXED20, data.vocab, TEXTS).select(
        *ROW_KEY, "label", (F.col("label") == LATE_LABEL).cast("double").alias("late"), split_of("id").alias("split"),
        "features", words_of().alias("words")), "text_feature_rows").withColumn("numbers", array_to_vector("features"))
    scored = rows.filter("split = 'test'")
    for name, inputs in (("plain", ["scaled"]), ("text", ["scaled", "counts"])):
        steps = [StandardScaler(inputCol="numbers", outputCol="scaled"), HashingTF(inputCol="words", outputCol="counts", numFeatures=WORD_SLOTS, binary=True),
                 VectorAssembler(inputCols=inputs, outputCol="inputs")]
        model = LogisticRegression(featuresCol="inputs", labelCol="late", regParam=PENALTY, standardization=False)
        fitted = Pipeline(stages=[*steps, model]).fit(rows.filter("split = 'train'"))
        scored = fitted.transform(scored).withColumn(f"prob_late_{name}", vector_to_array("probability")[1]).drop(
            "scaled", "counts", "inputs", "rawPrediction", "probability", "prediction")
    scored = stored(scored.select(*ROW_KEY, "label", "prob_late_plain", "prob_late_text"), "text_feature_study")

    late = (F.col("label") == LATE_LABEL).cast("double")
    both = scored.select(late.alias("label"), F.explode(F.create_map(F.lit("plain"), "prob_late_plain", F.lit("text"), "prob_late_text")).alias("model", "score"))
    areas = roc_auc(threshold_counts(both, ["model"], "score"), ["model"])
    areas.agg(*[F.max(F.when(F.col("model") == m, F.col("roc_auc"))).alias(f"roc_auc_{m}") for m in ("plain", "text")]).withColumn(
        "texts_help", F.col("roc_auc_text") > F.col("roc_auc_plain")).write.parquet(os.path.join(job_folder(spark, "text_feature_study"), "quality"))
    return scored
