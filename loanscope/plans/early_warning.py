"""Early warning: which loans in good standing will turn late within three months."""

from __future__ import annotations

import os

from pyspark.ml import Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanscope.models.classifiers import MODEL_SEED, label_metadata
from loanscope.operators import snapshot
from loanscope.operators.early_warning import APPLICATION_NUMBERS, PREDICTORS, warning_cases
from loanscope.operators.features import split_of
from loanscope.operators.history import first_day
from loanscope.partitions import partitions_for
from loanscope.plans.cleaning import loans
from loanscope.plans.history import payment_history
from loanscope.storage import job_folder, stored

TREES, DEPTH = 20, 6


def early_warning_study(spark: SparkSession, folder: str) -> DataFrame:
    """Late probability of every test case: loan_id, month, label, prob_late.

    Loans are split by the keyed hash, so all months of a loan are on one side.  The fitted pipeline (``model``) and the
    recall and precision of warning about cases above the average risk (``quality``) are written to the job's folder.
    """
    book = snapshot.latest_loan_snapshot(loans(spark, folder), [*APPLICATION_NUMBERS, "term", "grade", "issue_d"])
    cases = stored(warning_cases(payment_history(spark, folder), book).withColumn("split", split_of("loan_id")), "early_warning_cases")
    # The forest caches its rows as they are dealt here, many times larger than in the file, and draws its samples in their order.
    known = cases.filter("split = 'train'")
    train = known.repartition(partitions_for(known), "loan_id", "month").sortWithinPartitions("loan_id", "month").withMetadata("label", label_metadata(2))
    forest = RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=MODEL_SEED)
    model = Pipeline(stages=[VectorAssembler(inputCols=list(PREDICTORS), outputCol="features"), forest]).fit(train)
    target = job_folder(spark, "early_warning_study")
    model.write().save(os.path.join(target, "model"))

    scored = stored(model.transform(cases.filter("split = 'test'")).select(
        "loan_id", first_day("month").alias("month"), "label", vector_to_array("probability")[1].alias("prob_late")), "early_warning_scores")
    usual = known.agg(F.avg("label")).first()[0]
    late, warned = F.col("label") == 1, F.col("prob_late") > usual
    scored.agg(F.lit(usual).alias("threshold"), F.try_divide(F.count_if(late & warned), F.count_if(late)).alias("recall"),
               F.try_divide(F.count_if(late & warned), F.count_if(warned)).alias("precision")).write.parquet(os.path.join(target, "quality"))
    return scored
