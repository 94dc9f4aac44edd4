"""Saving a fitted scorer with its vocabularies, and loading it elsewhere.

A scorer folder holds the ``pyspark.ml`` model under ``model/`` and the
vocabulary table (column_name, token, code) as Parquet under
``vocabulary/``.  Nominal arities and the class count follow from the
vocabulary, so nothing else needs saving.
"""

from __future__ import annotations

import os

from pyspark.ml.classification import DecisionTreeClassificationModel
from pyspark.sql import SparkSession

from loanscope.models.classifiers import TreeModel
from loanscope.operators.encoding import Vocabulary, nominal_arities
from loanscope.schema import FEATURE_SETS_BY_NAME, FeatureSet

MODEL_DIR = "model"
VOCABULARY_DIR = "vocabulary"
FEATURE_SET_FILE = "feature_set"


def save_tree_scorer(spark: SparkSession, model: TreeModel, vocab: Vocabulary, path: str) -> None:
    model.model.write().overwrite().save(os.path.join(path, MODEL_DIR))
    vocab.frame.write.mode("overwrite").parquet(os.path.join(path, VOCABULARY_DIR))
    spark.createDataFrame([(model.fs.name,)], "feature_set string").coalesce(1).write.mode("overwrite").json(
        os.path.join(path, FEATURE_SET_FILE))


def load_tree_scorer(spark: SparkSession, path: str) -> tuple[TreeModel, Vocabulary]:
    """Load a saved tree and its vocabulary with the given session."""
    vocab = Vocabulary.of(spark.read.parquet(os.path.join(path, VOCABULARY_DIR)))
    fs_name = spark.read.json(os.path.join(path, FEATURE_SET_FILE)).first()["feature_set"]
    fs: FeatureSet = FEATURE_SETS_BY_NAME[fs_name]
    tree = DecisionTreeClassificationModel.load(os.path.join(path, MODEL_DIR))
    return TreeModel(fs, vocab.n_classes, nominal_arities(vocab, fs), tree), vocab
