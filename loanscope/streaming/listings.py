"""The loan book read as a stream of export rows.

Rows equal in (id, extracted_at) are copies of one export row, so the stream
is de-duplicated on that pair first (the state keeps every pair seen, with
no watermark, since a copy may be redelivered at any time).  On top of it:

* the canonical status distribution of the historical cohort, kept as
  running counts in a keyed table;
* scoring of running loans with a saved mixed20 tree: the model and its
  vocabulary are loaded once when the job starts, and the scores are
  appended to a Parquet table by the exactly-once file sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanscope.models.persistence import load_tree_scorer
from loanscope.operators import cohorts, features
from loanscope.schema import MIXED20, ROW_KEY, STATUS
from loanscope.streaming.feed import StreamPaths, _run
from loanscope.streaming.keyed import read_latest, schema_of, write_batch


def read_loan_stream(spark: SparkSession, source: str, schema: StructType,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def distinct_rows(loans: DataFrame) -> DataFrame:
    return loans.dropDuplicates(list(ROW_KEY))


def status_counts_stream(loans: DataFrame) -> DataFrame:
    canonical = cohorts.canonical_loans(distinct_rows(loans).select(*ROW_KEY, STATUS))
    return cohorts.status_distribution(canonical)


def run_status_distribution(loans: DataFrame, paths: StreamPaths, available_now: bool = True):
    stream = status_counts_stream(loans)
    return _run(stream.writeStream.outputMode("update").foreachBatch(
        lambda df, batch_id: write_batch(df, batch_id, paths.table)), paths, available_now)


COUNTS_SCHEMA = schema_of("loan_status string, n_rows bigint")


def read_status_distribution(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return read_latest(spark, paths.table, "loan_status", COUNTS_SCHEMA)


def run_scoring(spark: SparkSession, loans: DataFrame, model_path: str, paths: StreamPaths,
                available_now: bool = True):
    """Score running loans of the stream with the tree saved at ``model_path``."""
    model, vocab = load_tree_scorer(spark, model_path)
    current = cohorts.current_cohort(distinct_rows(loans))
    scored = model.predict(features.scorable_features(current, MIXED20, vocab))
    out = scored.select(*ROW_KEY, F.col("prediction").cast("double").alias("prediction"))
    return _run(out.writeStream.outputMode("append").format("parquet").option("path", paths.table),
                paths, available_now)


SCORES_SCHEMA = "id bigint, extracted_at timestamp, prediction double"


def read_scores(spark: SparkSession, paths: StreamPaths) -> DataFrame:
    return spark.read.schema(SCORES_SCHEMA).parquet(paths.table)
