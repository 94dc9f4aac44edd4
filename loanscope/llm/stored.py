"""Intermediate tables in the shared folder of the session.

A written table cuts lineage, survives the loss of executors, and tells Spark
its size, so that joins with it are planned on facts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from loanscope.storage import job_folder


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder under ``spark.checkpoint.dir`` and read it back."""
    path = os.path.join(job_folder(df.sparkSession, "llm"), label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
