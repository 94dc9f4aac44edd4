"""Shared storage for checkpoints and job output.

Jobs that cut lineage, keep streaming state or write intermediate tables
use the folder the cluster names in ``spark.checkpoint.dir``: it is shared by
all executors and survives the loss of any of them.  Machine-local temporary
folders are never used.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; an error when none is set."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            f"{CHECKPOINT_CONF} is not set: configure a shared folder for checkpoints and job state")
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint`` has a folder: the context's own, or
    the configured one."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    root = checkpoint_root(spark)
    sc.setCheckpointDir(root)
    return root


def job_folder(spark: SparkSession, job: str, run: str | None = None) -> str:
    """A folder for one run of a job under the shared checkpoint folder.

    Without ``run`` a new unique name is taken, so a run never sees the
    state of another; pass the same ``run`` to resume a stopped job.
    """
    return os.path.join(checkpoint_root(spark), "loanscope", job, run or uuid.uuid4().hex)


def stored(df: DataFrame, job: str, run: str | None = None) -> DataFrame:
    """Write ``df`` to a folder of the job and read it back: later plans neither compute it again nor guess its size."""
    path = job_folder(df.sparkSession, job, run)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
