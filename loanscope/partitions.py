"""Sizing tasks by their rows.

Spark sizes tasks by compressed bytes.  Columns with few values compress so well that one task can get tens of millions of
rows, and gigabytes once it sorts or caches them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 250_000


def partitions_for(df: DataFrame) -> int:
    """Partitions that get about ``ROWS_PER_TASK`` rows of ``df`` each; at least one for every core."""
    return max(-(-df.count() // ROWS_PER_TASK), df.sparkSession.sparkContext.defaultParallelism)
