"""Running totals along an ordered key without putting a whole group in one task.

A window ``partitionBy(group).orderBy(key)`` evaluates each group in a single
task.  For precision-recall curves a group is a model run and its rows are the
distinct scores, which for probabilities grow with the data; for raw export
files a group is a file and its rows are lines.  Here the rows are first cut
into blocks of bounded size along the order, running sums are taken inside
each block, and the totals of all earlier blocks are added back:

1. assign each row a block: either a caller-given block expression that is
   monotone in the order (such as ``line_no div 100000``), or the partition
   of a range partitioning on (group, order);
2. running sum inside (group, block), in parallel over blocks;
3. per-(group, block) totals, a table with at most one row per block and
   group, turned into offsets by a window over blocks;
4. offset + in-block running sum.

With range partitioning the block is read from ``spark_partition_id()``, so
the assignment is checkpointed to the cluster's checkpoint folder: a stage
recomputed after a lost executor then sees exactly the same blocks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loanscope.storage import ensure_checkpoint_dir

BLOCK = "_block"


def running_totals(df: DataFrame, group_cols: list[str], order_col: str, value_cols: list[str], *,
                   descending: bool = False, block: Column | None = None, n_blocks: int | None = None,
                   prefix: str = "cum_") -> DataFrame:
    """Add ``<prefix><v>`` = sum of ``v`` over the rows of the same group whose
    order value is at or before this row's, this row included.

    ``order_col`` must be unique within a group (aggregate ties first).
    """
    order = F.col(order_col).desc() if descending else F.col(order_col).asc()
    if block is None:
        spark = df.sparkSession
        ensure_checkpoint_dir(spark)
        n = n_blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
        blocked = (df.repartitionByRange(n, *[F.col(c) for c in group_cols], order)
                   .withColumn(BLOCK, F.spark_partition_id()))
        blocked = blocked.checkpoint(eager=True)
    else:
        blocked = df.withColumn(BLOCK, block)

    in_block = Window.partitionBy(*group_cols, BLOCK).orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = blocked.select("*", *[F.sum(v).over(in_block).alias(f"_local_{v}") for v in value_cols])

    totals = blocked.groupBy(*group_cols, BLOCK).agg(*[F.sum(v).alias(f"_total_{v}") for v in value_cols])
    # Blocks run in the same direction as the order for both ways of assigning them.
    before = Window.partitionBy(*group_cols).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, BLOCK, *[
        F.coalesce(F.sum(f"_total_{v}").over(before), F.lit(0)).alias(f"_offset_{v}") for v in value_cols])

    joined = local.join(offsets, [*group_cols, BLOCK])
    return joined.select(
        *[c for c in df.columns],
        *[(F.col(f"_offset_{v}") + F.col(f"_local_{v}")).alias(f"{prefix}{v}") for v in value_cols],
    )
