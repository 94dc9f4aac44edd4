"""A table keyed by one column, maintained from micro-batches.

Each micro-batch writes the rows it changed into its own partition,
``_batch=<batch id>``, replacing that partition if the batch runs again
after a failure (Structured Streaming replays a batch with the same id), so
a batch is applied exactly once.  Reading the table takes, per key, the row
of the latest batch.  Stateful upstream operators emit only rows whose
value moved forward, so the latest batch always holds the current row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from loanscope.operators.snapshot import latest_by_key
from loanscope.partitions import partitions_for

BATCH = "_batch"


_TYPES = {"bigint": LongType(), "int": IntegerType(), "double": DoubleType(), "string": StringType(),
          "timestamp": TimestampType()}


def schema_of(ddl: str) -> StructType:
    """A flat schema from 'name type, ...' text, built without a session."""
    fields = []
    for part in ddl.split(","):
        name, typ = part.split()
        fields.append(StructField(name, _TYPES[typ]))
    return StructType(fields)


def write_batch(df: DataFrame, batch_id: int, path: str) -> None:
    """Write (or rewrite) one batch's rows of a keyed table."""
    (df.withColumn(BATCH, F.lit(int(batch_id)).cast("long"))
     .write.option("partitionOverwriteMode", "dynamic").mode("overwrite").partitionBy(BATCH).parquet(path))


def read_latest(spark: SparkSession, path: str, key: str | list[str], schema: StructType) -> DataFrame:
    """The current row per key: the one written by the latest batch."""
    full = StructType(list(schema.fields) + [StructField(BATCH, LongType())])
    rows = spark.read.schema(full).parquet(path)
    keys = [key] if isinstance(key, str) else list(key)
    n = partitions_for(rows)
    if len(keys) == 1:
        return latest_by_key(rows.repartition(n, keys[0]), keys[0], [BATCH]).drop(BATCH).select(*schema.fieldNames())
    packed = rows.withColumn("_key", F.struct(*keys))
    return latest_by_key(packed.repartition(n, "_key"), "_key", [BATCH]).select(*schema.fieldNames())


def compact(spark: SparkSession, path: str, key: str | list[str], schema: StructType, target: str) -> str:
    """Write the current row per key to ``target`` as a single base batch, so
    a long-running table can be read without merging every batch.  Nothing
    is deleted; point readers and the next stream at ``target``."""
    write_batch(read_latest(spark, path, key, schema), -1, target)
    return target
