"""Two borrower segments by k-means on standardised core features.

Each feature is divided by its sample standard deviation (no centring) and
Lloyd's algorithm runs to a fixed point, so every centre is the mean of its
members and every row sits with its nearer centre.  The fitted pipeline
(scaler and centres) is saved to a folder for later assignment.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENTS = 2
SEGMENT_SEED = 25896
# Lloyd iterations stop when no centre moves more than this.
SEGMENT_TOLERANCE = 1e-12
SEGMENT_MAX_ITER = 200


def fit_segments(rows: DataFrame, k: int = SEGMENTS, seed: int = SEGMENT_SEED) -> PipelineModel:
    """Fit scaler and k-means on rows with an array<double> ``features``; one that does not converge is an error."""
    vec = rows.select(array_to_vector("features").alias("raw")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        pipeline = Pipeline(stages=[
            StandardScaler(inputCol="raw", outputCol="scaled", withMean=False, withStd=True),
            KMeans(featuresCol="scaled", predictionCol="segment", k=k, seed=seed,
                   maxIter=SEGMENT_MAX_ITER, tol=SEGMENT_TOLERANCE),
        ])
        model = pipeline.fit(vec)
        if model.stages[-1].summary.numIter >= SEGMENT_MAX_ITER:
            raise RuntimeError(f"k-means has not converged after {SEGMENT_MAX_ITER} iterations")
        return model
    finally:
        vec.unpersist()


def assign_segments(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with their ``segment`` (int) added; features stay arrays."""
    out = model.transform(rows.withColumn("raw", array_to_vector("features")))
    return out.drop("raw", "scaled").withColumn("segment", F.col("segment").cast("int"))


def segment_profile(assigned: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """Per segment: rows, mean of each unscaled feature and the late share."""
    f = F.col("features")
    return assigned.groupBy("segment").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.avg(f[i]).alias(f"mean_{n}") for i, n in enumerate(names)],
        F.avg(F.when(F.col("label") == 1.0, 1.0).otherwise(0.0)).alias("late_share"),
    )
