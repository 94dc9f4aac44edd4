"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanscope.llm.stored import stored


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the smallest node reachable) for every node of ``links`` (columns ``a`` and ``b``) that is
    not a root itself.

    Alternates two steps until only stars are left: every node hands its larger neighbours, then its smaller ones, to the
    smallest.  Minima are aggregated before they are shuffled, so a node with very many links is no burden.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                   .filter("u != v").distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u != v")
        edges = stored(small.union(least).distinct(), "links")
        # In a star, every node but the root has one link up and none from below.
        ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")),
                                 F.struct(F.col("v").alias("node"), F.lit(0).alias("up"))))
        unfinished = (edges.select(ends.alias("end")).groupBy("end.node").agg(F.sum("end.up").alias("ups"), F.min("end.up").alias("least"))
                      .filter((F.col("ups") > 1) | (F.col("ups") == 1) & (F.col("least") == 0)))
        if unfinished.isEmpty():
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
