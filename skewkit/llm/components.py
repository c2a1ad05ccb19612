"""Connected components of a graph too large for one machine.

Alternates the large-star and small-star steps of Kiveris et al. (2014): every node hangs its
larger neighbours, then itself and its smaller ones, under its smallest neighbour, until the
edges no longer change and each component is a star around its smallest node. The number of
edges never grows, each step is a grouped minimum and a join, and every pair of steps is written
to the shared folder, so a lost executor costs one step and plans stay short.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skewkit.session import job_dir


def _star_steps(edges: DataFrame) -> DataFrame:
    """One large-star and one small-star step over edges ``(u, v)`` with u > v."""
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.min("v").alias("m"))
    large = (
        both.where("v > u").join(low, "u")
        .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()
    )
    low = large.groupBy("u").agg(F.min("v").alias("m"))
    smaller = large.join(low, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return smaller.union(low).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges (u, v)``; component is its smallest node.

    Self-loops, repeated edges and edges with a null end are ignored.
    """
    spark = edges.sparkSession
    path = job_dir(spark, "components")
    start = edges.where("u <> v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    before, step = None, 0
    while True:
        start.write.parquet(f"{path}/{step}")
        found = spark.read.parquet(f"{path}/{step}")
        # Equal count and equal sum of hashes: the same edges as before.
        now = found.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            break
        before, step, start = now, step + 1, _star_steps(found)
    return found.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        found.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    )
