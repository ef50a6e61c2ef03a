"""Connected components of a graph that is held in Spark, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cafecast.session import materialize


def _stars(edges: DataFrame, keep_larger: bool) -> DataFrame:
    """Hang the neighbours of each node on the smallest of them (itself included).

    The larger neighbours only, or the smaller ones and the node itself; both leave the components as they are.
    """
    if keep_larger:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = edges.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        moved = edges.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        moved = (edges.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .unionByName(least.select("a", F.col("least").alias("b"))))
    return moved.where("a <> b").distinct()


def connected_components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges(a, b)``; the component is its smallest node.

    Rows with equal or null ends are ignored.  Each round is written once, so a lost executor costs no
    more than one round, and rounds grow with the logarithm of the number of nodes.
    """
    now = materialize(spark, edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                      .where("a <> b").distinct(), "components")
    state = None
    while True:
        now = materialize(spark, _stars(_stars(now, keep_larger=True), keep_larger=False), "components")
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        state = seen
