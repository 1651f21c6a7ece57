"""Connected components of a graph held as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revsense.session import materialize, work_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of a node to the smallest node it can see."""
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    smaller = edges.join(least, "a").where("b > m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return least.select("a", F.col("m").alias("b")).union(smaller).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether each node either is the smallest of its component or has one edge, to that smallest node."""
    ends = (edges.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down"))
            .union(edges.select("b", F.lit(0), F.lit(1))))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).where("up + down > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Give each node of the edges ``(a, b)`` its component: the smallest node in it.

    Alternates the large-star and small-star steps until every component is a
    star around its smallest node; the
    number of rounds grows with the logarithm of the longest path. Each round
    is written to the shared folder, so its lineage stays short and a lost
    executor costs a re-read. Edges stay at most as many as before, whatever
    the size of a component. Self-loops and nulls are ignored, repeated edges
    count once; nodes without an edge do not appear. Returns ``(node,
    component)``.
    """
    spark = edges.sparkSession
    folder = work_dir(spark, "components")
    edges = (edges.where("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    edges = materialize(edges, f"{folder}/0")
    step = 0
    while not _settled(edges):
        step += 1
        edges = materialize(_small_star(_large_star(edges)), f"{folder}/{step}")
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .union(edges.select(F.col("b"), F.col("b"))).distinct())
