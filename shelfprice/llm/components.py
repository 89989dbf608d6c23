"""Connected components of an undirected graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hangs each node's neighbours on the smallest node known to it."""
    if larger_only:
        around = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        around = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    lowest = around.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    hung = around.join(lowest, "a")
    if larger_only:
        hung = hung.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        hung = hung.select(F.col("b").alias("a"), F.col("low").alias("b")).union(
            lowest.select("a", F.col("low").alias("b")))
    return hung.where("a <> b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node that is not the smallest of its component.

    ``edges`` has two columns of one orderable type. Each pass links nodes to
    smaller ones until every component is a star around its smallest node;
    the number of passes grows with the logarithm of the longest path. The
    work of a node with very many neighbours is a partial minimum and a join
    that Spark can split. Each pass is checkpointed, so ``spark.checkpoint.dir``
    must be set.
    """
    left, right = edges.columns
    now = edges.select(F.least(left, right).alias("b"), F.greatest(left, right).alias("a")).where("a <> b").distinct()
    mark = None
    while True:
        now = _star(_star(now, larger_only=True), larger_only=False).checkpoint()
        new = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if new == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        mark = new
