"""Connected components of a graph held in a DataFrame."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from learnlog.runtime import materialize


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of `edges` (a, b): component is the smallest
    node that it is connected with.

    Each step hangs larger neighbours, then smaller ones, on a node's smallest
    neighbour, until only stars are left. The steps grow with the logarithm of the
    longest path. A node's neighbours never meet in one row.
    """
    current = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct(), "edges")
    while True:
        both = current.union(current.select("b", "a"))
        large = _hang(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _hang(large)
        hung = materialize(small.select(F.col("b").alias("a"), F.col("least").alias("b")).where("a > b")
                           .union(small.select("a", "least")).distinct(), "edges")
        same = F.struct(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
        if hung.agg(same).first() == current.agg(same).first():
            return hung.select(F.col("a").alias("node"), F.col("b").alias("component")).union(hung.select("b", "b").distinct())
        current = hung


def _hang(edges: DataFrame) -> DataFrame:
    """Each edge with the smallest of its first node and that node's neighbours."""
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("least"))
    return edges.join(least, "a")
