"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from cadastral.session import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges(a, b)``, as ``(node, component)``.

    Undirected; loops and repeats are ignored; nodes in no edge are absent.
    Every round links each node's larger neighbours to its smallest one, then
    its smaller neighbours likewise.  Components turn into stars in a number
    of rounds that grows with the logarithm of their size, and no round makes
    more edges than it reads.  A node with very many neighbours is handled by
    partial aggregation and a join that Spark can split, never by one list.
    Each round is checkpointed."""
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (both.join(lowest, "a")  # larger neighbours move to the node's smallest neighbour, or the node itself
                 .where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct())
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (large.join(lowest, "a")  # the node and its smaller neighbours move to the smallest
                 .select(F.explode(F.array(F.struct(F.col("a"), F.col("low").alias("b")),
                                           F.struct(F.col("b").alias("a"), F.col("low").alias("b")))).alias("edge"))
                 .select("edge.*").where("a <> b").distinct())
        seen = Observation()
        edges = (small.observe(seen, F.count("*").alias("edges"),
                               F.bit_xor(F.xxhash64("a", "b")).alias("state")).checkpoint())
        after = seen.get
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
                edges.select("b", "b").distinct().toDF("node", "component"))
        before = after
