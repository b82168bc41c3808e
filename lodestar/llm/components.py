"""Connected components of an undirected graph, by repeated regrouping of its edges around the smallest neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``root``, the smallest node reachable, for every node with an edge.

    edges: columns a and b of one comparable type; repeated edges and edges from a
    node to itself do no harm. Each pass joins every node's larger neighbours, then
    its smaller ones, to the smallest; all components are stars after a number of
    passes that grows with the logarithm of their size.
    """

    def both_ways(e: DataFrame) -> DataFrame:
        return e.select("a", "b").union(e.select(F.col("b").alias("a"), F.col("a").alias("b")))

    def state(e: DataFrame) -> tuple:
        # An order-independent checksum of the edges, which stops changing once all are stars.
        parts = F.xxhash64("a", "b")
        return tuple(e.agg(F.count("*"), F.bit_xor(parts), F.sum(F.pmod(parts, F.lit(1 << 30)))).first())

    edges = staged(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before, now = None, state(edges)
    while now != before:
        near = both_ways(edges)
        least = near.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = near.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a != b").distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = staged(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        before, now = now, state(edges)
    roots = edges.select(F.col("b").alias("node")).distinct().withColumn("root", F.col("node"))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(roots)
