"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.store import stored


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """Tie neighbours of each node to its smallest one: the larger neighbours, or the smaller ones and itself."""
    both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))) if larger else edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("node"), F.least("node", "m").alias("m"))
    tied = both.join(least, both["a"] == least["node"])
    if larger:
        return tied.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
    return tied.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(least.select(F.col("node"), F.col("m"))).filter("a <> b").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the links ``a``, ``b``.

    Each round is written to the shared folder. The number of rounds grows with the logarithm of the longest
    path, and the number of links never grows. Nodes are compared, never gathered.
    """
    edges = stored(edges.toDF("a", "b").filter("a <> b").distinct(), "components")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % (1 << 31))).first()
        if now == mark or not now[0]:
            break
        mark, edges = now, stored(_star(_star(edges, True), False), "components")
    pairs = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return pairs.unionAll(edges.select("b", "b")).distinct()
