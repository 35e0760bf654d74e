"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siterank.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links`` (``a``, ``b``) with the smallest node it can reach.

    Returns ``node`` and ``component``. Every round points a node's larger
    neighbours, then its smaller ones, at the smallest one around, until
    nothing changes. Each round groups with partial aggregation and keeps edges
    spread over tasks; the number of rounds grows with the logarithm of the
    longest path. Loops and repeated links do no harm; links with a null end
    are ignored.
    """
    edges = links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).where(
        "a is not null and b is not null and a <> b").distinct()
    edges = materialize(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("to").alias("node"), F.col("node").alias("to")))
        lowest = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("low"))
        larger = both.where("to > node").join(lowest, "node").select(
            F.col("to").alias("node"), F.col("low").alias("to")).distinct()
        lowest = larger.groupBy("node").agg(F.min("to").alias("low"))
        smaller = larger.join(lowest, "node")
        pointed = materialize(
            smaller.select(F.col("to").alias("node"), F.col("low").alias("to"))
            .unionByName(lowest.select("node", F.col("low").alias("to")))
            .where("node <> to").distinct())
        changed = not (pointed.exceptAll(edges).isEmpty() and edges.exceptAll(pointed).isEmpty())
        edges = pointed
        if not changed:
            break
    roots = edges.select(F.col("to").alias("node"), F.col("to").alias("component")).distinct()
    return edges.select("node", F.col("to").alias("component")).unionByName(roots)
