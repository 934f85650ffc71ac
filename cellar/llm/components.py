"""Connected components of a large graph, without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellar.session import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for the nodes of ``links`` (a, b); a component is named by its smallest node.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours, then its smaller ones, to the smallest of its neighbourhood. Long
    chains shrink to half or less each time. Each round is a reliable checkpoint. Links
    of a node to itself or to null are ignored.
    """
    checkpoint_root(links.sparkSession)
    edges = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        larger = edges.select(F.col("b").alias("node"), F.col("a").alias("other"))
        edges = larger.join(least, "node").select(F.col("other").alias("a"), F.col("least").alias("b")).distinct()
        # Now every node has only smaller neighbours in b.
        least = edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        joined = edges.withColumnRenamed("a", "node").join(least, "node")
        edges = (joined.select(F.col("b").alias("a"), F.col("least").alias("b")).union(joined.select("node", "least"))
                 .where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("a"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct())
