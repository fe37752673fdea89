"""Connected components of a table of links, without gathering a component anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import join_groups, stored


def _checksum(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node.

    ``links`` has columns ``a`` and ``b``; null ends and loops are ignored.
    Large-star and small-star steps take turns: each node passes the smallest
    neighbour it knows to its larger, then to its smaller neighbours, until
    every node points at its root.  The links of a node with very many
    neighbours are joined to its minimum in pieces.
    """
    pairs = links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")
    )
    edges = stored(pairs.distinct(), "links")
    seen = _checksum(edges)
    while seen[0]:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low"), F.count("*").alias("links"))
        large = (
            join_groups(both, least, "node", "links", ["root"], total=2 * seen[0])
            .where("root > node")
            .select(F.col("root").alias("node"), F.least("node", "low").alias("root"))
            .distinct()
        )
        # Every node has links to smaller ones only, so there are no more than before.
        least = large.groupBy("node").agg(F.min("root").alias("low"), F.count("*").alias("links"))
        small = (
            join_groups(large, least, "node", "links", ["root"], total=2 * seen[0])
            .select(F.when(F.col("root") == F.col("low"), F.col("node")).otherwise(F.col("root")).alias("node"), F.col("low").alias("root"))
            .distinct()
        )
        edges = stored(small, "links")
        now = _checksum(edges)
        if now == seen:
            break
        seen = now
    roots = edges.select(F.col("root").alias("node"), "root").distinct()
    return edges.unionByName(roots)
