"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.text import staged


def _nearest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node, reduced before the shuffle, so a
    node with very many edges does not meet in one task."""
    return edges.groupBy("node").agg(F.min("other").alias("least"))


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for each node
    of ``edges`` (two columns of comparable values; direction, repeats and
    loops do not matter; nulls are not nodes).

    Each round hangs the larger neighbours of every node on its smallest
    neighbour, and then the smaller ones, until only stars are left. The
    number of rounds grows with the logarithm of a component's diameter. The
    edges are written to the shared folder after each round; only their number
    and a checksum reach the driver.
    """
    a, b = edges.columns
    links = staged(edges.where(F.col(a) != F.col(b)).select(
        F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "edges")
    before = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = (both.join(_nearest(both), "node").where(F.col("other") > F.col("node"))
                  .select(F.col("other").alias("node"), F.least("least", "node").alias("other")).distinct())
        smaller = larger.join(_nearest(larger), "node")
        links = staged(
            smaller.select("node", F.col("least").alias("other"))
            .unionByName(smaller.select(F.col("other").alias("node"), F.col("least").alias("other")))
            .where(F.col("node") != F.col("other")).distinct(), "edges")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("other").distinct().select(F.col("other").alias("node"), F.col("other").alias("root"))
    return links.select("node", F.col("other").alias("root")).unionByName(roots)
