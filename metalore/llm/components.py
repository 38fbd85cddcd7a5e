"""Connected components of a graph of links by alternating large-star and small-star.

Each step points nodes at the smallest node they know: large-star hands it to
the larger neighbours, small-star to the smaller ones.  Links turn into stars
around each component's smallest node.  A node's neighbours are never gathered
in one row, so hubs with any number of links are fine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from metalore.llm.storage import stored


def _star(links: DataFrame) -> DataFrame:
    """Point every ``v`` linked from ``u`` at the smallest of ``u`` and its neighbours."""
    least = links.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("least"))
    return links.join(least, "u")


def _summary(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """Return node and component (its smallest node) for every node of ``links`` (u, v: long).

    Links count in both directions and may repeat; a link with a NULL end or
    from a node to itself is ignored, and nodes without links are not listed.
    """
    edges = stored(links.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
                   .filter("u <> v").distinct(), "links")
    before = _summary(edges)
    while True:
        both = edges.union(edges.select(F.col("v"), F.col("u"))).toDF("u", "v")
        large = _star(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v")).distinct()
        small = _star(large).select(F.col("v").alias("u"), F.col("least").alias("v"))
        own = large.groupBy("u").agg(F.min("v").alias("v"))
        edges = stored(small.union(own).filter("u <> v").distinct(), "links")
        after = _summary(edges)
        if after == before:
            break
        before = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
