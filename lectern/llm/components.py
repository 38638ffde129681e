"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lectern.llm.store import keep


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links``.

    Large-star and small-star steps take turns: each connects the neighbours of a node to
    the smallest of them, until every node hangs on the smallest of its component. The
    number of rounds grows with the logarithm of the longest path. Self-links and repeated
    links do no harm.
    """
    edges = keep(links.select(F.greatest(one, other).alias("u"), F.least(one, other).alias("v"))
                 .filter("u != v").distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
        large = (both.join(lowest, F.col("u") == F.col("node")).filter("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        lowest = large.groupBy(F.col("u").alias("node")).agg(F.min("v").alias("m"))
        small = large.join(lowest, F.col("u") == F.col("node"))
        after = keep(small.select("u", F.col("m").alias("v"))
                     .union(small.filter("v != m").select("v", "m")).distinct(), "links")
        if after.exceptAll(edges).isEmpty() and edges.exceptAll(after).isEmpty():
            break
        edges = after
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
        edges.select("v", "v").distinct())
