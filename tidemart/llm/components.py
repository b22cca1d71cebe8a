"""Connected components of a graph of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import saved


def connected(links: DataFrame) -> DataFrame:
    """``_id`` and ``group``, the smallest id that links reach, for each id in ``links`` (a, b).

    Each round links all neighbours of an id, and the id itself, with the smallest
    of them: first the larger neighbours, then the smaller ones.  Paths shrink by
    half or more, so the rounds grow with the logarithm of the longest path, until
    every link leads straight to the smallest id of its component.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a != b")
        edges = saved(small.union(least.select("a", F.col("m").alias("b"))).distinct())
        now = edges.agg(F.count(F.lit(1)), F.sum(F.hash("a", "b").cast("long"))).first()
        if now == state:
            break
        state = now
    return edges.groupBy(F.col("a").alias("_id")).agg(F.min("b").alias("group"))
