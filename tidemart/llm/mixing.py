"""Mixing the sources of a corpus to target sizes by Pareto order sampling.

A source whose target is ``r`` times its size gets ``floor(r)`` whole copies of
every document for certain.  The rest of the target is filled by a sample
without replacement: each document draws a fixed random number ``u``, and its
random odds ``u / (1 - u)`` are divided by the odds with which it should be
included.  Documents enter in ascending order of that ratio until the words are
used up, which fixes the sample's size while larger inclusion odds win more often.

The order is cut without sorting a source as a whole: words are first summed in
``SLICES`` slices of the ratio, and only the slice that holds the cut is sorted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.common import saved, words

SLICES = 4096
#: Tables of sources up to this many rows are broadcast; larger ones are joined by shuffle.
BROADCAST_SOURCES = 100_000


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, max_repeats: int) -> DataFrame:
    """Adds ``target`` to a table with one row per source (``source``, ``source_size``).

    Sources in code-point order, null last, take the weights in turn.  Together
    they get ``share`` times the words of all sources, split by weight; none gets
    more than ``max_repeats`` times its own size, and what is cut off goes to the
    others by weight.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    before, onward = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(0, Window.unboundedFollowing)
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (F.row_number().over(ordered) - 1) % len(weights) + 1)
    return (
        sizes.withColumn("weight", weight)
        .withColumn("cap", F.lit(float(max_repeats)) * F.col("source_size"))
        .withColumn("fill", F.col("cap") / F.col("weight"))
        .withColumn("total", F.lit(float(share)) * F.sum("source_size").over(everything))
        # Sources reach their caps in the order of `fill`: this is the level per weight if all before this one are full.
        .withColumn("level", (F.col("total") - F.coalesce(F.sum("cap").over(before), F.lit(0.0))) / F.sum("weight").over(onward))
        .withColumn("level", F.min_by("level", F.when(F.col("level") <= F.col("fill"), F.col("fill"))).over(everything))
        .withColumn("target", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), F.col("cap"))))
        .select("source", "source_size", "target")
    )


def pareto_mix(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    max_repeats: int = 2,
    odds: Column | None = None,
    seed: int = 42,
) -> DataFrame:
    """``docs`` plus ``_size`` (words), ``_source_size``, ``_target`` (both of the source) and ``_copies``.

    ``odds`` are a document's relative odds of an extra copy within its source,
    1 by default.  The draw depends on ``seed``, doc_id and size only, so reruns
    agree; repeated rows are taken together.  Documents without words take part
    with size 0, and a source without words has target 0.
    """
    size = F.size(words(F.col("text"))).cast("long")
    unit = (F.pmod(F.xxhash64(F.lit(seed), "doc_id", "_size"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = docs.withColumn("_size", size).withColumn("_odds", F.lit(1.0) if odds is None else odds.cast("double")).withColumn("_u", unit)
    drawn = saved(sized.select("source", "_size", "_odds", "_u"))
    sources = source_targets(drawn.groupBy("source").agg(F.sum("_size").alias("source_size")), weights, share, max_repeats)
    sources = saved(
        sources.withColumn("whole", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(F.lit(0)))
        .withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
        .withColumn("part", F.when(F.col("source_size") > 0, F.col("rest") / F.col("source_size")).otherwise(F.lit(0.0)))
        .select(F.col("source").alias("_source"), "source_size", "target", "whole", "rest", "part")
    )
    few = sources.count() <= BROADCAST_SOURCES

    def with_source(rows: DataFrame, table: DataFrame) -> DataFrame:
        return rows.join(F.broadcast(table) if few else table, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")

    # Ratio q of random odds to inclusion odds, as q / (1 + q), which lies between 0 and 1.
    random, included = F.col("_u") / (1 - F.col("_u")), F.col("_odds") * F.col("part") / (1 - F.col("part"))
    place = random / (random + included)
    ranked = with_source(drawn, sources).where("rest > 0").withColumn("place", place).withColumn("slice", F.floor(F.col("place") * SLICES))
    in_order = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    cut = (
        ranked.groupBy("source", "slice")
        .agg(F.sum("_size").alias("words"), F.first("rest").alias("rest"))
        .withColumn("before", F.coalesce(F.sum("words").over(in_order), F.lit(0)))
        .where("before < rest and before + words >= rest")
        .select(F.col("source").alias("_source"), F.col("slice").alias("cut_slice"), "before")
    )
    at_cut = Window.partitionBy("source").orderBy("place", "_size").rowsBetween(Window.unboundedPreceding, -1)
    last = (
        with_source(ranked, cut)
        .where("slice = cut_slice")
        .withColumn("before", F.col("before") + F.coalesce(F.sum("_size").over(at_cut), F.lit(0)))
        .groupBy("source")
        # The document at the cut stays if that brings the source nearer to its target.
        .agg(F.max(F.when(F.col("before") + F.col("_size") / 2 <= F.col("rest"), F.col("place"))).alias("last"), F.first("cut_slice").alias("cut_slice"))
        .select(F.col("source").alias("_cut_source"), F.coalesce("last", F.col("cut_slice") / SLICES).alias("last"))
    )
    table = saved(sources.join(last, F.col("_source").eqNullSafe(F.col("_cut_source")), "left").drop("_cut_source"))
    table = table.select("_source", *(F.col(c).alias(f"_{c}") for c in ("source_size", "target", "whole", "rest", "part", "last")))
    included = F.col("_odds") * F.col("_part") / (1 - F.col("_part"))
    extra = (F.col("_rest") > 0) & (random / (random + included) <= F.col("_last"))
    return (
        with_source(sized, table)
        .withColumn("_copies", (F.col("_whole") + F.coalesce(extra, F.lit(False)).cast("long")).cast("long"))
        .drop("_odds", "_u", "_whole", "_rest", "_part", "_last")
    )


def mixed(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each document as often as it was taken."""
    taken = pareto_mix(docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text"), **options)
    return taken.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).select("_row.*")
