"""Physical layout operators: clustering and balanced file sizing.

These only change how rows are spread over tasks and files; they never change
the rows themselves.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


#: Rows from which quantiles are taken, and quantiles per column as a power of two.
SAMPLED_ROWS, RANK_BITS = 20_000, 6


def quantile_rank(column: str, bounds: Sequence) -> Column:
    """How many of ``bounds`` a value reaches; 0 for NULL."""
    if not bounds:
        return F.lit(0)
    reached = F.filter(F.array(*map(F.lit, bounds)), lambda bound: bound <= F.col(column))
    return F.when(F.col(column).isNotNull(), F.size(reached)).otherwise(0)


def interleaved(ranks: Sequence[Column], bits: int = RANK_BITS) -> Column:
    """One number from the bits of all ranks in turn, the highest first (a Z-order curve)."""
    parts = [
        F.shiftleft(F.shiftright(rank, bit).bitwiseAND(1).cast("long"), bit * len(ranks) + len(ranks) - 1 - place)
        for bit in range(bits)
        for place, rank in enumerate(ranks)
    ]
    return reduce(lambda x, y: x.bitwiseOR(y), parts)


def cluster(df: DataFrame, columns: Sequence[str], files: int) -> DataFrame:
    """Deal rows to ``files`` tasks so that readers of a range of any of ``columns`` need few of them.

    One column is simply parted into ranges.  With several, each value becomes the
    rank of its quantile and rows follow the interleaved bits of their ranks, so each
    task covers a small range of every column.  Quantiles come from a random sample of
    ``SAMPLED_ROWS`` rows; they steer the layout only.
    """
    if len(columns) == 1:
        order = [F.col(columns[0]).asc_nulls_last()]
        return df.repartitionByRange(max(1, files), *order).sortWithinPartitions(*order)
    sample = df.select(*columns).orderBy(F.rand(7)).limit(SAMPLED_ROWS).collect()
    ranks = []
    for column in columns:
        values = sorted(row[column] for row in sample if row[column] is not None)
        quantiles = [values[len(values) * n // 2**RANK_BITS] for n in range(1, 2**RANK_BITS)] if values else []
        ranks.append(quantile_rank(column, sorted(set(quantiles))))
    placed = df.withColumn("_curve", interleaved(ranks))
    return placed.repartitionByRange(max(1, files), "_curve").sortWithinPartitions("_curve", *columns).drop("_curve")


def balanced(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance rows so output files of each partition are of similar size.

    The ``rebalance`` hint lets adaptive execution split large and merge small
    shuffle partitions while keeping rows of one partition value together.
    """
    return df.hint("rebalance", *partition_cols)


def bucket_within(df: DataFrame, buckets: DataFrame, partition_col: str) -> DataFrame:
    """Spread each partition's rows over its number of target files.

    ``buckets`` has one row per partition value with ``_files``; a row goes to
    bucket ``hash(row) mod _files``, deterministic across task retries.
    """
    data_cols = df.columns
    joined = df.join(F.broadcast(buckets), df[partition_col].eqNullSafe(buckets["_p"]), "left")
    salt = F.pmod(F.hash(*[F.col(c) for c in data_cols]), F.coalesce(F.col("_files"), F.lit(1)))
    return (
        joined.withColumn("_bucket", salt)
        .repartition(partition_col, "_bucket")
        .select(*data_cols)
    )
