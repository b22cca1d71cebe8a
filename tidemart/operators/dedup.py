"""Latest-version selection per key.

``latest_per_key`` ranks the rows of a key and keeps the first.  Rows are shuffled by key
as they come: sorting every input partition first, to drop older versions early, spills
on large inputs and saves little, as most keys have one version.  Only rows without a
key, one group that can hold a large share of all rows, are limited before their shuffle.
``latest_of_few_repeats`` gives the same rows, but shuffles only those whose key may occur
again; all others stay where they are read.
``latest_with_ties`` keeps every row sharing the latest timestamp, using a max-per-key
aggregate joined back to the rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.operators.keys import key_condition

KEY_MARKS = 2**27  # bits, so 16 MB for every task at most, however many keys there are


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column]) -> DataFrame:
    """One row per key: the greatest by ``order`` compared left to right, NULL lowest.

    NULL keys form one group.  Rows equal on every ordering column are broken
    by the remaining columns, so the result is deterministic.
    """
    greatest_first = [c.desc_nulls_last() for c in (*order, *map(F.col, df.columns))]
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*greatest_first))

    def first(rows: DataFrame) -> DataFrame:
        return rows.withColumn("_rank", rank).where("_rank = 1").drop("_rank")

    keyless = reduce(Column.__and__, [F.col(k).isNull() for k in keys])
    return first(df.where(~keyless).repartition(*keys)).unionByName(first(df.where(keyless)))


def latest_of_few_repeats(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], others: DataFrame | None = None, other_keys: DataFrame | None = None
) -> DataFrame:
    """The rows of ``latest_per_key`` for an input in which most keys occur once.

    Hashes of the keys are counted first.  Those found again are marked in a bitmap that
    every task gets; a row without a mark is the only one of its key and needs no shuffle.
    Marked rows are compared in full, so two keys that share a mark cost time, not rows.
    ``df`` is read three times, once for its keys only, and must give the same rows each
    time.  ``others`` are further rows, few or costly to make, that are all compared in full;
    ``other_keys`` holds at least their keys, where these are cheaper to come by than the rows.
    """
    key_hash = F.xxhash64(*keys)

    def mark(of: Column) -> Column:
        return F.pmod(of, F.lit(KEY_MARKS)) + 1

    repeated = df.groupBy(key_hash.alias("_hash")).count().where("count > 1").select("_hash")
    if others is not None:
        repeated = repeated.unionByName((others if other_keys is None else other_keys).select(key_hash.alias("_hash")))
    repeated = repeated.select(mark(F.col("_hash")).alias("_mark"))
    marks = repeated.groupBy(F.bitmap_bucket_number("_mark").alias("_bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_mark")).alias("_bits")
    )
    bit = F.bitmap_bit_position(mark(key_hash))
    byte = F.conv(F.hex(F.substring("_bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = df.join(F.broadcast(marks), F.bitmap_bucket_number(mark(key_hash)) == F.col("_bucket"), "left")
    again = F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))
    compared = found.where(again).select(*df.columns)
    if others is not None:
        compared = compared.unionByName(others)
    return found.where(~again).select(*df.columns).unionByName(latest_per_key(compared, keys, order))


def latest_with_ties(df: DataFrame, keys: Sequence[str], ts: str) -> DataFrame:
    """Every row whose ``ts`` equals its key's latest ``ts``; NULL keys form one group."""
    latest = df.groupBy(*keys).agg(F.max(ts).alias("_latest"))
    cond = key_condition(df, latest, keys, null_safe=True) & (df[ts] == latest["_latest"])
    return df.join(latest, cond, "left_semi")
