"""Keyed upserts as pure DataFrame operators.

The results are those of a MERGE: matched keys take the source, new keys are
inserted, other target rows stay.  Writing the result is left to
``tidemart.sinks.tables``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.operators.keys import assert_unique_keys, key_condition


def _keys_of(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.select(*keys).distinct()


def upsert(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    null_safe: bool = False,
    check_unique: bool = True,
) -> DataFrame:
    """Matched keys take the whole source row, new keys insert, other target rows stay.

    A missing target (``None``) behaves as an empty one.  Without ``null_safe``
    a NULL key never matches, so a NULL-key source row is inserted beside the
    target's, as SQL equality would do.
    """
    if check_unique:
        assert_unique_keys(source, keys)
    if target is None:
        return source
    src_keys = _keys_of(source, keys)
    kept = target.join(src_keys, key_condition(target, src_keys, keys, null_safe), "left_anti")
    return kept.unionByName(source.select(*target.columns), allowMissingColumns=False)


def upsert_columns(
    target: DataFrame | None,
    source: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    null_safe: bool = False,
    check_unique: bool = True,
) -> DataFrame:
    """Matched rows change only ``columns`` (a source NULL overwrites); inserts take the whole row."""
    if check_unique:
        assert_unique_keys(source, keys)
    if target is None:
        return source
    t = target.withColumn("_in_t", F.lit(True)).alias("t")
    s = source.withColumn("_in_s", F.lit(True)).alias("s")
    joined = t.join(s, key_condition(t, s, keys, null_safe), "full_outer")
    out = []
    for c in target.columns:
        tc, sc = F.col(f"t.{c}"), F.col(f"s.{c}")
        if c in keys:
            val = F.when(F.col("t._in_t").isNotNull(), tc).otherwise(sc)
        elif c in columns:
            val = F.when(F.col("s._in_s").isNotNull(), sc).otherwise(tc)
        else:
            val = F.when(F.col("t._in_t").isNotNull(), tc).otherwise(sc)
        out.append(val.alias(c))
    return joined.select(*out)
