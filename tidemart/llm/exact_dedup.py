"""Exact deduplication by a tree merge of digest runs.

Each input partition forms a run: one entry per distinct text with its smallest
identifier and its number of rows.  Rounds then merge ``fan_in`` neighbouring
runs at a time until one is left, so an entry never has more than ``fan_in``
rows to merge, however often a text occurs.  The way back down hands each run
the result of the run it was merged into.  Only digests travel, never texts.

Two texts are the same when their SHA-256 agrees and so do their length and a
second, independent hash.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.common import even_space, saved

SAME_TEXT = ("_digest", "_length", "_hash")


def with_digests(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` plus the digest columns of each text after its white space is evened out."""
    return (
        docs.withColumn("_even", even_space(F.col(text_col)))
        .withColumns({"_digest": F.sha2("_even", 256), "_length": F.length("_even"), "_hash": F.xxhash64("_even")})
        .drop("_even")
    )


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", fan_in: int = 16) -> DataFrame:
    """One row per row of ``docs``: the identifier, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of rows with equal texts the one with the smallest identifier stays; a null
    identifier comes last, and of rows that share the smallest one a single row
    stays.  A null text is an empty text.  An empty table gives an empty result.
    """
    rows = saved(
        with_digests(docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")), "_text")
        .drop("_text")
        .withColumns({"_run": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    first = F.struct(F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_row").alias("row"))
    levels = [rows.groupBy("_run", *SAME_TEXT).agg(F.min(first).alias("_first"), F.count(F.lit(1)).alias("_size"))]
    runs = 1 + (rows.agg(F.max("_run")).first()[0] or 0)
    while runs > 1:
        runs = -(-runs // fan_in)
        levels.append(
            levels[-1]
            .withColumn("_run", F.floor(F.col("_run") / fan_in).cast("int"))
            .groupBy("_run", *SAME_TEXT)
            .agg(F.min("_first").alias("_first"), F.sum("_size").alias("_size"))
        )
    merged = levels.pop()
    while levels:
        run = levels.pop().select("_run", *SAME_TEXT).withColumn("_into", F.floor(F.col("_run") / fan_in).cast("int"))
        merged = run.join(merged.withColumnRenamed("_run", "_into"), ["_into", *SAME_TEXT]).drop("_into")
    return rows.join(merged, ["_run", *SAME_TEXT]).select(
        F.col("_id").alias(id_col),
        F.col("_first.id").alias("keep_id"),
        F.col("_size").alias("group_size"),
        (F.col("_row") == F.col("_first.row")).alias("kept"),
        F.col("_digest").alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each text, unchanged in all its columns."""
    kept = exact_duplicates(docs, id_col, text_col).where("kept").select(F.col(id_col).alias("_id"), F.col("text_sha256").alias("_digest"))
    same_row = Window.partitionBy("_kept_id", "_digest").orderBy("_length")
    return (
        with_digests(docs.select(F.struct("*").alias("_doc"), F.col(id_col).alias("_kept_id"), F.col(text_col).alias("_text")), "_text")
        .join(
            kept.select(F.col("_id").alias("_other"), F.col("_digest").alias("_other_digest")).hint("merge"),
            F.col("_kept_id").eqNullSafe(F.col("_other")) & (F.col("_digest") == F.col("_other_digest")),
        )
        .drop("_text")
        .withColumn("_copy", F.row_number().over(same_row))
        .where("_copy = 1")
        .select("_doc.*")
    )
