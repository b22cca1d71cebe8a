"""Deletes later copies of repeated line runs, found by prefix doubling over line identifiers.

Every line with a word gets a digest, so a document is a sequence of line
identifiers.  Doubling names the block of 2^j lines from each place on by the names
of its two halves; equal names mean equal blocks, anywhere in the corpus.  A suffix
is then followed, from the largest blocks to the smallest, until it holds
``min_words`` words: that prefix, named by its blocks, is its class, and the
suffixes of a class are an interval of common prefixes in the suffix array.

Blocks never need over ``min_words`` lines, so the doublings are fixed, and they
happen within a document's row.  Only two names per line are shuffled to find the
classes with more than one suffix.  Texts are read forwards and backwards: a longer
repeated run is covered by the prefixes that start in it and those that end in it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import SPACE_CHARS, let, saved, words

MIN_WORDS = 50


def joined_name(a: Column, b: Column) -> Column:
    return F.unhex(F.md5(F.concat(a, b)))


def doubled(name: str, count: str, half: int, level: int) -> dict[str, Column]:
    """Names and word counts of blocks of twice ``half`` lines; null where the text ends before."""
    return {
        f"name{level}": F.transform(name, lambda x, i: joined_name(x, F.get(F.col(name), i + half))),
        f"words{level}": F.transform(count, lambda x, i: x + F.get(F.col(count), i + half)),
    }


def long_prefixes(docs: DataFrame, min_words: int) -> DataFrame:
    """Per line where a run of ``min_words`` words starts, or ends: _id, its ``first`` and ``last`` line, and the run's ``name``."""
    solid = F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.struct(i.alias("at"), F.btrim(line, F.lit(SPACE_CHARS)).alias("line"))),
        lambda x: x["line"] != "",
    )
    both_ways = F.explode(let(solid, lambda x: F.array(x, F.reverse(x))))
    lines = docs.select("_id", both_ways.alias("lines")).select(
        "_id",
        F.col("lines.at").alias("at"),
        F.transform("lines", lambda x: F.unhex(F.md5(x["line"]))).alias("name0"),
        F.transform("lines", lambda x: F.size(words(x["line"]))).alias("words0"),
    )
    levels = max(1, (min_words - 1).bit_length())
    for j in range(1, levels):
        lines = lines.withColumns(doubled(f"name{j - 1}", f"words{j - 1}", 1 << (j - 1), j))

    def longer_by(j: int) -> Callable[[Column], Column]:
        def longer(r: Column) -> Column:
            total = r["words"] + F.get(F.col(f"words{j}"), r["next"])
            name = joined_name(r["name"], F.get(F.col(f"name{j}"), r["next"]))
            taken = F.struct((r["next"] + (1 << j)).alias("next"), total.alias("words"), name.alias("name"))
            return F.when(total < min_words, taken).otherwise(r)

        return longer

    def prefix(start: Column) -> Column:
        """Takes the largest blocks that leave the run short of ``min_words``, then the line that completes it."""
        run = F.struct(start.alias("next"), F.lit(0).alias("words"), F.unhex(F.lit("")).alias("name"))
        for j in reversed(range(levels)):
            run = let(run, longer_by(j))
        return let(
            run,
            lambda r: F.struct(
                F.least(F.get(F.col("at"), start), F.get(F.col("at"), r["next"])).alias("first"),
                F.greatest(F.get(F.col("at"), start), F.get(F.col("at"), r["next"])).alias("last"),
                joined_name(r["name"], F.get(F.col("name0"), r["next"])).alias("name"),
            ),
        )

    return lines.select("_id", F.explode(F.transform("at", lambda _, i: prefix(i))).alias("run")).select("_id", "run.*").where("name is not null")


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """The lines ``first`` to ``last`` (from 0) of each later copy of a run, by document; copies can overlap.

    The copy that stays is the first by document id, then by line.  A copy that
    overlaps the one that stays loses only the lines after it.
    """
    runs = saved(long_prefixes(docs, min_words))
    kept = runs.groupBy("name").agg(F.min(F.struct("_id", "first", "last")).alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same = F.col("_id").eqNullSafe(F.col("kept._id"))
    return (
        runs.join(kept, "name")
        .where(~(same & (F.col("first") == F.col("kept.first"))))
        .select("_id", F.when(same, F.greatest("first", F.col("kept.last") + 1)).otherwise(F.col("first")).alias("first"), "last")
        .where("first <= last")
    )


def without_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` without the later copies of line runs of ``min_words`` words or more; two columns are new.

    ``n_lines`` counts the lines of the text, ``removed_lines`` those deleted.
    Lines are equal if they agree but for white space at their ends; lines without
    words don't part a run.  A null text stays null, with 0 lines; a document that
    repeats others in full stays as an empty text.  Shorter repeated lines stay.
    """
    rows = docs.select(F.struct("*").alias("_doc"), F.col("doc_id").alias("_id"), "text")
    gone = (
        repeated_runs(rows.select("_id", "text"), min_words)
        .groupBy("_id")
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
        .select("_id", F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))).alias("gone"))
    )
    lines = F.split("text", "\n")
    left = let(lines, lambda x: F.array_join(F.transform(F.array_except(F.sequence(F.lit(0), F.size(x) - 1), F.col("gone")), lambda i: F.get(x, i)), "\n"))
    return (
        rows.join(gone, "_id", "left")
        .withColumn("n_lines", F.coalesce(F.size(lines), F.lit(0)).cast("long"))
        .withColumn("removed_lines", F.coalesce(F.size("gone"), F.lit(0)).cast("long"))
        .withColumn("_text", F.when(F.col("gone").isNull(), F.col("text")).otherwise(left))
        .select(*(F.col("_text").alias(c) if c == "text" else F.col("_doc")[c].alias(c) for c in docs.columns if c not in ("n_lines", "removed_lines")), "n_lines", "removed_lines")
    )
