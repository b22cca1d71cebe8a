"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.sinks.tables import shared_root

#: The white space that separates words: space, tab, line feed, vertical tab, form feed, carriage return.
SPACE_CHARS = " \t\n\x0b\f\r"
#: White space that changes when each run of it becomes one space.
UNEVEN_SPACE = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the cluster's shared checkpoint folder, so that it survives lost executors."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def even_space(text: Column) -> Column:
    """``text`` with each run of white space turned into one space; empty for null."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def words(text: Column) -> Column:
    """The words of a text: its runs of characters other than white space; none for a null text."""
    return let(
        F.btrim(even_space(text), F.lit(" ")),
        lambda t: F.when(t == "", F.array().cast("array<string>")).otherwise(F.split(t, " ")),
    )


def where_computed(df: DataFrame, condition: Column) -> DataFrame:
    """``df.where(condition)`` for a condition on costly columns.

    A plain filter would be pushed below the columns it reads and repeat their
    work for each mention; it can't pass the generator that hands it on here.
    """
    return df.withColumn("_holds", F.explode(F.array(condition))).where("_holds").drop("_holds")
