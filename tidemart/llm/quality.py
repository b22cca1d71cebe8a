"""Quality rules: base rules on words, and distance from the usual text of a language.

A document has two histograms: of its characters by class, and of its words by
a list of common words of its language.  Each is compared with the language's
reference, the mean histogram of its sound documents, by Jensen-Shannon
distance (0 for equal, 1 for disjoint).  Short texts have rough histograms, so
the distance counts only from ``MIN_JUDGED_WORDS`` words on.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemart.llm.common import SPACE_CHARS, let, saved, where_computed, words

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
WINDOW = 5
MIN_JUDGED_WORDS = 80
MAX_DISTANCE = 0.21
#: Added to the largest distance, divided by the number of words.
ROUGHNESS = 8
SYMBOLS = "#*$%&|<>"

#: Words that make up much of any text of the language.
COMMON_WORDS = {
    "en": "the of and to in a is that it for was on are as with be by this from or".split(),
    "de": "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split(),
    "fr": "de la le et les des en un du une que est pour qui dans par plus pas au sur".split(),
    "es": "de la que el en y a los se del las un por con no una su para es al".split(),
}
OTHER = "other"


def repeated_words(found: Column) -> Column:
    """How many words lie in a window of ``WINDOW`` words that the text holds twice or more.

    Windows are compared by a 64-bit hash.  Only where one occurs again are the
    hashes sorted with their places, which makes equal windows neighbours; long
    texts take n log n steps.
    """

    def after(x: Column, k: int) -> Column:
        return F.slice(x, 1 + k, F.greatest(F.size(x) - k, F.lit(0)))

    def covered(places: Column) -> Column:
        steps = F.transform(places, lambda p, k: F.least(F.lit(WINDOW), F.coalesce(F.get(places, k + 1) - p, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def again(ordered: Column) -> Column:
        near = F.transform(
            ordered,
            lambda w, k: F.when((F.get(ordered, k - 1)["h"] == w["h"]) | (F.get(ordered, k + 1)["h"] == w["h"]), w["i"]),
        )
        return F.array_sort(F.array_compact(near))

    def counted(hashes: Column) -> Column:
        placed = F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i")))
        unique = F.size(F.array_distinct(hashes)) == F.size(hashes)
        return F.when(unique, F.lit(0)).otherwise(let(F.sort_array(placed), lambda o: let(again(o), covered)))

    def windows(each: Column) -> Column:
        joined = each
        for k in range(1, WINDOW):
            joined = F.zip_with(joined, after(each, k), lambda x, y: F.xxhash64(x, y))
        return F.slice(joined, 1, F.size(each) - WINDOW + 1)

    return F.when(F.size(found) < WINDOW, F.lit(0)).otherwise(let(let(F.transform(found, lambda w: F.xxhash64(w)), windows), counted)).cast("long")


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` plus its counts and histograms; the counts are 0 for an empty text.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that are equal to an earlier one),
    ``n_repeat_words``; ``_lang``, and the shares ``_classes`` and ``_common``.
    Texts of unlisted or unknown languages share one reference, in which only the
    character classes tell anything.
    """
    known = F.coalesce(F.col("lang").isin(*COMMON_WORDS), F.lit(False))
    lists = F.create_map(*(c for k, v in COMMON_WORDS.items() for c in (F.lit(k), F.array(*map(F.lit, v)))))
    any_list = sorted({w for v in COMMON_WORDS.values() for w in v})
    lines = F.filter(F.split("_text", "\n"), lambda line: F.btrim(line, F.lit(SPACE_CHARS)) != "")

    def common(of_list: Column, hits: Column) -> Column:
        each = F.transform(of_list, lambda s: F.size(hits) - F.size(F.array_remove(hits, s)))
        return let(each, lambda e: F.concat(e, F.array(F.size("_words") - F.aggregate(e, F.lit(0), lambda a, b: a + b))))

    def shares(counts: Column, total: Column) -> Column:
        return F.transform(counts, lambda c: c / F.greatest(total, F.lit(1)))

    found = docs.withColumn("_text", F.coalesce("text", F.lit(""))).withColumn("_words", words(F.col("text")))
    counted = found.withColumns(
        {
            "n_words": F.size("_words").cast("long"),
            "word_chars": F.length(F.array_join("_words", "")).cast("long"),
            "n_dup_lines": let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
            "n_repeat_words": repeated_words(F.col("_words")),
            "_signs": F.regexp_replace("_text", r"[\p{L}\x20\x09-\x0D]++", ""),  # all but letters and white space
            "_hits": F.filter("_words", lambda w: w.isin(any_list)),
            "_lang": F.when(known, F.col("lang")).otherwise(F.lit(OTHER)),
        }
    )
    counted = counted.withColumns(
        {
            "n_symbols": F.length(F.regexp_replace("_signs", rf"[^{SYMBOLS}]++", "")).cast("long"),
            "_digits": F.length(F.regexp_replace("_signs", r"\P{N}++", "")),
        }
    )
    signs = F.length("_signs")
    classes = F.array(F.col("word_chars") - signs, F.col("_digits"), F.col("n_symbols"), signs - F.col("_digits") - F.col("n_symbols"))
    return counted.withColumns(
        {
            "_classes": shares(classes, F.col("word_chars")),
            "_common": F.when(
                F.col("_lang") != OTHER, shares(common(F.element_at(lists, F.col("_lang")), F.col("_hits")), F.size("_words"))
            ).otherwise(F.array().cast("array<double>")),
        }
    ).drop("_text", "_words", "_signs", "_hits", "_digits")


def distance(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two histograms of equal length, with base-2 logarithms."""

    def part(x: Column, y: Column) -> Column:
        return F.when(x > 0, x * F.log2(2 * x / (x + y))).otherwise(F.lit(0.0))

    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(F.zip_with(p, q, lambda x, y: part(x, y) + part(y, x)), F.lit(0.0), lambda a, b: a + b) / 2))


def language_references(measures: DataFrame) -> dict[str, tuple[list[float], list[float]]]:
    """Per language, the mean histograms over all its documents long enough to judge.

    Every document counts alike, whatever its length.  The result has one entry
    for each listed language at most, and one for all others.
    """
    bins = 1 + max(map(len, COMMON_WORDS.values()))
    means = [F.avg(F.get("_classes", F.lit(i))).alias(f"c{i}") for i in range(4)]
    means += [F.avg(F.get("_common", F.lit(i))).alias(f"w{i}") for i in range(bins)]
    rows = measures.where(F.col("n_words") >= MIN_JUDGED_WORDS).groupBy("_lang").agg(*means).collect()
    return {r["_lang"]: ([r[f"c{i}"] for i in range(4)], [r[f"w{i}"] for i in range(bins) if r[f"w{i}"] is not None]) for r in rows}


def judged(measures: DataFrame, references: dict[str, tuple[list[float], list[float]]]) -> DataFrame:
    """``measures`` with ``distance``, ``base_failed`` and ``kept`` in place of the histograms.

    ``base_failed``: fewer than 10 words, or over 20% of the words repeated in
    5-word windows.  ``kept``: the base rules hold, and ``distance``, the larger of
    the two distances, is at most ``MAX_DISTANCE`` plus an allowance for the
    roughness of short texts.  It is null, and not counted, for texts under
    ``MIN_JUDGED_WORDS`` words or of a language without reference.
    """
    table = F.lit(None).cast("struct<c:array<double>,w:array<double>>")
    for lang, (classes, common) in references.items():
        own = F.struct(*(F.array(*map(F.lit, x)).cast("array<double>").alias(k) for k, x in (("c", classes), ("w", common))))
        table = F.when(F.col("_lang") == lang, own).otherwise(table)
    far = let(table, lambda t: F.greatest(distance(F.col("_classes"), t["c"]), distance(F.col("_common"), t["w"])))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    near = F.col("distance") <= MAX_DISTANCE + ROUGHNESS / F.col("n_words")
    return (
        measures.withColumn("distance", F.when(F.col("n_words") >= MIN_JUDGED_WORDS, far))
        .withColumn("base_failed", failed)
        .withColumn("kept", ~F.col("base_failed") & F.coalesce(near, F.lit(True)))
        .drop("_lang", "_classes", "_common")
    )


def quality_report(docs: DataFrame) -> DataFrame:
    """Counts and verdict per document, without the texts, which are read once."""
    measures = saved(measured(docs.select("doc_id", "text", "lang")).drop("text", "lang"))
    return judged(measures, language_references(measures))


def sound_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, unchanged.  Texts are read twice and never shuffled."""
    references = language_references(measured(docs.select("text", "lang")))
    verdicts = judged(measured(docs.select(F.struct("*").alias("_row"), "text", "lang")), references)
    return where_computed(verdicts, F.col("kept")).select("_row.*")
