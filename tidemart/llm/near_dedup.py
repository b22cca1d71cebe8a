"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

A document is the set of its word shingles.  Its signature holds 8 bits of each
of ``CHUNKS * CHUNK`` minimum hashes; two documents of similarity ``s`` differ in
about ``1 - s`` of these places.  Signatures that differ in fewer than
``2 * CHUNKS`` places have, by the pigeonhole principle, a chunk of ``CHUNK``
places with one difference at most.  So each document is indexed under every
chunk with each of its places left out in turn, and every pair below that
distance shares an index key.  At a similarity of 0.8 a pair shares none with a
probability of 2e-5, at 0.9 of 1e-9.

Candidates are confirmed on their full sets.  To find groups without comparing
all their pairs, each document is first compared with the leader of its keys: the
document with the most company under its own keys.  What still shares a key with
another group is settled by the rarest shingles of the full sets, which similar sets
have in common, in three rounds, after each of which linked groups become one: with
a few random documents that share one, with the likeliest document of another group,
and at last between all that are in different groups still, so that no link between
groups is lost.  By then most of a large group of near copies has come
together, and few of its pairs are left to compare.  Near copies with different
changes begin with shingles of their own, and so don't meet.  Equal sets are one
document throughout.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.common import saved
from tidemart.llm.components import connected
from tidemart.llm.text_arrays import Words, mixed_bits, pieces

CHUNKS, CHUNK = 10, 6
PLACES = CHUNKS * CHUNK
#: Candidates that differ in more places are not compared: at a similarity of 0.8 that happens once in 10^8 pairs.
MOST_DIFFERENT = 31
#: Random sets that the others with the same rare shingle are compared with before all pairs are.
SHINGLE_LEADERS = 4
#: 64-bit words of a set's parity sketch.
PARITY_WORDS = 16
SHINGLES_AT_ONCE = 1 << 14

_factors = np.random.default_rng(11).integers(0, 1 << 63, (2, PLACES, 1), dtype=np.uint64) | np.uint64(1)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text, the sorted 64-bit hashes of its distinct shingles of ``width`` words.

    A text with fewer words is one shingle, one without words has none.
    """
    for _, data, offsets in pieces(texts):
        words = Words(data, offsets)
        each = words.hashes()
        joined = each
        for k in range(1, width):
            joined = mixed_bits(joined)[: max(0, len(each) - k)] * np.uint64(0x9E3779B97F4A7C15) + each[k:]
        joined = mixed_bits(joined)
        for first, last in zip(words.of_text[:-1], words.of_text[1:], strict=True):
            if last - first >= width:
                yield np.unique(joined[first : last - width + 1])
            else:
                yield np.frombuffer(hashlib.blake2b(each[first:last].tobytes(), digest_size=8).digest(), np.uint64) if last > first else each[:0]


def signature(shingles: np.ndarray) -> bytes:
    least = np.full(PLACES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), SHINGLES_AT_ONCE):
        part = shingles[at : at + SHINGLES_AT_ONCE]
        np.minimum(least, (part * _factors[0] + _factors[1]).min(axis=1), out=least)
    return (mixed_bits(least) & np.uint64(255)).astype(np.uint8).tobytes()


def parities(shingles: np.ndarray) -> np.ndarray:
    """A parity sketch (odd sketch) of a set: each shingle flips one of its bits.

    The sketches of two sets differ in as many bits as the sets in shingles, or fewer.
    """
    flips = np.bincount((mixed_bits(shingles) % np.uint64(64 * PARITY_WORDS)).astype(np.int64), minlength=64 * PARITY_WORDS)
    return np.packbits((flips & 1).astype(np.uint8)).view(np.int64)


def profiles(docs: DataFrame, width: int) -> DataFrame:
    """Per row: _id, ``n_shingles``, a digest of the whole set, the signature and the parity sketch."""

    def of_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = list(shingle_sets(batch.column("text"), width))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("_id"),
                    pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                    pa.array([signature(s) for s in sets], pa.binary()),
                    pa.array([parities(s) for s in sets], pa.list_(pa.int64())),
                ],
                ["_id", "n_shingles", "digest", "signature", "parities"],
            )

    columns = "_id long, n_shingles long, digest binary, signature binary, parities array<long>"
    return docs.select("_id", "text").mapInArrow(of_batches, columns)


def index_keys(sets: DataFrame) -> DataFrame:
    """``sets`` once per index key: a chunk of the signature without one of its places."""
    keys = []
    for chunk in range(CHUNKS):
        for gap in range(CHUNK):
            at = chunk * CHUNK + 1
            left, right = F.substring("signature", at, gap), F.substring("signature", at + gap + 1, CHUNK - gap - 1)
            keys.append(F.xxhash64(F.lit(chunk * CHUNK + gap), left, right))
    return sets.withColumn("key", F.explode(F.array(*keys)))


def whole_sets(docs: DataFrame, ids: DataFrame, width: int) -> DataFrame:
    """_id and all ``shingles`` of the documents that ``ids`` names."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            each = pa.array([s.view(np.int64) for s in shingle_sets(batch.column("text"), width)], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column("_id"), each], ["_id", "shingles"])

    texts = docs.select("_id", "text").join(ids.select("_id"), "_id", "left_semi")
    return texts.mapInArrow(listed, "_id long, shingles array<long>")


def rarest_shingles(whole: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each of ``sets`` (_id, n_shingles, parities): its rarest shingles, with their place ``at`` in the set.

    Two sets that are similar share one of these at least.  Shingles that only one
    set has are left out.
    """
    each = whole.join(sets.select("_id"), "_id", "left_semi").select("_id", F.explode("shingles").alias("shingle"))
    frequency = each.groupBy("shingle").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    order = Window.partitionBy("_id").orderBy(F.coalesce("times", F.lit(1)), "shingle")
    ranked = each.join(frequency, "shingle", "left").withColumn("at", F.row_number().over(order) - 1).where("times is not null")
    n = F.col("n_shingles")
    return ranked.join(sets, "_id").where(F.col("at") <= n - F.ceil(n * percent / 100)).drop("times")


def can_be_similar(percent: int) -> Column:
    """Whether sets x and y, whose first common shingle this may be, can reach ``percent``.

    With i and j shingles before it, they share ``min(m - i, n - j)`` at most; and
    they differ in as many shingles as their parity sketches do in bits, or more.
    """
    both = F.col("x.n_shingles") + F.col("y.n_shingles")
    shared_at_most = F.least(F.col("x.n_shingles") - F.col("x.at"), F.col("y.n_shingles") - F.col("y.at"))
    differ = sum(F.bit_count(F.col("x.parities")[i].bitwiseXOR(F.col("y.parities")[i])) for i in range(PARITY_WORDS))
    return ((100 + percent) * shared_at_most >= percent * both) & ((100 + percent) * differ <= (100 - percent) * both)


def pairs_with_leaders(rarest: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with a few random ones that share a rare shingle with them."""
    member = F.struct("_id", "group", "n_shingles", "parities", "at")
    leaders = rarest.groupBy("shingle").agg(
        F.array(*[F.min_by(member, F.xxhash64(F.lit(turn), "_id")) for turn in range(SHINGLE_LEADERS)]).alias("y")
    )
    x, y = rarest.alias("x"), leaders.select("shingle", F.explode(F.array_distinct("y")).alias("y"))
    other = (F.col("x.shingle") == y["shingle"]) & (F.col("x.group") != F.col("y.group"))
    return x.join(y, other & can_be_similar(percent)).select(F.col("x._id").alias("a"), F.col("y._id").alias("b")).distinct()


def pairs_between_groups(rarest: DataFrame, percent: int) -> DataFrame:
    """All pairs (a, b) from different groups that can be similar, some repeated, and in how many bits their sketches are ``different``.

    Those of a shingle's largest group are met by the others only, not by each other.
    """
    sizes = rarest.groupBy("shingle", "group").agg(F.count(F.lit(1)).alias("n"))
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("n", "group"))["group"].alias("largest"), F.count(F.lit(1)).alias("groups"))
    rows = saved(rarest.join(largest.where("groups > 1"), "shingle"))
    x, y = rows.where("group != largest").alias("x"), rows.alias("y")
    other = (F.col("x.shingle") == F.col("y.shingle")) & F.expr("y.group = y.largest or x.group < y.group")
    # Higher-order functions add little to the generated code, which would be too long to be compiled with the sum of the condition twice.
    bits = F.zip_with("x.parities", "y.parities", lambda p, q: F.bit_count(p.bitwiseXOR(q)))
    different = F.aggregate(bits, F.lit(0), lambda total, n: total + n).alias("different")
    return x.join(y, other & can_be_similar(percent)).select(F.col("x._id").alias("a"), F.col("y._id").alias("b"), different)


def nearest_pairs(rarest: DataFrame, percent: int) -> DataFrame:
    """Of the pairs between groups, the least different one for each ``a``."""
    return pairs_between_groups(rarest, percent).groupBy("a").agg(F.min(F.struct("different", "b"))["b"].alias("b"))


def remaining_pairs(rarest: DataFrame, percent: int) -> DataFrame:
    """Every pair between groups once."""
    return pairs_between_groups(rarest, percent).select("a", "b").distinct()


def similar(pairs: DataFrame, whole: DataFrame, percent: int) -> DataFrame:
    """The rows of ``pairs`` (a, b) whose ``whole`` sets have a similarity of ``percent`` or more."""

    def confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            close = []
            for x, y in zip(batch.column("of_a"), batch.column("of_b"), strict=True):
                p, q = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(p, q, assume_unique=True))
                close.append(100 * both >= percent * (len(p) + len(q) - both))
            yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))

    return (
        pairs.join(whole.select(F.col("_id").alias("a"), F.col("shingles").alias("of_a")), "a")
        .join(whole.select(F.col("_id").alias("b"), F.col("shingles").alias("of_b")), "b")
        .select("a", "b", "of_a", "of_b")
        .mapInArrow(confirmed, "a long, b long")
    )


def may_be_similar(percent: int):
    """Whether sets x and y can reach ``percent`` by their sizes and signatures."""
    different = F.aggregate(
        F.sequence(F.lit(1), F.lit(PLACES)),
        F.lit(0),
        lambda n, i: n + (F.substring("x.signature", i, 1) != F.substring("y.signature", i, 1)).cast("int"),
    )
    sizes = 100 * F.least("x.n_shingles", "y.n_shingles") >= percent * F.greatest("x.n_shingles", "y.n_shingles")
    return F.when(sizes, different <= MOST_DIFFERENT).otherwise(F.lit(False))


def grouped(sets: DataFrame, links: DataFrame) -> DataFrame:
    """_id and ``group`` of all ``sets``; one without links is a group of its own."""
    return saved(sets.select("_id").join(connected(links), "_id", "left").withColumn("group", F.coalesce("group", "_id")))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_shingles``, ``component_id`` and ``kept``.

    Documents are linked if their shingle sets have a Jaccard similarity of
    ``percent`` or more; ``component_id`` is the smallest id reachable by links,
    and that document is kept.  Words are parted by ASCII white space, and A-Z
    count as a-z.  A text without words, or null, is linked with nothing.  Rows
    with equal ids count as one document and stay separate rows of the result.
    """
    docs = docs.select(F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("text"))
    every = saved(profiles(docs, width))
    full = every.where("n_shingles > 0")
    sets = full.groupBy("digest").agg(F.min(F.struct("_id", "n_shingles", "signature", "parities")).alias("set"))
    keyed = index_keys(sets.select("set.*")).select("key", "_id")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    # Only documents that share a key go on; most share none.
    open_keys = saved(keyed.join(shared, "key").select("key", "_id", "n"))
    company = open_keys.groupBy("_id").agg(F.sum("n").alias("company"))
    signatures = saved(sets.select("set.*").join(company, "_id"))

    leader = F.min(F.struct((-F.col("company")).alias("c"), F.xxhash64("_id").alias("o"), "_id")).alias("leader")
    by_key = open_keys.select("key", "_id").join(signatures.select("_id", "company"), "_id")
    led = by_key.join(by_key.groupBy("key").agg(leader), "key").where("leader._id != _id")
    pairs = led.groupBy("_id").agg(F.min("leader").alias("leader")).select(F.col("_id").alias("a"), F.col("leader._id").alias("b"))
    x, y = (signatures.select(F.col("_id").alias(k), F.struct("n_shingles", "signature").alias(v)) for k, v in (("a", "x"), ("b", "y")))
    pairs = saved(pairs.join(x, "a").join(y, "b").where(may_be_similar(percent)).select("a", "b"))
    whole = saved(whole_sets(docs, signatures, width))
    links = saved(similar(pairs, whole, percent))
    groups = grouped(signatures, links)

    members = open_keys.select("key", "_id").join(groups, "_id")
    undecided = members.groupBy("key").agg(F.min("group").alias("low"), F.max("group").alias("high")).where("low < high")
    left = members.join(undecided, "key", "left_semi").select("_id").distinct()
    rarest = saved(rarest_shingles(whole, saved(signatures.select("_id", "n_shingles", "parities").join(left, "_id")), percent))
    for candidates in (pairs_with_leaders, nearest_pairs, remaining_pairs):
        pairs = saved(candidates(rarest.join(groups, "_id"), percent))
        if not pairs.isEmpty():
            links = links.union(saved(similar(pairs, whole, percent)))
            groups = grouped(signatures, links)
    of_sets = sets.join(groups, F.col("set._id") == F.col("_id"), "left").select("digest", F.coalesce("group", "set._id").alias("component_id"))
    return (
        every.join(of_sets, "digest", "left")
        .withColumn("component_id", F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_id")))
        .select(F.col("_id").alias(id_col), "n_shingles", "component_id", F.col("_id").eqNullSafe(F.col("component_id")).alias("kept"))
    )


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one document of each group of near duplicates, unchanged in all its columns."""
    dropped = near_duplicates(docs, width, percent, id_col, text_col).where("not kept").select(F.col(id_col).alias("_dropped")).distinct()
    return docs.join(dropped, F.col(id_col) == F.col("_dropped"), "left_anti")
