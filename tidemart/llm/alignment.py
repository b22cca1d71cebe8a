"""How the tokens of two tokenizers line up in a corpus, and how often each pair of tokens meets.

Both tokenizers' tokens cut a text at byte offsets.  Where both cut, a group of
tokens ends, and the last token of each side are linked.  Counts of linked pairs
are kept in dense vectors: a minimal perfect hash gives each distinct pair a place
of its own.  Each task fills a vector, and the vectors are added up in a tree.  A
second pass lines the documents up again and looks the counts up.

Of two linked tokens the shorter one is the end of the longer one.  So the two
vocabularies bound the number of distinct pairs, however large the corpus is: a
vector takes a few megabytes at most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.bpe import small_parts
from tidemart.llm.pieces import encoder
from tidemart.llm.text_arrays import mixed_bits
from tidemart.llm.token_files import word_tokenizer
from tidemart.sinks.tables import stage, workspace

#: Bytes of texts or ids that a task works on at a time, besides a longer text.
PIECE = 1 << 20
#: Vectors that one task adds up.
FAN_IN = 16
LEVEL_STEP = 0x9E3779B97F4A7C15


class PairPlaces:
    """A minimal perfect hash: each of ``n`` distinct 64-bit keys has its own place below ``n``.

    A level has twice as many slots as keys.  Keys alone in their slot stay there,
    the others go on to the next level.
    """

    def __init__(self, keys: np.ndarray):
        self.levels: list[tuple[np.ndarray, int]] = []
        left, placed = keys.astype(np.uint64), 0
        while len(left):
            slots = self._slots(left, len(self.levels), 2 * len(left))
            alone = np.bincount(slots, minlength=2 * len(left)) == 1
            self.levels.append((np.where(alone, placed + np.cumsum(alone) - 1, -1), 2 * len(left)))
            placed += int(alone.sum())
            left = left[~alone[slots]]
        self.keys = np.zeros(len(keys), np.uint64)
        self.keys[self._places(keys.astype(np.uint64))] = keys

    @staticmethod
    def _slots(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        return (mixed_bits(keys + np.uint64((level + 1) * LEVEL_STEP % 2**64)) % np.uint64(size)).astype(np.int64)

    def _places(self, keys: np.ndarray) -> np.ndarray:
        places, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (place, size) in enumerate(self.levels):
            found = place[self._slots(keys[left], level, size)]
            places[left] = found
            left = left[found < 0]
        return places

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for keys that have none."""
        keys = keys.astype(np.uint64)
        places = self._places(keys)
        known = places >= 0
        known[known] = self.keys[places[known]] == keys[known]
        return np.where(known, places, -1)


def id_type(sizes: tuple[np.ndarray, np.ndarray]) -> np.dtype:
    """How ids are stored between the passes: with 16 bits if both vocabularies allow it."""
    return np.dtype("<u2" if max(map(len, sizes)) <= 1 << 16 else "<u4")


class Lined:
    """The tokens of a run of documents, lined up.

    The two sides of a document have the same number of bytes, so ends can be
    compared across the whole run.
    """

    def __init__(self, batch: pa.RecordBatch, sizes: tuple[np.ndarray, np.ndarray]):
        kind, self.ids, self.offsets = id_type(sizes), [], []
        for name in ("a_ids", "b_ids"):
            ids = batch.column(name)
            bounds = np.frombuffer(ids.buffers()[1], np.int32)[ids.offset : ids.offset + len(ids) + 1]
            data = memoryview(ids.buffers()[2] or b"")[bounds[0] : bounds[-1]]
            self.ids.append(np.frombuffer(data, kind).astype(np.int64))
            #: Per side, where each document starts among the ids, with the end last.
            self.offsets.append((bounds.astype(np.int64) - bounds[0]) // kind.itemsize)
        ends = [np.cumsum(size[ids]) for size, ids in zip(sizes, self.ids, strict=True)]
        cuts = np.zeros((2, int(ends[0][-1]) + 1 if len(ends[0]) else 1), bool)
        for side in (0, 1):
            cuts[side][ends[side]] = True
        #: Per side, whether a token ends a group.
        self.last = [cuts[1][ends[0]], cuts[0][ends[1]]]
        self.pairs = self.ids[0][self.last[0]] << 32 | self.ids[1][self.last[1]]
        #: Where each document starts among the links, with the end last.
        self.links = np.concatenate([[0], np.cumsum(self.last[0])])[self.offsets[0]]

    def groups(self, numbers: pa.Array) -> list[str]:
        """Per document its groups, like ``a1,a2|b1;a3|b2,b3``."""
        codes = np.empty(sum(map(len, self.ids)), np.int64)
        starts = [np.concatenate([[0], np.flatnonzero(last) + 1]) for last in self.last]
        for side in (0, 1):
            last = self.last[side]
            before = np.cumsum(last) - last + side  # groups of the other side that stand before; side b follows side a
            codes[np.arange(len(last)) + starts[1 - side][before]] = 3 * self.ids[side] + (1 + side) * last
        each = numbers.take(pa.array(codes))
        data = memoryview(each.buffers()[2] or b"")
        bounds = np.frombuffer(each.buffers()[1], np.int64, len(each) + 1)[self.offsets[0] + self.offsets[1]].tolist()
        return [str(data[a : max(a, b - 1)], "ascii") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


def pair_counts(tokens: DataFrame, sizes: tuple[np.ndarray, np.ndarray]) -> tuple[PairPlaces, np.ndarray]:
    """The places of all linked pairs of ``tokens`` (a_ids, b_ids), and how often each pair is linked."""
    spark = tokens.sparkSession

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, times = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for part in small_parts(batches, "a_ids", PIECE):
            found = pa.array(Lined(part, sizes).pairs).value_counts()
            pairs, into = np.unique(np.concatenate([pairs, found.field(0)]), return_inverse=True)
            times = np.bincount(into, np.concatenate([times, found.field(1)]), len(pairs)).astype(np.int64)
        if len(pairs):
            yield pa.RecordBatch.from_pydict({"pairs": pa.array([pairs]), "times": pa.array([times])})

    per_task = stage(spark, tokens.select("a_ids", "b_ids").mapInArrow(counted, "pairs array<long>, times array<long>"), workspace(spark, "pairs"))
    distinct = per_task.select(F.explode("pairs").alias("pair")).distinct().toArrow()  # bounded by the vocabularies
    places = PairPlaces(np.sort(np.asarray(distinct.column("pair"))))

    def dense(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vector = np.zeros(len(places.keys), np.int64)
        for batch in batches:
            for pairs, times in zip(batch.column("pairs"), batch.column("times"), strict=True):
                vector[places.find(np.asarray(pairs.values))] += np.asarray(times.values)
        if vector.any():
            yield pa.RecordBatch.from_pydict({"vector": pa.array([vector.tobytes()])})

    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for vector in batch.column("vector"):
                vector = np.frombuffer(vector.as_buffer(), np.int64)
                total = vector.copy() if total is None else np.add(total, vector, out=total)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"vector": pa.array([total.tobytes()])})

    vectors, left = per_task.mapInArrow(dense, "vector binary"), len(per_task.inputFiles())
    while left > 1:
        left = -(-left // FAN_IN)
        vectors = vectors.repartition(left).mapInArrow(added, "vector binary")
    total = vectors.first()
    return places, np.frombuffer(total.vector, np.int64) if total else np.zeros(0, np.int64)


def aligned(docs: DataFrame, byte_level_path: str, pieces_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` without their text, plus how the tokens of two tokenizers line up in it.

    Side A is a byte-level tokenizer, which reads the text with a space before it;
    side B is a SentencePiece model, which adds that space itself.  Both leave out
    special tokens.  Columns: ``n_a``, ``n_b``, ``n_groups``, ``n_links``;
    ``groups``, the ids of each group like ``a1,a2|b1;a3|b2,b3``; ``count_sum``, the
    sum over the document's links of how often the whole corpus links that pair; and
    ``n_best``, its links whose pair is the most frequent one of its B token.

    A text that is null or empty, or that the tokens don't give back byte by byte
    (it holds U+2581, which side B reads as a space), has no tokens.  Repeated rows
    count as often as they are there.  Columns with the names above are replaced.
    """
    with open(byte_level_path, encoding="utf-8") as f:
        definition = f.read()
    with open(pieces_path, "rb") as f:
        model = f.read()
    sizes = word_tokenizer(definition).sizes, np.array([*map(len, encoder(model).bytes)])
    spark = docs.sparkSession

    def tokenized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, pieces = word_tokenizer(definition), encoder(model)
        for part in small_parts(batches, text_col, PIECE):
            texts = [" " + t if t and "▁" not in t else "" for t in part.column(text_col).to_pylist()]
            part = part.drop_columns([text_col])
            for name, ids in (("a_ids", words.encode(texts)), ("b_ids", (pieces.encode(t[1:]) for t in texts))):
                part = part.append_column(name, pa.array([np.frombuffer(x, "<u4").astype(kind).tobytes() for x in ids], pa.binary()))
            yield part

    docs = docs.drop("a_ids", "b_ids", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups")
    none, kind = F.lit(b""), id_type(sizes)
    tokens = docs.mapInArrow(tokenized, docs.drop(text_col).withColumns({"a_ids": none, "b_ids": none}).schema)
    tokens = stage(spark, tokens, workspace(spark, "alignment"))
    places, counts = pair_counts(tokens, sizes)
    of_b = (places.keys & np.uint64(0xFFFFFFFF)).astype(np.int64)
    highest = np.zeros(len(sizes[1]), np.int64)
    np.maximum.at(highest, of_b, counts)
    best = counts == highest[of_b]

    def looked_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = pa.array([f"{i}{mark}" for i in range(max(map(len, sizes))) for mark in ",|;"], pa.large_string())
        for part in small_parts(batches, "a_ids", PIECE):
            lined = Lined(part, sizes)
            found = places.find(lined.pairs)

            def per_document(values: np.ndarray, lined: Lined = lined) -> pa.Array:
                return pa.array(np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.int64)])[lined.links]))

            n_links = pa.array(np.diff(lined.links))
            new = {"n_a": pa.array(np.diff(lined.offsets[0])), "n_b": pa.array(np.diff(lined.offsets[1])), "n_groups": n_links, "n_links": n_links}
            new |= {"n_best": per_document(best[found]), "count_sum": per_document(counts[found]), "groups": pa.array(lined.groups(numbers), pa.string())}
            part = part.drop_columns(["a_ids", "b_ids"])
            for name, values in new.items():
                part = part.append_column(name, values)
            yield part

    zero = F.lit(0).cast("long")
    columns = {name: zero for name in ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")} | {"groups": F.lit("")}
    return tokens.mapInArrow(looked_up, tokens.drop("a_ids", "b_ids").withColumns(columns).schema)
