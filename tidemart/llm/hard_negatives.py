"""Hard negatives of anchor vectors: vectors of other labels that score almost as high as a positive.

Scores are exact inner products of whole-number vectors.  Anchors and candidates
meet in tiles, multiplied by Strassen's recursion.  Every task keeps, per anchor,
only the best rows of what it has seen; such lists merge, so an anchor's candidates
can be dealt over many tasks.  A first pass finds the positives, whose scores set
the windows in which a second pass looks for negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemart.llm.shared_files import open_file
from tidemart.sinks.tables import workspace

#: Anchors that one task compares at a time, candidates in a tile, and parts that the candidates are dealt into.
ANCHORS, TILE, PARTS = 1024, 4096, 16
#: Candidates in a file.
FILE_ROWS = 1 << 20
#: Tiles with a side of this length or less are multiplied directly.
LEAF = 32
#: Scores must stay below this, so that a score and a place in a tile fit in 64 bits.
LARGEST = 1 << 50
NONE = np.iinfo(np.int64).min


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The exact product of two int64 matrices, by Strassen's seven products of quarters.

    Odd sides are padded with zeros.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= LEAF:
        if inner * float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) < 2**53:
            return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)  # whole numbers below 2^53 are exact
        return a @ b
    if rows % 2 or inner % 2 or columns % 2:
        a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
        b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
        return product(a, b)[:rows, :columns]
    r, i, c = rows // 2, inner // 2, columns // 2
    a11, a12, a21, a22 = a[:r, :i], a[:r, i:], a[r:, :i], a[r:, i:]
    b11, b12, b21, b22 = b[:i, :c], b[:i, c:], b[i:, :c], b[i:, c:]
    p1, p2, p3 = product(a11 + a22, b11 + b22), product(a21 + a22, b11), product(a11, b12 - b22)
    p4, p5 = product(a22, b21 - b11), product(a11 + a12, b22)
    p6, p7 = product(a21 - a11, b11 + b12), product(a12 - a22, b21 + b22)
    out = np.empty((rows, columns), np.int64)
    out[:r, :c], out[:r, c:], out[r:, :c], out[r:, c:] = p1 + p4 - p5 + p7, p3 + p5, p2 + p4, p1 - p2 + p3 + p6
    return out


def best(scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per row, the ``n`` highest allowed scores and their ids, ties by the smaller id; ``NONE`` where there are fewer.

    ``ids`` of the columns ascend.
    """
    columns = scores.shape[1]
    order = np.where(allowed, scores * columns + np.arange(columns - 1, -1, -1), NONE)
    if columns > n:
        order = np.partition(order, columns - n, axis=1)[:, columns - n :]
    order = -np.sort(-order.clip(NONE + 1), axis=1)
    found = order > NONE + 1
    return np.where(found, order // columns, NONE), ids[np.where(found, columns - 1 - order % columns, 0)]


def merged(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray], n: int) -> tuple[np.ndarray, np.ndarray]:
    """The best ``n`` of two lists per row."""
    scores, ids = (np.concatenate(both, axis=1) for both in zip(x, y, strict=True))
    order = np.lexsort((ids, -scores.clip(NONE + 1)), axis=1)[:, :n]
    return np.take_along_axis(scores, order, 1), np.take_along_axis(ids, order, 1)


def matrix(lists: pa.ChunkedArray, width: int) -> np.ndarray:
    """The vectors as rows of a matrix; shorter ones end in zeros."""
    lists = lists.combine_chunks() if isinstance(lists, pa.ChunkedArray) else lists
    sizes = np.asarray(lists.value_lengths())
    out = np.zeros((len(lists), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = np.asarray(lists.flatten())
    return out


def tiles(files: list[str], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and transposed vectors of the stored candidates, tile by tile."""
    for address in files:
        for batch in pq.ParquetFile(open_file(address)).iter_batches(TILE, columns=["_id", "_label", "_vector"]):
            yield np.asarray(batch["_id"]), np.asarray(batch["_label"]), matrix(batch["_vector"], width).T


def compared(anchors: DataFrame, files: list[str], width: int, schema: str, search: Callable) -> DataFrame:
    """Runs ``search(anchors, tiles)`` on each group of anchors with each part of the candidates."""
    parts = [files[part::PARTS] for part in range(min(PARTS, len(files)))]
    blocks = -(-anchors.count() // ANCHORS)

    def of_block(key: tuple, block: pa.Table) -> pa.Table:
        return search(block, tiles(parts[key[1].as_py()], width))

    dealt = anchors.withColumn("_block", F.pmod(F.xxhash64("_id"), F.lit(max(1, blocks)))).withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(len(parts) - 1))))
    spread = dealt.repartition(max(1, 3 * blocks * len(parts)), "_block", "_part")  # a task for nearly each of them
    return spread.groupBy("_block", "_part").applyInArrow(of_block, schema)


def first_rows(df: DataFrame, n: int, keys: list[str], score: str, row_id: str) -> DataFrame:
    """``df`` with ``rank``, its ``n`` first rows per key by score, then by the smaller id."""
    order = Window.partitionBy(*keys).orderBy(F.col(score).desc(), row_id)
    return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n)


def hard_negatives(
    vectors: DataFrame,
    is_anchor: str,
    id_col: str = "vec_id",
    label_col: str = "label",
    vector_col: str = "embedding",
    positives: int = 5,
    negatives: int = 10,
    window: tuple[int, int] = (30, 90),
    scale: int = 256,
) -> DataFrame:
    """Per anchor and positive, the best rows of other labels within a window of the positive's score.

    Anchors are the rows that the SQL condition ``is_anchor`` holds for; all rows are
    candidates.  Components become ``floor(scale * x)``.  A row's score is its inner
    product with the anchor; higher ones come first, ties by the smaller id.  An
    anchor's positives are its first ``positives`` other rows of the same label.  A
    negative's score lies between ``window`` percent of the positive's, both included,
    so a positive with a negative score has none.

    Rows with a null id or label, a null vector, or a null or non-finite component
    take no part.  Shorter vectors are taken to end in zeros.  Of rows with the same
    id, the least by label and vector counts.  Returns anchor_id, positive_id, rank,
    negative_id, positive_score and negative_score.
    """
    spark = vectors.sparkSession
    low, high = window
    infinite = F.exists(vector_col, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform(vector_col, lambda x: F.floor(scale * x.cast("double")))
    usable = vectors.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.col(vector_col).isNotNull()).where(~infinite)
    rows = usable.select(
        F.col(id_col).cast("long").alias("_id"), F.col(label_col).cast("long").alias("_label"), whole.alias("_vector"), F.expr(is_anchor).alias("_anchor")
    )
    n_files = PARTS * -(-max(1, vectors.count()) // (PARTS * FILE_ROWS))
    one_each = rows.repartition(n_files, "_id").groupBy("_id").agg(F.min(F.struct("_label", "_vector", "_anchor")).alias("row"))
    path = workspace(spark, "vectors")
    one_each.select("_id", "row.*").sortWithinPartitions("_id").write.parquet(path)
    stored = spark.read.parquet(path)
    length, largest = stored.agg(F.max(F.size("_vector")), F.max(F.aggregate("_vector", F.lit(0).cast("long"), lambda n, x: F.greatest(n, F.abs(x))))).first()
    if (length or 0) * (largest or 0) ** 2 >= LARGEST:
        raise ValueError("the components are too large for exact scores")
    files, anchors = stored.inputFiles(), stored.where("_anchor").select("_id", "_label", "_vector")

    def find_positives(block: pa.Table, candidates: Iterator) -> pa.Table:
        ids, labels, left = np.asarray(block["_id"]), np.asarray(block["_label"]), matrix(block["_vector"], length or 0)
        held = np.full((len(ids), 1), NONE), np.zeros((len(ids), 1), np.int64)
        for tile_ids, tile_labels, right in candidates:
            allowed = (labels[:, None] == tile_labels) & (ids[:, None] != tile_ids)
            held = merged(held, best(product(left, right), tile_ids, allowed, positives), positives)
        at, place = np.nonzero(held[0] != NONE)
        return pa.table({"anchor_id": ids[at], "positive_id": held[1][at, place], "positive_score": held[0][at, place]})

    def find_negatives(block: pa.Table, candidates: Iterator) -> pa.Table:
        ids, labels, left = np.asarray(block["_id"]), np.asarray(block["_label"]), matrix(block["_vector"], length or 0)
        chosen = matrix(block["scores"], positives)
        counts = np.asarray(block["scores"].combine_chunks().value_lengths())
        held = [(np.full((len(ids), 1), NONE), np.zeros((len(ids), 1), np.int64)) for _ in range(positives)]
        for tile_ids, tile_labels, right in candidates:
            scores, other = product(left, right), labels[:, None] != tile_labels
            for turn in range(positives):
                wanted = chosen[:, turn, None]
                allowed = other & (low * wanted <= 100 * scores) & (100 * scores <= high * wanted) & (turn < counts)[:, None]
                held[turn] = merged(held[turn], best(scores, tile_ids, allowed, negatives), negatives)
        found = []
        for turn, (scores, others) in enumerate(held):
            at, place = np.nonzero(scores != NONE)
            found.append(pa.table({"anchor_id": ids[at], "turn": np.full(len(at), turn), "negative_id": others[at, place], "negative_score": scores[at, place]}))
        return pa.concat_tables(found)

    near = compared(anchors, files, length or 0, "anchor_id long, positive_id long, positive_score long", find_positives)
    near = first_rows(near, positives, ["anchor_id"], "positive_score", "positive_id")
    per_anchor = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("rank", "positive_id", "positive_score"))).alias("near"))
    path = workspace(spark, "positives")
    anchors.join(per_anchor, F.col("_id") == F.col("anchor_id")).drop("anchor_id").write.parquet(path)
    with_positives = spark.read.parquet(path)
    searched = with_positives.select("_id", "_label", "_vector", F.col("near.positive_score").alias("scores"))
    hard = compared(searched, files, length or 0, "anchor_id long, turn long, negative_id long, negative_score long", find_negatives)
    hard = first_rows(hard, negatives, ["anchor_id", "turn"], "negative_score", "negative_id")
    names = with_positives.select(F.col("_id").alias("anchor_id"), F.posexplode("near").alias("turn", "positive"))
    return hard.join(names, ["anchor_id", "turn"]).select(
        "anchor_id", "positive.positive_id", "rank", "negative_id", "positive.positive_score", "negative_score"
    )
