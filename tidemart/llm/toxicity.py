"""Toxicity by a chain of linear classifiers.

Categories are predicted one after the other.  Each has a logistic model over the
words of a document and the beginnings of its longer words, and over the
probabilities of all categories before it.  In training those probabilities come
from models that haven't seen the document (out-of-fold predictions), so a later
model learns how far it can trust an earlier one.

Features are hashed to ``BINS`` values and count once per document.  A model uses
those that are clearly more frequent in documents of the category, each weighted by
its log-odds ratio; common words therefore don't add up to noise in long texts.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemart.llm.text_arrays import Words, pieces

BINS_LOG = 18
BINS = 1 << BINS_LOG
#: Words longer than so many bytes also count by their first bytes.
BEGINNINGS = (5, 7, 9, 12)
#: The models are fitted on so many labelled documents at most, drawn by a hash of their ids.
MOST_TRAINING_DOCUMENTS = 8000
FOLDS = 5
LEAST_DOCUMENTS, LEAST_SCORE = 3, 3.0
STEPS, STEP, DECAY = 200, 0.3, 1e-4


def features(texts: pa.Array, wanted: np.ndarray | None = None) -> Iterator[np.ndarray]:
    """Per text its distinct features, or those that ``wanted`` marks."""
    for _, data, offsets in pieces(texts):
        words = Words(data, offsets)
        length = words.ends - words.starts
        found = [words.hashes()]
        found += [np.where(length > n, words.hashes(words.starts, np.minimum(words.ends, words.starts + n)), found[0]) for n in BEGINNINGS]
        bins = (np.stack(found, 1) >> np.uint64(64 - BINS_LOG)).astype(np.int32)
        for first, last in zip(words.of_text[:-1], words.of_text[1:], strict=True):
            own = bins[first:last].ravel()
            yield np.unique(own if wanted is None else own[wanted[own]])


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


@dataclass
class Link:
    """One model of the chain: weights of the features, of the earlier categories' log-odds, and a constant."""

    weights: np.ndarray
    earlier: np.ndarray
    constant: float

    def predict(self, rows: list[np.ndarray], earlier: np.ndarray) -> np.ndarray:
        return sigmoid(np.array([self.weights[r].sum() for r in rows]) + earlier @ self.earlier + self.constant)


def log_odds(p: np.ndarray) -> np.ndarray:
    return np.log(np.clip(p, 1e-6, 1 - 1e-6) / np.clip(1 - p, 1e-6, 1 - 1e-6))


def fit_link(rows: list[np.ndarray], earlier: np.ndarray, labels: np.ndarray) -> Link:
    positive, n = labels.sum(), len(labels)
    if not 0 < positive < n:  # nothing to tell apart
        return Link(np.zeros(BINS), np.zeros(earlier.shape[1]), 30.0 if positive else -30.0)
    bins, row = np.concatenate(rows), np.repeat(np.arange(n), [len(r) for r in rows])
    with_label, all_docs = np.bincount(bins, labels[row], BINS), np.bincount(bins, minlength=BINS)
    share = positive / n
    score = (with_label - all_docs * share) / np.sqrt(all_docs * share * (1 - share) + 1e-9)
    ratio = np.log((with_label + 0.5) / (positive + 1)) - np.log((all_docs - with_label + 0.5) / (n - positive + 1))
    ratio[(score < LEAST_SCORE) | (with_label < LEAST_DOCUMENTS)] = 0
    used = ratio[bins] != 0
    bins, row = bins[used], row[used]
    values = ratio[bins]
    weights, sums = np.zeros(BINS), np.full(BINS, 1e-8)
    dense = np.column_stack([earlier, np.ones(n)])
    rest, rest_sums = np.zeros(dense.shape[1]), np.full(dense.shape[1], 1e-8)
    rest[-1] = np.log(share / (1 - share))
    for _ in range(STEPS):
        error = sigmoid(np.bincount(row, weights[bins] * values, n) + dense @ rest) - labels
        slope = np.bincount(bins, error[row] * values, BINS) / n + DECAY * weights
        sums += slope**2
        weights -= STEP * slope / np.sqrt(sums)
        slope = error @ dense / n
        rest_sums += slope**2
        rest -= STEP * slope / np.sqrt(rest_sums)
    return Link(weights * ratio, rest[:-1], float(rest[-1]))


def fit_chain(rows: list[np.ndarray], labels: np.ndarray) -> list[Link]:
    """One model per column of ``labels``, in order."""
    chain, earlier = [], np.zeros((len(rows), 0))
    fold = np.arange(len(rows)) % FOLDS
    for column in labels.T:
        chain.append(fit_link(rows, earlier, column))
        unseen = np.zeros(len(rows))
        for k in range(FOLDS if len(rows) >= FOLDS else 0):
            inside, outside = np.flatnonzero(fold == k), np.flatnonzero(fold != k)
            link = fit_link([rows[i] for i in outside], earlier[outside], column[outside])
            unseen[inside] = link.predict([rows[i] for i in inside], earlier[inside])
        earlier = np.column_stack([earlier, log_odds(unseen)])
    return chain


def train(docs: DataFrame, labels: DataFrame, categories: Sequence[str], most: int = MOST_TRAINING_DOCUMENTS) -> list[Link]:
    """Fits the chain on ``labels`` (doc_id and a 0/1 column per category, in the order of the chain).

    Labelled documents with a null label, or without text, are left out.
    """
    sample = labels.dropna(subset=["doc_id", *categories]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = pa.array([f.tobytes() for f in features(batch.column("text"))], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), own], ["doc_id", "features"])

    texts = docs.where("text is not null").select("doc_id", "text").join(sample.select("doc_id").distinct(), "doc_id", "left_semi")
    rows = texts.mapInArrow(found, "doc_id long, features binary").join(sample, "doc_id").orderBy("doc_id").toArrow()
    own = [np.frombuffer(f, np.int32) for f in rows.column("features").to_pylist()]
    return fit_chain(own, np.column_stack([rows.column(c).to_numpy().astype(float) for c in categories]))


def classified(docs: DataFrame, chain: list[Link], categories: Sequence[str]) -> DataFrame:
    """Per row of ``docs``: doc_id, and for each category its ``<category>_probability`` and whether it applies.

    A category applies from a probability of 0.5 on; none does to a null text or one without words.
    """
    wanted = np.any([link.weights != 0 for link in chain], axis=0)
    links = [Link(link.weights.astype(np.float32), link.earlier, link.constant) for link in chain]
    names = [f"{c}_probability" for c in categories]

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = list(features(batch.column("text"), wanted))
            earlier, out = np.zeros((len(rows), 0)), []
            for link in links:
                out.append(link.predict(rows, earlier))
                earlier = np.column_stack([earlier, log_odds(out[-1])])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("blank"), *map(pa.array, out)], ["doc_id", "blank", *names])

    blank = ~F.coalesce(F.col("text"), F.lit("")).rlike(r"[^\x20\x09-\x0D]")
    schema = "doc_id long, blank boolean, " + ", ".join(f"{n} double" for n in names)
    scored = docs.select("doc_id", "text", blank.alias("blank")).mapInArrow(classify, schema)
    return scored.select("doc_id", *names, *((~F.col("blank") & (F.col(n) >= 0.5)).alias(c) for n, c in zip(names, categories, strict=True)))
