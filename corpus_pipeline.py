"""Prepares a text corpus for training: filters, deduplicates, mixes and encodes ``documents``.

``STAGES`` lists the steps in order.  Each takes (spark, docs, data_dir), works on all
that the step before it kept, and returns a DataFrame; ``run`` stores every result as
Parquet in the cluster's shared folder before the next step reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import bpe, exact_dedup, mixing, near_dedup, quality
from tidemart.llm.runs import MULTILINGUAL_RANKS, vocabulary
from tidemart.sinks.tables import workspace


def pass_quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return quality.sound_documents(docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document stays of each group linked by a similarity of 0.8 or more in runs of five words."""
    return near_dedup.drop_near_duplicates(docs, width=5)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """A document that the mix takes twice is there twice from here on."""
    return mixing.mixed(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids, as little-endian 32-bit integers, take the place of the texts."""
    tokens = bpe.encoded(docs.select("doc_id", "lang", "source", "text"), vocabulary(MULTILINGUAL_RANKS))
    return tokens.select("doc_id", "lang", "source", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), "token_ids")


STAGES = [
    ("quality rules", pass_quality_rules),
    ("exact dedup", drop_exact_copies),
    ("near dedup", drop_near_copies),
    ("mixing", mix_sources),
    ("encoding", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to ``documents`` and returns the encoded corpus."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    folder = workspace(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
