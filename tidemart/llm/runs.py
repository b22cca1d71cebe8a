"""Published queries of the corpus operators: functions of (spark, data_dir).

``data_dir`` holds the tables as ``<name>.parquet``.  Vocabulary files are read
from the folder that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemart.llm import (
    alignment,
    bpe,
    exact_dedup,
    html_text,
    line_dedup,
    mixing,
    near_dedup,
    pieces,
    quality,
    token_files,
    toxicity,
    warc,
)

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"
BYTE_LEVEL_TOKENIZER = "byte_bpe_50k.json"
PIECES_MODEL = "piece_bpe_32k.model"
TOXICITY_CATEGORIES = ("low_quality", "toxic")


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of its token ids and of the bytes they decode to."""
    ranks = vocabulary(MULTILINGUAL_RANKS)
    tokens = bpe.encoded(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    summed = tokens.select(
        "doc_id",
        (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        "token_ids",
    )
    return bpe.decoded(summed, ranks).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, the document with the same text that stays, and the size of their group."""
    return exact_dedup.exact_duplicates(table(spark, data_dir, "documents"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it passes the quality rules."""
    return quality.quality_report(table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates of every document, by pairs of words."""
    return near_dedup.near_duplicates(table(spark, data_dir, "documents"), width=2)


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability of low quality and of toxicity of every document, learned from ``labels``."""
    docs = table(spark, data_dir, "documents")
    labels = table(spark, data_dir, "labels").withColumn("low_quality", 1 - F.col("quality"))
    chain = toxicity.train(docs, labels.select("doc_id", *TOXICITY_CATEGORIES), TOXICITY_CATEGORIES)
    return toxicity.classified(docs, chain, TOXICITY_CATEGORIES)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    return html_text.extracted(table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, repeats included."""
    mix = mixing.pareto_mix(table(spark, data_dir, "documents").select("doc_id", "source", "text"))
    return mix.select(
        "doc_id",
        F.col("_size").alias("size"),
        F.col("_source_size").alias("source_size"),
        F.col("_target").alias("target"),
        (F.col("_copies") * F.col("_size")).alias("taken"),
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes every page to WARC archives and lists the records read back from them."""
    return warc.records(warc.write_archives(table(spark, data_dir, "pages")))


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the token ids of every document to seekable files and checks what is read back."""
    frames = token_files.write_tokens(table(spark, data_dir, "documents"), vocabulary(BYTE_LEVEL_TOKENIZER))
    return token_files.with_crc32(token_files.read_tokens(frames))


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the long line runs that an earlier document, or an earlier place in it, holds."""
    return line_dedup.without_repeated_lines(table(spark, data_dir, "documents"))


def piece_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's number of SentencePiece tokens, and digests of their ids and of the text they decode to."""
    model = vocabulary(PIECES_MODEL)
    tokens = pieces.encoded(table(spark, data_dir, "documents").select("doc_id", "text"), model)
    summed = tokens.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        "token_ids",
    )
    return pieces.decoded(summed, model).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document, and how usual its linked pairs are in all of them."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    found = alignment.aligned(docs, vocabulary(BYTE_LEVEL_TOKENIZER), vocabulary(PIECES_MODEL))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.withColumn("groups_sha256", digest).drop("groups")
