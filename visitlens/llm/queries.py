"""One job per text operator, over the tables of a folder.

Each function takes a session and a folder with ``documents.parquet`` and, where it needs them,
``benchmark.parquet``, ``labels.parquet`` and ``embeddings.parquet``. Vocabulary files are in the folder that the
environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import (decontamination, language_model, personal_data, piece_encoding, quality_classifier,
                           quality_rules, repeated_passages, secret_scan, sharding, similar_texts, token_files, vector_codes)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The chance that each document is good, and whether to keep it."""
    return quality_classifier.classify(read(spark, folder, "documents"), read(spark, folder, "labels"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that occur in passages of benchmark items."""
    return decontamination.decontaminate(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def rule_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and the verdict of the adaptive quality rules."""
    return quality_rules.quality_rules(read(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Email and IP addresses, card, phone and account numbers in each document."""
    return personal_data.personal_data_report(read(spark, folder, "documents"))


def token_file_contents(spark: SparkSession, folder: str) -> DataFrame:
    """Token files of all documents, read back: position, length and checksum of each."""
    return token_files.write_and_index(read(spark, folder, "documents"), vocabulary("byte_bpe_50k.json"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in each document."""
    return secret_scan.secret_report(read(spark, folder, "documents"))


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of each document's SentencePiece ids and of the text decoded from them."""
    return piece_encoding.round_trip_digests(read(spark, folder, "documents"), vocabulary("piece_bpe_32k.model"))


def text_probabilities(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of each document under a model of most of them."""
    return language_model.score_texts(read(spark, folder, "documents"))


def unique_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages that occur earlier, as a digest."""
    kept = repeated_passages.remove_repeated_passages(read(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near copies that each document belongs to, and its number of links."""
    return similar_texts.similar_texts(read(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of each document among 24 with equal row counts, and its slot there."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    return sharding.assign_shards(docs, "doc_id", 24).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def vector_code_errors(spark: SparkSession, folder: str) -> DataFrame:
    """The compressed code of each embedding and how far it is from the vector."""
    return vector_codes.code_report(read(spark, folder, "embeddings"))
