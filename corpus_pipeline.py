"""Prepare a corpus for training: filter, deduplicate, decontaminate, redact and encode it.

Each stage takes a session, the documents that the stage before it kept and the folder of the
input tables. All but the last return documents with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from visitlens.llm import decontamination, piece_encoding, quality_classifier, secret_scan, similar_texts
from visitlens.llm.queries import read, vocabulary
from visitlens.session import work_dir


def _with_length(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.char_length("text").cast("long")) if "n_chars" in docs.columns else docs


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the co-trained classifier rejects."""
    return quality_classifier.keep_good(docs, read(spark, folder, "labels"))


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document with the least id of each class of near copies."""
    classes = similar_texts.similar_texts(docs)
    gone = classes.groupBy("doc_id").agg(F.every(F.col("doc_id") != F.col("class_id")).alias("gone")).where("gone")
    # rows without an id have no class and stay; rows that repeat a whole document go
    return docs.join(gone.select("doc_id"), "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of benchmark items out of the texts."""
    return _with_length(decontamination.remove_passages(docs, read(spark, folder, "benchmark")))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace credentials in the texts by a mark."""
    return _with_length(secret_scan.redact(secret_scan.scan_secrets(docs)).select(*docs.columns))


def encode_pieces(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The SentencePiece ids of each document."""
    return piece_encoding.encode_texts(docs, vocabulary("piece_bpe_32k.model"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("similar documents", keep_one_of_similar),
    ("benchmark passages", remove_benchmark_passages),
    ("secrets", redact_secrets),
    ("piece encoding", encode_pieces),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's table is written before the next."""
    docs = read(spark, folder, "documents")
    target = work_dir(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{target}/stage-{k + 1}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
