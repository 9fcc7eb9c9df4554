"""The training-data operators as jobs of (spark, folder), where folder holds ``<table>.parquet``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.impact_search import nearest
from starwright.llm.licenses import scan_licenses
from starwright.llm.line_runs import drop_common_lines
from starwright.llm.metric_join import link_vectors
from starwright.llm.mixing import mix_sources, source_rates
from starwright.llm.phrases import mine_phrases
from starwright.llm.pieces import encode_documents
from starwright.llm.quality import judge_quality, train_quality
from starwright.llm.repetition import judge_repetition
from starwright.llm.shingle_join import link_texts
from starwright.llm.storage import run_folder, stored
from starwright.llm.token_counts import count_tokens
from starwright.llm.whitening import whiten
from starwright.sources.tables import read_table


PIECE_MODEL = "piece_bpe_32k.model"


def vocabulary(name: str = PIECE_MODEL, folder: str | None = None) -> bytes:
    """A tokenizer's file, from ``folder`` or the one that TOKENIZER_DIR names.

    It is read where the job starts and travels with the tasks, so executors
    need no copy of their own.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()


def repetition_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition measures and verdict of every document."""
    return judge_repetition(read_table(spark, folder, "documents"))


def piece_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count of every document, with digests of its piece ids and of the text they decode to."""
    found = encode_documents(read_table(spark, folder, "documents"), vocabulary())
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_count_report(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds a context of 4,096 tokens."""
    return count_tokens(read_table(spark, folder, "documents"), vocabulary())


def license_report(spark: SparkSession, folder: str) -> DataFrame:
    """License and rights notices of every document."""
    return scan_licenses(read_table(spark, folder, "documents"))


def common_line_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of every document, how many of them other documents share, and a digest of what stays."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return drop_common_lines(docs).select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, repeated so that small sources weigh more, in random order."""
    docs = read_table(spark, folder, "documents")
    rates = stored(source_rates(docs), run_folder(spark, "source-rates"))
    return mix_sources(docs, rates, copy_column="copy")


def linked_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate links and components of all embeddings."""
    return link_vectors(read_table(spark, folder, "embeddings"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate classes of all documents, with each document's number of links."""
    return link_texts(read_table(spark, folder, "documents"))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score and verdict of every document, from a model trained on the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return judge_quality(docs, train_quality(docs, read_table(spark, folder, "labels")))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings of highest inner product for every fiftieth one."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The four whitened components of largest variance of every embedding."""
    found = whiten(read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").cast("bigint"))


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language of the documents."""
    return mine_phrases(read_table(spark, folder, "documents"))
