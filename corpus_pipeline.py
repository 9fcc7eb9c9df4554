"""Turns raw documents into shuffled, tokenised training data, in five stages.

Each stage takes the documents that the one before it kept and returns a
DataFrame, which ``run`` writes as Parquet and reads again for the next stage. So a
stage's input is computed once, and a lost executor costs no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.jobs import vocabulary
from starwright.llm.line_runs import drop_common_lines
from starwright.llm.mixing import mix_sources, source_rates
from starwright.llm.pieces import round_trip
from starwright.llm.quality import quality_score, train_quality
from starwright.llm.shingle_join import link_texts
from starwright.llm.storage import run_folder, stored
from starwright.sources.tables import read_table

LEAST_QUALITY = 0.7
ROW = "_row"


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts, after training on the labelled ones."""
    model = train_quality(docs, read_table(spark, folder, "labels"))
    return docs.filter(quality_score(F.col("text"), model) >= LEAST_QUALITY)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents with an integer of their own in ``ROW``.

    This is the id. If ids repeat or are null, it is a new number, and the documents
    are stored with it, because numbers given again could differ.
    """
    rows, ids = docs.agg(F.count(F.lit(1)), F.count_distinct("doc_id")).first()
    if rows == ids:
        return docs.withColumn(ROW, F.col("doc_id"))
    return stored(docs.withColumn(ROW, F.monotonically_increasing_id()), run_folder(spark, "numbered-documents"))


def near_copies(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """(ROW, class_id) of the numbered documents that have near duplicates."""
    linked = link_texts(rows, id_column=ROW).filter("n_links > 0").select(ROW, "class_id")
    return stored(linked, run_folder(spark, "near-copies"))


def own_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the lines that stand in ten or more of them.

    Near duplicates count as one document here. So a text does not lose its
    lines to its own copies, which the next stage reduces to one.
    """
    rows = numbered(spark, docs)
    groups = near_copies(spark, rows).withColumnRenamed("class_id", "group")
    cleaned = drop_common_lines(rows, id_column=ROW, groups=groups).select(*docs.columns)
    return cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates: that of the smallest id, or any one if no id is known."""
    rows = numbered(spark, docs)
    members = near_copies(spark, rows).join(rows.select(ROW, "doc_id"), ROW)
    smallest = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", ROW)).alias("smallest")
    kept = members.groupBy("class_id").agg(smallest).select(f"smallest.{ROW}")
    copies = members.select(ROW).join(kept, ROW, "left_anti")
    return rows.join(copies, ROW, "left_anti").select(*docs.columns)


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents repeated or left out at random so that small sources weigh more, in random order."""
    rates = stored(source_rates(docs), run_folder(spark, "source-rates"))
    return mix_sources(docs, rates)


def encoded_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed piece ids of each document, and whether they decode to its text again."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", "source", text.alias("text"), round_trip(F.col("text"), vocabulary()).alias("found"))
    return found.select(
        "doc_id",
        "source",
        (F.octet_length("found.ids") / 4).cast("long").alias("n_tokens"),
        F.col("found.ids").alias("ids"),
        (F.col("found.decoded") == F.col("text")).alias("decodes"),
    )


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", own_lines),
    ("near duplicates", distinct_documents),
    ("source mixing", mixed_documents),
    ("piece encoding", encoded_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the documents table and returns the encoded documents."""
    docs = read_table(spark, folder, "documents")
    place = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES, 1):
        docs = stored(stage(spark, docs, folder), f"{place}/{number}")
    return docs
