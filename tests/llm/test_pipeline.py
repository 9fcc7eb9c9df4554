"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import sys
from pathlib import Path

from pyspark.sql import functions as F

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline
from corpus_pipeline import STAGES, distinct_documents, good_documents, own_lines


def test_stages_keep_the_columns_and_clean_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    labels = spark.read.parquet(f"{small}/labels.parquet")
    good = good_documents(spark, docs, small)
    rejected = docs.join(good, "doc_id", "left_anti").join(labels, "doc_id")
    assert rejected.filter("quality = 1").count() <= 0.02 * labels.filter("quality = 1").count()
    assert good.join(labels, "doc_id").filter("quality = 0").count() <= 0.1 * labels.filter("quality = 0").count()
    cleaned = own_lines(spark, good, small)
    assert cleaned.count() == good.count() and cleaned.schema.names == docs.schema.names
    single = distinct_documents(spark, cleaned, small)
    assert single.schema == cleaned.schema
    assert single.filter("text <> ''").groupBy("text").count().filter("count > 1").count() == 0


def test_shared_lines_go_whatever_their_share_and_copies_keep_theirs(spark, tiny):
    mostly_shared = [(i, f"Home and contact\nAll news of today\nstory {i} tells of its own town and people") for i in range(12)]
    # Ids that repeat or are missing.
    copies = [(i, "a notice that was sent\nto a dozen places at once") for i in [*range(20, 26), *[26] * 3, *[None] * 3]]
    docs = spark.createDataFrame(mostly_shared + copies, "doc_id long, text string").withColumn("n_chars", F.char_length("text"))
    found = own_lines(spark, docs, tiny)
    assert sorted(r.text for r in found.filter("doc_id < 20").collect()) == sorted(text.split("\n")[2] for _, text in mostly_shared)
    assert [r.text for r in found.filter("doc_id is null or doc_id >= 20").collect()] == [copies[0][1]] * 12


def test_one_document_stays_of_copies_with_repeated_or_missing_ids(spark, tiny):
    texts = {"a": "one text of six short words", "b": "another text that has no number", "c": "this one is there only once", "d": "and this has another text's id"}
    rows = [(7, "a"), (5, "a"), (5, "a"), (None, "a"), (None, "b"), (None, "b"), (None, "c"), (5, "d")]
    docs = spark.createDataFrame([(i, texts[t]) for i, t in rows], "doc_id long, text string")
    found = distinct_documents(spark, docs, tiny).collect()
    assert sorted((r.text, r.doc_id) for r in found) == sorted([(texts["a"], 5), (texts["b"], None), (texts["c"], None), (texts["d"], 5)])


def test_run_returns_decodable_ids(spark, odd):
    found = corpus_pipeline.run(spark, odd)
    assert found.filter(~F.col("decodes")).count() == 0 < found.count()
    assert len(STAGES) == 5


def test_every_stage_takes_an_empty_table(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet").limit(0)
    assert [stage(spark, docs, tiny).count() for _, stage in STAGES] == [0] * 5
