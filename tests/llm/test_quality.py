"""The boosted trees and the classifier's held-out accuracy."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm.boosted_trees import train
from starwright.llm.quality import STATISTICS, judge_quality, quality_score, statistics, train_quality


def test_trees_learn_an_interaction():
    rng = np.random.default_rng(1)
    rows = rng.normal(size=(4000, 3))
    classes = ((rows[:, 0] > 0) ^ (rows[:, 1] > 0.5)).astype(float)
    model = train(rows[:3000], classes[:3000])
    assert ((model.score(rows[3000:]) > 0.5) == classes[3000:]).mean() > 0.95


def test_trees_without_rows_or_with_one_class():
    assert train(np.zeros((0, 2)), np.zeros(0)).score(np.zeros((1, 2))) == pytest.approx(0.5)
    assert train(np.zeros((9, 2)), np.ones(9)).score(np.zeros((1, 2)))[0] > 0.9


@pytest.mark.parametrize("text", ["", " \n", "a", "\n\nA!\n", "é" * 10, "x " * 1000])
def test_statistics_are_finite(text):
    found = statistics(text.encode())
    assert len(found) == STATISTICS and np.isfinite(found).all()


def test_held_out_accuracy(spark, small):
    docs, labels = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "labels"))
    found = judge_quality(docs, train_quality(docs, labels))
    held = found.filter("held_out").join(labels, "doc_id").agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert held > 0.9


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, "a"), (2, "", "a"), (2, "", "a"), (None, "good text here.", "a")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None), (None, 1), (2, 7)], "doc_id long, quality int")
    model = train_quality(docs, labels)
    assert [r.score for r in judge_quality(docs, model).collect()] == [pytest.approx(0.5)] * 4
    assert judge_quality(docs.limit(0), model).count() == 0
    assert docs.select(quality_score(F.col("text"), model)).count() == 4


def test_repeated_ids_do_not_enlarge_the_training_rows(spark, monkeypatch):
    seen = []
    monkeypatch.setattr("starwright.llm.quality.train", lambda rows, classes: seen.append(len(rows)))
    docs = spark.range(3000).select((F.col("id") % 3).alias("doc_id"), F.col("id").cast("string").alias("text"))
    labels = spark.createDataFrame([(i, 1) for i in range(3)], "doc_id long, quality int")
    train_quality(docs, labels)
    assert seen[0] <= 3
