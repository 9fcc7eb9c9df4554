"""Poisson replication: rates, counts and repeatability."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from starwright.llm.mixing import mix_sources, source_rates


@pytest.fixture(scope="module")
def docs(spark):
    source = F.when(F.col("id") < 9000, "large").when(F.col("id") < 9999, "small")
    return spark.range(10_000).select(F.col("id").alias("doc_id"), source.alias("source"), F.lit("x").alias("rate"))


def test_rates_reach_the_weights(docs):
    rates = {r.source: r.rate for r in source_rates(docs, {"large": 1, "small": 3, "missing": 0}).collect()}
    assert rates == {"large": pytest.approx(2500 / 9000), "small": pytest.approx(7500 / 999), None: 0}


def test_tempered_rates_keep_the_size(docs):
    rates = {r.source: r.rate for r in source_rates(docs).collect()}
    assert 9000 * rates["large"] + 999 * rates["small"] + rates[None] == pytest.approx(10_000)
    assert rates["large"] < 1 < rates["small"] < rates[None]


def test_copies_follow_the_poisson_distribution(docs, spark):
    rates = spark.createDataFrame([("large", 1.5), ("small", 40.0), (None, 3.0)], "source string, rate double")
    mixed = mix_sources(docs, rates, copy_column="copy")
    assert mixed.columns == ["doc_id", "source", "rate", "copy"]
    copies = mixed.groupBy("source", "doc_id").agg(F.count("*").alias("n"), F.max("copy").alias("last"))
    assert copies.filter("n != last").count() == 0
    large = {r.n: r["count"] for r in copies.filter("source = 'large'").groupBy("n").count().collect()}
    for n in range(1, 5):
        assert large[n] / 9000 == pytest.approx(math.exp(-1.5) * 1.5**n / math.factorial(n), abs=0.02)
    small = copies.filter("source = 'small'").agg(F.avg("n"), F.variance("n")).first()
    assert small[0] == pytest.approx(40, rel=0.03) and small[1] == pytest.approx(40, rel=0.2)
    again = mix_sources(docs.repartition(7), rates, copy_column="copy")
    assert mixed.exceptAll(again).count() == again.exceptAll(mixed).count() == 0


def test_rows_without_an_id_get_copies_of_their_own(spark):
    docs = spark.range(4000).select(F.lit(None).cast("long").alias("doc_id"), F.lit("a").alias("source"), F.col("id").cast("string").alias("text"))
    mixed = mix_sources(docs, spark.createDataFrame([("a", 1.0)], "source string, rate double"))
    counts = {r.n: r["count"] for r in mixed.groupBy("text").agg(F.count("*").alias("n")).groupBy("n").count().collect()}
    for n in range(1, 4):
        assert counts[n] / 4000 == pytest.approx(math.exp(-1) / math.factorial(n), abs=0.03)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a", 1), (1, None, 2), (1, None, 2), (2, "b", 3)], "doc_id long, source string, copy int")
    rates = spark.createDataFrame([("a", 5.0), (None, 30.0)], "source string, rate double")
    rows = mix_sources(docs, rates, copy_column="copy").groupBy("source").count().collect()
    counts = {r.source: r["count"] for r in rows}
    assert "b" not in counts and counts[None] % 2 == 0
    assert mix_sources(docs.limit(0), source_rates(docs.limit(0))).count() == 0
