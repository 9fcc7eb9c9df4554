"""Lookups that shuffle and salt hot keys give the same rows as broadcast lookups."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starwright import oracles
from starwright.operators.keys import materialize
from starwright.operators.lookup import hot_keys, lookup
from starwright.plans import staging, warehouse
from starwright.plans.warehouse import build_warehouse
from starwright.sources.tables import read_table

SQL = oracles.oracle_sql()


@pytest.fixture(scope="module")
def shuffled_warehouse(spark, tiny):
    # No dimension may be broadcast: every lookup shuffles, and hot keys (the
    # dealer holding a tenth of the sales, null keys) are salted.
    return build_warehouse(staging.clean_sales(read_table(spark, tiny, "sale_feed")), broadcast_rows=0)


def test_hot_key_is_salted_and_fans_out(spark):
    facts = spark.range(0, 2000).select(
        F.col("id").cast("string").alias("line"),
        F.when(F.col("id") < 1500, F.lit("hot")).when(F.col("id") < 1700, F.lit(None)).otherwise(F.col("id").cast("string")).alias("k"),
    )
    dim = spark.createDataFrame([("hot", 1), ("hot", 2), (None, 3), ("1700", 4)], "k string, dim_id int")
    hot = {r["k"]: r["_salts"] for r in hot_keys(facts, ["k"], 1 / 16).collect()}
    assert hot["hot"] > 1 and None in hot
    out = lookup(facts, dim, ["k"], ["dim_id"], spread_by=["line"], broadcast_rows=0, hot_share=1 / 16)
    counts = {r["dim_id"]: r["count"] for r in out.groupBy("dim_id").count().collect()}
    assert counts == {1: 1500, 2: 1500, 3: 200, 4: 1, None: 299}


def test_a_fact_built_alone_equals_that_of_the_whole_warehouse_and_stores_no_lookups(spark, tiny, monkeypatch):
    staged = staging.clean_sales(read_table(spark, tiny, "sale_feed"))
    whole = build_warehouse(staged).table("fact_sales")
    stored = []
    monkeypatch.setattr(warehouse, "materialize", lambda df: stored.append(df.columns) or materialize(df))
    alone = build_warehouse(staged, facts=["fact_sales"]).table("fact_sales")
    assert len(stored) == 1
    assert alone.exceptAll(whole).count() == 0 and whole.count() == alone.count()


def test_sales_without_a_document_number_are_not_repeated_before_a_fact_is_written(spark):
    # Made up for the test: 40 buyers without a document number, so each sale matches 40 customers.
    feed = spark.range(40).select(
        F.lit("a.csv").alias("source_file"), F.col("id").alias("line_no"), F.lit("1/2/2022").alias("date"),
        F.concat(F.lit("BUYER "), F.col("id")).alias("customer_name"), F.lit(None).cast("string").alias("document_number"),
        F.lit("Male").alias("gender"), F.lit("1000").alias("annual_income"), F.lit("C1").alias("car_ident"),
        *[F.lit("x").alias(c) for c in ("company", "model", "engine", "transmission", "color", "body_style", "dealer_name", "dealer_region")],
        F.lit("500").alias("price_usd"),
    )
    built = build_warehouse(staging.clean_sales(feed))
    spans = built.resolver.resolved.select(F.explode("customer_ids"))
    assert built.resolver.resolved.count() == 40 and spans.count() <= 40 * 4
    sales = built.table("fact_sales")
    assert sales.agg(F.count("*"), F.max("sale_id"), F.count_distinct("customer_id")).first() == (1600, 1600, 40)
    assert {r["count"] for r in sales.groupBy("customer_id").count().collect()} == {40}
