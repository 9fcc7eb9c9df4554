"""Incremental load: existing rows and keys kept, new members upserted, each line loaded once."""

from __future__ import annotations

from pyspark.sql import functions as F

from starwright.plans import incremental
from starwright.plans.warehouse import TABLE_NAMES
from starwright.sources.tables import read_published, read_table, register


def test_second_load_adds_nothing_and_keeps_keys(spark, tiny, scratch_dir):
    register(spark, scratch_dir, {name: f"{tiny}/dw_{name}.parquet" for name in TABLE_NAMES})
    feed = read_table(spark, tiny, "sale_feed")
    first = {r["table_name"]: (r["rows_before"], r["rows_added"]) for r in incremental.incremental_warehouse_load(spark, feed, scratch_dir).collect()}
    for name in TABLE_NAMES:
        before = read_table(spark, tiny, f"dw_{name}").count()
        assert first[name][0] == before
        after = read_published(spark, scratch_dir, name)
        assert after.count() == before + first[name][1]
        key = after.columns[0]
        assert after.select(key).distinct().count() == after.count()
        # the snapshot rows are still there, unchanged
        assert read_table(spark, tiny, f"dw_{name}").exceptAll(after.select(*read_table(spark, tiny, f"dw_{name}").columns)).count() == 0
    second = {r["table_name"]: r["rows_added"] for r in incremental.incremental_warehouse_load(spark, feed, scratch_dir).collect()}
    assert set(second.values()) == {0}


def test_new_dimension_rows_are_the_absent_tuples(spark, tiny, scratch_dir):
    register(spark, scratch_dir, {name: f"{tiny}/dw_{name}.parquet" for name in TABLE_NAMES})
    feed = read_table(spark, tiny, "sale_feed")
    added = {r["table_name"]: r["rows_added"] for r in incremental.incremental_warehouse_load(spark, feed, scratch_dir).collect()}
    from starwright.plans import staging

    staged = staging.clean_sales(feed)
    existing = read_table(spark, tiny, "dw_dim_dealer")
    tuples = staged.select("dealer_name", "dealer_region").distinct()
    absent = tuples.join(
        existing, tuples["dealer_name"].eqNullSafe(existing["dealer_name"]) & tuples["dealer_region"].eqNullSafe(existing["dealer_region"]), "left_anti"
    ).count()
    assert added["dim_dealer"] == absent
    max_before = existing.agg(F.max("dealer_no")).first()[0]
    new_keys = read_published(spark, scratch_dir, "dim_dealer").where(F.col("dealer_no") > max_before).count()
    assert new_keys == absent
