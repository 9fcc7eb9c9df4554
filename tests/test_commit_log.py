"""The numbered log lets exactly one of several overlapping jobs build on a published state."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans import incremental
from starwright.plans.warehouse import TABLE_NAMES
from starwright.sources.tables import OutdatedLoadError, publish, published_state, read_published, read_table, register


def test_one_of_many_gets_the_next_number(spark, scratch_dir):
    publish(spark, {"t": spark.range(1)}, scratch_dir)
    state = published_state(spark, scratch_dir)

    def attempt(i: int) -> bool:
        try:
            publish(spark, {"t": spark.range(i)}, scratch_dir, mode="append", after=state.number)
        except OutdatedLoadError:
            return False
        return True

    with ThreadPoolExecutor(max_workers=6) as pool:
        assert sum(pool.map(attempt, range(12))) == 1
    after = published_state(spark, scratch_dir)
    assert after.number == state.number + 1 and len(after.paths["t"]) == 2


def test_overlapping_loads_equal_loads_one_after_the_other(spark, tiny, scratch_dir):
    found = {(r.load_no, r.table_name): (r.rows_before, r.rows_added) for r in jobs.overlapping_feed_loads(spark, tiny).collect()}
    register(spark, scratch_dir, {name: f"{tiny}/dw_{name}.parquet" for name in TABLE_NAMES})
    feed = read_table(spark, tiny, "sale_feed")
    early = F.col("received_at") < F.lit("2024-07-01 00:00:00+00:00").cast("timestamp")
    for number, part in enumerate([feed.where(early), feed.where(~early)], 1):
        for row in incremental.incremental_warehouse_load(spark, part, scratch_dir).collect():
            assert found[number, f"dw_{row.table_name}"] == (row.rows_before, row.rows_added)
            if number == 2:
                assert found[2, f"dw_{row.table_name}"][0] == sum(found[1, f"dw_{row.table_name}"])
                assert read_published(spark, scratch_dir, row.table_name).count() == row.rows_before + row.rows_added
