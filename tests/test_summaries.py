"""Stored report summaries equal the reports run from scratch."""

from __future__ import annotations

from pyspark.sql import functions as F

from compare import as_multiset
from starwright.plans.incremental import incremental_warehouse_load
from starwright.plans.summaries import read_reports, start_summaries, summarise
from starwright.plans.warehouse import TABLE_NAMES
from starwright.sources.tables import read_published, read_table, register
from starwright.functions.numbers import exact_mean_rounded


def from_scratch(spark, root, threshold):
    """The reports of the whole warehouse, rounded and filtered in one go."""
    found = summarise({name: read_published(spark, root, name) for name in TABLE_NAMES})
    mean = F.when(F.col("report") == "avg_income_by_gender", exact_mean_rounded("total", "row_count")).otherwise(F.col("total"))
    kept = found.where((F.col("report") != "high_volume_companies") | (F.col("total") > threshold))
    return as_multiset(map(tuple, kept.select("report", "group_1", "group_2", "group_3", mean.cast("decimal(28,2)")).collect()))


def test_reading_summaries_touches_no_fact(spark, tiny, scratch_dir):
    register(spark, scratch_dir, {name: f"{tiny}/dw_{name}.parquet" for name in TABLE_NAMES})
    start_summaries(spark, scratch_dir)
    assert all("report_summaries" in path for path in read_reports(spark, scratch_dir).inputFiles())
