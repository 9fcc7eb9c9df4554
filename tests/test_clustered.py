"""Clustered rewrites keep every row and give each file a narrow range of its lookup column."""

from __future__ import annotations

import glob

import pyarrow.parquet as pq

from starwright.plans.schema import TABLES
from starwright.sources.tables import clustered_write, read_table


def test_rows_unchanged_and_files_cover_disjoint_ranges(spark, small, scratch_dir):
    source = read_table(spark, small, "dw_fact_cars").repartition(8)
    path = f"{scratch_dir}/fact_cars"
    # Small input: keep the range partitions apart so several files are written.
    key = "spark.sql.adaptive.coalescePartitions.enabled"
    previous = spark.conf.get(key)
    spark.conf.set(key, "false")
    try:
        clustered_write(source, path, TABLES["fact_cars"].lookup_columns)
    finally:
        spark.conf.set(key, previous)
    back = spark.read.parquet(path)
    assert back.exceptAll(source).count() == 0 and source.exceptAll(back).count() == 0

    ranges = []
    for f in sorted(glob.glob(f"{path}/*.parquet")):
        column = pq.read_table(f, columns=["car_ident"]).column("car_ident").to_pylist()
        values = [v for v in column if v is not None]
        if values:
            ranges.append((min(values), max(values)))
    ranges.sort()
    assert len(ranges) > 1
    assert all(prev[1] <= nxt[0] for prev, nxt in zip(ranges, ranges[1:]))


def test_lookups_on_both_column_sets_skip_most_row_groups(spark, small, scratch_dir):
    source = read_table(spark, small, "dw_fact_cars")
    keys = ("spark.sql.adaptive.coalescePartitions.enabled", "parquet.block.size", "parquet.page.size.row.check.min")
    previous = {key: spark.conf.get(key, None) for key in keys}
    # Small input: keep the range partitions apart and write small row groups.
    for key, value in zip(keys, ("false", "8192", "10")):
        spark.conf.set(key, value)
    try:
        clustered_write(source, f"{scratch_dir}/fact_cars", TABLES["fact_cars"].lookup_columns)
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    row = source.where("car_ident IS NOT NULL AND company IS NOT NULL").first()
    for column in ("car_ident", "company"):
        groups = needed = 0
        for name in glob.glob(f"{scratch_dir}/fact_cars/*.parquet"):
            footer = pq.ParquetFile(name).metadata
            for i in range(footer.num_row_groups):
                chunk = footer.row_group(i).column(footer.schema.names.index(column))
                groups += 1
                needed += chunk.statistics.has_min_max and chunk.statistics.min <= row[column] <= chunk.statistics.max
        assert groups >= 16 and needed <= groups / 3, (column, needed, groups)
