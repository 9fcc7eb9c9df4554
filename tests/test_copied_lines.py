"""Feed lines are not moved to drop copies or loaded lines, and facts carry no file names through their lookups."""

from __future__ import annotations

from pyspark.sql import functions as F

from starwright.plans import staging
from starwright.plans.incremental import lines_not_loaded
from starwright.plans.warehouse import build_warehouse
from starwright.sources.tables import read_table


def test_only_copied_lines_are_shuffled(spark):
    # Made up for the test: 90 lines in 3 partitions, of which the first 9 arrive twice.
    lines = spark.range(90, numPartitions=3).select(
        F.lit("a.csv").alias("source_file"), F.col("id").cast("int").alias("line_no"), F.spark_partition_id().alias("read_in")
    )
    feed = lines.unionByName(lines.where("line_no < 9").withColumn("read_in", F.lit(0)))
    kept = staging.without_copies(feed).withColumn("found_in", F.spark_partition_id()).collect()
    assert sorted(r.line_no for r in kept) == list(range(90))
    assert all(r.found_in == r.read_in for r in kept if r.line_no >= 9)
    assert sorted(r.line_no for r in staging.without_copies(feed, broadcast_rows=0).collect()) == list(range(90))


def test_resolved_sales_keep_only_the_line_columns_asked_for(spark, tiny):
    staged = staging.clean_sales(read_table(spark, tiny, "sale_feed"))
    assert not {"source_file", "line_no"} & set(build_warehouse(staged).resolver.resolved.columns)
    assert "source_file" in build_warehouse(staged, keep=["source_file"]).resolver.resolved.columns


def test_lines_of_other_days_than_the_loaded_ones_are_not_shuffled(spark):
    # Made up for the test: the ledger holds a day before those of the new lines, and one of them.
    lines = spark.range(40, numPartitions=2).selectExpr(
        "'a.csv' AS source_file", "id AS line_no", "date_add(DATE'2024-01-02', int(id % 3)) AS received_date", "spark_partition_id() AS read_in"
    )
    ledger = lines.where("line_no = 7").drop("read_in").unionByName(
        spark.range(500).selectExpr("'b.csv' AS source_file", "id AS line_no", "DATE'2024-01-01' AS received_date")
    )
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        new = lines_not_loaded(lines, ledger).withColumn("found_in", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert sorted(r.line_no for r in new) == [n for n in range(40) if n != 7]
    assert all(r.found_in == r.read_in for r in new)
