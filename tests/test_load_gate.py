"""A gated load publishes all or nothing."""

from __future__ import annotations

from pyspark.sql import functions as F

from starwright.plans.incremental import REFUSED_QUARANTINE, gated_warehouse_load
from starwright.plans.warehouse import TABLE_NAMES
from starwright.sources.tables import current_paths, read_table, register


def test_broken_rules_stop_the_load(spark, tiny, scratch_dir):
    """Two sales share a key and point at a dealer that does not exist; one dealer's name is too long."""
    broken = {name: f"{tiny}/dw_{name}.parquet" for name in TABLE_NAMES}
    sales = read_table(spark, tiny, "dw_fact_sales")
    first = sales.orderBy("sale_id").limit(1).withColumn("dealer_no", F.lit(-1).cast("bigint"))
    key = first.first().sale_id
    sales.where(F.col("sale_id") != key).unionByName(first).unionByName(first).write.parquet(f"{scratch_dir}/sales")
    dealers = read_table(spark, tiny, "dw_dim_dealer")
    long = dealers.limit(1).select(F.lit(-5).cast("bigint").alias("dealer_no"), F.repeat(F.lit("x"), F.lit(256)).alias("dealer_name"), "dealer_region")
    dealers.unionByName(long).write.parquet(f"{scratch_dir}/dealers")
    broken.update(fact_sales=f"{scratch_dir}/sales", dim_dealer=f"{scratch_dir}/dealers")
    root = f"{scratch_dir}/root"
    register(spark, root, broken)
    before = current_paths(spark, root)

    report = gated_warehouse_load(spark, read_table(spark, tiny, "sale_feed"), root).collect()
    assert not any(r.published for r in report)
    assert {(r.table_name, r.column_name, r.rule): r.violations for r in report if r.violations} == {
        ("fact_sales", "sale_id", "primary_key"): 2,
        ("fact_sales", "dealer_no", "foreign_key"): 2,
        ("dim_dealer", "dealer_name", "length"): 1,
    }
    after = current_paths(spark, root)
    assert after.pop(REFUSED_QUARANTINE) and after == before
