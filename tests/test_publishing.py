"""Publishing from several jobs at once, and loads after a refresh."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from starwright import jobs
from starwright.plans.incremental import incremental_warehouse_load
from starwright.plans.warehouse import TABLE_NAMES
from starwright.sources.tables import current_paths, publish, read_table


def test_jobs_can_publish_at_the_same_time(spark, scratch_dir):
    with ThreadPoolExecutor(max_workers=6) as pool:
        list(pool.map(lambda i: publish(spark, {f"t{i}": spark.range(3)}, scratch_dir), range(18)))
    assert set(current_paths(spark, scratch_dir)) == {f"t{i}" for i in range(18)}


def test_single_table_jobs_leave_the_warehouse_alone(spark, tiny):
    assert jobs.tables_root(spark) != jobs.publish_root(spark)
    jobs.warehouse_refresh(spark, tiny).collect()
    before = current_paths(spark, jobs.publish_root(spark))
    jobs.dim_dealer(spark, tiny)
    assert current_paths(spark, jobs.publish_root(spark)) == before


def test_sales_by_line_are_the_sales(spark, tiny):
    by_line, sales = jobs.fact_sales_by_line(spark, tiny), jobs.fact_sales(spark, tiny)
    plain = by_line.select(*sales.columns)
    assert plain.exceptAll(sales).count() == sales.exceptAll(plain).count() == 0
    assert by_line.groupBy("source_file", "line_no", "car_id", "customer_id").count().where("count > 1").count() == 0


def test_key_maps_flag_repeated_natural_keys(spark, odd):
    maps = jobs.warehouse_key_maps(spark, odd).cache()
    customers = read_table(spark, odd, "dw_dim_customer")
    assert maps.where("dimension = 'customer'").count() == customers.count()
    repeated = customers.groupBy("document_number").count().where("count > 1").agg(F.sum("count")).first()[0] or 0
    assert maps.where("dimension = 'customer' and ambiguous").count() == repeated
