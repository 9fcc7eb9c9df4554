"""Stored summaries of the eleven warehouse reports, kept up to date by each load.

All eleven reports are sums and counts over fact rows, and a load only appends
fact rows. So the reports of the new rows alone, stored next to those of earlier
runs, add up to the reports of the whole warehouse. Reading a report then takes
a few rows per run instead of the facts.

A warehouse has summaries once ``start_summaries`` has stored them. From then on
each incremental load commits the summaries of its rows together with these, and a full
refresh replaces them.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.functions.numbers import exact_mean_rounded
from starwright.plans import reports
from starwright.plans.warehouse import TABLE_NAMES
from starwright.sources.tables import publish, published_state

SUMMARIES = "report_summaries"
GROUPS = ["group_1", "group_2", "group_3"]
VALUE = "decimal(28,2)"


def _rows(report: str, found: DataFrame, groups: list[str], total: str, rows: str | None = None) -> DataFrame:
    texts = [F.col(g).cast("string") for g in groups] + [F.lit(None).cast("string")] * (len(GROUPS) - len(groups))
    return found.select(
        F.lit(report).alias("report"),
        *[text.alias(name) for text, name in zip(texts, GROUPS, strict=True)],
        F.col(total).cast(VALUE).alias("total"),
        (F.col(rows) if rows else F.lit(0)).cast("bigint").alias("row_count"),
    )


def summarise(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(report, group_1, group_2, group_3, total, row_count): what the given facts add to each report.

    ``tables`` holds fact rows and all dimension rows that they link to.
    """
    sales, activity, dealers, cars = (tables[f"fact_{name}"] for name in ("sales", "customer_activity", "dealers", "cars"))
    time, customer = tables["dim_time"], tables["dim_customer"]
    income = activity.groupBy("gender").agg(F.sum("annual_income").alias("total"), F.count("annual_income").alias("n"))
    parts = [
        _rows("sales_by_month", reports.sales_by_month(sales, time), ["year", "month"], "total_sales"),
        _rows("sales_by_model", reports.sales_by_model(sales, tables["dim_car"]), ["company", "model"], "total_sales"),
        _rows("sales_count_by_region", reports.sales_count_by_region(sales, tables["dim_dealer"]), ["dealer_region"], "count_sales"),
        _rows("sales_by_income_category", reports.sales_by_income_category(sales, customer), ["income_category"], "sales"),
        _rows("dealer_activity_by_region", reports.dealer_activity_by_region(dealers), ["dealer_region"], "cantidad"),
        _rows("customers_by_region_gender", reports.customers_by_region_gender(dealers, customer), ["dealer_region", "gender"], "count"),
        _rows("avg_income_by_gender", income, ["gender"], "total", "n"),
        _rows("activity_by_year", reports.activity_by_year(activity, time), ["year", "activity_type"], "cantidad"),
        _rows("cars_by_company", reports.cars_by_company(cars), ["company"], "count"),
        _rows("cars_by_company_month", reports.cars_by_company_month(cars, time), ["company", "year", "month"], "count"),
        # The threshold holds for the sum over all runs, so it is applied when read.
        _rows("high_volume_companies", reports.high_volume_companies(cars, time, threshold=0), ["company", "year"], "count"),
    ]
    found = parts[0]
    for part in parts[1:]:
        found = found.unionByName(part)
    return found.repartition(1)


def start_summaries(spark: SparkSession, root: str) -> None:
    """Stores the summaries of the warehouse published under ``root``, unless it has them.

    Raises ``OutdatedLoadError`` if anything is published meanwhile.
    """
    state = published_state(spark, root)
    if SUMMARIES not in state.paths:
        tables = {name: spark.read.parquet(*state.paths[name]) for name in TABLE_NAMES}
        publish(spark, {SUMMARIES: summarise(tables)}, root, after=state.number)


def read_reports(spark: SparkSession, root: str, threshold: int = 500) -> DataFrame:
    """(report, group_1, group_2, group_3, value): all eleven reports, from the stored summaries alone.

    Groups are the report's key columns as text. Incomes are grouped by the stored
    gender, and only make-years of more than ``threshold`` cars have high volume.
    """
    stored = spark.read.parquet(*published_state(spark, root).paths[SUMMARIES])
    merged = stored.groupBy("report", *GROUPS).agg(F.sum("total").cast(VALUE).alias("total"), F.sum("row_count").alias("row_count"))
    mean = F.col("report") == "avg_income_by_gender"
    value = F.when(mean, exact_mean_rounded("total", "row_count").cast(VALUE)).otherwise(F.col("total"))
    shown = (F.col("report") != "high_volume_companies") | (F.col("total") > threshold)
    return merged.where(shown).select("report", *GROUPS, value.alias("value"))
