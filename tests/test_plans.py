"""Physical plans: no Python evaluation, no Cartesian products, pruned and filtered scans."""

from __future__ import annotations

import pytest

from starwright import jobs
from starwright.plans import staging
from starwright.sources.tables import read_table

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")
REPORTS = [
    "sales_by_month", "sales_by_model", "sales_count_by_region", "sales_by_income_category", "dealer_activity_by_region",
    "customers_by_region_gender", "avg_income_by_gender", "activity_by_year", "cars_by_company", "cars_by_company_month",
    "high_volume_companies", "revenue_rollup", "monthly_revenue_growth", "rolling_revenue_3m", "dealer_rank_by_region",
    "top_models_per_year", "revenue_share_by_region", "customer_lifetime_summary", "new_vs_returning_by_month",
    "income_band_by_region_pivot", "dealers_per_region", "distinct_customers_by_region_gender", "clean_sales",
    "feed_redelivery_dedup", "feed_profile", "schema_conformance_audit", "late_row_report",
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", REPORTS)
def test_plan_has_no_python_or_cartesian_operators(spark, tiny, name):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    for op in FORBIDDEN:
        assert op not in plan, f"{name}: {op}"


def test_fact_scan_reads_only_needed_columns(spark, tiny):
    plan = _plan(jobs.sales_by_month(spark, tiny))
    assert "ReadSchema: struct<date_id:bigint,price:decimal(18,2)>" in plan


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    # The audit reads each of the eight tables once. The rollup's shuffles are
    # those of its finest groups and of the subtotals.
    [("feed_redelivery_dedup", 1, 1), ("orphan_key_audit", 8, None), ("revenue_rollup", 4, 2)],
)
def test_number_of_scans_and_shuffles(spark, tiny, name, scans, shuffles):
    plan = _plan(getattr(jobs, name)(spark, tiny))
    assert plan.count("FileScan parquet") == scans
    if shuffles is not None:
        assert plan.count("Exchange hashpartitioning") == shuffles
