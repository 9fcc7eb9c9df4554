"""Approximate and fitted queries checked against brute-force answers by their stated bounds."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
from pyspark.sql import functions as F

from starwright.plans import learning, reports
from starwright.sources.tables import read_table


def test_approx_distinct_customers_within_five_percent(spark, small):
    fd, cust = read_table(spark, small, "dw_fact_dealers"), read_table(spark, small, "dw_dim_customer")
    got = {r["dealer_region"]: r["approx_customers"] for r in reports.approx_distinct_customers_by_region(fd, cust).collect()}
    exact = {
        r["dealer_region"]: r["n"]
        for r in fd.join(cust, "customer_id").groupBy("dealer_region").agg(F.count_distinct("document_number").alias("n")).collect()
    }
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert (got[region] == 0) if n == 0 else abs(got[region] - n) <= 0.05 * n


def test_approx_quantiles_within_one_percent_of_rank(spark, small):
    fs, car = read_table(spark, small, "dw_fact_sales"), read_table(spark, small, "dw_dim_car")
    out = {(r["company"], r["model"]): r for r in reports.approx_price_quantiles_by_model(fs, car).collect()}
    prices = defaultdict(list)
    for r in fs.join(car, "car_id").select("company", "model", "price").collect():
        prices[(r["company"], r["model"])].append(r["price"])
    assert set(out) == set(prices)
    for group, values in prices.items():
        n = len(values)
        assert out[group]["n"] == n
        for q, name in ((0.5, "approx_median"), (0.9, "approx_p90")):
            v = out[group][name]
            assert v in values
            assert sum(1 for x in values if x < v) <= (q + 0.01) * n
            assert sum(1 for x in values if x <= v) >= (q - 0.01) * n


def test_heavy_hitters_bounds(spark, small):
    fc = read_table(spark, small, "dw_fact_cars")
    got = {(r["company"], r["model"]): r["est_units"] for r in reports.approx_top_models(fc).collect()}
    units = Counter((r["company"], r["model"]) for r in fc.select("company", "model").collect())
    total = sum(units.values())
    for pair, u in units.items():
        if u >= 0.01 * total:
            assert pair in got
        if u < 0.009 * total:
            assert pair not in got
    for pair, est in got.items():
        assert abs(est - units[pair]) <= 0.001 * total


def test_forecast_is_the_least_squares_trend_with_its_season(spark, small):
    fc, time = read_table(spark, small, "dw_fact_cars"), read_table(spark, small, "dw_dim_time")
    out = learning.monthly_sales_forecast(fc, time, horizon=2)
    monthly = Counter()
    for r in fc.join(time, "date_id").where(F.col("year").isNotNull()).select("company", "year", "month").collect():
        monthly[(r["company"], r["year"] * 12 + r["month"] - 1)] += 1
    first, last = min(m for _, m in monthly), max(m for _, m in monthly)
    months = np.arange(last - first + 1)
    for company in {c for c, _ in monthly}:
        units = np.array([monthly.get((company, first + i), 0) for i in months])
        slope, intercept = np.polyfit(months, units, 1)
        expected = []
        for ahead in (last + 1 - first, last + 2 - first):
            same = months % 12 == ahead % 12
            season = (units - intercept - slope * months)[same].mean() if same.any() else 0
            expected.append(max(0.0, intercept + slope * ahead + season))
        got = out.where(F.col("company").eqNullSafe(F.lit(company))).orderBy("year", "month").collect()
        assert np.allclose([r["forecast_units"] for r in got], expected)
