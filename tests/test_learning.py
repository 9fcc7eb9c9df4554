"""Price model quality on held-out sales, forecast shape, customer segments."""

from __future__ import annotations

from pyspark.sql import functions as F

from starwright.plans import learning
from starwright.sources.tables import read_table


def test_price_model_beats_half_the_mean_baseline(spark, small):
    sales = learning.priced_sales(read_table(spark, small, "dw_fact_sales"), read_table(spark, small, "dw_dim_car"), read_table(spark, small, "dw_dim_time"))
    model = learning.fit_price_model(sales)
    scored = learning.score_prices(model, sales)
    assert scored.count() == sales.count()
    assert scored.where(F.col("predicted_price").isNull()).count() == 0
    errors = learning.mape(scored, sales)
    assert errors["model"] <= errors["mean"] / 2


def test_forecast_covers_the_following_months(spark, tiny):
    out = learning.monthly_sales_forecast(read_table(spark, tiny, "dw_fact_cars"), read_table(spark, tiny, "dw_dim_time"), horizon=3)
    last = read_table(spark, tiny, "dw_dim_time").agg(F.max("date")).first()[0]
    months = {(r["year"], r["month"]) for r in out.select("year", "month").distinct().collect()}
    assert len(months) == 3 and min(months) > (last.year, last.month)
    assert out.where(F.col("forecast_units") < 0).count() == 0


def test_segments_assign_every_customer(spark, tiny):
    features = learning.customer_features(read_table(spark, tiny, "dw_fact_sales"), read_table(spark, tiny, "dw_dim_customer"), read_table(spark, tiny, "dw_dim_car"))
    seg = learning.customer_segments(features, k=3)
    assert seg.count() == features.count()
    assert seg.select("document_number").distinct().count() == seg.count()
    assert {r[0] for r in seg.select("segment").distinct().collect()} <= {0, 1, 2}


def test_every_make_gets_a_forecast_with_trend_and_season(spark):
    # Made-up makes: one steady, one that sells in Decembers only, one without recent sales.
    days = [(y * 100 + m, y, m) for y in (2021, 2022, 2023) for m in range(1, 13)]
    sales = [("steady", d) for d, _, _ in days for _ in range(5)] + [("december", d) for d, _, m in days if m == 12 for _ in range(12)] + [("old", 202101)]
    out = learning.monthly_sales_forecast(
        spark.createDataFrame(sales, "company string, date_id int"), spark.createDataFrame(days, "date_id int, year int, month int"), horizon=12
    )
    found = {(r.company, r.year, r.month): r.forecast_units for r in out.collect()}
    assert len(found) == 36
    assert abs(found["steady", 2024, 5] - 5) < 1e-6
    assert found["december", 2024, 12] > 10 > 3 > found["december", 2024, 6]


def test_a_few_missing_years_leave_the_effect_of_the_year(spark):
    # Made-up prices that rise by 5 % a year.
    cars = dict.fromkeys(learning.PRICE_FEATURES, "x")
    rows = [{"sale_id": i, "price": 20000 * 1.05 ** (i % 6), "year": 2018 + i % 6, **cars} for i in range(300)]
    rows += [{"sale_id": 1000 + i, "price": 20000.0, "year": None, **cars} for i in range(6)]
    schema = "sale_id long, price double, year int, " + ", ".join(f"{c} string" for c in learning.PRICE_FEATURES)
    sales = spark.createDataFrame([tuple(r[c.split()[0]] for c in schema.split(", ")) for r in rows], schema)
    predicted = {r.sale_id: r.predicted_price for r in learning.score_prices(learning.fit_price_model(sales), sales).collect()}
    assert 1.2 < predicted[5] / predicted[0] < 1.35


def test_segments_read_their_features_from_storage(spark, tiny):
    tables = [read_table(spark, tiny, f"dw_{name}") for name in ("fact_sales", "dim_customer", "dim_car")]
    found = learning.customer_segments(learning.customer_features(*tables))
    assert "Join" not in found._jdf.queryExecution().optimizedPlan().toString()
