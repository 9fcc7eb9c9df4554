"""A hand-checked eight-line feed through CSV ingest, the warehouse build and the reports."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starwright.plans import reports, staging
from starwright.plans.warehouse import build_warehouse

# Invented feed lines: a wholly quoted header and line, padding, band edges,
# a null date, a missing dealer name, a second income for one document
# number (fan-out) and an exact duplicate line.
GOLDEN = [
    '"Car_Ident,Date,Customer_Name,Document_Number,Gender,Annual_Income,Dealer_Name,Dealer_Region,Company,Model,Engine,Transmission,Color,Body_Style,PriceUSD"',
    '"C1,1/2/2022, ana ,1,Female,20000,Sol,North,Acme,A1,I4,Auto,Red,SUV,100"',
    "C2,1/2/2022,Bo,2,Male,20001,Sol,South,Acme,A2,V6,Manual,Blue,Sedan,200",
    "C2,1/2/2022,Bo,2,Male,20001,Sol,South,Acme,A2,V6,Manual,Blue,Sedan,200",
    "C3,4/1/2022,Ana,1,Female,80001,Sol,North,Bolt,B1,I4,Auto,Red,SUV,400",
    "C4,12/31/2023,Cy,3,Male,0,Mar,North,Bolt,B1,I4,Auto,NA,SUV,800",
    "C5,12/31/2023,Di,4,Male,20000000,Mar,North,Bolt,B2,V6,Auto,Black,SUV,",
    "C6,,Ed,5,Male,,Mar,North,Acme,A1,I4,Auto,Red,SUV,1600",
    "C7,4/1/2022,Flo,6,Male,500000,,North,Bolt,B2,V6,Auto,Black,SUV,3200",
]


@pytest.fixture(scope="module")
def warehouse(spark):
    lines = spark.createDataFrame([("golden.csv", i + 1, line) for i, line in enumerate(GOLDEN)], "source_file string, line_no int, line string")
    accepted, rejected = staging.csv_feed_ingest(lines)
    assert rejected.count() == 0
    return build_warehouse(accepted)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_row_counts(warehouse):
    counts = {name: df.count() for name, df in warehouse.tables().items()}
    assert counts == {
        "dim_time": 4, "dim_customer": 7, "dim_car": 7, "dim_dealer": 4,
        "fact_sales": 9, "fact_customer_activity": 7, "fact_dealers": 9, "fact_cars": 9,
    }


def test_fan_out_inflates_fact_revenue(warehouse):
    total = warehouse.table("fact_sales").agg({"price": "sum"}).first()[0]
    assert total == Decimal("7000.00")


def test_reports(warehouse):
    t = warehouse.tables()
    fs, fd, fca, fc = t["fact_sales"], t["fact_dealers"], t["fact_customer_activity"], t["fact_cars"]
    assert [tuple(r) for r in reports.sales_by_month(fs, t["dim_time"]).collect()] == [
        (2022, 1, Decimal("600.00")), (2022, 4, Decimal("4000.00")), (2023, 12, Decimal("800.00")), (None, None, Decimal("1600.00")),
    ]
    assert [tuple(r) for r in reports.sales_by_model(fs, t["dim_car"]).collect()] == [
        ("Bolt", "B2", Decimal("3200.00")), ("Acme", "A1", Decimal("1800.00")), ("Bolt", "B1", Decimal("1600.00")), ("Acme", "A2", Decimal("400.00")),
    ]
    assert [tuple(r) for r in reports.sales_count_by_region(fs, t["dim_dealer"]).collect()] == [("North", 7), ("South", 2)]
    assert [tuple(r) for r in reports.sales_by_income_category(fs, t["dim_customer"]).collect()] == [
        ("High", 2), ("Low", 2), ("Medium", 2), (None, 2), ("Very High", 1),
    ]
    assert rows(reports.dealer_activity_by_region(fd)) == [(2, "South"), (7, "North")]
    assert [tuple(r) for r in reports.customers_by_region_gender(fd, t["dim_customer"]).collect()] == [
        ("North", "F", 4), ("North", "M", 3), ("South", "M", 2),
    ]
    assert rows(reports.avg_income_by_gender(fca)) == [("femenino", 50001), ("masculino", 4108000)]
    assert sorted(tuple(r) for r in reports.avg_income_by_gender(fca, male_code="m").collect()) == [("femenino", 50001), ("femenino", 4108000)]
    assert rows(reports.activity_by_year(fca, t["dim_time"])) == [(2022, "PURCHASE", 5), (2023, "PURCHASE", 2)]
    assert rows(reports.cars_by_company(fc)) == [("Acme", 5), ("Bolt", 4)]
    assert [tuple(r) for r in reports.cars_by_company_month(fc, t["dim_time"]).collect()] == [
        ("Acme", 2022, 1, 4), ("Acme", None, None, 1), ("Bolt", 2022, 4, 3), ("Bolt", 2023, 12, 1),
    ]
    assert [tuple(r) for r in reports.high_volume_companies(fc, t["dim_time"], threshold=3).collect()] == [("Acme", 2022, 4)]


def test_lines_with_extra_fields_are_set_aside(spark):
    # Invented line: a quoted dealer name with a comma splits into sixteen fields.
    bad = GOLDEN[:2] + ['C9,1/2/2022,Al,9,Male,100,"Sol, Inc",North,Acme,A1,I4,Auto,Red,SUV,100']
    lines = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(bad)], "source_file string, line_no int, line string")
    accepted, rejected = staging.csv_feed_ingest(lines)
    assert accepted.count() == 1
    assert [tuple(r) for r in rejected.collect()] == [("f.csv", 3, "too_many_fields")]


def test_impossible_date_is_quarantined(spark):
    bad = GOLDEN[:2] + ["C9,2/30/2022,Al,9,Male,100,Sol,North,Acme,A1,I4,Auto,Red,SUV,100"]
    lines = spark.createDataFrame([("f.csv", i + 1, line) for i, line in enumerate(bad)], "source_file string, line_no int, line string")
    _, rejected = staging.csv_feed_ingest(lines)
    assert [tuple(r) for r in rejected.collect()] == [("f.csv", 3, "bad_date")]
