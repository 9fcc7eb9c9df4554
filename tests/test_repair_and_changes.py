"""Fan-out repair and the reload report against small warehouses worked out by hand."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from starwright.plans.repair import repair_fanout
from starwright.plans.schema import DIMENSIONS, FACTS, TABLES


@pytest.fixture(scope="module")
def warehouse(spark):
    """A function that makes the eight tables from given rows; columns not named are null."""
    def make(**rows):
        out = {t.name: spark.createDataFrame([], t.ddl) for t in DIMENSIONS + FACTS}
        for name, (columns, values) in rows.items():
            given = spark.createDataFrame(values, columns)
            out[name] = out[name].unionByName(given, allowMissingColumns=True).select(*TABLES[name].columns)
        return out

    return make


CUSTOMERS = ("customer_id bigint, document_number int, gender string", [(1, 10, "F"), (2, 10, "M"), (3, None, "F"), (4, None, "M"), (5, 50, "F")])
CARS = ("car_id bigint, car_ident string, color string", [(1, "a", "red"), (2, "a", "blue"), (3, "b", "red")])
SALE = "sale_id bigint, customer_id bigint, car_id bigint, dealer_no bigint"


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_repair_removes_repeats_and_keeps_real_sales(warehouse, broadcast_rows):
    sales = [
        # One sale of car "a" to document 10, once per combination of members.
        (1, 2, 2, 7), (2, 1, 1, 7), (3, 1, 2, 7), (4, 2, 1, 7),
        # Two equal sales to the customer without a document.
        (5, 3, 3, 7), (6, 4, 3, 7), (7, 3, 3, 7), (8, 4, 3, 7),
        # Two equal sales without an ambiguous key, and one whose members are missing.
        (9, 5, 3, 7), (10, 5, 3, 7), (11, 99, 98, 7),
    ]
    tables = warehouse(dim_customer=CUSTOMERS, dim_car=CARS, fact_sales=(SALE, sales))
    repaired = repair_fanout(tables, broadcast_rows)
    kept = sorted((r.sale_id, r.customer_id, r.car_id) for r in repaired["fact_sales"].collect())
    assert kept == [(1, 1, 1), (5, 3, 3), (6, 3, 3), (9, 5, 3), (10, 5, 3), (11, 99, 98)]
    assert sorted(r.customer_id for r in repaired["dim_customer"].collect()) == [1, 3, 5]
    assert sorted(r.car_id for r in repaired["dim_car"].collect()) == [1, 3]


def test_second_repair_changes_nothing(warehouse):
    tables = warehouse(dim_customer=CUSTOMERS, dim_car=CARS, fact_sales=(SALE, [(1, 2, 2, 7), (2, 1, 1, 7), (3, 2, 2, 7)]))
    once = repair_fanout(tables)
    twice = repair_fanout(once)
    for name in once:
        assert sorted(map(str, once[name].collect())) == sorted(map(str, twice[name].collect()))
