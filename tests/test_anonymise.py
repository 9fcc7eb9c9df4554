"""Anonymised customers: who they are, what replaces their numbers, and that reports stay the same."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from compare import as_multiset
from starwright.plans.anonymise import anonymise_inactive, mark_inactive
from starwright.plans.schema import DIMENSIONS, FACTS, TABLES
from starwright.plans.summaries import summarise
from starwright.sources.tables import published_state, read_published, register

# Made up for the test: day 1 is old, day 2 recent, day 3 has no date.
DAYS = [(1, dt.date(2020, 1, 1)), (2, dt.date(2024, 1, 1)), (3, None)]
CUSTOMERS = [(1, "OLD", 10), (2, "OLD, OTHER INCOME", 10), (3, "NEW", 20), (4, "NEW, OTHER INCOME", 20), (5, None, None), (6, "NO NUMBER", None), (7, "SERVICE ONLY", 30), (8, "UNDATED", 40)]
SALES = [(1, 1), (3, 2), (6, 2), (8, 3)]  # customer, day
ACTIVITY = [(10, 1), (30, 2), (None, 2)]  # document number, day


@pytest.fixture(scope="module")
def by_hand(spark):
    def table(name, rows, columns):
        types = dict(part.split(" ") for part in TABLES[name].ddl.split(", "))
        return spark.createDataFrame(rows, ", ".join(f"{c} {types[c]}" for c in columns))

    sales = table("fact_sales", SALES, ["customer_id", "date_id"])
    return {
        "dim_time": table("dim_time", DAYS, ["date_id", "date"]),
        "dim_customer": table("dim_customer", CUSTOMERS, ["customer_id", "customer_name", "document_number"]),
        "fact_sales": sales,
        "fact_dealers": sales.limit(0),
        "fact_cars": sales.limit(0),
        "fact_customer_activity": table("fact_customer_activity", ACTIVITY, ["document_number", "date_id"]),
    }


def test_inactive_customers_by_hand(by_hand):
    found = lambda tables, days: {r.customer_id for r in mark_inactive(tables, days).where("anonymised").collect()}
    assert found(by_hand, 730) == {1, 2, 5, 8}
    assert found(by_hand, 3650) == {5, 8}
    assert found({**by_hand, "dim_time": by_hand["dim_time"].where("date_id = 3")}, 730) == set()


@pytest.mark.parametrize("broadcast_rows", [200_000, 0])
def test_reports_and_other_columns_stay(spark, tiny, scratch_dir, broadcast_rows):
    names = [t.name for t in DIMENSIONS + FACTS]
    register(spark, scratch_dir, {name: f"{tiny}/dw_{name}.parquet" for name in names})
    first = published_state(spark, scratch_dir).number
    read = lambda number: {name: read_published(spark, scratch_dir, name, number) for name in names}
    anonymised = anonymise_inactive(spark, scratch_dir, days=200, broadcast_rows=broadcast_rows)
    before, after = read(first), read(first + 1)
    assert as_multiset(summarise(before).collect()) == as_multiset(summarise(after).collect())

    personal = ["customer_name", "document_number"]
    for name in ("dim_customer", "fact_customer_activity"):
        assert before[name].drop(*personal).exceptAll(after[name].drop(*personal)).isEmpty()
    old, new = before["dim_customer"].alias("o"), after["dim_customer"].alias("n")
    pairs = old.join(new, "customer_id").join(anonymised, "customer_id").select(
        "anonymised", F.col("o.document_number").alias("old"), F.col("n.document_number").alias("new"), "o.customer_name", F.col("n.customer_name").alias("name")
    ).collect()
    gone = [p for p in pairs if p.anonymised]
    assert 0 < len(gone) < len(pairs)
    assert all(p.name is None for p in gone)
    assert all((p.old, p.customer_name) == (p.new, p.name) for p in pairs if not p.anonymised)
    numbered = {(p.old, p.new) for p in gone if p.old is not None}
    assert len(numbered) == len({o for o, _ in numbered}) == len({n for _, n in numbered})
    assert not {n for _, n in numbered} & {p.old for p in pairs}

    mapping = dict(numbered)
    renumbered = {r.activity_cust_id: (r.document_number, r.customer_name) for r in after["fact_customer_activity"].collect()}
    for row in before["fact_customer_activity"].collect():
        expected = (mapping[row.document_number], None) if row.document_number in mapping else (row.document_number, row.customer_name)
        assert renumbered[row.activity_cust_id] == expected
