"""As-of lookup against a plain search over small made-up rows."""

from __future__ import annotations

import datetime as dt
import random

from starwright.operators.asof import as_of

DAY = dt.date(2024, 1, 1)


def lookup(spark, rows, versions):
    left = spark.createDataFrame(rows, "id int, customer int, day date")
    right = spark.createDataFrame(versions, "customer int, since date, version int, income int")
    found = as_of(left, right, "customer", "day", "since", "version", ["version", "income"], ["id"])
    return sorted(tuple(r) for r in found.collect())


def test_matches_a_plain_search(spark):
    """One customer holds most rows, so its rows are cut into several ranges."""
    rng = random.Random(2)
    day = lambda: DAY + dt.timedelta(days=rng.randrange(40))
    rows = [(i, rng.choice([1, 1, 1, 2, 3, 4, None]), rng.choice([day(), day(), day(), None])) for i in range(3000)]
    versions = [(c, day(), v, rng.randrange(1000)) for c in (1, 2, 3, 5) for v in range(1, 5)] + [(None, DAY, 1, 5), (1, None, 9, 5)]
    expected = []
    for i, customer, at in rows:
        old = [(since, v, income) for c, since, v, income in versions if None not in (c, since, at) and c == customer and since <= at]
        expected.append((i, customer, at, *(max(old)[1:] if old else (None, None))))
    assert lookup(spark, rows, versions) == sorted(expected)


def test_three_incomes_give_one_row_per_sale(spark):
    versions = [(7, DAY + dt.timedelta(days=10 * v), v, 100 * v) for v in (1, 2, 3)]
    rows = [(i, 7, DAY + dt.timedelta(days=i)) for i in (5, 15, 25, 99)]
    assert [r[4] for r in lookup(spark, rows, versions)] == [None, 100, 200, 300]


def test_empty_sides(spark):
    assert lookup(spark, [], [(1, DAY, 1, 5)]) == []
    assert lookup(spark, [(1, 1, DAY)], []) == [(1, 1, DAY, None, None)]
