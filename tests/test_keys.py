"""Dense keys and running totals equal their single-task definitions, whatever the partitioning."""

from __future__ import annotations

from fractions import Fraction

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from starwright.operators.aggregate import nearest_rank_quantiles
from starwright.operators.keys import keys_in_spans, matching_spans, with_dense_key, with_running_total

rows = st.lists(
    st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.one_of(st.none(), st.sampled_from(["a", "b", "B", "é"]))),
    min_size=0, max_size=40,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(data=rows, parts=st.integers(1, 5))
def test_dense_key_equals_global_row_number(spark, data, parts):
    df = spark.createDataFrame(data, "k int, s string").repartition(parts)
    got = sorted(tuple(r) for r in with_dense_key(df, "id", ["k", "s"]).collect())
    w = Window.orderBy(F.col("k").asc_nulls_last(), F.col("s").asc_nulls_last())
    expected = sorted(tuple(r) for r in df.select(F.row_number().over(w).cast("bigint").alias("id"), "k", "s").collect())
    assert got == expected


def test_dense_key_splits_a_hot_key_with_a_tiebreak(spark):
    # One key holds most rows; the tiebreak spreads them over range partitions.
    df = spark.range(0, 3000).select(F.when(F.col("id") % 10 == 0, F.col("id")).otherwise(F.lit(7)).alias("k"), F.col("id").alias("line"))
    out = with_dense_key(df, "n", ["k"], tiebreak=["line"])
    assert out.agg(F.min("n"), F.max("n"), F.count_distinct("n")).first() == (1, 3000, 3000)
    ordered = [r["k"] for r in out.orderBy("n").collect()]
    assert ordered == sorted(ordered)


def test_running_total_with_weights(spark):
    data = [(g, v, w) for g in ("x", "y", None) for v, w in ((1, 2), (5, 1), (3, 4))]
    df = spark.createDataFrame(data, "g string, v int, w long")
    got = {(r["g"], r["v"]): r["t"] for r in with_running_total(df, "t", "w", ["g", "v"]).collect()}
    running, expected = 0, {}
    for g, v, w in sorted(data, key=lambda r: (r[0] is None, r[0] or "", r[1])):
        running += w
        expected[(g, v)] = running
    assert got == expected


def test_nearest_rank_quantiles_match_a_brute_force(spark):
    data = [("a", p) for p in (5, 1, 3, 3, 9, 7, 7, 7, 2, 10)] + [("b", 4)] + [(None, p) for p in (2, 1)]
    df = spark.createDataFrame(data, "g string, p int")
    out = nearest_rank_quantiles(df, ["g"], "p", {"q50": Fraction(1, 2), "q90": Fraction(9, 10), "q25": Fraction(1, 4)})
    got = {r["g"]: (r["n"], r["min_p"], r["max_p"], r["q25"], r["q50"], r["q90"]) for r in out.collect()}

    def rank_value(values, q):
        values = sorted(values)
        for v in values:
            if sum(1 for x in values if x <= v) >= q * len(values):
                return v

    for g in ("a", "b", None):
        vals = [p for k, p in data if k == g]
        assert got[g] == (len(vals), min(vals), max(vals), rank_value(vals, 0.25), rank_value(vals, 0.5), rank_value(vals, 0.9))


def test_columns_that_only_serve_the_order_are_left_out(spark):
    df = spark.createDataFrame([("b", 1), ("a", 2), ("a", 1)], "k string, line int")
    out = with_dense_key(df, "n", ["k"], tiebreak=["line"], drop=["line"])
    assert sorted(tuple(r) for r in out.collect()) == [(1, "a"), (2, "a"), (3, "b")]


@pytest.mark.parametrize("repeated", [0, 1])
def test_rows_numbered_by_spans_equal_those_of_a_plain_join(spark, repeated):
    # Null has 70 keys with gaps, "a" has 20 in a row and "b" has two.
    keys = [(None, k) for k in range(1, 101) if k % 10 < 7] + [("a", k) for k in range(101, 121)] + [("b", 137), ("b", 200)]
    dim = spark.createDataFrame(keys + keys[:5] * repeated, "natural string, key int")
    lines = spark.createDataFrame([("ab"[i % 3] if i % 3 < 2 else None, i % 5, i % 7) for i in range(60)], "natural string, day int, shop int")
    joined = lines.join(dim.withColumnRenamed("natural", "n"), F.col("natural").eqNullSafe(F.col("n"))).select("shop", "key", "day")
    spans = matching_spans(dim, "natural", "key", "keys").withColumnRenamed("natural", "n")
    matched = lines.join(spans, F.col("natural").eqNullSafe(F.col("n")))
    assert matched.agg(F.sum(keys_in_spans("keys"))).first()[0] == joined.count()

    for order in (["shop", "key", "day"], ["key", "day", "shop"]):
        out = with_dense_key(matched.select("shop", F.explode("keys").alias("key"), "day").repartition(4), "n", order, spans=["key"])
        w = Window.orderBy(*order)
        expected = joined.select(F.row_number().over(w).cast("bigint").alias("n"), "shop", "key", "day")
        assert sorted(map(tuple, out.collect())) == sorted(map(tuple, expected.collect()))
