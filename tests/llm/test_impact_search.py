"""Top-k search against all inner products of small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from starwright.llm import impact_search
from starwright.llm.impact_search import ImpactIndex, nearest

SCHEMA = "vec_id long, embedding array<float>"


def plain(rows: list[tuple], every: int, k: int) -> list[tuple]:
    x = {i: np.floor(256 * np.array(v, dtype=np.float32).astype(np.float64)).astype(np.int64) for i, v in rows}
    found = []
    for q in x:
        if q % every == 0:
            scores = sorted((-int(x[q] @ v), i) for i, v in x.items() if i != q and len(v) == len(x[q]))
            found += [(q, rank, i, -s) for rank, (s, i) in enumerate(scores[:k], 1)]
    return sorted(found)


@pytest.mark.parametrize("limits", [{}, {"BLOCK_ROWS": 100, "BLOCK_QUERIES": 20, "BATCH": 7}])
def test_matches_all_products(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(impact_search, name, value)
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(600, 16)) / 4
    vectors[100:140] = vectors[0]
    vectors[140:180] = vectors[10] + rng.normal(size=(40, 16)) / 100
    rows = list(enumerate(vectors.astype(np.float32).tolist())) + [(1000, [0.0] * 16), (1010, [1.0, 2.0]), (1011, [3.0, 1.0])]
    odd = [(2000, None), (2010, []), (2020, [None] * 16), (2030, [math.nan] * 16), (2040, [math.inf] * 16), (None, [9.0] * 16)]
    docs = spark.createDataFrame(rows + odd + rows[:20], SCHEMA)
    found = nearest(docs, F.col("vec_id") % 10 == 0).collect()
    assert sorted(tuple(r) for r in found) == plain(rows, 10, 5)


def test_proof_leaves_out_most_vectors():
    rng = np.random.default_rng(8)
    vectors = rng.integers(-100, 100, size=(5000, 32))
    queries = vectors[:10] + rng.integers(-9, 9, size=(10, 32))
    possible = ImpactIndex(vectors).possible(queries, np.zeros((10, 5000), dtype=bool), 1)
    assert possible[np.arange(10), np.arange(10)].all()
    assert possible.mean() < 0.01


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(2, [1.0, 0.0], 7), (3, [1.0, 0.5], 7), (3, [1.0, 0.25], 7)], SCHEMA + ", id int")
    assert [tuple(r) for r in nearest(docs, F.col("vec_id") == 2).collect()] == [(2, 1, 3, 65536)]
    assert nearest(docs, F.col("vec_id") == 9).count() == 0
    assert nearest(docs.limit(0), F.lit(True)).count() == 0
