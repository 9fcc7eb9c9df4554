"""Whitening against numpy on small made-up vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starwright.llm import whitening
from starwright.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<float>"


def plain(vectors: list[list[float]], components: int) -> tuple:
    """n, squared deviations, whitened components up to their sign, and shares of variance."""
    x = np.floor(256 * np.array(vectors, dtype=np.float32).astype(np.float64)).astype(np.int64)
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, turned = np.linalg.eigh(np.cov(fit.T, bias=True))
    values, turned = values[::-1][:components], turned[:, ::-1][:, :components]
    return n, ((n * x - total) ** 2).sum(axis=1), (x - total / n) @ turned / np.sqrt(values), values / np.trace(np.cov(fit.T, bias=True))


@pytest.mark.parametrize("block", [4096, 7])
def test_matches_numpy(spark, monkeypatch, block):
    monkeypatch.setattr(whitening, "BLOCK_ROWS", block)
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(200, 6)) * [3, 2, 1, 0.5, 0.2, 0.1] @ rng.normal(size=(6, 6))).astype(np.float32).tolist()
    vectors += vectors[:30] * 4
    odd = [None, [], [1.0], [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [1e30] * 6]
    docs = spark.createDataFrame(list(enumerate(vectors + odd)), SCHEMA)
    found = whiten(docs).orderBy("vec_id", "component").collect()
    n, deviation, whitened, explained = plain(vectors, 4)
    assert [(r.vec_id, r.component) for r in found] == [(i, c) for i in range(len(vectors)) for c in range(1, 5)]
    assert {r.n for r in found} == {n}
    assert [int(r.deviation) for r in found[::4]] == deviation.tolist()
    got = np.array([r.whitened for r in found]).reshape(-1, 4)
    assert np.allclose(got * np.sign((got * whitened).sum(axis=0)), whitened, atol=1e-9)
    assert np.allclose([r.explained for r in found[:4]], explained, rtol=1e-9)
    assert len({r.identity_error for r in found}) == 1 and found[0].identity_error < 1e-9


def test_vectors_that_do_not_vary(spark):
    docs = spark.createDataFrame([(1, [0.5, 0.25]), (1, [0.5, 0.25]), (None, [0.5, 0.25])], SCHEMA)
    found = whiten(docs).collect()
    assert len(found) == 6
    assert {tuple(r)[2:] for r in found} == {(1, 0, None, 0.0, 0.0)}
    line = spark.createDataFrame([(i, [float(i), 0.0]) for i in range(4)], SCHEMA)
    rows = whiten(line).orderBy("vec_id", "component").collect()
    assert [r.whitened is None for r in rows] == [False, True] * 4
    assert [r.explained for r in rows[:2]] == [1.0, 0.0]


def test_empty_table_and_clashing_names(spark):
    docs = spark.createDataFrame([(1, [1.0, 0.0], 7), (2, [0.0, 1.0], 7)], SCHEMA + ", x int")
    assert whiten(docs).count() == 4
    assert whiten(docs.limit(0)).count() == 0
    assert whiten(docs.limit(0)).columns == whiten(docs).columns
