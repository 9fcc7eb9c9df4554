"""The range join against all pairs, and the distributed components against a plain search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from starwright.llm import metric_join
from starwright.llm.components import connected
from starwright.llm.metric_join import link_vectors
from starwright.llm.storage import run_folder, stored

SCHEMA = "vec_id long, embedding array<float>, label int, component_id string"


def brute_components(ids, edges):
    root = {i: i for i in ids}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a, b in edges:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {i: find(i) for i in ids}


def test_connected_components_of_paths_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 130)] + [(200, 150), (200, 129), (7, 7), (300, 299), (None, 5)]
    found = connected(spark.createDataFrame(edges, "a long, b long"), run_folder(spark, "test-components"))
    expected = brute_components({i for e in edges[:-1] for i in e}, edges[:-1])
    assert {r.node: r.component for r in found.collect()} == expected
    assert connected(spark.createDataFrame([], "a long, b long"), run_folder(spark, "test-components")).count() == 0


@pytest.mark.parametrize(("cell_rows", "block_rows", "dims"), [(5000, 5000, 3), (20, 5000, 3), (20, 7, 3), (60, 30, 8)])
def test_links_match_all_pairs(spark, cell_rows, block_rows, dims):
    rng = np.random.default_rng(dims)
    centres = rng.normal(size=(12, dims))
    vectors = np.concatenate([centres[rng.integers(12, size=240)] + rng.normal(scale=0.12, size=(240, dims)), rng.normal(size=(60, dims))])
    rows = [[i, [float(x) for x in np.float32(v)], int(i % 2), "x"] for i, v in enumerate(vectors)]
    rows += [[400 + i, rows[i][1], rows[i][2], "x"] for i in range(9)]
    rows += [[500, None, 1, "x"], [501, [], 1, "x"], [502, [0.0] * dims, 1, "x"], [503, rows[0][1], None, "x"], [504, [math.nan] * dims, 1, "x"]]
    rows += [[505, [None] + [1.0] * (dims - 1), 1, "x"], [506, [math.inf] + [1.0] * (dims - 1), 1, "x"], [507, [1.0] * (dims + 1), 1, "x"]]
    good = [r for r in rows if r[0] < 500]
    units = np.array([r[1] for r in good])
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    labels = np.array([r[2] for r in good])
    linked = (units @ units.T >= 0.98) & (labels[:, None] == labels[None])
    np.fill_diagonal(linked, False)
    ids = [r[0] for r in good]
    component = brute_components([r[0] for r in rows], [(ids[a], ids[b]) for a, b in zip(*np.nonzero(linked), strict=True)])
    links = dict(zip(ids, linked.sum(axis=1).tolist(), strict=True))
    found = link_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=cell_rows, block_rows=block_rows).orderBy("vec_id").collect()
    assert [tuple(r) for r in found] == [(r[0], links.get(r[0], 0), component[r[0]], component[r[0]] == r[0]) for r in sorted(rows)]


def test_empty_table(spark):
    assert link_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_rows_without_an_id_link_with_nothing(spark):
    rows = [[None, [1.0, 0.0], 1, "x"], [None, [1.0, 0.001], 1, "x"], [3, [1.0, 0.0], 1, "x"], [2, [1.0, 0.002], 1, "x"]]
    found = sorted(map(tuple, link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    assert found == [(2, 1, 2, True), (3, 1, 2, False), (None, 0, None, True), (None, 0, None, True)]


def test_each_vector_is_stored_once_however_many_cells_it_is_compared_with(spark, monkeypatch):
    rng = np.random.default_rng(5)
    rows = [[i, [float(x) for x in np.float32(v)], i % 3, "x"] for i, v in enumerate(rng.normal(size=(600, 16)))]
    written = {}

    def count(df, path, **options):
        table = stored(df, path, **options)
        if "vectors" in table.columns:
            written["blocks"] = [len(row.ids) // 8 for row in table.select("ids").collect()]
        return table

    monkeypatch.setattr(metric_join, "stored", count)
    assert link_vectors(spark.createDataFrame(rows, SCHEMA), cell_rows=10, block_rows=50).count() == 600
    assert sum(written["blocks"]) == 600 and max(written["blocks"]) <= 50
