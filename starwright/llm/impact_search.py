"""Exact top-k search by inner product over an impact-ordered index.

Vectors are integers. The index of a block of them quantises each component to an
impact, a small number of steps, and sorts the postings into segments by the size of
their impact. A search goes through the segments from the largest impact down, and adds
each one's postings to the scores of all queries at once. What has not been
added yet is a rest vector of known length, so by the Cauchy-Schwarz inequality
every score lies in a known range. As soon as few vectors can still reach the k-th
best lower bound, this proves that all others cannot be members; those few
are scored exactly.

Blocks of queries meet blocks of vectors in tasks of bounded size, each of
which keeps its best k; the best of these are the result.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.llm.groups import map_groups
from starwright.llm.metric_join import matrix
from starwright.llm.vectors import quantised

BLOCK_ROWS = 8192
BLOCK_QUERIES = 8192
# The largest impact, and the least impact of each segment.
LEVELS = 32
SEGMENTS = (12, 6, 3, 2, 1)
# Queries that go through the segments together.
BATCH = 256
# A search stops when at most this share of a block can still be members.
FEW = 0.01


class ImpactIndex:
    """Segments of postings of integer vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        step = max(1.0, np.abs(vectors).max(initial=1) / LEVELS)
        impacts = np.rint(vectors / step)
        self.segments, self.rests = [], []
        rest = vectors.astype(np.float64)
        upper = math.inf
        for least in SEGMENTS:
            inside = (np.abs(impacts) >= least) & (np.abs(impacts) < upper)
            segment = np.where(inside, impacts, 0) * step
            rest = rest - segment
            self.segments.append(np.ascontiguousarray(segment.T))
            self.rests.append(np.linalg.norm(rest, axis=1))
            upper = least

    def possible(self, queries: np.ndarray, own: np.ndarray, k: int) -> np.ndarray:
        """Which vectors may be among the best ``k`` of each query; ``own`` marks those that are no candidates."""
        wide = queries.astype(np.float64)
        lengths = np.linalg.norm(wide, axis=1)[:, None]
        scores = np.where(own, -np.inf, 0.0)
        for segment, rest in zip(self.segments, self.rests, strict=True):
            scores += wide @ segment
            # Slack for rounding.
            reach = lengths * rest * (1 + 1e-9) + 1e-3
            if scores.shape[1] <= k:
                return ~own
            lower = np.partition(scores - reach, -k, axis=1)[:, -k]
            found = (scores + reach >= lower[:, None]) & ~own
            if found.sum() <= FEW * found.size:
                break
        return found

    def best(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query's place, id, score) of the best ``k`` of each query, equal scores by id."""
        query, row = np.nonzero(self.possible(queries, own, k))
        scores = np.einsum("ij,ij->i", queries[query], self.vectors[row])
        order = np.lexsort((ids[row], -scores, query))
        query, row, scores = query[order], row[order], scores[order]
        place = np.arange(len(query)) - np.searchsorted(query, query)
        return query[place < k], ids[row[place < k]], scores[place < k]


def _one_each(ids: np.ndarray, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of rows that share an id, the one with the smallest vector."""
    order = np.lexsort((*vectors.T[::-1], ids))
    first = order[np.append(True, ids[order][1:] != ids[order][:-1])[: len(order)]]
    return ids[first], vectors[first]


def _search(k: int):
    def search(table: pa.Table) -> list[tuple]:
        asks = table.column("asks").to_numpy() == 1
        sizes = table.column("length").to_numpy()
        found = []
        for size in np.unique(sizes).tolist():
            here = table.filter(pa.array(sizes == size))
            ids, vectors, asking = here.column("id").to_numpy(), matrix(here.column("x")), asks[sizes == size]
            if asking.all() or not asking.any():
                continue
            queries, wanted = _one_each(ids[asking], vectors[asking])
            ids, vectors = _one_each(ids[~asking], vectors[~asking])
            index = ImpactIndex(vectors)
            for start in range(0, len(queries), BATCH):
                names = queries[start : start + BATCH]
                query, row, score = index.best(wanted[start : start + BATCH], names[:, None] == ids[None], ids, k)
                found += zip(names[query].tolist(), row.tolist(), score.tolist(), strict=True)
        return found

    return search


def nearest(vectors: DataFrame, asks: Column, k: int = 5, vector_column: str = "embedding", id_column: str = "vec_id") -> DataFrame:
    """(query_id, rank, id, score): the ``k`` rows of highest inner product for each row that ``asks`` marks.

    Vectors are scaled by 256 and rounded down to integers, so scores are exact; equal
    scores go to the smaller id. All rows but the query itself are candidates, with
    fewer than ``k`` all of them are returned. Vectors that are null, hold null or
    non-finite components or components of 2**22 or more take no part, nor do rows
    without an id. Only vectors of equal length are compared. Of rows that
    share an integer id the one with the smallest vector counts. Other columns are ignored.
    """
    rows = vectors.select(F.col(id_column).cast("bigint").alias("id"), quantised(F.col(vector_column)).alias("x"), F.coalesce(asks, F.lit(False)).alias("asks"))
    rows = rows.filter("id is not null and size(x) > 0").withColumn("length", F.size("x"))
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = max(1, math.ceil(count / BLOCK_ROWS)), max(1, math.ceil(asking / BLOCK_QUERIES))
    place = lambda blocks: F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int")
    every = lambda blocks: F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    indexed = rows.select("id", "x", "length", F.lit(0).alias("asks"), place(blocks).alias("block"), every(query_blocks).alias("query_block"))
    queries = rows.filter("asks").select("id", "x", "length", F.lit(1), every(blocks).alias("block"), place(query_blocks))
    found = map_groups(indexed.union(queries), ["block", "query_block"], _search(k), "query_id bigint, id bigint, score bigint")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_column), "score")
