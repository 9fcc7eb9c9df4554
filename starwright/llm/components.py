"""Connected components of a graph that no single machine holds.

Alternates two steps until nothing changes. The first connects each node's
larger neighbours to the smallest node it sees, the second does so for its
smaller neighbours. Each keeps components as they are, and after a few rounds
every node hangs on the smallest of its component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.llm.storage import removed, stored


def connected(edges: DataFrame, folder: str) -> DataFrame:
    """(node, component) of every node with an edge to another: the component's smallest node.

    ``edges`` has the integer columns ``a`` and ``b``, in either order and with
    repeats; edges with a null end are ignored. Rounds are stored under ``folder``.
    """
    spark = edges.sparkSession
    current = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct(), f"{folder}/0")
    state, number = _state(current), 0
    while state[0]:
        number += 1
        path = f"{folder}/{number}"
        following = stored(_small_star(_large_star(current)), path)
        new = _state(following)
        removed(spark, f"{folder}/{number - 1}")
        current = following
        if new == state:
            break
        state = new
    heads = current.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).union(heads)


def _state(edges: DataFrame) -> tuple:
    """A summary that differs between rounds until the edges stay the same."""
    wide = lambda c: F.sum(F.col(c).cast("decimal(38,0)"))
    return tuple(edges.agg(F.count(F.lit(1)), wide("high"), wide("low")).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(edges.select("low", "high"))
    smallest = both.groupBy("node").agg(F.min("near").alias("least")).select("node", F.least("node", "least").alias("least"))
    return both.filter("near > node").join(smallest, "node").select(F.col("near").alias("high"), F.col("least").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    smallest = edges.groupBy("high").agg(F.min("low").alias("least"))
    joined = edges.join(smallest, "high")
    rest = joined.filter("low <> least").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return smallest.select("high", F.col("least").alias("low")).union(rest).distinct()
