"""Exact order statistics per group, computed without holding a group in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starwright.operators.keys import with_running_total
from starwright.operators.lookup import DEFAULT_BROADCAST_ROWS, sized_broadcast


def nearest_rank_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value: str,
    quantiles: Mapping[str, Fraction],
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
) -> DataFrame:
    """Per group: n, min, max and nearest-rank quantiles of ``value``.

    The q-quantile is the smallest value v with at least ``q * n`` values at
    most v, i.e. the value at rank ``ceil(q * n)``; ranks are computed in exact
    integer arithmetic. Equal values are counted first and the counts
    numbered by one global running total over
    (group, value), which range partitioning spreads over many tasks even when
    one group holds most rows; group statistics come from mergeable
    aggregates. Rows with a null value are ignored.
    """
    cells = (
        df.where(F.col(value).isNotNull())
        .groupBy(*group_by, value)
        .agg(F.count(F.lit(1)).alias("_w"))
    )
    running = with_running_total(cells, "_cum", "_w", list(group_by) + [value])
    stats = running.groupBy(*group_by).agg(
        F.sum("_w").alias("n"),
        F.min(F.col("_cum") - F.col("_w")).alias("_base"),
        F.min(value).alias(f"min_{value}"),
        F.max(value).alias(f"max_{value}"),
    )
    targets = []
    for name, q in quantiles.items():
        q = Fraction(q)
        # ceil(q * n) with integers: (num * n + den - 1) div den
        rank = F.floor((F.col("n") * F.lit(q.numerator) + F.lit(q.denominator - 1)) / F.lit(q.denominator))
        targets.append(F.greatest(rank, F.lit(1)).cast("bigint").alias(f"_r_{name}"))
    stats = stats.select("*", *targets)

    # Fresh names on the statistics side: both sides derive from ``running``.
    renamed = [f"_g{i}" for i in range(len(group_by))]
    side = sized_broadcast(
        stats.select(*[F.col(c).alias(r) for c, r in zip(group_by, renamed)], *[c for c in stats.columns if c not in group_by]),
        broadcast_rows,
    )
    cond = None
    for c, r in zip(group_by, renamed):
        part = running[c].eqNullSafe(side[r])
        cond = part if cond is None else cond & part
    j = running.join(side, cond)
    within = F.col("_cum") - F.col("_base")
    picks = [F.min(F.when(within >= F.col(f"_r_{name}"), F.col(value))).alias(name) for name in quantiles]
    return j.groupBy(*group_by).agg(
        F.max("n").cast("bigint").alias("n"),
        F.max(f"min_{value}").alias(f"min_{value}"),
        F.max(f"max_{value}").alias(f"max_{value}"),
        *picks,
    )
