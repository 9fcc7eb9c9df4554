"""Surrogate-key lookups: null-safe left joins that survive small and skewed sides.

A lookup keeps every fact row, matches null to null (a fact row without a
natural key points at the dimension's null member) and repeats a fact row once
per matching dimension row. The dimension side is broadcast only after its
row count has been checked. Otherwise the join shuffles, and natural keys that
hold a large share of the fact rows are salted: the fact rows of such a key are
spread over several salt values and the few dimension rows of that key are
copied once per salt value, so no task receives a whole hot key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension side is broadcast when it has at most this many rows.
DEFAULT_BROADCAST_ROWS = 200_000


def row_count_at_most(df: DataFrame, limit: int) -> bool:
    """True when ``df`` has at most ``limit`` rows; each task sends only its count."""
    return df.count() <= limit


def sized_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast when its checked row count is at most ``max_rows``."""
    return F.broadcast(df) if row_count_at_most(df, max_rows) else df


def _null_safe(left: DataFrame, right: DataFrame, on: Sequence[str], right_names: Sequence[str]):
    cond = None
    for a, b in zip(on, right_names):
        c = left[a].eqNullSafe(right[b])
        cond = c if cond is None else cond & c
    return cond


def hot_keys(facts: DataFrame, on: Sequence[str], share: float) -> DataFrame:
    """Keys holding at least ``share`` of the rows, with a salt count proportional to their size.

    At most ``1 / share`` keys can qualify, so the result is small by
    construction and safe to broadcast. The per-key counts are combined on the
    map side before the shuffle.
    """
    counts = facts.groupBy(*on).agg(F.count(F.lit(1)).alias("_rows"))
    total = counts.agg(F.sum("_rows")).first()[0] or 0
    threshold = max(1, int(total * share))
    return counts.where(F.col("_rows") >= threshold).select(
        *on, F.least(F.lit(int(1 / share)), F.ceil(F.col("_rows") / F.lit(threshold))).cast("int").alias("_salts")
    )


def lookup(
    facts: DataFrame,
    dim: DataFrame,
    on: Sequence[str],
    take: Sequence[str],
    dim_on: Sequence[str] | None = None,
    spread_by: Sequence[str] = (),
    broadcast_rows: int = DEFAULT_BROADCAST_ROWS,
    hot_share: float | None = None,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Left-join ``take`` columns of ``dim`` onto ``facts`` where ``on`` equals ``dim_on`` (null-safe).

    ``spread_by`` names fact columns that identify a row (such as a file name
    and line number); they decide the salt of a row of a hot key, so the
    assignment is the same when a task is retried. ``hot_share`` is the share
    of fact rows above which a key is salted; by default one over twice the
    number of shuffle partitions. ``key_source`` (default ``facts``) is where
    key frequencies are counted; pass a materialised table with the same keys
    to avoid computing ``facts`` an extra time.
    """
    dim_on = list(dim_on or on)
    renamed = [f"_k{i}" for i in range(len(dim_on))]
    side = dim.select(*[F.col(c).alias(r) for c, r in zip(dim_on, renamed)], *take)

    if row_count_at_most(side, broadcast_rows):
        side = F.broadcast(side)
        joined = facts.join(side, _null_safe(facts, side, on, renamed), "left")
        return joined.drop(*renamed)

    if not spread_by:
        joined = facts.join(side, _null_safe(facts, side, on, renamed), "left")
        return joined.drop(*renamed)

    if hot_share is None:
        partitions = int(facts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        hot_share = 1.0 / (2 * max(partitions, 1))
    hot = F.broadcast(hot_keys(key_source if key_source is not None else facts, on, hot_share))

    hot_f = hot.select(*[F.col(c).alias(f"_h{i}") for i, c in enumerate(on)], F.col("_salts").alias("_fs"))
    salted_facts = facts.join(hot_f, _null_safe(facts, hot_f, on, [f"_h{i}" for i in range(len(on))]), "left")
    salted_facts = salted_facts.withColumn(
        "_salt", F.pmod(F.xxhash64(*spread_by), F.coalesce(F.col("_fs"), F.lit(1))).cast("int")
    ).drop(*[f"_h{i}" for i in range(len(on))], "_fs")

    hot_d = hot.select(*[F.col(c).alias(f"_h{i}") for i, c in enumerate(on)], F.col("_salts").alias("_ds"))
    salted_side = side.join(hot_d, _null_safe(side, hot_d, renamed, [f"_h{i}" for i in range(len(on))]), "left")
    salted_side = salted_side.select(
        *renamed, *take, F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_ds"), F.lit(1)) - 1)).alias("_dsalt")
    )

    cond = _null_safe(salted_facts, salted_side, on, renamed) & (salted_facts["_salt"] == salted_side["_dsalt"])
    joined = salted_facts.join(salted_side, cond, "left")
    return joined.drop(*renamed, "_salt", "_dsalt")
