"""As-of lookup: for each row the version of its key that was valid at its time.

Rows and versions are put in one global order by key and time, cut into ranges. Within a
range each row takes the last version before it, and the last version of each
range is handed to the ranges after it. So a key may hold any share of the rows
without its rows meeting in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starwright.operators.keys import materialize, range_tagged


def as_of(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, version: str, columns: Sequence[str], row_key: Sequence[str]
) -> DataFrame:
    """``rows`` with ``columns`` of the latest version of their ``key`` whose ``since`` is not after ``at``.

    Of versions that begin at the same time the one with the highest ``version``
    counts. Each row comes back once; without a key, a time or an old enough version
    its new columns are null. ``row_key`` names columns that tell rows apart.
    """
    spark = rows.sparkSession
    found = F.struct(F.col(key).alias("key"), *columns)
    right = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).select(
        F.col(key).alias("_key"), F.col(since).alias("_at"), F.lit(0).alias("_side"), F.col(version).alias("_version"), found.alias("_found")
    )
    placed = F.col(key).isNotNull() & F.col(at).isNotNull()
    left = rows.where(placed).select("*", F.col(key).alias("_key"), F.col(at).alias("_at"), F.lit(1).alias("_side"))
    both = left.unionByName(right, allowMissingColumns=True)
    stored = materialize(range_tagged(both, ["_key", "_at", "_side", "_version", *row_key]))
    last = stored.where("_found is not null").groupBy("_rk_pid").agg(F.max_by("_found", "_rk_pos").alias("_found"))
    ranges = {r[0]: r[1] for r in last.collect()}  # one version per range
    carried, latest = [], None
    for pid in range(max(ranges, default=-1) + 1):
        latest = ranges.get(pid, latest)
        carried.append((pid + 1, latest))
    # A range takes over from the nearest one before it that holds a version.
    before = spark.createDataFrame(carried, stored.select(F.lit(0).alias("_after"), F.col("_found").alias("_carried")).schema)
    beyond = F.least(F.col("_rk_pid"), F.lit(len(carried)))
    order = Window.partitionBy("_rk_pid").orderBy("_rk_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seen = stored.withColumn("_found", F.last("_found", ignorenulls=True).over(order)).where("_side = 1")
    seen = seen.join(F.broadcast(before), beyond == F.col("_after"), "left").withColumn("_found", F.coalesce("_found", "_carried"))
    valid = F.col("_found.key") == F.col("_key")
    matched = seen.select(*rows.columns, *[F.when(valid, F.col(f"_found.{c}")).alias(c) for c in columns])
    kinds = dict(versions.dtypes)
    return matched.unionByName(rows.where(~placed).select("*", *[F.lit(None).cast(kinds[c]).alias(c) for c in columns]))
