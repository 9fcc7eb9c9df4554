"""Dense, repeatable row numbers and running totals over a global order.

A global ``row_number()`` window runs in a single task and
``monotonically_increasing_id`` alone is neither dense nor repeatable. Both
operators here range-partition the rows on the ordering, tag each row with its
partition and position inside it, and materialise the result as Parquet in
the shared checkpoint folder, so the sampled range bounds are used exactly
once and every later read sees the same tags, even after an executor is lost.
Each row then adds its partition's offset. Only one number per partition
reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starwright.session import intermediate_path

_PARTITION_BITS = 33  # monotonically_increasing_id keeps the partition id above bit 33
_SPAN_BITS = 4
SPAN = 1 << _SPAN_BITS  # keys that one shuffled row may stand for


def _asc(c: Column | str) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_last()


def materialize(df: DataFrame, lasting: bool = False) -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and read it back.

    One job computes the rows once; the result has no lineage to recompute
    after an executor is lost, and later reads prune columns. Inside
    ``temporary_files`` the files are deleted at its end unless they are ``lasting``.
    """
    spark = df.sparkSession
    path = intermediate_path(spark, lasting)
    # The newer encodings store differences, which are small for positions and sorted keys.
    df.write.option("parquet.writer.version", "v2").parquet(path)
    return spark.read.parquet(path)


def matching_spans(dim: DataFrame, natural: str, key: str, name: str) -> DataFrame:
    """One row per value of ``natural`` (null is a value), with its keys as ``name``: an array of spans.

    A span is one number, ``SPAN * first key + further keys``, as wide as a key and in
    the same order. Up to ``SPAN`` keys are a span each, and so are keys that repeat. More are
    joined to spans of up to ``SPAN`` consecutive keys, which a dimension ordered by ``natural`` mostly has.
    """
    keys = dim.groupBy(natural).agg(F.sort_array(F.collect_list(F.col(key).cast("bigint"))).alias("_keys"))
    alone = (F.size("_keys") <= SPAN) | (F.size(F.array_distinct("_keys")) < F.size("_keys"))

    def edges(step: int, edge: int) -> Column:
        """The keys whose neighbour in direction ``step`` is in another span."""
        def ends(k: Column, i: Column) -> Column:
            return (k.bitwiseAND(SPAN - 1) == edge) | ~F.get("_keys", i + step).eqNullSafe(k + step)

        return F.filter("_keys", ends)

    def span(first: Column, last: Column) -> Column:
        return first * SPAN + last - first

    joined = F.zip_with(edges(-1, 0), edges(1, SPAN - 1), span)
    return keys.select(natural, F.when(alone, F.transform("_keys", lambda k: k * SPAN)).otherwise(joined).alias(name))


def _further(span: Column) -> Column:
    """How many keys a span holds after its first."""
    return span.bitwiseAND(SPAN - 1)


def keys_in_spans(spans: Column | str) -> Column:
    """How many keys an array of spans stands for."""
    return F.aggregate(spans, F.lit(0).cast("bigint"), lambda n, span: n + _further(span) + 1)


def _places(order_by: Sequence[Column | str], spans: Sequence[str]) -> list[Column]:
    """What rows are range-partitioned on, so that rows of one span, which mix in the order, stay together."""
    places, single = [], F.lit(True)
    for c in order_by:
        places.append(F.when(single, F.col(c) if isinstance(c, str) else c).asc_nulls_last())
        if isinstance(c, str) and c in spans:
            single = single & (_further(F.col(c)) == 0)
    return places


def range_tagged(df: DataFrame, order_by: Sequence[Column | str], spans: Sequence[str] = ()) -> DataFrame:
    """Range-partition and sort ``df`` (ascending, nulls last) and tag rows with partition and position.

    Both tags are computed in the task that receives the sorted partition, so
    a retried task (which reads the same range-partitioned shuffle output and
    sorts it on a total order) reproduces them.

    The columns in ``spans`` hold spans of keys (see ``matching_spans``). A row is
    repeated for each key of its spans, but only after the shuffle.
    """
    keys = [_asc(c) for c in order_by]
    placed = df.repartitionByRange(*(_places(order_by, spans) if spans else keys))
    for c in spans:
        first = F.shiftright(c, _SPAN_BITS)
        placed = placed.withColumn(c, F.explode(F.sequence(first, first + _further(F.col(c)))))
    pid = F.spark_partition_id()
    local = F.monotonically_increasing_id() - F.shiftleft(pid.cast("bigint"), _PARTITION_BITS)
    return placed.sortWithinPartitions(*keys).select("*", pid.alias("_rk_pid"), local.alias("_rk_pos"))


def _offsets_by_pid(totals: dict[int, int]) -> Column:
    """``offset[_pid]`` = sum of ``totals`` of all earlier partitions, as a literal lookup."""
    n = max(totals) + 1 if totals else 1
    offsets, running = [], 0
    for pid in range(n):
        offsets.append(running)
        running += totals.get(pid, 0)
    return F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), F.col("_rk_pid") + 1)


def with_dense_key(
    df: DataFrame,
    key: str,
    order_by: Sequence[Column | str],
    tiebreak: Sequence[Column | str] = (),
    drop: Sequence[str] = (),
    spans: Sequence[str] = (),
) -> DataFrame:
    """Prepend ``key``: 1..N in ascending ``order_by`` (nulls last), the same on every run.

    Rows that tie on ``order_by`` are told apart by ``tiebreak`` so that a hot
    run of equal keys is split across range partitions; rows still tied must
    be interchangeable (equal in every output column) for the result to be
    repeatable. Columns in ``drop`` only serve the order: they are neither stored nor returned.
    A row is repeated for each key of its columns in ``spans`` (see ``range_tagged``).
    """
    columns = [c for c in df.columns if c not in drop]
    stored = materialize(range_tagged(df, list(order_by) + list(tiebreak), spans).drop(*drop))
    totals = {r[0]: r[1] for r in stored.groupBy("_rk_pid").count().collect()}  # one row per partition
    return stored.select((_offsets_by_pid(totals) + F.col("_rk_pos") + F.lit(1)).alias(key), *columns)


def with_running_total(
    df: DataFrame,
    total: str,
    weight: Column | str,
    order_by: Sequence[Column | str],
) -> DataFrame:
    """Add ``total``: the sum of ``weight`` over all rows up to and including this one.

    ``order_by`` must be unique per row. The running sum inside a range
    partition is a window over that partition alone (bounded by the partition
    size), and earlier partitions contribute a literal offset.
    """
    weight = F.col(weight) if isinstance(weight, str) else weight
    stored = materialize(range_tagged(df.withColumn("_rt_w", weight), order_by))
    sums = {r[0]: int(r[1] or 0) for r in stored.groupBy("_rk_pid").agg(F.sum("_rt_w")).collect()}  # one row per partition
    w = Window.partitionBy("_rk_pid").orderBy("_rk_pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return stored.withColumn(total, F.sum("_rt_w").over(w) + _offsets_by_pid(sums)).drop("_rt_w", "_rk_pid", "_rk_pos")
