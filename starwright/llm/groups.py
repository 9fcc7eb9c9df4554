"""Comparing all rows of a group with one another, however large the group is."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_COLUMNS = ("block", "low", "high")


def in_blocks(rows: DataFrame, keys: Sequence[str], id_column: str, most: int) -> DataFrame:
    """Deals each group's rows out so that all its pairs of rows meet in tasks of bounded size.

    Groups of one row are left out. A group of more than ``most`` rows is cut
    into blocks by the hash of the rows' ids. ``keys`` with ``low`` and ``high``
    name a pair of blocks: it holds the rows of both, and ``block`` is the row's
    own. Pairs of one block belong to the pair of that block with itself.
    """
    blocks = F.ceil(F.col("rows") / most)
    sizes = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select(*keys, blocks.alias("blocks"))
    return dealt(rows.join(sizes, list(keys)), id_column)


def dealt(rows: DataFrame, id_column: str) -> DataFrame:
    """Deals rows of groups of known numbers of ``blocks`` out, as ``in_blocks`` says."""
    placed = rows.withColumn("block", F.pmod(F.xxhash64(id_column), "blocks").cast("int"))
    paired = placed.select("*", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)).alias("other"))
    return paired.withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}).drop("blocks", "other")


def map_groups(rows: DataFrame, keys: Sequence[str], function: Callable[[pa.Table], list[tuple]], schema: str) -> DataFrame:
    """Calls ``function`` once for each group of equal integer ``keys``; it returns result rows of ``schema``.

    A row that is alone in its group has nothing to be compared with and is left out.

    Many small groups travel in one Arrow batch, and only the group at the end
    of a batch is held back until the next one.
    """
    names = list(keys)
    empty = rows.sparkSession.createDataFrame([], schema)
    kind = pa.schema([(f.name, {"bigint": pa.int64(), "int": pa.int32()}[f.dataType.simpleString()]) for f in empty.schema.fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            new = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, new]) if held is not None else new
            bounds = _bounds(table, names)
            yield from _results(table, bounds[:-1], function, kind)
            held = table.slice(bounds[-2]) if len(bounds) > 1 else None
        if held is not None:
            yield from _results(held, [0, held.num_rows], function, kind)

    return rows.repartition(*names).sortWithinPartitions(*names).mapInArrow(run, schema)


def _bounds(table: pa.Table, keys: Sequence[str]) -> list[int]:
    """Where groups start, and the end of the table."""
    changed = np.zeros(max(table.num_rows - 1, 0), dtype=bool)
    for key in keys:
        values = table.column(key).to_numpy()
        changed |= values[1:] != values[:-1]
    return [0, *(np.flatnonzero(changed) + 1).tolist(), table.num_rows] if table.num_rows else [0]


def _results(table: pa.Table, bounds: list[int], function: Callable, kind: pa.Schema) -> Iterator[pa.RecordBatch]:
    places = np.array(bounds)
    several = np.flatnonzero(np.diff(places) > 1)
    spans = zip(places[several].tolist(), places[several + 1].tolist(), strict=True)
    rows = [row for start, end in spans for row in function(table.slice(start, end - start))]
    if rows:
        columns = [pa.array(column, field.type) for column, field in zip(zip(*rows, strict=True), kind, strict=True)]
        yield pa.RecordBatch.from_arrays(columns, schema=kind)


def roots(size: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``size`` nodes, the smallest node that the edges connect it to."""
    root = np.arange(size)
    while len(left):
        lower = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, left, lower)
        np.minimum.at(new, right, lower)
        new = new[new]
        if (new == root).all():
            break
        root = new
    return root
