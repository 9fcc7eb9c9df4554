"""Near-duplicate vectors by an exact metric range join.

Unit vectors with cosine c are sqrt(2 - 2c) apart, so a cosine threshold is a
distance. Labels with many vectors get pivots, and each vector belongs to the
cell of its nearest pivot. Two vectors within the distance may lie in
different cells. By the triangle inequality the second one's pivot is then hardly
farther from the first than its own; for unit vectors this sharpens to the
distance from the plane between both pivots. So of two cells only the vectors
near that plane are compared.

Vectors are packed into blocks, cell by cell. Each task reads its pairs of blocks
from where they are stored, so no vector is copied for the cells it is
compared with, and the space needed grows with the number of vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starwright.llm.components import connected
from starwright.llm.groups import roots
from starwright.llm.storage import removed, run_folder, stored

# Vectors that a cell should hold, and the most pivots of all labels together;
# beyond that cells grow.
CELL_ROWS = 2048
MOST_PIVOTS = 1024
# The most vectors and bytes of a block, and the vectors that are compared at once.
BLOCK_ROWS = 8192
BLOCK_BYTES = 8 << 20
CHUNK_ROWS = 2048
# Blocks that a task holds in memory, and the most groups of fewer blocks.
GROUP_BLOCKS = 32
GROUPS = 16
# Slack for rounding, in units of distance.
ROUNDING = 1e-9


def unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    # Scaled first, so that squares of very small or large components stay in range.
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of a list column of one common length."""
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return array.flatten().to_numpy(zero_copy_only=False).reshape(len(array), -1)


def _cell_column(label: Column, vector: Column, pivots: dict[tuple[int, int], np.ndarray]) -> Column:
    """The number of each vector's nearest pivot; 0 for labels without pivots."""

    def assign(labels: pa.Array, vectors: pa.Array) -> pa.Array:
        found = np.zeros(len(labels), dtype=np.int32)
        sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
        kinds = labels.to_numpy(zero_copy_only=False)
        for (kind, size), points in pivots.items():
            at = np.flatnonzero((kinds == kind) & (sizes == size))
            if len(at):
                found[at] = (unit(matrix(vectors.take(pa.array(at)))) @ points.T).argmax(axis=1)
        return pa.array(found)

    return F.arrow_udf(assign, "int")(label, vector)


BLOCK = "length int, first_label bigint, last_label bigint, ids binary, copies binary, labels binary, cells binary, vectors binary"


def _packed(rows: DataFrame, most: int) -> DataFrame:
    """Blocks of at most ``most`` vectors of one length, from rows in the order of label and cell."""

    def block(table: pa.Table) -> tuple:
        ids, copies, labels, cells = (table.column(c).to_numpy().astype(np.int64) for c in ("id", "copies", "label", "cell"))
        vectors = matrix(table.column("vector")).astype(np.float64)
        whole = [a.tobytes() for a in (ids, copies, labels, cells)]
        small = vectors.astype(np.float32)
        # Half the space, if nothing is lost by it.
        kept = small if (small == vectors).all() else vectors
        return (vectors.shape[1], int(labels[0]), int(labels[-1]), *whole, kept.tobytes())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            held = pa.concat_tables([held, table]) if held is not None else table
            while held.num_rows:
                lengths = held.column("length").to_numpy()
                size = min(most, max(1, BLOCK_BYTES // (8 * int(lengths[0]))))
                other = np.flatnonzero(lengths[:size] != lengths[0])
                if not len(other) and held.num_rows < size:
                    break
                end = int(other[0]) if len(other) else size
                yield _batch([block(held.slice(0, end))])
                held = held.slice(end)
        if held is not None and held.num_rows:
            yield _batch([block(held)])

    def _batch(found: list[tuple]) -> pa.RecordBatch:
        names = [field.split()[0] for field in BLOCK.split(", ")]
        kinds = [pa.int32(), pa.int64(), pa.int64(), *[pa.binary()] * 5]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*found, strict=True), kinds, strict=True)], names=names)

    return rows.mapInArrow(pack, BLOCK).withColumn("number", F.monotonically_increasing_id())


class _Block:
    """A block's vectors, and where each of its labels and cells begins and ends."""

    def __init__(self, row: dict, suffix: str = ""):
        whole = lambda name: np.frombuffer(row[name + suffix], dtype=np.int64)
        self.length = row["length"]
        self.ids, self.copies, labels, cells = (whole(name) for name in ("ids", "copies", "labels", "cells"))
        data = row["vectors" + suffix]
        wide = len(data) == 8 * self.length * len(self.ids)
        self.vectors = unit(np.frombuffer(data, dtype=np.float64 if wide else np.float32).reshape(len(self.ids), self.length))
        starts = [0, *(np.flatnonzero((np.diff(labels) != 0) | (np.diff(cells) != 0)) + 1).tolist()]
        self.runs: dict[int, list[tuple[int, int, int]]] = {}
        for start, end in zip(starts, [*starts[1:], len(labels)], strict=True):
            self.runs.setdefault(int(labels[start]), []).append((int(cells[start]), start, end))


def _near(block: _Block, run: tuple[int, int, int], other: int, points: np.ndarray | None, reach: float) -> np.ndarray:
    """Places of a run's vectors that may have neighbours in the cell ``other``."""
    cell, start, end = run
    places = np.arange(start, end)
    if cell == other or points is None:
        return places
    across = points[cell] - points[other]
    return places[block.vectors[start:end] @ across <= reach * np.linalg.norm(across) + ROUNDING]


def _compare(a: _Block, b: _Block | None, pivots: dict[tuple[int, int], np.ndarray], least: float, reach: float) -> list[tuple]:
    """(id, links, root) of the vectors with links between two blocks, or inside the first if there is no second."""
    right, shift = (a, 0) if b is None else (b, len(a.ids))
    ids = a.ids if b is None else np.concatenate([a.ids, b.ids])
    links, edges = np.zeros(len(ids), dtype=np.int64), []

    def compare(left_places: np.ndarray, right_places: np.ndarray, same: bool) -> None:
        linked = a.vectors[left_places] @ right.vectors[right_places].T >= least
        if same:
            np.fill_diagonal(linked, False)
        i, j = np.nonzero(linked)
        if not len(i):
            return
        np.add.at(links, left_places[i], right.copies[right_places[j]])
        if not same:
            np.add.at(links, right_places[j] + shift, a.copies[left_places[i]])
        # One edge per vector says as much about components as all links do.
        nodes = np.concatenate([left_places, right_places + shift])
        root = roots(len(nodes), i, j + len(left_places))
        edges.append((nodes, nodes[root]))

    for label, runs in a.runs.items():
        points = pivots.get((label, a.length))
        for place, run in enumerate(runs):
            for other_place, other in enumerate(right.runs.get(label, [])):
                if b is None and other_place < place:
                    continue
                same = b is None and other_place == place
                first, second = _near(a, run, other[0], points, reach), _near(right, other, run[0], points, reach)
                for i in range(0, len(first), CHUNK_ROWS):
                    for j in range(i if same else 0, len(second), CHUNK_ROWS):
                        compare(first[i : i + CHUNK_ROWS], second[j : j + CHUNK_ROWS], same and i == j)
    if not edges:
        return []
    order = np.argsort(ids, kind="stable")
    place = np.argsort(order, kind="stable")
    left, to = (np.concatenate(side) for side in zip(*edges, strict=True))
    root = ids[order[roots(len(ids), place[left], place[to])[place]]]
    touched = links > 0
    return list(zip(ids[touched].tolist(), links[touched].tolist(), root[touched].tolist(), strict=True))


def _linked(blocks: DataFrame, pivots: dict[tuple[int, int], np.ndarray], least: float, reach: float) -> DataFrame:
    """``_compare`` of all pairs of blocks that share a label."""
    number = blocks.count()
    groups = blocks.coalesce(max(1, min(number, GROUPS), math.ceil(number / GROUP_BLOCKS)))
    others = groups.select(*[F.col(c).alias(f"{c}_2") for c in groups.columns])
    shared = (F.col("length") == F.col("length_2")) & (F.col("first_label") <= F.col("last_label_2")) & (F.col("first_label_2") <= F.col("last_label"))
    pairs = groups.join(others.hint("shuffle_replicate_nl"), shared & (F.col("number") <= F.col("number_2")))
    used = ["ids", "copies", "labels", "cells", "vectors"]
    # A block paired with itself needs its content once.
    second = [F.when(F.col("number") != F.col("number_2"), F.col(f"{c}_2")).alias(f"{c}_2") for c in used]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1).to_pylist()[0]
                found = _compare(_Block(row), _Block(row, "_2") if row["ids_2"] is not None else None, pivots, least, reach)
                if found:
                    columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                    yield pa.RecordBatch.from_arrays(columns, names=["id", "links", "root"])

    return pairs.select("length", *used, *second).mapInArrow(run, "id bigint, links bigint, root bigint")


def _pivots(rows: DataFrame, cell_rows: int, most: int) -> dict[tuple[int, int], np.ndarray]:
    """Unit pivots of each large (label, length), a bounded sample by hash."""
    everything = rows.count()
    size = max(cell_rows, math.ceil(2 * everything / most))
    large = rows.groupBy("label", "length").count().filter(F.col("count") > size)
    wanted = large.select("label", "length", (F.ceil(F.col("count") / size) / F.col("count")).alias("share"))
    chance = F.pmod(F.xxhash64(F.col("id"), F.lit("pivot")), F.lit(1 << 40)) / float(1 << 40)
    # At most ``most`` rows on average, whatever the input's size.
    sample = rows.join(F.broadcast(wanted), ["label", "length"]).filter(chance < F.col("share")).select("label", "length", "vector")
    found: dict[tuple[int, int], list] = {}
    for row in sample.limit(2 * most).collect():
        found.setdefault((row.label, row.length), []).append(row.vector)
    return {key: unit(np.array(vectors)) for key, vectors in found.items()}


def link_vectors(
    vectors: DataFrame,
    least_cosine: float = 0.98,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    cell_rows: int = CELL_ROWS,
    most_pivots: int = MOST_PIVOTS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """(id, n_links, component_id, kept) of each vector; other columns are left out.

    Vectors link when their labels are equal and their cosine is at least
    ``least_cosine``. n_links counts a vector's direct links, component_id is the
    smallest id that links reach, and kept marks the vectors of that id. Null
    labels, null, empty or zero vectors and vectors with a null or non-finite
    component link with nothing; neither do vectors of different length. Ids are
    integers; rows that repeat an id with one vector count as copies of each other.
    Rows without an id link with nothing and are kept.
    """
    spark = vectors.sparkSession
    folder = run_folder(spark, "metric-join")
    vector = F.col(vector_column)
    usable = (
        F.col(id_column).isNotNull()
        & F.col(label_column).isNotNull()
        & (F.size(vector) > 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        & F.exists(vector, lambda x: x != 0)
    )
    # Equal vectors are compared once, as one row with a number of copies.
    same = F.when(F.coalesce(usable, F.lit(False)), F.unhex(F.sha2(F.to_json(F.struct(F.col(label_column), vector)), 256)))
    rows = vectors.select(F.col(id_column).alias("id"), F.col(label_column).alias("label"), vector.alias("vector"), same.alias("same"))
    different = stored(
        rows.filter("same is not null").groupBy("same").agg(
            F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"), F.first("vector").alias("vector")
        ).withColumn("length", F.size("vector")),
        f"{folder}/different",
    )
    reach = math.sqrt(2 - 2 * least_cosine)
    pivots = _pivots(different, cell_rows, most_pivots)
    order = ["length", "label", "cell", "id"]
    placed = different.select("id", "copies", "label", "length", "vector", _cell_column(F.col("label"), F.col("vector"), pivots).alias("cell"))
    blocks = stored(_packed(placed.repartitionByRange(*order).sortWithinPartitions(*order), block_rows), f"{folder}/blocks")
    found = stored(_linked(blocks, pivots, least_cosine, reach), f"{folder}/found")
    removed(spark, f"{folder}/blocks")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    components = connected(found.select(F.col("id").alias("a"), F.col("root").alias("b")), f"{folder}/components")
    summary = (
        different.select("same", "id", "copies")
        .join(links, "id", "left")
        .join(components.withColumnRenamed("node", "id"), "id", "left")
        .select("same", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id"))
    )
    result = rows.select("id", "same").join(summary, "same", "left")
    return result.select(
        F.col("id").alias(id_column),
        F.coalesce("n_links", F.lit(0).cast("bigint")).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    ).withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
