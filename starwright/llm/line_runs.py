"""Removes lines that many documents share, with levelled sorted runs of line keys.

Documents come in batches. What is known of earlier batches lies in runs: tables
of (key, documents), sorted by key. A new batch counts the documents of its own
keys, leaves out those that the runs know to be common already, and adds the
rest as a run of the lowest level. When a level is full its runs are merged into
one of the next level, so the number of runs stays logarithmic and each key is
rewritten once a level. A key is a 128-bit digest of the normalised line.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.llm.storage import removed, run_folder, stored
from starwright.llm.texts import per_text

BLANKS = b" \t\n\v\f\r"
DIGEST_BYTES = 16
RUN_SCHEMA = "key binary, docs bigint"


def line_key(line: bytes) -> bytes:
    """Digest of a line without blanks at its ends and with A to Z in lower case; empty for a blank line."""
    bare = line.strip(BLANKS).lower()
    return hashlib.blake2b(bare, digest_size=DIGEST_BYTES).digest() if bare else b""


def _keys(texts: list[bytes]) -> pa.Array:
    return pa.array([list({key for line in set(t.split(b"\n")) if (key := line_key(line))}) for t in texts], pa.list_(pa.binary()))


def line_keys(text: Column) -> Column:
    """The distinct keys of a text's lines; blank lines have none."""
    return per_text(lambda: _keys, "array<binary>")(text)


def without_lines(texts: pa.Array, dropped: pa.Array, most_dropped: float) -> pa.Array:
    """(text, n_lines, n_dropped) of texts less the lines whose key is in ``dropped``; null texts count as empty."""
    rows = []
    for text, keys in zip(texts.cast(pa.large_binary()).to_pylist(), dropped.to_pylist(), strict=True):
        lines = (text or b"").split(b"\n")
        gone = set(keys or ())
        kept = [line for line in lines if line_key(line) not in gone] if gone else lines
        if len(lines) - len(kept) > most_dropped * len(lines):
            kept = lines
        rows.append((b"\n".join(kept).decode(), len(lines), len(lines) - len(kept)))
    names = {"text": pa.string(), "n_lines": pa.int64(), "n_dropped": pa.int64()}
    columns = list(zip(*rows, strict=True)) or [[]] * 3
    return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, names.values(), strict=True)], names=list(names))


class LineRuns:
    """The runs of one corpus, under a folder that all executors share."""

    def __init__(self, spark: SparkSession, folder: str, least_docs: int = 10, runs_a_level: int = 3):
        self.spark, self.folder, self.least, self.full = spark, folder, least_docs, runs_a_level
        self.levels: list[list[str]] = [[]]
        self.made = 0

    def _read(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(RUN_SCHEMA).parquet(*paths) if paths else self.spark.createDataFrame([], RUN_SCHEMA)

    def _write(self, run: DataFrame, level: int) -> None:
        self.made += 1
        path = f"{self.folder}/level={level}/run={self.made}"
        run.sortWithinPartitions("key").write.parquet(path)
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(path)

    def common(self) -> DataFrame:
        """Keys that a single run already knows from enough documents."""
        return self._read([p for level in self.levels for p in level]).filter(F.col("docs") >= self.least).select("key")

    def add(self, keys: DataFrame) -> None:
        """Adds a batch, given as one row for each document and key."""
        new = keys.groupBy("key").agg(F.count(F.lit(1)).alias("docs"))
        self._write(new.join(self.common(), "key", "left_anti") if self.made else new, 0)
        level = 0
        while len(self.levels[level]) >= self.full:
            self.compact(level)
            level += 1

    def compact(self, level: int) -> None:
        """Merges the runs of a level into one run of the next."""
        old = self.levels[level]
        self._write(self._read(old).groupBy("key").agg(F.sum("docs").alias("docs")), level + 1)
        self.levels[level] = []
        for path in old:
            removed(self.spark, path)

    def all_common(self) -> DataFrame:
        """All keys that enough documents hold, over all batches."""
        runs = self._read([p for level in self.levels for p in level])
        return runs.groupBy("key").agg(F.sum("docs").alias("docs")).filter(F.col("docs") >= self.least).select("key")


def _counted_keys(lines: DataFrame) -> DataFrame:
    """One row for each key and group, and for each key and document without a group."""
    keys = lines.select("group", F.explode("keys").alias("key"))
    return keys.filter("group is null").union(keys.filter("group is not null").distinct()).select("key")


def drop_common_lines(
    docs: DataFrame,
    least_docs: int = 10,
    most_dropped: float = 1.0,
    batches: int = 4,
    text_column: str = "text",
    id_column: str = "doc_id",
    groups: DataFrame | None = None,
) -> DataFrame:
    """The documents without the lines whose key stands in ``least_docs`` documents or more.

    Rows keep all their columns; ``n_lines`` (before dropping) and ``n_dropped``
    are added and replace input columns of these names. Every row counts as a
    document; rows that repeat an id lose the same lines. Blank lines are never
    dropped. Null texts become empty ones, of a single line. A document that
    would lose more than the share ``most_dropped`` of its lines keeps them all:
    below 1 this leaves copies of whole documents to a near-duplicate search.
    ``groups`` has the integer ``group`` of ids, each listed once: a line counts once
    for all documents of a group. Documents without a group count for themselves.
    """
    spark = docs.sparkSession
    folder = run_folder(spark, "line-runs")
    lines = docs.select(F.col(id_column).alias("id"), line_keys(F.col(text_column)).alias("keys"))
    if groups is not None:
        lines = lines.join(groups.select(F.col(id_column).alias("id"), "group"), "id", "left")
    # A group's documents must meet in one batch.
    owner = F.xxhash64("id") if groups is None else F.when(F.col("group").isNull(), F.xxhash64("id")).otherwise(F.xxhash64("group"))
    lines = stored(lines.withColumn("batch", F.pmod(owner, F.lit(batches)).cast("int")), f"{folder}/lines", "batch")
    runs = LineRuns(spark, f"{folder}/runs", least_docs)
    for number in range(batches):
        here = lines.filter(F.col("batch") == number)
        runs.add(here.select(F.explode("keys").alias("key")) if groups is None else _counted_keys(here))
    common = stored(runs.all_common(), f"{folder}/common")
    dropped = (
        lines.select("id", F.explode("keys").alias("key")).join(common, "key").groupBy("id").agg(F.collect_set("key").alias("_line_keys"))
    ).withColumnRenamed("id", "_line_id")
    kept = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    joined = docs.select(*kept).join(dropped, F.col(id_column).eqNullSafe(F.col("_line_id")), "left")

    def clean(texts: pa.Array, keys: pa.Array) -> pa.Array:
        return without_lines(texts, keys, most_dropped)

    cleaned = F.arrow_udf(clean, "struct<text: string, n_lines: bigint, n_dropped: bigint>")
    found = joined.select(*[c for c in kept if c != text_column], cleaned(F.col(text_column), F.col("_line_keys")).alias("_line_found"))
    columns = [F.col("_line_found.text").alias(c) if c == text_column else F.col(c) for c in kept]
    return found.select(*columns, "_line_found.n_lines", "_line_found.n_dropped")
