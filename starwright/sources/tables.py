"""Reading source tables and publishing warehouse tables as Parquet.

Publishing writes every table of a run into its own new folder and only then
commits them together, as the next entry of a numbered log. An entry is a file that
appears whole or not at all and never replaces another one, so of two jobs only one
gets a number. A job whose tables build on a certain state takes the number
right after it or fails; others take the next free one. Readers resolve a table
through the log, so they never see a half-written run, and a failed or stopped
run leaves the previously published tables readable and unchanged.
"""

from __future__ import annotations

import json
import re
import threading
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone
from functools import partial, reduce

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.session import new_run_id, run_together

MANIFEST = "_manifest"
LOG_ENTRY = "number bigint, run_id string, table_name string, path string, mode string, rows bigint, largest_key bigint"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


class OutdatedLoadError(RuntimeError):
    """Something was published since the state that a job builds on; the job published nothing."""


@dataclass(frozen=True)
class Published:
    """A published state: the number of its last log entry, and the folders that make up each table.

    ``sizes`` holds the row count and largest key of the tables for which the log has both.
    """

    number: int
    paths: dict[str, list[str]]
    sizes: dict[str, tuple[int, int]] = field(default_factory=dict)


def table_sizes(tables: Mapping[str, DataFrame], keys: Mapping[str, str]) -> dict[str, tuple[int, int]]:
    """(row count, largest key) of every table, in a single job; 0 without any key."""
    if not tables:
        return {}
    parts = [
        df.agg(F.count(F.lit(1)).alias("n"), F.max(keys[name]).cast("bigint").alias("k")).select(F.lit(name).alias("t"), "n", "k")
        for name, df in tables.items()
    ]
    return {r["t"]: (int(r["n"]), int(r["k"] or 0)) for r in reduce(DataFrame.unionByName, parts).collect()}  # one row per table


def _last_number(spark: SparkSession, folder: str) -> int:
    """The highest number in the log, 0 without entries."""
    place = spark._jvm.org.apache.hadoop.fs.Path(folder)
    files = place.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [f.getPath().getName() for f in files.listStatus(place)] if files.exists(place) else []
    return max((int(name[:-5]) for name in names if re.fullmatch(r"\d+\.json", name)), default=0)


# Local disks check for an existing target just before renaming, so threads take turns.
_turn = threading.Lock()


def _add_entry(spark: SparkSession, folder: str, number: int, run_id: str, text: str) -> bool:
    """Writes log entry ``number`` unless there is one."""
    fs, conf = spark._jvm.org.apache.hadoop.fs, spark._jsc.hadoopConfiguration()
    draft, entry = fs.Path(f"{folder}/.{run_id}-{number}"), fs.Path(f"{folder}/{number:020d}.json")
    files = draft.getFileSystem(conf)
    out = files.create(draft)
    out.write(text.encode())
    out.close()
    never_replace = spark._sc._gateway.new_array(getattr(fs, "Options$Rename"), 0)
    try:
        with _turn:
            fs.FileContext.getFileContext(files.getUri(), conf).rename(draft, entry, never_replace)
    except Py4JJavaError as error:
        files.delete(draft, False)
        if "FileAlreadyExists" in error.java_exception.getClass().getName():
            return False
        raise
    return True


def _commit(
    spark: SparkSession,
    root: str,
    run_id: str,
    paths: Mapping[str, str],
    mode: str | Mapping[str, str],
    after: int | None = None,
    keys: Mapping[str, str] | None = None,
) -> None:
    """Adds a run to the log: right after entry ``after``, or else at its end."""
    keys = keys or {}
    sizes = table_sizes({name: spark.read.parquet(path) for name, path in paths.items() if name in keys}, keys)
    known = {name: {"rows": rows, "largest_key": largest} for name, (rows, largest) in sizes.items()}
    folder = f"{root.rstrip('/')}/{MANIFEST}"
    now = datetime.now(timezone.utc).isoformat()
    modes = dict.fromkeys(paths, mode) if isinstance(mode, str) else mode
    number = _last_number(spark, folder) + 1 if after is None else after + 1
    while True:
        rows = [
            {"number": number, "run_id": run_id, "table_name": n, "path": p, "mode": modes[n], "published_at": now, **known.get(n, {})}
            for n, p in paths.items()
        ]
        if _add_entry(spark, folder, number, run_id, "".join(json.dumps(row) + "\n" for row in rows)):
            return
        if after is not None:
            raise OutdatedLoadError(f"the tables under {root} have changed since this load began")
        number += 1


def publish(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    run_id: str | None = None,
    mode: str | Mapping[str, str] = "replace",
    after: int | None = None,
    keys: Mapping[str, str] | None = None,
) -> dict[str, str]:
    """Write ``tables`` under ``root`` as one run and commit them together.

    With ``mode='replace'`` each table's new folder replaces its current
    content; with ``mode='append'`` it is added to it; a mapping gives each
    table's mode. With ``after``, the
    number of a published state, this raises ``OutdatedLoadError`` and publishes
    nothing if anything was committed since, even while the tables were written.
    The log also keeps the row count and largest key of the tables whose key ``keys`` names.
    """
    run_id = run_id or new_run_id()
    root = root.rstrip("/")
    paths = {name: f"{root}/{name}/run={run_id}" for name in tables}
    run_together({name: partial(df.write.mode("errorifexists").parquet, paths[name]) for name, df in tables.items()})
    _commit(spark, root, run_id, paths, mode, after, keys)
    return paths


def register(
    spark: SparkSession, root: str, paths: Mapping[str, str], run_id: str | None = None, keys: Mapping[str, str] | None = None
) -> None:
    """Make existing Parquet folders the current content of tables under ``root``, without copying."""
    _commit(spark, root, run_id or new_run_id(), paths, "replace", keys=keys)


def published_state(spark: SparkSession, root: str, number: int | None = None) -> Published:
    """Each table's latest replacing run and every run appended after it: now, or as of log entry ``number``."""
    entries = spark.read.schema(LOG_ENTRY).option("recursiveFileLookup", "true").json(f"{root.rstrip('/')}/{MANIFEST}").collect()
    if number is not None:
        entries = [e for e in entries if (e.number or 0) <= number]
    out: dict[str, list[str]] = {}
    sizes: dict[str, tuple[int, int] | None] = {}
    # Entries without a number are from before the log had numbers.
    for entry in sorted(entries, key=lambda e: (e.number or 0, e.run_id, e.table_name)):
        name, size = entry.table_name, None if entry.rows is None else (entry.rows, entry.largest_key)
        if entry.mode == "replace" or name not in out:
            out[name], sizes[name] = [entry.path], size
        else:
            out[name].append(entry.path)
            before = sizes[name]
            sizes[name] = (before[0] + size[0], max(before[1], size[1])) if before and size else None
    return Published(max((e.number or 0 for e in entries), default=0), out, {name: size for name, size in sizes.items() if size})


def run_sizes(spark: SparkSession, root: str, number: int) -> dict[str, tuple[int, int]]:
    """Row count and largest key of what log entry ``number`` published."""
    entry = spark.read.schema(LOG_ENTRY).json(f"{root.rstrip('/')}/{MANIFEST}/{number:020d}.json").where("rows IS NOT NULL")
    return {row.table_name: (row.rows, row.largest_key) for row in entry.collect()}  # one row per table


def current_paths(spark: SparkSession, root: str) -> dict[str, list[str]]:
    """Folders making up each table now."""
    return published_state(spark, root).paths


def is_published(spark: SparkSession, root: str, name: str) -> bool:
    """Whether anything was published under ``root`` as table ``name``."""
    return _last_number(spark, f"{root.rstrip('/')}/{MANIFEST}") > 0 and name in current_paths(spark, root)


def published_paths(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each table's latest replacing run (tables without appended runs)."""
    return {name: paths[-1] for name, paths in current_paths(spark, root).items()}


def read_published(spark: SparkSession, root: str, name: str, number: int | None = None) -> DataFrame:
    """Content of table ``name`` published under ``root``: now, or as of log entry ``number``."""
    paths = published_state(spark, root, number).paths
    if name not in paths:
        raise KeyError(f"table {name} has not been published under {root}")
    return spark.read.parquet(*paths[name])


def clustered_write(df: DataFrame, path: str, lookup_columns: Sequence[Sequence[str]], mode: str = "errorifexists") -> None:
    """Write ``df`` so that equal and neighbouring lookup values share files and row groups.

    Files are range-partitioned on the first column set, so each file covers a
    narrow range of it and file-level statistics skip files. Rows inside a file
    are sorted by the second column set when there is one, then by the first, so
    the statistics of row groups and pages skip most of a file for lookups on the
    second set, and equal values of the first lie together within one of the second.
    The table's first column, its key, splits a value that holds many rows over several files.
    """
    first = [F.col(c).asc_nulls_last() for c in (*lookup_columns[0], df.columns[0])]
    within = [F.col(c).asc_nulls_last() for columns in (*lookup_columns[1:2], lookup_columns[0]) for c in columns]
    df.repartitionByRange(*first).sortWithinPartitions(*within).write.mode(mode).parquet(path)
