"""Session settings the jobs rely on, and the shared folders they write to."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from datetime import datetime, timezone
from typing import TypeVar

from pyspark.sql import SparkSession

Result = TypeVar("Result")

# Settings every job expects: adaptive execution re-plans joins and shuffle
# sizes from runtime statistics and splits skewed join partitions. On a large
# cluster also set spark.sql.shuffle.partitions high (tens of thousands):
# adaptive execution coalesces partitions down to the advisory size, so the
# same jobs fit small inputs too.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.session.timeZone": "UTC",
}


def build_session(master: str | None = None, app_name: str = "starwright", conf: dict | None = None) -> SparkSession:
    """Create or get a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the cluster in ``spark.checkpoint.dir``.

    Raises when neither the context nor the configuration names one: a
    machine-local temporary folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_dir(spark: SparkSession) -> str:
    """The session's table location, ``spark.sql.warehouse.dir``."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def new_run_id() -> str:
    """A sortable, unique name for one run's output folder."""
    return datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%fZ") + "-" + uuid.uuid4().hex[:8]


# Folders written since the surrounding ``temporary_files`` began; None outside of one.
_temporary: ContextVar[list[tuple[SparkSession, str]] | None] = ContextVar("temporary_folders", default=None)


def intermediate_path(spark: SparkSession, lasting: bool = False) -> str:
    """A new folder for an intermediate table, deleted with ``temporary_files`` unless it is ``lasting``."""
    path = f"{checkpoint_dir(spark)}/starwright/{new_run_id()}"
    made = _temporary.get()
    if made is not None and not lasting:
        made.append((spark, path))
    return path


@contextmanager
def temporary_files() -> Iterator[None]:
    """Delete the intermediate tables that were written inside, when it ends or fails.

    For jobs whose results are published, so that nothing reads these tables later.
    Use it in a ``with`` statement or as a decorator.
    """
    made: list[tuple[SparkSession, str]] = []
    outer = _temporary.set(made)
    try:
        yield
    finally:
        _temporary.reset(outer)
        for spark, path in made:
            folder = spark._jvm.org.apache.hadoop.fs.Path(path)
            folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def run_together(calls: Mapping[str, Callable[[], Result]], workers: int = 4) -> dict[str, Result]:
    """Results of independent calls whose Spark jobs overlap, so that small stages fill the cluster."""
    with ThreadPoolExecutor(max_workers=workers) as pool:
        running = {name: pool.submit(copy_context().run, call) for name, call in calls.items()}
        return {name: call.result() for name, call in running.items()}
