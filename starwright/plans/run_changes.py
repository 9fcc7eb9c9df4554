"""Row-level changes between two published runs, for copies that follow the warehouse.

The log keeps every published state, so an older run stays readable after a newer
one. Rows of a table are matched by its key, which is unique and never null. A copy
of the older run becomes the newer one by applying the changes, without reading
the rows that stayed.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starwright.plans.schema import DIMENSIONS, FACTS, TABLES
from starwright.sources.tables import publish, published_state, read_published

DELETED, INSERTED, UPDATED = "deleted", "inserted", "updated"


def table_changes(old: DataFrame, new: DataFrame, key: str) -> DataFrame:
    """``change`` and the columns of each row that differs: its new values, or the old ones if it is deleted.

    Null equals null. Both tables have the same columns, in any order.
    """
    columns = old.columns
    before = old.select(F.col(key).alias("_old_key"), F.struct(*columns).alias("_old"))
    after = new.select(F.col(key).alias("_new_key"), F.struct(*columns).alias("_new"))
    change = (
        F.when(F.col("_new_key").isNull(), DELETED)
        .when(F.col("_old_key").isNull(), INSERTED)
        .when(~F.col("_old").eqNullSafe(F.col("_new")), UPDATED)
    )
    both = before.join(after, F.col("_old_key") == F.col("_new_key"), "full")
    changed = both.select(change.alias("_change"), F.coalesce("_new", "_old").alias("_row")).where("_change IS NOT NULL")
    return changed.select(F.col("_change").alias("change"), *[F.col("_row")[c].alias(c) for c in columns])


def apply_changes(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """``table`` after ``changes``. Applying them again changes nothing."""
    stay = table.join(changes.select(key), key, "left_anti")
    return stay.select(*table.columns).unionByName(changes.where(F.col("change") != DELETED).select(*table.columns))


def publish_changes(spark: SparkSession, root: str, old: int, new: int, target: str) -> dict[str, DataFrame]:
    """Publish under ``target`` what changed in each warehouse table between log entries ``old`` and ``new`` of ``root``."""
    changes = {
        t.name: table_changes(read_published(spark, root, t.name, old), read_published(spark, root, t.name, new), t.key)
        for t in DIMENSIONS + FACTS
    }
    return {name: spark.read.parquet(path) for name, path in publish(spark, changes, target).items()}


def follow(spark: SparkSession, root: str, changes: Mapping[str, DataFrame]) -> None:
    """Bring the copy of the older run under ``root`` up to date, all tables together or none."""
    copy = published_state(spark, root).number
    updated = {name: apply_changes(read_published(spark, root, name, copy), rows, TABLES[name].key) for name, rows in changes.items()}
    publish(spark, updated, root, after=copy)


def changed_keys(changes: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, row_key and change of every changed row."""
    parts = [rows.select(F.lit(name).alias("table_name"), F.col(TABLES[name].key).alias("row_key"), "change") for name, rows in changes.items()]
    return reduce(DataFrame.unionByName, parts)
