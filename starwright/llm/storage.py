"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starwright.session import checkpoint_dir, new_run_id


def run_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder for one run's tables, on storage that all executors share."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{new_run_id()}"


def stored(df: DataFrame, path: str, partition_by: str | None = None) -> DataFrame:
    """Writes a table and reads it back, which cuts its lineage and tells Spark its size."""
    writer = df.write.partitionBy(partition_by) if partition_by else df.write
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def removed(spark: SparkSession, path: str) -> None:
    """Deletes a folder that ``stored`` made in this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
