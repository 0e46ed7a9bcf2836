"""Append-only Parquet tables in the shared folder."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from pricelens.session import work_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (HDFS, object store or local)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame of ``schema`` if none exists yet."""
    if path_exists(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)


def append_rows(df: DataFrame, path: str) -> None:
    """Append ``df`` to the Parquet table at ``path`` (creating it).

    The write is one job: files become visible together at job commit, so a
    failed or retried task never leaves a partial batch behind.
    """
    df.write.mode("append").parquet(path)


def stage(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a fresh Parquet folder in the shared folder and read it back.

    Cuts the lineage (a lost executor re-reads the files instead of recomputing
    the plan) and lets several later steps share one computation; unlike an
    uncached ``checkpoint()`` the plan runs only once.
    """
    path = work_path(spark, f"stage-{name}")
    df.write.parquet(path)
    return spark.read.parquet(path)


@contextmanager
def temporary_stages(spark: SparkSession) -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """A ``stage`` for results that nothing reads after the block: its folders are removed then.

    Keeps a job that runs again and again, such as a stream's batch, from filling
    the shared folder.
    """
    root = work_path(spark, "temporary")

    def stage_here(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    try:
        yield stage_here
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(root)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
