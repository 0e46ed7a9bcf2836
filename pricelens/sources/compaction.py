"""Price lakes of many small files rewritten with one file for each year."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators.loading import KEYS


def year_files(spark: SparkSession, path: str) -> DataFrame:
    """Data files and rows of each year of a lake: year, n_files, n_rows.  Files without rows don't count."""
    rows = spark.read.parquet(path).select("year", F.col("_metadata.file_path").alias("file"))
    files = rows.groupBy("year", "file").agg(F.count(F.lit(1)).alias("n"))
    return files.groupBy("year").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n_rows"))


def compact_lake(spark: SparkSession, path: str, target: str) -> str:
    """The path of a lake with the same bars as ``path`` in one file a year, sorted by symbol and day.

    The lake itself is never changed: its compact version is written to the new folder
    ``target``, to which readers then move.  So a run that breaks off loses nothing, and
    readers of the old files aren't disturbed.  If every year has one file without
    repeated bars already, nothing is written and ``path`` itself is returned.

    A bar that is stored more than once is kept once; should its copies differ, the
    greatest by their values in column order.  One task writes a year, sorting on disk
    what doesn't fit in memory.  All files need the same layout.
    """
    lake = spark.read.parquet(path)
    keys = ["year", *KEYS]
    distinct = lake.groupBy(*keys).agg(F.lit(1)).groupBy("year").agg(F.count(F.lit(1)).alias("n_bars"))
    years = year_files(spark, path).join(distinct, "year")
    crowded = F.count_if((F.col("n_files") > 1) | (F.col("n_rows") > F.col("n_bars")))
    found = years.agg(F.count(F.lit(1)).alias("years"), crowded.alias("crowded")).first()
    if not found.crowded:
        return path
    values = [c for c in lake.columns if c not in keys]
    bars = lake.repartition(found.years, "year").groupBy(*keys).agg(F.max(F.struct(*values)).alias("v"))
    rows = bars.select(*(F.col(c) if c in keys else F.col(f"v.{c}") for c in lake.columns))
    rows.sortWithinPartitions(*keys).write.partitionBy("year").parquet(target)
    return target


def compaction_report(spark: SparkSession, before: str, after: str) -> DataFrame:
    """Files and rows of each year in a lake and in its compact version."""
    counts = lambda path, when: year_files(spark, path).select("year", F.col("n_files").alias(f"n_files_{when}"), F.col("n_rows").alias(f"n_rows_{when}"))
    joined = counts(before, "before").join(counts(after, "after"), "year")
    return joined.select("year", "n_files_before", "n_files_after", "n_rows_before", "n_rows_after")
