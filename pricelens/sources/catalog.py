"""Named result tables that later reports read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_result(spark: SparkSession, df: DataFrame, name: str, path: str) -> DataFrame:
    """Replace the named table ``name`` with ``df``, stored as Parquet at ``path``.

    The table is registered in the session catalog over the shared folder, so
    later reports can read it with ``spark.table(name)``.  Returns the table.
    """
    df.write.mode("overwrite").format("parquet").option("path", path).saveAsTable(name)
    return spark.table(name)
