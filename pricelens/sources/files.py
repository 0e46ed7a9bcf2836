"""Forecast CSV files read straight from storage.

Files are read whole, one row per file, so they spread over tasks file by file and are
parsed where they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_forecast_csv_files(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Forecast CSV files under ``path`` as landed-file rows for one symbol.

    Gives ``file_id`` (a hash of the path), ``symbol``, ``file_name``,
    ``landed_at`` (file modification time) and ``content``, the input of
    :func:`pricelens.operators.forecast_loads.forecast_file_lines`.
    """
    raw = spark.read.text(path, wholetext=True)
    return raw.select(
        F.xxhash64(F.col("_metadata.file_path")).alias("file_id"),
        F.lit(symbol).alias("symbol"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("content"))


def read_forecast_folder(spark: SparkSession, path: str) -> DataFrame:
    """Forecast CSV files whose folders name them, as landed-file rows.

    Files lie in ``file_id=<number>/symbol=<symbol>/landed_us=<microseconds since 1970>``
    under ``path``.  Gives file_id, symbol, landed_at and content.
    """
    raw = spark.read.schema("value string, file_id long, symbol string, landed_us long").text(path, wholetext=True)
    return raw.select("file_id", "symbol", F.timestamp_micros("landed_us").alias("landed_at"), F.col("value").alias("content"))
