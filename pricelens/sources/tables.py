"""Read the stored and landed tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of ``data_dir`` (``<name>.parquet``), typed by its declared schema.

    Projections and filters applied later reach the Parquet scan, so only the
    columns a job uses are read.
    """
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
