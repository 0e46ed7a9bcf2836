"""Load forecast pages into the forecast tables as they land.

Each micro-batch runs the batch page load with the micro-batch id: vintages not
newer than what earlier batches loaded are ``late``; tables are written per
batch partition, so a replayed batch rewrites its own rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators.forecast_loads import load_forecast_pages, read_stored
from pricelens.schemas import FORECAST_PAGES


def stream_forecast_pages(spark: SparkSession, landing: str, tables_root: str, checkpoint: str,
                          max_files_per_trigger: int | None = None):
    """Process every landed page file since the last run (``availableNow``), then stop."""
    reader = spark.readStream.schema(FORECAST_PAGES)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    query = (reader.parquet(landing).writeStream
             .foreachBatch(lambda df, bid: load_forecast_pages(spark, df, tables_root, bid))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def page_outcomes(spark: SparkSession, tables_root: str) -> DataFrame:
    """Outcome of every page processed so far."""
    return read_stored(spark, tables_root, "page_outcomes").drop("batch_id")
