"""Merge landed price responses into the year-partitioned lake as they arrive.

A Structured Streaming query reads the landing folder; each micro-batch is
parsed and merged exactly like the batch job (insert-if-absent, so stored and
earlier-batch rows are never replaced).  Progress lives in the stream's
checkpoint; the per-year report is written per ``batch_id`` partition, so a
batch replayed after a failure rewrites its own records instead of adding new
ones.  A response that is delivered again adds nothing, since every day it holds
is in the lake by then; so no list of past responses is kept, and a batch costs
the same however long the stream has run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.schemas import BAR_PAYLOADS, COIN_CHARTS
from pricelens.sources import lake as LK
from pricelens.sources import payloads as P
from pricelens.sources.tablestore import read_or_empty

REPORT_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()),
                              T.StructField("rows_held", T.LongType()),
                              T.StructField("rows_added", T.LongType()),
                              T.StructField("batch_id", T.LongType())])

_FEEDS = {
    "coin": (COIN_CHARTS, lambda df: P.latest_per_key(
        P.market_chart_points(df), ["symbol", "price_date"], LK.COIN_VALUES)),
    "stock": (BAR_PAYLOADS, lambda df: P.latest_per_key(
        P.daily_bar_points(df), ["symbol", "price_date"], LK.STOCK_VALUES)),
}


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, kind: str,
                lake_path: str, state_path: str) -> None:
    """Merge one micro-batch of landed responses into the lake.

    Within the batch the latest fetch of a key wins (ties: larger payload_id).
    """
    incoming = _FEEDS[kind][1](batch)
    load_id = f"{state_path}/{batch_id}"
    touched = [r["year"] for r in LK.merge_into_lake(spark, incoming, lake_path, kind, load_id).collect()]
    # Counted in the lake by load, so that a batch replayed after a stop between
    # the merge and this report still reports the rows that it added at first.
    own = F.col("load_id") == load_id
    report = (LK.read_lake(spark, lake_path, kind, touched).groupBy("year")
              .agg(F.count_if(~own).alias("rows_held"), F.count_if(own).alias("rows_added")))
    # Each batch replaces only its own partition directory, so a replay
    # rewrites its records instead of adding more.
    report.write.mode("overwrite").parquet(f"{state_path}/report/batch_id={batch_id}")


def stream_to_lake(spark: SparkSession, landing: str, kind: str, lake_path: str,
                   checkpoint: str, max_files_per_trigger: int | None = None):
    """Start the stream over ``landing`` and process everything available, then stop.

    Uses ``trigger(availableNow=True)``: a scheduled run picks up every file
    landed since the last run, in batches, and resumes from ``checkpoint``.
    """
    schema = _FEEDS[kind][0]
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    source = reader.parquet(landing)
    state = checkpoint.rstrip("/") + "_state"
    query = (source.writeStream
             .foreachBatch(lambda df, bid: merge_batch(spark, df, bid, kind, lake_path, state))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def stream_report(spark: SparkSession, checkpoint: str) -> DataFrame:
    """Rows added and held per batch and year, as recorded by the stream."""
    return read_or_empty(spark, checkpoint.rstrip("/") + "_state/report", REPORT_SCHEMA)
