"""The scheduled daily load as one entry point.

For a watchlist: work out backfill ranges and fetch windows, parse both price
feeds, merge them into the coin and stock lakes, and report rows held and
added per lake and year.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import calendar as C
from pricelens.operators import loading as L
from pricelens.plans.ingest import FETCH_TODAY, STOCK_AS_OF, STOCK_FIRST_DAY
from pricelens.sources import lake as LK
from pricelens.sources import payloads as P


def run_daily_load(spark: SparkSession, watchlists: DataFrame, coin_charts: DataFrame,
                   bar_payloads: DataFrame, coin_lake: str, stock_lake: str, out_dir: str,
                   watchlist: str = "core", as_of: datetime = STOCK_AS_OF,
                   today: date = FETCH_TODAY) -> DataFrame:
    """Run one daily load; writes the plan tables under ``out_dir`` and returns the
    per-lake, per-year merge report."""
    tickers = C.watchlist_tickers(watchlists, watchlist)
    stock_lake_rows = LK.read_lake(spark, stock_lake, "stock")
    end_date = as_of.astimezone(ZoneInfo("America/New_York")).date() + timedelta(days=1)
    L.backfill_ranges(tickers, stock_lake_rows, end_date, STOCK_FIRST_DAY) \
        .write.mode("overwrite").parquet(f"{out_dir}/stock_backfill_ranges")
    coin_lake_rows = LK.read_lake(spark, coin_lake, "coin")
    chart_coins = coin_charts.select(P.coin_symbol(F.col("coin_id")).alias("symbol")).filter("symbol != ''")
    L.coin_fetch_days(coin_lake_rows, chart_coins, today) \
        .write.mode("overwrite").parquet(f"{out_dir}/coin_fetch_days")

    load_id = f"daily-{uuid.uuid4().hex[:8]}"
    coins = P.latest_per_key(P.market_chart_points(coin_charts), ["symbol", "price_date"], LK.COIN_VALUES)
    # Payload symbols carry stray spaces, so the watchlist filter runs on the
    # parsed (trimmed) bars.
    bars = P.latest_per_key(P.daily_bar_points(bar_payloads), ["symbol", "price_date"], LK.STOCK_VALUES)
    bars = bars.join(F.broadcast(tickers), "symbol", "left_semi")
    coin_report = LK.merge_into_lake(spark, coins, coin_lake, "coin", load_id)
    stock_report = LK.merge_into_lake(spark, bars, stock_lake, "stock", load_id)
    report = (coin_report.select(F.lit("coin").alias("lake"), "*")
              .unionByName(stock_report.select(F.lit("stock").alias("lake"), "*"))
              .withColumn("rows_total", F.col("rows_held") + F.col("rows_added")))
    report.write.mode("overwrite").parquet(f"{out_dir}/load_report")
    return spark.read.parquet(f"{out_dir}/load_report")
