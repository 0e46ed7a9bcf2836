"""Explicit schemas of the stored and landed tables (no inference)."""

from __future__ import annotations

from pyspark.sql import types as T

COIN_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open_price_usd", T.DecimalType(28, 18)),
    T.StructField("total_volume_usd", T.DecimalType(38, 18)),
    T.StructField("market_cap_usd", T.DecimalType(38, 18)),
    T.StructField("loaded_at", T.TimestampType()),
])

STOCK_HISTORY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("price_date", T.DateType()),
    T.StructField("open_price_usd", T.DecimalType(20, 2)),
    T.StructField("high_price_usd", T.DecimalType(20, 2)),
    T.StructField("low_price_usd", T.DecimalType(20, 2)),
    T.StructField("close_price_usd", T.DecimalType(20, 2)),
    T.StructField("adj_close_price_usd", T.DecimalType(20, 2)),
    T.StructField("volume", T.DecimalType(30, 2)),
    T.StructField("loaded_at", T.TimestampType()),
])

COIN_CHARTS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("coin_id", T.StringType()),
    T.StructField("request_days", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("http_status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

BAR_PAYLOADS = T.StructType([
    T.StructField("payload_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("body", T.StringType()),
])

FORECAST_PAGES = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

FORECAST_FILES = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.StringType()),
])

LEDGER_ROWS = T.StructType([
    T.StructField("workbook", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("trade_date", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("fee", T.DoubleType()),
    T.StructField("memo", T.StringType()),
])

WATCHLISTS = T.StructType([
    T.StructField("list_id", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("tickers", T.StringType()),
    T.StructField("output_dir", T.StringType()),
])

WORKBOOKS = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

TABLES = {
    "coin_history": COIN_HISTORY,
    "stock_history": STOCK_HISTORY,
    "coin_charts": COIN_CHARTS,
    "bar_payloads": BAR_PAYLOADS,
    "forecast_pages": FORECAST_PAGES,
    "forecast_files": FORECAST_FILES,
    "ledger_rows": LEDGER_ROWS,
    "watchlists": WATCHLISTS,
    "workbooks": WORKBOOKS,
}

# Stored output tables.

TRANSACTIONS = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("traded_at", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("fee", T.DoubleType()),
    T.StructField("workbook", T.StringType()),
    T.StructField("row_num", T.IntegerType()),
    T.StructField("loaded_at", T.TimestampType()),
])

#: Trades of ledgers, numbered per ledger, and the upload that added them.
LEDGER_TRADES = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("seq", T.LongType()),
    T.StructField("symbol", T.StringType()),
    T.StructField("traded_at", T.TimestampType()),
    T.StructField("type", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("price", T.DoubleType()),
    T.StructField("fee", T.DoubleType()),
    T.StructField("workbook_id", T.LongType()),
])

UNREADABLE_WORKBOOKS = T.StructType([
    T.StructField("workbook_id", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])

FORECAST_DAILY = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date_pred", T.TimestampType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("close_price_usd", T.DecimalType(20, 2)),
    T.StructField("change_perc", T.DecimalType(5, 2)),
])

FORECAST_RANGE = T.StructType([
    T.StructField("symbol", T.StringType()),
    T.StructField("date_pred", T.TimestampType()),
    T.StructField("target_date", T.DateType()),
    T.StructField("min_close_price_usd", T.DecimalType(20, 2)),
    T.StructField("avg_close_price_usd", T.DecimalType(20, 2)),
    T.StructField("max_close_price_usd", T.DecimalType(20, 2)),
])
