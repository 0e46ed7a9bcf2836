"""Coins and stocks compared with each other (``coin_history``, ``stock_history``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import peers
from pricelens.sources.tables import read_table


def correlated_peers(spark: SparkSession, data_dir: str, benchmark: str = "^BRX") -> DataFrame:
    """For every coin and stock, the five others whose changes between trading days move most closely with its own."""
    coins, stocks = (read_table(spark, data_dir, t) for t in ("coin_history", "stock_history"))
    opens = lambda df, source: df.select(F.lit(source).alias("source"), "symbol", "price_date", F.col("open_price_usd").cast("double").alias("open"))
    days = stocks.where(F.col("symbol") == benchmark).select("price_date")
    return peers.correlated_peers(peers.daily_changes_on(opens(coins, "coin").union(opens(stocks, "stock")), days))


CORRELATED_PEERS_SQL = """
WITH days AS (
  SELECT price_date, row_number() OVER (ORDER BY price_date) AS day FROM stock_history WHERE symbol = '^BRX'
), opens AS (
  SELECT 'coin' AS source, symbol, price_date, CAST(open_price_usd AS DOUBLE) AS o FROM coin_history
  UNION ALL SELECT 'stock', symbol, price_date, CAST(open_price_usd AS DOUBLE) FROM stock_history
), changes AS (
  SELECT b.source, b.symbol, b.day, b.o / a.o - 1 AS c
  FROM (SELECT * FROM opens JOIN days USING (price_date)) a JOIN (SELECT * FROM opens JOIN days USING (price_date)) b
    ON a.source = b.source AND a.symbol = b.symbol AND b.day = a.day + 1 AND a.o <> 0
), pairs AS (
  SELECT a.source, a.symbol, b.source AS peer_source, b.symbol AS peer_symbol, round(corr(a.c, b.c), 6) AS correlation, COUNT(*) AS n_days
  FROM changes a JOIN changes b ON a.day = b.day AND (a.source <> b.source OR a.symbol <> b.symbol)
  GROUP BY ALL HAVING COUNT(*) >= 250 AND MIN(a.c) < MAX(a.c) AND MIN(b.c) < MAX(b.c)
)
SELECT source, symbol, CAST(row_number() OVER (PARTITION BY source, symbol ORDER BY correlation DESC, peer_source, peer_symbol) AS INTEGER) AS peer_rank,
       peer_source, peer_symbol, correlation, n_days
FROM pairs QUALIFY peer_rank <= 5
"""
