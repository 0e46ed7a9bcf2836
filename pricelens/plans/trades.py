"""Trade worksheet rows (``ledger_rows``) to the trade table and monthly summaries."""

from __future__ import annotations

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import gains, portfolio
from pricelens.operators import trades as TR
from pricelens.schemas import TRANSACTIONS
from pricelens.session import work_path
from pricelens.sources.tables import read_table
from pricelens.sources.tablestore import append_rows, read_or_empty


def append_ledger(spark: SparkSession, ledger_rows: DataFrame, table_path: str,
                  loaded_at: datetime | None = None) -> DataFrame:
    """Append complete worksheet rows past each symbol's stored count to the trade table.

    Returns the rows appended.  Running it again with the same worksheets
    appends nothing.
    """
    stamp = loaded_at or datetime.now(timezone.utc)
    stored = read_or_empty(spark, table_path, TRANSACTIONS)
    numbered = TR.number_trades(TR.complete_trades(ledger_rows))
    new = TR.trades_to_append(numbered, stored)
    append_rows(new.withColumn("loaded_at", F.lit(stamp).cast("timestamp")), table_path)
    return (spark.read.schema(TRANSACTIONS).parquet(table_path)
            .filter(F.col("loaded_at") == F.lit(stamp).cast("timestamp"))
            .drop("loaded_at"))


def trade_ledger_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the worksheets into a new trade table in the shared folder; the rows appended."""
    return append_ledger(spark, read_table(spark, data_dir, "ledger_rows"),
                         work_path(spark, "transactions"))


TRADE_LEDGER_APPEND_SQL = """
SELECT symbol,
       ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY workbook, row_num) AS seq,
       trade_date AS traded_at, lower(trim(type)) AS type, amount, price, fee, workbook, row_num
FROM ledger_rows
WHERE trade_date IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
  AND price IS NOT NULL AND fee IS NOT NULL
"""


def monthly_trade_summary(spark: SparkSession, data_dir: str,
                          start: str = "2015-01-01", end: str = "2027-01-01") -> DataFrame:
    """Trades per symbol, month and side: count, total amount, amount-weighted price."""
    trades = TR.complete_trades(read_table(spark, data_dir, "ledger_rows"))
    return TR.monthly_trade_summary(trades, start, end)


MONTHLY_TRADE_SUMMARY_SQL = """
SELECT symbol, strftime(trade_date AT TIME ZONE 'UTC', '%Y-%m') AS month, lower(trim(type)) AS type,
       COUNT(*) AS n_trades, SUM(amount) AS total_amount,
       CASE WHEN SUM(amount) <> 0 THEN SUM(price * amount) / SUM(amount) END AS avg_price
FROM ledger_rows
WHERE trade_date IS NOT NULL AND type IS NOT NULL AND amount IS NOT NULL
  AND price IS NOT NULL AND fee IS NOT NULL
  AND trade_date >= TIMESTAMPTZ '2015-01-01 00:00:00+00' AND trade_date < TIMESTAMPTZ '2027-01-01 00:00:00+00'
GROUP BY 1, 2, 3
"""


def monthly_portfolio_value(spark: SparkSession, data_dir: str, last_month: date = date(2026, 6, 1)) -> DataFrame:
    """Worth of each traded symbol's holdings at every month's end, with the money paid, received and gained so far."""
    trades = TR.complete_trades(read_table(spark, data_dir, "ledger_rows"))
    prices = portfolio.month_prices(*(read_table(spark, data_dir, t) for t in ("coin_history", "stock_history")))
    return portfolio.monthly_value(trades, prices, last_month)


MONTHLY_PORTFOLIO_VALUE_SQL = f"""
WITH t AS (
  SELECT symbol, CAST(traded_at AT TIME ZONE 'UTC' AS DATE) AS d, type, amount, price,
         CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) AS units FROM ({TRADE_LEDGER_APPEND_SQL})
  WHERE type IN ('buy', 'sell') AND isfinite(amount) AND isfinite(price)
), m AS (
  SELECT symbol, last_day(CAST(unnest(generate_series(date_trunc('month', MIN(d)), DATE '2026-06-01', INTERVAL 1 MONTH)) AS DATE)) AS month_end
  FROM t GROUP BY symbol
), sums AS (
  SELECT m.symbol, month_end, CAST(SUM(CASE type WHEN 'buy' THEN units ELSE -units END) AS DECIMAL(38,8)) AS units,
         coalesce(SUM(price * amount) FILTER (type = 'buy'), 0) AS paid_usd,
         coalesce(SUM(price * amount) FILTER (type = 'sell'), 0) AS received_usd
  FROM m JOIN t ON t.symbol = m.symbol AND t.d <= month_end GROUP BY m.symbol, month_end
), prices AS (
  SELECT symbol, price_date, CAST(open_price_usd AS DOUBLE) AS price_usd FROM coin_history
  UNION ALL SELECT symbol, price_date, CAST(close_price_usd AS DOUBLE) FROM stock_history WHERE symbol NOT IN (SELECT symbol FROM coin_history)
)
SELECT s.symbol, month_end, units, paid_usd, received_usd, price_date, price_usd,
       CAST(units AS DOUBLE) * price_usd AS value_usd, CAST(units AS DOUBLE) * price_usd + received_usd - paid_usd AS gain_usd
FROM sums s ASOF LEFT JOIN prices p ON s.symbol = p.symbol AND s.month_end >= p.price_date
"""


def realized_gains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale matched to the purchases it came from, first bought first sold, with its gain after fees."""
    trades = TR.number_trades(TR.complete_trades(read_table(spark, data_dir, "ledger_rows")))
    return gains.realized_gains(trades)


REALIZED_GAINS_SQL = f"""
WITH t AS (
  SELECT symbol, seq, traded_at, type = 'buy' AS buy, price, fee, CAST(CAST(amount AS VARCHAR) AS DECIMAL(38,8)) AS units
  FROM ({TRADE_LEDGER_APPEND_SQL}) WHERE type IN ('buy', 'sell') AND isfinite(amount) AND isfinite(price) AND isfinite(fee)
), sums AS (
  SELECT *, coalesce(SUM(units) FILTER (buy) OVER w, 0) AS bought, coalesce(SUM(units) FILTER (NOT buy) OVER w, 0) AS sold
  FROM t WHERE units > 0 WINDOW w AS (PARTITION BY symbol ORDER BY traded_at, seq)
), lows AS (
  SELECT *, LEAST(0, MIN(bought - sold) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS low,
         LEAST(0, MIN(bought - sold) OVER w) AS new_low
  FROM sums WINDOW w AS (PARTITION BY symbol ORDER BY traded_at, seq)
), spans AS (
  SELECT *, low - new_low AS short, CASE WHEN buy THEN bought ELSE sold + new_low END AS stop,
         CASE WHEN buy THEN bought - units ELSE sold + new_low - units + low - new_low END AS start
  FROM lows
), matches AS (
  SELECT s.symbol, s.seq AS sell_seq, b.seq AS buy_seq, s.traded_at AS sold_at, b.traded_at AS bought_at,
         LEAST(s.stop, b.stop) - GREATEST(s.start, b.start) AS units, s.price AS sp, s.fee AS sf, s.units AS su,
         b.price AS bp, b.fee AS bf, b.units AS bu
  FROM spans s JOIN spans b ON s.symbol = b.symbol AND NOT s.buy AND b.buy AND s.start < b.stop AND b.start < s.stop AND s.start < s.stop
  UNION ALL
  SELECT symbol, seq, NULL, traded_at, NULL, short, price, fee, units, NULL, NULL, NULL FROM spans WHERE short > 0
)
SELECT symbol, sell_seq, buy_seq, sold_at, bought_at, CAST(units AS DECIMAL(38,8)) AS units, proceeds_usd, cost_usd, proceeds_usd - cost_usd AS gain_usd
FROM (SELECT *, u * sp - sf * u / CAST(su AS DOUBLE) AS proceeds_usd, u * bp + bf * u / CAST(bu AS DOUBLE) AS cost_usd
      FROM (SELECT *, CAST(units AS DOUBLE) AS u FROM matches))
"""
