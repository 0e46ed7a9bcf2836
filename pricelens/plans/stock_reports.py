"""Reports over the stored daily stock bars (``stock_history``) and watchlists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import calendar as C
from pricelens.operators import regimes as R
from pricelens.operators import series as S
from pricelens.session import work_path
from pricelens.sources.catalog import save_result
from pricelens.sources.tables import read_table

BENCHMARK = "^BRX"
AS_OF = "2026-06-30"

STOCK_VALUES = ["open_price_usd", "high_price_usd", "low_price_usd", "close_price_usd",
                "adj_close_price_usd", "volume"]


def trading_calendar(spark: SparkSession, data_dir: str, benchmark: str = BENCHMARK) -> DataFrame:
    """Each year's and month's first and last trading date from the benchmark's bars."""
    return C.trading_calendar(read_table(spark, data_dir, "stock_history"), benchmark)


TRADING_CALENDAR_SQL = """
SELECT p.period, CAST(date_trunc(p.period, price_date) AS DATE) AS period_start,
       MIN(price_date) AS first_trading_date, MAX(price_date) AS last_trading_date,
       CAST(COUNT(*) AS INTEGER) AS n_trading_days
FROM stock_history, (VALUES ('year'), ('month')) p(period)
WHERE symbol = '^BRX'
GROUP BY p.period, date_trunc(p.period, price_date)
"""


def watchlist_bars(spark: SparkSession, data_dir: str, watchlist: str = "growth") -> DataFrame:
    """Stored bars of the stocks on one watchlist, each bar once."""
    tickers = C.watchlist_tickers(read_table(spark, data_dir, "watchlists"), watchlist)
    bars = read_table(spark, data_dir, "stock_history").select("symbol", "price_date", *STOCK_VALUES)
    return C.filter_watchlist(bars, tickers)


_TICKERS_CTE = """
WITH tickers AS (
  SELECT DISTINCT trim(t) AS symbol
  FROM (SELECT unnest(string_split(tickers, ',')) AS t FROM watchlists WHERE name = '{name}')
  WHERE trim(t) <> ''
)
"""

WATCHLIST_BARS_SQL = _TICKERS_CTE.format(name="growth") + """
SELECT symbol, price_date, open_price_usd, high_price_usd, low_price_usd, close_price_usd,
       adj_close_price_usd, volume
FROM stock_history WHERE symbol IN (SELECT symbol FROM tickers)
"""


def _period_returns(spark, data_dir, period, as_of):
    bars = read_table(spark, data_dir, "stock_history")
    cal = C.trading_calendar(bars, BENCHMARK, periods=(period,))
    return C.period_stock_returns(bars, cal, period, as_of)


def annual_stock_returns_frame(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Annual stock returns, not saved."""
    return _period_returns(spark, data_dir, "year", as_of)


def annual_stock_returns(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each stock's calendar-year return, saved as the named table ``annual_stock_returns``."""
    df = annual_stock_returns_frame(spark, data_dir, as_of)
    return save_result(spark, df, "annual_stock_returns", work_path(spark, "annual_stock_returns"))


def monthly_stock_returns(spark: SparkSession, data_dir: str, as_of: str = AS_OF) -> DataFrame:
    """Each stock's calendar-month return, saved as the named table ``monthly_stock_returns``."""
    df = _period_returns(spark, data_dir, "month", as_of)
    return save_result(spark, df, "monthly_stock_returns", work_path(spark, "monthly_stock_returns"))


def _returns_sql(period: str, label: str, end_expr: str) -> str:
    return f"""
WITH cal AS (
  SELECT CAST(date_trunc('{period}', price_date) AS DATE) AS period_start,
         MIN(price_date) AS first_d, MAX(price_date) AS last_d
  FROM stock_history WHERE symbol = '^BRX' GROUP BY 1
), firsts AS (
  SELECT symbol, MIN(price_date) AS listed FROM stock_history GROUP BY symbol
), opens AS (
  SELECT s.symbol, c.period_start, s.price_date AS open_date, CAST(s.open_price_usd AS DOUBLE) AS o
  FROM stock_history s JOIN cal c ON s.price_date = c.first_d
  UNION ALL
  SELECT s.symbol, c.period_start, s.price_date, CAST(s.open_price_usd AS DOUBLE)
  FROM firsts f JOIN stock_history s ON s.symbol = f.symbol AND s.price_date = f.listed
  JOIN cal c ON CAST(date_trunc('{period}', f.listed) AS DATE) = c.period_start AND f.listed > c.first_d
), closes AS (
  SELECT s.symbol, c.period_start, CAST(s.close_price_usd AS DOUBLE) AS c
  FROM stock_history s JOIN cal c ON s.price_date = c.last_d
  WHERE {end_expr} <= DATE '2026-06-30'
)
SELECT o.symbol, {label}, o.open_date, o.o AS open_price_usd, cl.c AS close_price_usd,
       (cl.c / o.o - 1) * 100 AS return_perc
FROM opens o LEFT JOIN closes cl ON o.symbol = cl.symbol AND o.period_start = cl.period_start
"""


ANNUAL_STOCK_RETURNS_SQL = _returns_sql(
    "year", "CAST(year(o.period_start) AS INTEGER) AS year",
    "make_date(year(c.period_start), 12, 31)")
MONTHLY_STOCK_RETURNS_SQL = _returns_sql(
    "month", "strftime(o.period_start, '%Y-%m') AS month", "last_day(c.period_start)")


def coin_vs_benchmark_annual(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's annual open-to-open return against the benchmark's annual return."""
    coins = read_table(spark, data_dir, "coin_history")
    coin_returns = S.period_open_returns(coins, "year")
    bench = annual_stock_returns_frame(spark, data_dir).filter(F.col("symbol") == BENCHMARK)
    symbols = coins.select("symbol").distinct()
    return C.compare_to_benchmark(coin_returns, bench, symbols)


COIN_VS_BENCHMARK_ANNUAL_SQL = f"""
WITH bench AS (
  SELECT year, return_perc AS b FROM ({ANNUAL_STOCK_RETURNS_SQL}) WHERE symbol = '^BRX'
), coin AS (
  SELECT symbol, CAST(year(price_date) AS INTEGER) AS year,
         (LEAD(CAST(open_price_usd AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY price_date)
          / CAST(open_price_usd AS DOUBLE) - 1) * 100 AS r
  FROM coin_history WHERE month(price_date) = 1 AND day(price_date) = 1
), syms AS (SELECT DISTINCT symbol FROM coin_history)
SELECT s.symbol, bench.year, bench.b AS benchmark_return_perc, coin.r AS asset_return_perc,
       CASE WHEN bench.b <> 0 THEN coin.r / bench.b END AS ratio
FROM syms s CROSS JOIN bench LEFT JOIN coin ON coin.symbol = s.symbol AND coin.year = bench.year
"""


def watchlist_annual_report(spark: SparkSession, data_dir: str, watchlist: str = "core",
                            first_year: int = 2020, last_year: int = 2026) -> DataFrame:
    """Annual returns of a watchlist's stocks over recent years, ordered by symbol and year."""
    tickers = C.watchlist_tickers(read_table(spark, data_dir, "watchlists"), watchlist)
    returns = annual_stock_returns_frame(spark, data_dir)
    return (C.filter_watchlist(returns, tickers)
            .filter(F.col("year").between(first_year, last_year))
            .orderBy("symbol", "year"))


WATCHLIST_ANNUAL_REPORT_SQL = _TICKERS_CTE.format(name="core") + f"""
SELECT * FROM ({ANNUAL_STOCK_RETURNS_SQL})
WHERE symbol IN (SELECT symbol FROM tickers) AND year BETWEEN 2020 AND 2026
ORDER BY symbol, year
"""


def stock_box_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stock's sideways ranges: runs of at least five trading days whose close
    stays within 3% of the previous trading day's close."""
    bars = read_table(spark, data_dir, "stock_history").select("symbol", "price_date", "close_price_usd")
    return R.box_periods(bars, value="close_price_usd")


STOCK_BOX_PERIODS_SQL = """
WITH prevs AS (
  SELECT symbol, price_date, close_price_usd AS c,
         COALESCE(LAG(close_price_usd) OVER (PARTITION BY symbol ORDER BY price_date), close_price_usd) AS p
  FROM stock_history
), flags AS (
  SELECT *, NOT (c >= p * CAST(0.97 AS DECIMAL(3,2)) AND c <= p * CAST(1.03 AS DECIMAL(3,2))) AS flagged
  FROM prevs
), regimes AS (
  SELECT *, SUM(CAST(flagged AS BIGINT)) OVER (PARTITION BY symbol ORDER BY price_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS regime
  FROM flags
)
SELECT symbol, CAST(regime AS BIGINT) AS regime, MIN(price_date) AS box_start,
       MAX(price_date) AS box_end, COUNT(*) AS n_days
FROM regimes WHERE NOT flagged
GROUP BY symbol, regime HAVING COUNT(*) >= 5
"""
