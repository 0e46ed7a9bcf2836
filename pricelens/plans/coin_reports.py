"""Reports over the stored daily coin prices (``coin_history``).

Each job reads only the columns it needs; every window is partitioned by
symbol.  The ``*_SQL`` constants state the same result in plain SQL over the
stored table; the test-suite runs them in DuckDB and compares.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.periods import us_date_text
from pricelens.operators import regimes as R
from pricelens.operators import series as S
from pricelens.operators.cycles import cycle_moves
from pricelens.sources.tables import read_table


def coin_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "coin_history")


def _changes(spark, data_dir):
    return S.daily_changes(coin_prices(spark, data_dir))


# Shared SQL fragments: the previous row's open per symbol, and the move bucket
# computed exactly on the stored decimals.
_CHANGES_CTE = """
WITH lagged AS (
  SELECT symbol, price_date, open_price_usd AS o,
         LAG(open_price_usd) OVER (PARTITION BY symbol ORDER BY price_date) AS p
  FROM coin_history
), changes AS (
  SELECT symbol, price_date,
         CAST(o AS DOUBLE) AS open_price_usd,
         CAST(p AS DOUBLE) AS prev_open_price_usd,
         (CAST(o AS DOUBLE) - CAST(p AS DOUBLE)) / CAST(p AS DOUBLE) * 100 AS change_perc,
         CASE
           WHEN p IS NULL OR p = 0 THEN NULL
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-40 AS DECIMAL(3,0)) THEN NULL
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-30 AS DECIMAL(3,0)) THEN -30
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-20 AS DECIMAL(3,0)) THEN -20
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-10 AS DECIMAL(3,0)) THEN -10
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-8 AS DECIMAL(3,0)) THEN -8
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-6 AS DECIMAL(3,0)) THEN -6
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-4 AS DECIMAL(3,0)) THEN -4
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-2 AS DECIMAL(3,0)) THEN -2
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(-1 AS DECIMAL(3,0)) THEN -1
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(1 AS DECIMAL(3,0)) THEN 1
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(2 AS DECIMAL(3,0)) THEN 2
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(4 AS DECIMAL(3,0)) THEN 4
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(6 AS DECIMAL(3,0)) THEN 6
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(8 AS DECIMAL(3,0)) THEN 8
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(10 AS DECIMAL(3,0)) THEN 10
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(20 AS DECIMAL(3,0)) THEN 20
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(30 AS DECIMAL(3,0)) THEN 30
           WHEN (o - p) * CAST(100 AS DECIMAL(3,0)) <= p * CAST(40 AS DECIMAL(3,0)) THEN 40
         END::INTEGER AS bucket
  FROM lagged
)
"""


def daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin day's percent change of the open against the previous stored day."""
    return _changes(spark, data_dir).drop("bucket")


DAILY_CHANGES_SQL = _CHANGES_CTE + """
SELECT symbol, price_date, open_price_usd, prev_open_price_usd, change_perc FROM changes
"""


def daily_change_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, max and min of each coin's daily change and of its absolute value."""
    return S.daily_change_stats(_changes(spark, data_dir))


DAILY_CHANGE_STATS_SQL = _CHANGES_CTE + """
SELECT symbol, COUNT(change_perc) AS n_changes, AVG(change_perc) AS avg_change,
       AVG(ABS(change_perc)) AS avg_abs_change, MAX(change_perc) AS max_change,
       MIN(change_perc) AS min_change, MIN(ABS(change_perc)) AS min_abs_change,
       MAX(ABS(change_perc)) AS max_abs_change
FROM changes GROUP BY symbol
"""


def daily_change_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin day's percent change with its move bucket."""
    return _changes(spark, data_dir).select("symbol", "price_date", "change_perc", "bucket")


DAILY_CHANGE_BUCKETS_SQL = _CHANGES_CTE + """
SELECT symbol, price_date, change_perc, bucket FROM changes
"""


def change_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days per move bucket per coin, with each bucket's percent share."""
    return S.change_histogram(_changes(spark, data_dir))


CHANGE_HISTOGRAM_SQL = _CHANGES_CTE + """
SELECT symbol, bucket, COUNT(*) AS n_days,
       100.0 * COUNT(*) / SUM(COUNT(*)) OVER (PARTITION BY symbol) AS share_perc
FROM changes GROUP BY symbol, bucket
"""


def large_up_move_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Big up days (over 4%, up to 40%) with the days since the previous one."""
    return S.large_move_gaps(_changes(spark, data_dir), "up")


def large_down_move_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Big down days (4% or more, above -40%) with the days since the previous one."""
    return S.large_move_gaps(_changes(spark, data_dir), "down")


def _gaps_sql(cond: str) -> str:
    return _CHANGES_CTE + f"""
, big AS (SELECT * FROM changes WHERE {cond})
SELECT symbol, price_date, change_perc, bucket,
       LAG(price_date) OVER w AS prev_date,
       LAG(bucket) OVER w AS prev_bucket,
       CAST(price_date - LAG(price_date) OVER w AS INTEGER) AS n_days
FROM big WINDOW w AS (PARTITION BY symbol ORDER BY price_date)
"""


LARGE_UP_MOVE_GAPS_SQL = _gaps_sql("bucket >= 6")
LARGE_DOWN_MOVE_GAPS_SQL = _gaps_sql("bucket <= -4")


def annual_open_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return from each 1 January open to the next stored 1 January open."""
    return S.period_open_returns(coin_prices(spark, data_dir), "year")


def monthly_open_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return from each first-of-month open to the next stored first-of-month open."""
    return S.period_open_returns(coin_prices(spark, data_dir), "month")


def _open_returns_sql(label: str, cond: str) -> str:
    return f"""
WITH starts AS (
  SELECT symbol, price_date, CAST(open_price_usd AS DOUBLE) AS open_price_usd
  FROM coin_history WHERE {cond}
)
SELECT symbol, {label}, price_date, open_price_usd,
       LEAD(price_date) OVER w AS next_date,
       LEAD(open_price_usd) OVER w AS next_open,
       (LEAD(open_price_usd) OVER w / open_price_usd - 1) * 100 AS return_perc
FROM starts WINDOW w AS (PARTITION BY symbol ORDER BY price_date)
"""


ANNUAL_OPEN_RETURNS_SQL = _open_returns_sql(
    "CAST(year(price_date) AS INTEGER) AS year",
    "month(price_date) = 1 AND day(price_date) = 1")
MONTHLY_OPEN_RETURNS_SQL = _open_returns_sql(
    "strftime(price_date, '%Y-%m') AS month", "day(price_date) = 1")


def rank_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin day's position from the start and from the end of its month."""
    return S.rank_in_month(coin_prices(spark, data_dir))


RANK_IN_MONTH_SQL = """
SELECT symbol, price_date, CAST(date_trunc('month', price_date) AS DATE) AS month_start,
       CAST(ROW_NUMBER() OVER (PARTITION BY symbol, date_trunc('month', price_date) ORDER BY price_date) AS INTEGER) AS rank_from_start,
       CAST(ROW_NUMBER() OVER (PARTITION BY symbol, date_trunc('month', price_date) ORDER BY price_date DESC) AS INTEGER) AS rank_from_end
FROM coin_history
"""


def monthly_candles(spark: SparkSession, data_dir: str, start: str = "2015-01-01") -> DataFrame:
    """Monthly candles per coin from daily opens."""
    return S.monthly_candles(coin_prices(spark, data_dir), start)


MONTHLY_CANDLES_SQL = """
SELECT symbol, CAST(date_trunc('month', price_date) AS DATE) AS month_start,
       arg_min(CAST(open_price_usd AS DOUBLE), price_date) AS open,
       MAX(CAST(open_price_usd AS DOUBLE)) AS high,
       MIN(CAST(open_price_usd AS DOUBLE)) AS low,
       arg_max(CAST(open_price_usd AS DOUBLE), price_date) AS close,
       CAST(COUNT(*) AS INTEGER) AS n_days
FROM coin_history WHERE price_date >= DATE '2015-01-01'
GROUP BY symbol, date_trunc('month', price_date)
"""


def expanding_avg_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin day's mean volume over all stored days up to and including it."""
    return S.expanding_avg_volume(coin_prices(spark, data_dir))


EXPANDING_AVG_VOLUME_SQL = """
SELECT symbol, price_date, CAST(total_volume_usd AS DOUBLE) AS total_volume_usd,
       AVG(CAST(total_volume_usd AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY price_date
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_volume
FROM coin_history
"""


def price_regimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin days that leave the 3% band around the previous day, and their regimes."""
    return R.price_regimes(coin_prices(spark, data_dir))


_REGIMES_CTE = """
WITH prevs AS (
  SELECT symbol, price_date, open_price_usd AS o, total_volume_usd,
         COALESCE(LAG(open_price_usd) OVER (PARTITION BY symbol ORDER BY price_date), open_price_usd) AS p
  FROM coin_history
), flags AS (
  SELECT *, NOT (o >= p * CAST(0.97 AS DECIMAL(3,2)) AND o <= p * CAST(1.03 AS DECIMAL(3,2))) AS flagged
  FROM prevs
), regimes AS (
  SELECT *, SUM(CAST(flagged AS BIGINT)) OVER (PARTITION BY symbol ORDER BY price_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS regime
  FROM flags
)
"""

PRICE_REGIMES_SQL = _REGIMES_CTE + """
SELECT symbol, price_date, CAST(o AS DOUBLE) AS open_price_usd, CAST(p AS DOUBLE) AS prev_open,
       flagged, CAST(regime AS BIGINT) AS regime,
       CAST(SUM(CASE WHEN NOT flagged THEN 1 ELSE 0 END) OVER (PARTITION BY symbol, regime) AS BIGINT) AS regime_unflagged
FROM regimes
"""


def box_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's sideways ranges of at least five days within 3% of the previous day."""
    return R.box_periods(coin_prices(spark, data_dir))


BOX_PERIODS_SQL = _REGIMES_CTE + """
SELECT symbol, CAST(regime AS BIGINT) AS regime, MIN(price_date) AS box_start,
       MAX(price_date) AS box_end, COUNT(*) AS n_days
FROM regimes WHERE NOT flagged
GROUP BY symbol, regime HAVING COUNT(*) >= 5
"""


def box_periods_low_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sideways ranges counting only days quieter than the running average volume."""
    return R.box_periods(coin_prices(spark, data_dir), low_volume=True)


BOX_PERIODS_LOW_VOLUME_SQL = _REGIMES_CTE + """
, quiet AS (
  SELECT *, AVG(CAST(total_volume_usd AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY price_date
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_volume
  FROM regimes
)
SELECT symbol, CAST(regime AS BIGINT) AS regime, MIN(price_date) AS box_start,
       MAX(price_date) AS box_end, COUNT(*) AS n_days
FROM quiet WHERE NOT flagged AND CAST(total_volume_usd AS DOUBLE) < avg_volume
GROUP BY symbol, regime HAVING COUNT(*) >= 5
"""


def price_history_slice(spark: SparkSession, data_dir: str,
                        symbols=("VLR", "KTO"), start: str = "2025-01-01",
                        end: str = "2025-12-31") -> DataFrame:
    """Chosen coins between two dates (both included), with US-format date text.

    The symbol and date filters are plain comparisons on typed columns, so
    they reach the Parquet scan as pushed filters.
    """
    prices = coin_prices(spark, data_dir)
    return (prices.filter(F.col("symbol").isin(list(symbols))
                          & F.col("price_date").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
            .select("symbol", "price_date", us_date_text(F.col("price_date")).alias("date_text"),
                    F.col("open_price_usd").cast("double").alias("open_price_usd")))


PRICE_HISTORY_SLICE_SQL = """
SELECT symbol, price_date, strftime(price_date, '%m/%d/%Y') AS date_text,
       CAST(open_price_usd AS DOUBLE) AS open_price_usd
FROM coin_history
WHERE symbol IN ('VLR', 'KTO') AND price_date BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
"""


def approx_change_percentiles(spark: SparkSession, data_dir: str,
                              accuracy: int = 1000) -> DataFrame:
    """Per coin, the 5th, 50th and 95th percentiles of daily changes (rank error 1/accuracy).

    ``percentile_approx`` keeps a bounded quantile sketch per symbol that merges
    map-side, so no symbol's changes are ever gathered in one place.
    """
    c = _changes(spark, data_dir).filter(F.col("change_perc").isNotNull())
    q = F.percentile_approx("change_perc", [0.05, 0.5, 0.95], accuracy)
    return (c.groupBy("symbol").agg(F.count(F.lit(1)).alias("n_changes"), q.alias("_q"))
            .select("symbol", "n_changes", F.get("_q", 0).alias("p05"),
                    F.get("_q", 1).alias("p50"), F.get("_q", 2).alias("p95")))


def halving_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's rise and worst fall in every cycle between two halvings of the bitcoin reward."""
    return cycle_moves(read_table(spark, data_dir, "coin_history"))


HALVING_CYCLES_SQL = """
WITH c AS (
  SELECT symbol, price_date, CAST(open_price_usd AS DOUBLE) AS o,
         CASE WHEN price_date >= '2024-04-19' THEN DATE '2024-04-19' WHEN price_date >= '2020-05-11' THEN DATE '2020-05-11'
              WHEN price_date >= '2016-07-09' THEN DATE '2016-07-09' WHEN price_date >= '2012-11-28' THEN DATE '2012-11-28' END AS cycle_start
  FROM coin_history
), falls AS (
  SELECT *, 100 * (1 - o / MAX(o) OVER (PARTITION BY symbol, cycle_start ORDER BY price_date)) AS fall FROM c WHERE cycle_start IS NOT NULL
), g AS (
  SELECT symbol, cycle_start, COUNT(*) AS n_days, MIN(price_date) AS first_date, arg_min(o, price_date) AS first_open,
         MAX(o) AS peak_open, MAX(fall) AS max_drop_perc
  FROM falls GROUP BY symbol, cycle_start
)
SELECT g.symbol, g.cycle_start, n_days, first_date, first_open, MIN(price_date) AS peak_date, peak_open,
       CAST(MIN(price_date) - MAX(g.cycle_start) AS INTEGER) AS days_to_peak, (peak_open / first_open - 1) * 100 AS gain_perc, max_drop_perc
FROM g JOIN c ON c.symbol = g.symbol AND c.cycle_start = g.cycle_start AND c.o = peak_open
GROUP BY g.symbol, g.cycle_start, n_days, first_date, first_open, peak_open, max_drop_perc
"""
