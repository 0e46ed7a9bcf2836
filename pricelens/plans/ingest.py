"""Landed responses to typed rows, response checks, and load bookkeeping.

Jobs read ``coin_charts`` (market-chart JSON per coin request) and
``bar_payloads`` (daily-bar JSON per stock request) and turn them into price
rows, plus the bookkeeping an incremental loader needs: high-water marks,
backfill ranges, fetch windows, and per-year load reports.
"""

from __future__ import annotations

from datetime import date, datetime, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.operators import calendar as C
from pricelens.operators import loading as L
from pricelens.sources import payloads as P
from pricelens.sources.tables import read_table

COIN_VALUES = ["open_price_usd", "total_volume_usd", "market_cap_usd"]
BAR_VALUES = ["open_price_usd", "high_price_usd", "low_price_usd", "close_price_usd",
              "adj_close_price_usd", "volume"]


def coin_points(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.market_chart_points(read_table(spark, data_dir, "coin_charts"))


def bar_points(spark: SparkSession, data_dir: str, as_decimal: bool = False) -> DataFrame:
    return P.daily_bar_points(read_table(spark, data_dir, "bar_payloads"), as_decimal)


def coin_chart_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed daily price row per coin and day; the latest fetch wins."""
    rows = P.latest_per_key(coin_points(spark, data_dir), ["symbol", "price_date"], COIN_VALUES)
    return rows.select("symbol", "price_date", *COIN_VALUES, "payload_id", "fetched_at")


# The same parse in SQL: keep usable aligned responses, drop each response's last point.
_COIN_POINTS_CTE = """
WITH parsed AS (
  SELECT payload_id, fetched_at,
         CASE trim(coin_id) WHEN 'velora' THEN 'VLR' WHEN 'kitonex' THEN 'KTO'
              WHEN 'mazuna' THEN 'MZN' ELSE upper(trim(coin_id)) END AS symbol,
         CASE WHEN http_status = 200 AND json_valid(body) THEN json_transform(body,
           '{"prices":"DOUBLE[][]","market_caps":"DOUBLE[][]","total_volumes":"DOUBLE[][]"}') END AS b
  FROM coin_charts
), arrays AS (
  SELECT payload_id, fetched_at, symbol, b.prices AS p, b.market_caps AS m, b.total_volumes AS v
  FROM parsed WHERE b.prices IS NOT NULL AND b.market_caps IS NOT NULL AND b.total_volumes IS NOT NULL
), usable AS (
  SELECT * FROM arrays
  WHERE len(p) = len(m) AND len(p) = len(v)
    AND list_transform(p, lambda x: x[1]) = list_transform(m, lambda x: x[1])
    AND list_transform(p, lambda x: x[1]) = list_transform(v, lambda x: x[1])
), idx AS (
  SELECT *, unnest(range(1, len(p))) AS i FROM usable
), points AS (
  SELECT payload_id, fetched_at, symbol,
         DATE '1970-01-01' + CAST(floor(p[i][1] / 86400000) AS INTEGER) AS price_date,
         p[i][2] AS open_price_usd, v[i][2] AS total_volume_usd, m[i][2] AS market_cap_usd
  FROM idx
)
"""

COIN_CHART_ROWS_SQL = _COIN_POINTS_CTE + """
SELECT symbol, price_date, open_price_usd, total_volume_usd, market_cap_usd, payload_id, fetched_at
FROM points
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""


def daily_bar_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed bar per stock and trading day; the latest fetch wins."""
    rows = P.latest_per_key(bar_points(spark, data_dir), ["symbol", "price_date"], BAR_VALUES)
    return rows.select("symbol", "price_date", *BAR_VALUES, "payload_id", "fetched_at")


_BAR_POINTS_CTE = """
WITH parsed AS (
  SELECT payload_id, trim(symbol) AS symbol, fetched_at,
         json_transform(body, '{"Time Series (Daily)":"MAP(VARCHAR, MAP(VARCHAR, VARCHAR))",
                                "Information":"VARCHAR","Note":"VARCHAR"}') AS b
  FROM bar_payloads
), entries AS (
  SELECT payload_id, symbol, fetched_at, unnest(map_entries(b['Time Series (Daily)'])) AS e
  FROM parsed WHERE cardinality(b['Time Series (Daily)']) > 0
), points AS (
  SELECT payload_id, symbol, fetched_at, CAST(e.key AS DATE) AS price_date,
         CAST(e.value['1. open'] AS DOUBLE) AS open_price_usd,
         CAST(e.value['2. high'] AS DOUBLE) AS high_price_usd,
         CAST(e.value['3. low'] AS DOUBLE) AS low_price_usd,
         CAST(e.value['4. close'] AS DOUBLE) AS close_price_usd,
         CAST(e.value['4. close'] AS DOUBLE) AS adj_close_price_usd,
         CAST(e.value['5. volume'] AS BIGINT) AS volume
  FROM entries
)
"""

DAILY_BAR_ROWS_SQL = _BAR_POINTS_CTE + """
SELECT symbol, price_date, open_price_usd, high_price_usd, low_price_usd, close_price_usd,
       adj_close_price_usd, volume, payload_id, fetched_at
FROM points
QUALIFY row_number() OVER (PARTITION BY symbol, price_date ORDER BY fetched_at DESC, payload_id DESC) = 1
"""


def bar_response_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each daily-bar response as data, daily quota refusal, throttling, or missing."""
    parsed = P.parse_daily_bars(read_table(spark, data_dir, "bar_payloads"))
    return parsed.select("payload_id", "symbol", "fetched_at", "status", "n_days") \
        .dropDuplicates(["payload_id"])


BAR_RESPONSE_STATUS_SQL = """
WITH parsed AS (
  SELECT DISTINCT payload_id, trim(symbol) AS symbol, fetched_at,
         json_transform(body, '{"Time Series (Daily)":"MAP(VARCHAR, MAP(VARCHAR, VARCHAR))",
                                "Information":"VARCHAR","Note":"VARCHAR"}') AS b
  FROM bar_payloads
), msgs AS (
  SELECT payload_id, symbol, fetched_at,
         COALESCE(cardinality(b['Time Series (Daily)']), 0) AS n,
         CASE WHEN b.Information IS NOT NULL AND b.Information <> '' THEN b.Information ELSE b.Note END AS msg
  FROM parsed
)
SELECT payload_id, symbol, fetched_at,
       CASE WHEN n > 0 THEN 'ok'
            WHEN lower(msg) LIKE '%standard api rate limit is 25 requests per day%' THEN 'daily_limit'
            WHEN msg IS NOT NULL AND msg <> '' THEN 'throttled'
            ELSE 'missing' END AS status,
       CAST(n AS INTEGER) AS n_days
FROM msgs
"""


def chart_alignment_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per market-chart response, whether its three value arrays line up point by point."""
    parsed = P.parse_market_charts(read_table(spark, data_dir, "coin_charts"))
    return (parsed.filter(F.col("has_arrays"))
            .select("payload_id", "symbol",
                    F.size("prices").alias("n_prices"),
                    F.size("market_caps").alias("n_market_caps"),
                    F.size("total_volumes").alias("n_total_volumes"),
                    "aligned")
            .dropDuplicates(["payload_id"]))


CHART_ALIGNMENT_CHECK_SQL = _COIN_POINTS_CTE + """
SELECT DISTINCT payload_id, symbol, CAST(len(p) AS INTEGER) AS n_prices,
       CAST(len(m) AS INTEGER) AS n_market_caps, CAST(len(v) AS INTEGER) AS n_total_volumes,
       (len(p) = len(m) AND len(p) = len(v)
        AND list_transform(p, lambda x: x[1]) = list_transform(m, lambda x: x[1])
        AND list_transform(p, lambda x: x[1]) = list_transform(v, lambda x: x[1])) AS aligned
FROM arrays
"""


def duplicate_price_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coin days reported by two or more responses, and whether their opens disagree."""
    pts = coin_points(spark, data_dir)
    return (pts.groupBy("symbol", "price_date")
            .agg(F.count_distinct("payload_id").alias("n_payloads"),
                 F.count_distinct("open_price_usd").alias("n_opens"),
                 F.min("fetched_at").alias("first_fetched_at"),
                 F.max("fetched_at").alias("last_fetched_at"))
            .filter(F.col("n_payloads") >= 2))


DUPLICATE_PRICE_KEYS_SQL = _COIN_POINTS_CTE + """
SELECT symbol, price_date, COUNT(DISTINCT payload_id) AS n_payloads,
       COUNT(DISTINCT open_price_usd) AS n_opens,
       MIN(fetched_at) AS first_fetched_at, MAX(fetched_at) AS last_fetched_at
FROM points GROUP BY symbol, price_date HAVING COUNT(DISTINCT payload_id) >= 2
"""


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each symbol's earliest and latest stored day and row count, in both price tables."""
    return L.high_water_marks({
        "coin_history": read_table(spark, data_dir, "coin_history"),
        "stock_history": read_table(spark, data_dir, "stock_history"),
    })


HIGH_WATER_MARKS_SQL = """
SELECT 'coin_history' AS source, symbol, MIN(price_date) AS earliest_date,
       MAX(price_date) AS latest_date, COUNT(*) AS n_rows FROM coin_history GROUP BY symbol
UNION ALL
SELECT 'stock_history', symbol, MIN(price_date), MAX(price_date), COUNT(*)
FROM stock_history GROUP BY symbol
"""

STOCK_AS_OF = datetime(2026, 12, 31, 15, 0, tzinfo=timezone.utc)
STOCK_FIRST_DAY = date(2013, 4, 27)


def stock_backfill_ranges(spark: SparkSession, data_dir: str,
                          as_of: datetime = STOCK_AS_OF) -> DataFrame:
    """Per watchlist ticker, the date range of daily bars still to request."""
    end_date = as_of.astimezone(ZoneInfo("America/New_York")).date() + timedelta(days=1)
    tickers = C.watchlist_tickers(read_table(spark, data_dir, "watchlists"))
    return L.backfill_ranges(tickers, read_table(spark, data_dir, "stock_history"),
                             end_date, STOCK_FIRST_DAY)


STOCK_BACKFILL_RANGES_SQL = """
WITH tickers AS (
  SELECT DISTINCT trim(t) AS symbol
  FROM (SELECT unnest(string_split(tickers, ',')) AS t FROM watchlists) WHERE trim(t) <> ''
), marks AS (SELECT symbol, MAX(price_date) AS latest FROM stock_history GROUP BY symbol),
r AS (
  SELECT t.symbol, m.latest IS NOT NULL AS has_history,
         COALESCE(CAST(m.latest + INTERVAL 1 DAY AS DATE), DATE '2013-04-27') AS start_date,
         DATE '2027-01-01' AS end_date
  FROM tickers t LEFT JOIN marks m ON t.symbol = m.symbol
)
SELECT symbol, has_history, start_date, end_date, CAST(end_date - start_date AS INTEGER) AS n_days,
       end_date - start_date > 0 AS fetch
FROM r
"""

FETCH_TODAY = date(2026, 12, 31)


def coin_fetch_days(spark: SparkSession, data_dir: str, today: date = FETCH_TODAY) -> DataFrame:
    """Per coin, the days of market chart to request under the lake and database rules."""
    charts = read_table(spark, data_dir, "coin_charts")
    chart_coins = (charts.select(P.coin_symbol(F.col("coin_id")).alias("symbol"))
                   .filter(F.col("symbol") != ""))
    return L.coin_fetch_days(read_table(spark, data_dir, "coin_history"), chart_coins, today)


COIN_FETCH_DAYS_SQL = """
WITH coins AS (
  SELECT symbol FROM coin_history
  UNION
  SELECT CASE trim(coin_id) WHEN 'velora' THEN 'VLR' WHEN 'kitonex' THEN 'KTO'
              WHEN 'mazuna' THEN 'MZN' ELSE upper(trim(coin_id)) END
  FROM coin_charts WHERE trim(coin_id) <> ''
), marks AS (SELECT symbol, MAX(price_date) AS latest FROM coin_history GROUP BY symbol)
SELECT c.symbol, m.latest AS latest_date,
       CAST(CASE WHEN m.latest IS NULL THEN 5
                 ELSE greatest(DATE '2026-12-31' - m.latest + 1, 1) END AS INTEGER) AS lake_days,
       CAST(CASE WHEN m.latest IS NULL THEN 365
                 WHEN DATE '2026-12-31' - m.latest > 0 THEN DATE '2026-12-31' - m.latest END AS INTEGER) AS db_days
FROM coins c LEFT JOIN marks m ON c.symbol = m.symbol
"""


def lake_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per lake and year, rows a merge of the landed responses adds and rows already held.

    Computed before any write from the stored tables (the lakes' contents) and
    the parsed responses, so it can gate or document the merge.
    """
    coin = L.load_report(coin_chart_rows(spark, data_dir),
                         read_table(spark, data_dir, "coin_history"))
    stock = L.load_report(daily_bar_rows(spark, data_dir),
                          read_table(spark, data_dir, "stock_history"))
    return (coin.select(F.lit("coin").alias("lake"), "*")
            .unionByName(stock.select(F.lit("stock").alias("lake"), "*")))


LAKE_LOAD_REPORT_SQL = f"""
WITH coin_in AS ({COIN_CHART_ROWS_SQL}),
coin_add AS (
  SELECT year(price_date) AS y FROM coin_in i
  WHERE NOT EXISTS (SELECT 1 FROM coin_history h WHERE h.symbol = i.symbol AND h.price_date = i.price_date)
),
stock_in AS ({DAILY_BAR_ROWS_SQL}),
stock_add AS (
  SELECT year(price_date) AS y FROM stock_in i
  WHERE NOT EXISTS (SELECT 1 FROM stock_history h WHERE h.symbol = i.symbol AND h.price_date = i.price_date)
),
u AS (
  SELECT 'coin' AS lake, year(price_date) AS y, 1 AS held, 0 AS added FROM coin_history
  UNION ALL SELECT 'coin', y, 0, 1 FROM coin_add
  UNION ALL SELECT 'stock', year(price_date), 1, 0 FROM stock_history
  UNION ALL SELECT 'stock', y, 0, 1 FROM stock_add
)
SELECT lake, CAST(y AS INTEGER) AS year, CAST(SUM(held) AS BIGINT) AS rows_held,
       CAST(SUM(added) AS BIGINT) AS rows_added, CAST(SUM(held) + SUM(added) AS BIGINT) AS rows_total
FROM u GROUP BY lake, y
"""
