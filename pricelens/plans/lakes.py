"""Lake exports, per-symbol CSV exports and lake-based scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pricelens.functions.dates import utc_date
from pricelens.operators.loading import new_rows
from pricelens.plans import ingest
from pricelens.plans.pages import daily_forecasts_frame
from pricelens.session import work_path
from pricelens.sources import csv_export as CX
from pricelens.sources import lake as LK
from pricelens.sources.tables import read_table


def _export(spark, data_dir, table, kind):
    path = work_path(spark, f"{kind}_lake")
    LK.export_to_lake(read_table(spark, data_dir, table), path, kind)
    return LK.read_lake(spark, path, kind).drop("load_id").select(
        "symbol", "price_date", *LK.LAKE_VALUES[kind], "year", "month")


def coin_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored coin table exported to a year-partitioned Parquet lake; what the lake holds."""
    return _export(spark, data_dir, "coin_history", "coin")


def stock_history_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored stock table exported to a year-partitioned Parquet lake; what the lake holds."""
    return _export(spark, data_dir, "stock_history", "stock")


def symbol_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One date-ordered CSV file per stock symbol; the lines written, read back."""
    out = work_path(spark, "symbol_csv")
    CX.export_symbol_csv(spark, read_table(spark, data_dir, "stock_history"), out)
    return CX.read_csv_files(spark, out).withColumnRenamed("path", "file_name")


def merged_coin_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """The coin lake's content after merging the landed charts: stored rows plus absent days."""
    stored = read_table(spark, data_dir, "coin_history").select(
        "symbol", "price_date", F.col("open_price_usd").cast("double").alias("open_price_usd"))
    incoming = ingest.coin_chart_rows(spark, data_dir).select("symbol", "price_date", "open_price_usd")
    return stored.unionByName(new_rows(incoming, stored))


def published_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scraped 30-day forecasts scored against the opens that happened, by coin and horizon."""
    forecasts = daily_forecasts_frame(spark, data_dir)
    actual = merged_coin_prices(spark, data_dir).withColumnRenamed("price_date", "target_date")
    j = forecasts.join(actual, ["symbol", "target_date"])
    close = F.col("close_price_usd").cast("double")
    o = F.col("open_price_usd")
    return (j.select("symbol", F.datediff("target_date", utc_date(F.col("date_pred"))).alias("horizon"),
                     (F.try_divide(close - o, o) * F.lit(100.0)).alias("_pe"))
            .groupBy("symbol", "horizon")
            .agg(F.count(F.lit(1)).alias("n_forecasts"),
                 F.avg(F.abs("_pe")).alias("mean_abs_pct_error"),
                 F.avg("_pe").alias("mean_pct_error")))


COIN_HISTORY_EXPORT_SQL = """
SELECT symbol, price_date, arg_max(CAST(open_price_usd AS DOUBLE), loaded_at) AS open_price_usd,
       arg_max(CAST(total_volume_usd AS DOUBLE), loaded_at) AS total_volume_usd,
       arg_max(CAST(market_cap_usd AS DOUBLE), loaded_at) AS market_cap_usd,
       CAST(year(price_date) AS INTEGER) AS year, strftime(price_date, '%m') AS month
FROM coin_history GROUP BY symbol, price_date
"""

STOCK_HISTORY_EXPORT_SQL = """
SELECT symbol, price_date, arg_max(CAST(open_price_usd AS DOUBLE), loaded_at) AS open_price_usd,
       arg_max(CAST(high_price_usd AS DOUBLE), loaded_at) AS high_price_usd,
       arg_max(CAST(low_price_usd AS DOUBLE), loaded_at) AS low_price_usd,
       arg_max(CAST(close_price_usd AS DOUBLE), loaded_at) AS close_price_usd,
       arg_max(CAST(adj_close_price_usd AS DOUBLE), loaded_at) AS adj_close_price_usd,
       arg_max(CAST(volume AS BIGINT), loaded_at) AS volume,
       CAST(year(price_date) AS INTEGER) AS year, strftime(price_date, '%m') AS month
FROM stock_history GROUP BY symbol, price_date
"""

SYMBOL_CSV_EXPORT_SQL = """
SELECT CASE WHEN (SELECT COUNT(DISTINCT o.symbol) FROM stock_history o WHERE replace(o.symbol, '^', '') = replace(s.symbol, '^', '')) > 1
            THEN symbol ELSE replace(symbol, '^', '') END || '.csv' AS file_name, price_date AS date,
       open_price_usd, close_price_usd, adj_close_price_usd, volume AS total_volume_usd
FROM stock_history s
"""


def _accuracy_sql() -> str:
    from pricelens.plans.ingest import COIN_CHART_ROWS_SQL
    from pricelens.plans.pages import DAILY_FORECASTS_SQL
    return f"""
WITH f AS ({DAILY_FORECASTS_SQL}),
incoming AS ({COIN_CHART_ROWS_SQL}),
lake AS (
  SELECT symbol, price_date, CAST(open_price_usd AS DOUBLE) AS o FROM coin_history
  UNION ALL
  SELECT symbol, price_date, open_price_usd FROM incoming i
  WHERE NOT EXISTS (SELECT 1 FROM coin_history h WHERE h.symbol = i.symbol AND h.price_date = i.price_date)
),
j AS (
  SELECT f.symbol, CAST(f.target_date - CAST(f.date_pred AS DATE) AS INTEGER) AS horizon,
         (CAST(f.close_price_usd AS DOUBLE) - l.o) / l.o * 100 AS pe
  FROM f JOIN lake l ON l.symbol = f.symbol AND l.price_date = f.target_date
)
SELECT symbol, horizon, COUNT(*) AS n_forecasts, AVG(abs(pe)) AS mean_abs_pct_error, AVG(pe) AS mean_pct_error
FROM j GROUP BY symbol, horizon
"""


PUBLISHED_FORECAST_ACCURACY_SQL = _accuracy_sql()
