"""Price forecasting from fractal-style window features (``coin_history`` opens).

Training rows are everything but each coin's last 40 rows; models are linear
least squares on ten window features; test rows are scored walk-forward from
actual opens only, so scoring is fully parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pricelens.operators import modeling as M
from pricelens.operators.tuning import length_scores
from pricelens.sources.tables import read_table


def _prices(spark, data_dir):
    return read_table(spark, data_dir, "coin_history").select("symbol", "price_date", "open_price_usd")


def price_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run of 14 consecutive stored opens per coin, with the next open as target."""
    return M.price_windows(_prices(spark, data_dir))


def fractal_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fractal-style features of each 14-open window."""
    w = M.price_windows(_prices(spark, data_dir))
    return w.select("symbol", "target_date", M.fractal_features(F.col("window")).alias("features"), "target")


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's rows split into training rows and its last 40 rows as test rows."""
    return M.holdout_split(_prices(spark, data_dir))


def price_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares model per coin: next open from the ten window features."""
    windows = M.training_windows(_prices(spark, data_dir).where(F.col("symbol").isNotNull()))
    return (M.fit_least_squares(windows, F.col("symbol"))
            .withColumnRenamed("key", "symbol")
            .filter(F.col("n_windows") >= M.MIN_WINDOWS))


def pooled_price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """One least-squares model over all coins' training windows."""
    prices = _prices(spark, data_dir)
    n_symbols = M.symbols_with_windows(prices).agg(F.count(F.lit(1))).scalar()
    return M.fit_least_squares(M.training_windows(prices), F.lit("all")).select(
        "n_windows", n_symbols.alias("n_symbols"), "intercept", "coefficients", "train_rmse")


def _scored(spark: SparkSession, data_dir: str) -> DataFrame:
    prices = _prices(spark, data_dir)
    models = price_models(spark, data_dir).select("symbol", "intercept", "coefficients")
    rows = M.walk_forward_windows(prices).join(models, "symbol")
    pred = M.predict(M.fractal_features(F.col("window")), F.col("intercept"), F.col("coefficients"))
    return rows.select("symbol", F.col("test_index").cast("int"), "target_date", "display_date",
                       "actual", pred.alias("predicted"), "actual_at_display", "anchor_open")


def walk_forward_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's model scored on its test rows after a warm-up of fifteen rows."""
    return _scored(spark, data_dir).select("symbol", "test_index", "target_date", "display_date",
                                           "actual", "predicted")


def anchored_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions rescaled so the first equals the actual open, lined up by display date.

    The factor comes from a window over each coin's 25 scored rows, so the
    scoring runs once.
    """
    scored = _scored(spark, data_dir)
    first = F.max(F.when(F.col("test_index") == M.WARM_UP, F.col("predicted"))).over(
        Window.partitionBy("symbol"))
    factor = F.try_divide(F.col("anchor_open"), first)
    return scored.select("symbol", "test_index", "display_date", "actual_at_display",
                         (F.col("predicted") * factor).alias("scaled"))


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean squared error of each coin model's unscaled test predictions."""
    preds = walk_forward_forecast(spark, data_dir)
    return preds.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("n_predictions"),
        F.avg(F.pow(F.col("actual") - F.col("predicted"), 2)).alias("mse"))


def next_open_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each coin's next daily open, by a model of its whole history, and anchored to the latest open.

    The anchored forecast is scaled by how far the model was off on the latest open.
    """
    prices = _prices(spark, data_dir).where(F.col("symbol").isNotNull())
    windows = M.price_windows(prices).select("symbol", M.fractal_features(F.col("window")).alias("features"), "target")
    models = M.fit_least_squares(windows, F.col("symbol")).withColumnRenamed("key", "symbol")
    latest = M.latest_windows(prices).join(models.where(F.col("n_windows") >= M.MIN_WINDOWS), "symbol")
    by_model = lambda window: M.predict(M.fractal_features(F.col(window)), F.col("intercept"), F.col("coefficients"))
    scored = latest.select("*", by_model("next_window").alias("predicted"), by_model("own_window").alias("fitted"))
    return scored.select("symbol", "last_date", F.col("last_value").alias("last_open_price_usd"),
                         F.date_add("last_date", 1).alias("forecast_date"), "n_windows", "predicted",
                         F.try_divide(F.col("predicted") * F.col("last_value"), F.col("fitted")).alias("anchored"))


def price_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each coin's model forecasts with windows of 11 to 30 opens, beside repeating the last open."""
    return length_scores(_prices(spark, data_dir).where(F.col("symbol").isNotNull()))


HOLDOUT_SPLIT_SQL = """
SELECT symbol, price_date, CAST(open_price_usd AS DOUBLE) AS open_price_usd,
       CASE WHEN rd <= 40 THEN 'test' ELSE 'train' END AS split,
       CASE WHEN rd <= 40 THEN CAST(LEAST(n, 40) - rd AS INTEGER) END AS test_index
FROM (SELECT *, ROW_NUMBER() OVER (PARTITION BY symbol ORDER BY price_date DESC) AS rd,
             COUNT(*) OVER (PARTITION BY symbol) AS n
      FROM coin_history)
"""

PRICE_WINDOWS_SQL = """
SELECT symbol, target_date, window_end_date, "window", target FROM (
  SELECT symbol, price_date AS target_date,
         LAG(price_date) OVER (PARTITION BY symbol ORDER BY price_date) AS window_end_date,
         list(CAST(open_price_usd AS DOUBLE)) OVER (PARTITION BY symbol ORDER BY price_date
              ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS "window",
         CAST(open_price_usd AS DOUBLE) AS target
  FROM coin_history)
WHERE len("window") = 14
"""


# The features written out for the default window (n = 14, k_max = 10): only
# c[0] = A and c[1] = B are non-zero, and the scale is 13 / 40 / 2 = 0.1625.
FRACTAL_FEATURES_SQL = """
WITH w AS (
  SELECT symbol, target_date, "window" AS x, target FROM (""" + PRICE_WINDOWS_SQL + """)
), m AS (
  SELECT *, (x[1] * x[1] + x[2] * x[2] + x[3] * x[3] + x[4] * x[4] + x[5] * x[5] + x[6] * x[6] + x[7] * x[7] + x[8] * x[8] + x[9] * x[9] + x[10] * x[10] + x[11] * x[11] + x[12] * x[12] + x[13] * x[13] + x[14] * x[14]) / 14.0 AS msq FROM w
)
SELECT symbol, target_date, [
         ln((abs((x[11]) / 1.0 - (x[1]) / 1.0) + abs((x[11]) / 1.0)) * 0.1625 / (msq + 0.1)) / ln(2),
         ln((abs((x[11] + x[12]) / 2.0 - (x[1] + x[2]) / 2.0) + abs((x[11] + x[12]) / 2.0)) * 0.1625 / (msq + 0.1)) / ln(3),
         ln((abs((x[11] + x[12] + x[13]) / 3.0 - (x[1] + x[2] + x[3]) / 3.0) + abs((x[11] + x[12] + x[13]) / 3.0)) * 0.1625 / (msq + 0.1)) / ln(4),
         ln((abs((x[11] + x[12] + x[13] + x[14]) / 4.0 - (x[1] + x[2] + x[3] + x[4]) / 4.0) + abs((x[11] + x[12] + x[13] + x[14]) / 4.0)) * 0.1625 / (msq + 0.1)) / ln(5),
         ln((abs((x[11] + x[12] + x[13] + x[14]) / 5.0 - (x[1] + x[2] + x[3] + x[4] + x[5]) / 5.0) + abs((x[11] + x[12] + x[13] + x[14]) / 5.0)) * 0.1625 / (msq + 0.1)) / ln(6),
         ln((abs((x[11] + x[12] + x[13] + x[14]) / 6.0 - (x[1] + x[2] + x[3] + x[4] + x[5] + x[6]) / 6.0) + abs((x[11] + x[12] + x[13] + x[14]) / 6.0)) * 0.1625 / (msq + 0.1)) / ln(7),
         ln((abs((x[11] + x[12] + x[13] + x[14]) / 7.0 - (x[1] + x[2] + x[3] + x[4] + x[5] + x[6] + x[7]) / 7.0) + abs((x[11] + x[12] + x[13] + x[14]) / 7.0)) * 0.1625 / (msq + 0.1)) / ln(8),
         ln((abs((x[11] + x[12] + x[13] + x[14]) / 8.0 - (x[1] + x[2] + x[3] + x[4] + x[5] + x[6] + x[7] + x[8]) / 8.0) + abs((x[11] + x[12] + x[13] + x[14]) / 8.0)) * 0.1625 / (msq + 0.1)) / ln(9),
         ln((abs((x[11] + x[12] + x[13] + x[14]) / 9.0 - (x[1] + x[2] + x[3] + x[4] + x[5] + x[6] + x[7] + x[8] + x[9]) / 9.0) + abs((x[11] + x[12] + x[13] + x[14]) / 9.0)) * 0.1625 / (msq + 0.1)) / ln(10),
         ln((abs((x[11] + x[12] + x[13] + x[14]) / 10.0 - (x[1] + x[2] + x[3] + x[4] + x[5] + x[6] + x[7] + x[8] + x[9] + x[10]) / 10.0) + abs((x[11] + x[12] + x[13] + x[14]) / 10.0)) * 0.1625 / (msq + 0.1)) / ln(11)
       ] AS features, target
FROM m
"""
