"""Fractal-style window features and linear price models, per symbol or pooled.

Windows and features are built with window functions and array expressions in
the JVM.  Least squares is solved by tall-skinny QR: every partition reduces
its rows of ``[1, features, target]`` to a small triangular block per model
key (map side), and the blocks of a key are combined and solved in one small
group.  That group holds at most 12 rows for each partition, whatever the
number of training windows, so one pooled model over all symbols scales like
the per-symbol models.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Python workers receive this module's batch functions by value, so executors
# need only NumPy and pandas, not this package, on their path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

WINDOW = 14
K_MAX = 10
EPSILON = 0.1
TEST_ROWS = 40
WARM_UP = 15
MIN_WINDOWS = 12


def price_windows(prices: DataFrame, size: int = WINDOW, value: str = "open_price_usd") -> DataFrame:
    """Every run of ``size`` consecutive stored values with the next value as target.

    A series of n rows gives n - size rows (consecutive rows, whatever the date gap).
    """
    w = Window.partitionBy("symbol").orderBy("price_date")
    v = F.col(value).cast("double")
    base = prices.select("symbol", "price_date", v.alias("_v"))
    out = base.select(
        "symbol", F.col("price_date").alias("target_date"),
        F.lag("price_date", 1).over(w).alias("window_end_date"),
        F.collect_list("_v").over(w.rowsBetween(-size, -1)).alias("window"),
        F.col("_v").alias("target"))
    return out.filter(F.size("window") == size)


def _sum(terms: list[Column]) -> Column:
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def fractal_features(window: Column, n: int = WINDOW, k_max: int = K_MAX,
                     epsilon: float = EPSILON) -> Column:
    """The ten features of a window ``x[0..n-1]`` (one per k = 1..k_max).

    For each k: ``c[j] = (1/k) * sum(x[m + j*k_max] for m < k, index < n)``,
    ``S = sum |c[j+1] - c[j]|``,
    ``K = S * (n-1) / ((n-k_max) * k_max) / (2 * floor(n/k_max) * (mean(x^2) + epsilon))``
    and the feature is ``ln(K) / ln(k+1)``.  This is the model's own definition,
    not the published Higuchi estimator.  Built as plain expressions over array
    positions, so it runs inside whole-stage code generation.
    """
    if n <= k_max:
        raise ValueError("window must be longer than k_max")
    x = [F.get(window, i) for i in range(n)]
    msq = _sum([xi * xi for xi in x]) / F.lit(float(n))
    scale = (n - 1) / ((n - k_max) * k_max) / (2 * (n // k_max))
    feats = []
    for k in range(1, k_max + 1):
        c = []
        j = 0
        while j * k_max < n:
            idx = [m + j * k_max for m in range(k) if m + j * k_max < n]
            c.append(_sum([x[i] for i in idx]) / F.lit(float(k)))
            j += 1
        c.append(F.lit(0.0))
        s = _sum([F.abs(c[i + 1] - c[i]) for i in range(len(c) - 1)])
        big_k = s * F.lit(scale) / (msq + F.lit(epsilon))
        feats.append(F.ln(big_k) / F.lit(float(np.log(k + 1))))
    return F.array(*feats)


def holdout_split(prices: DataFrame, test_rows: int = TEST_ROWS,
                  value: str = "open_price_usd") -> DataFrame:
    """The last ``test_rows`` rows of each series are test rows, the rest training rows."""
    w = Window.partitionBy("symbol")
    desc = w.orderBy(F.col("price_date").desc())
    base = prices.select("symbol", "price_date", F.col(value).cast("double").alias("open_price_usd"),
                         F.row_number().over(desc).alias("_rd"), F.count(F.lit(1)).over(w).alias("_n"))
    test = F.col("_rd") <= test_rows
    return base.select(
        "symbol", "price_date", "open_price_usd",
        F.when(test, "test").otherwise("train").alias("split"),
        F.when(test, F.least(F.col("_n"), F.lit(test_rows)) - F.col("_rd")).cast("int").alias("test_index"))


# ---------------------------------------------------------------- least squares

_BLOCK = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("r", T.ArrayType(T.DoubleType()))])
_MODEL = T.StructType([
    T.StructField("key", T.StringType()), T.StructField("n_windows", T.LongType()),
    T.StructField("intercept", T.DoubleType()),
    T.StructField("coefficients", T.ArrayType(T.DoubleType())),
    T.StructField("train_rmse", T.DoubleType())])


def _qr_blocks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map side: each key's rows of a partition reduced to the R of their QR, batch by batch."""
    blocks, counts = {}, {}
    for pdf in batches:
        for key, g in pdf.groupby("key", sort=False, dropna=False):
            key = None if pd.isna(key) else key
            feats = np.stack(g["features"].to_numpy())
            m = np.column_stack([np.ones(len(g)), feats, g["target"].to_numpy(dtype=float)])
            if key in blocks:
                m = np.vstack([blocks[key], m])
            blocks[key] = np.linalg.qr(m, mode="r")
            counts[key] = counts.get(key, 0) + len(g)
    for key, r in blocks.items():
        yield pd.DataFrame({"key": [key] * len(r), "n": [counts[key]] + [0] * (len(r) - 1), "r": list(r)})


def _solve(pdf: pd.DataFrame) -> pd.DataFrame:
    """Reduce side: stack a key's R blocks, QR again, and solve the triangular system.

    What the solution leaves of the triangular block is as long as the vector of
    all residuals, so the training error needs no second pass over the rows.
    """
    r = np.linalg.qr(np.stack(pdf["r"].to_numpy()), mode="r")
    n = int(pdf["n"].sum())
    beta = np.linalg.lstsq(r[:, :-1], r[:, -1], rcond=None)[0]
    rmse = np.linalg.norm(r[:, :-1] @ beta - r[:, -1]) / np.sqrt(n)
    return pd.DataFrame({"key": [pdf["key"].iloc[0]], "n_windows": [n], "intercept": [float(beta[0])],
                         "coefficients": [beta[1:].tolist()], "train_rmse": [float(rmse)]})


def fit_least_squares(rows: DataFrame, key: Column) -> DataFrame:
    """Least squares with an intercept of ``target`` on ``features``, one model per ``key``.

    ``rows`` holds ``features`` (array<double>) and ``target``.  Returns ``key``,
    ``n_windows``, ``intercept``, ``coefficients`` and ``train_rmse``, the root mean
    squared residual.
    """
    prepared = rows.select(key.cast("string").alias("key"), "features", "target")
    blocks = prepared.mapInPandas(_qr_blocks, _BLOCK)
    return blocks.groupBy("key").applyInPandas(_solve, _MODEL)


def predict(features: Column, intercept: Column, coefficients: Column) -> Column:
    """``intercept + coefficients . features``."""
    dot = F.aggregate(F.zip_with(coefficients, features, lambda a, b: a * b), F.lit(0.0),
                      lambda acc, v: acc + v)
    return intercept + dot


def training_windows(prices: DataFrame) -> DataFrame:
    """Features and targets of windows built from training rows only."""
    train = holdout_split(prices).filter(F.col("split") == "train")
    w = price_windows(train)
    return w.select("symbol", "target_date", fractal_features(F.col("window")).alias("features"), "target")


def latest_windows(prices: DataFrame, size: int = WINDOW, value: str = "open_price_usd") -> DataFrame:
    """The windows around each series' last stored value.

    Per symbol with more than ``size`` rows: last_date, last_value, ``own_window`` (the
    ``size`` values before the last one) and ``next_window`` (the last ``size`` values,
    whose target is not known yet).
    """
    newest = Window.partitionBy("symbol").orderBy(F.col("price_date").desc())
    rows = prices.select("symbol", "price_date", F.col(value).cast("double").alias("v"), F.row_number().over(newest).alias("age"))
    last = rows.where(F.col("age") <= size + 1).groupBy("symbol").agg(F.sort_array(F.collect_list(F.struct("price_date", "v"))).alias("rows"))
    last = last.where(F.size("rows") == size + 1).select("symbol", F.element_at("rows", -1).alias("last"), F.col("rows.v").alias("values"))
    return last.select("symbol", F.col("last.price_date").alias("last_date"), F.col("last.v").alias("last_value"),
                       F.slice("values", 1, size).alias("own_window"), F.slice("values", 2, size).alias("next_window"))


def symbols_with_windows(prices: DataFrame) -> DataFrame:
    """Symbols with a training window: those with more rows than the test rows and one window take."""
    counts = prices.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") > TEST_ROWS + WINDOW).select("symbol")


def walk_forward_windows(prices: DataFrame, test_rows: int = TEST_ROWS,
                         warm_up: int = WARM_UP, size: int = WINDOW) -> DataFrame:
    """Scoring windows for the test rows of each series with a full test set.

    For test row i >= ``warm_up``, the window is the actual test opens
    ``t[i-15..i-2]`` and the estimate is for row i-1; the display date is row
    i+1's date, or the last test date plus one day.  All windows are actuals,
    so every row is scored independently.  Each row also carries the open shown
    on its display date and the open of test row ``warm_up`` (the anchor).
    """
    split = holdout_split(prices, test_rows).filter(F.col("split") == "test")
    w = Window.partitionBy("symbol").orderBy("test_index")
    full = F.count(F.lit(1)).over(Window.partitionBy("symbol"))
    anchor = F.max(F.when(F.col("test_index") == warm_up, F.col("open_price_usd"))).over(
        Window.partitionBy("symbol"))
    rows = split.select(
        "symbol", "test_index", full.alias("_n"),
        F.lag("price_date", 1).over(w).alias("target_date"),
        F.lag("open_price_usd", 1).over(w).alias("actual"),
        F.coalesce(F.lead("price_date", 1).over(w), F.date_add("price_date", 1)).alias("display_date"),
        F.lead("open_price_usd", 1).over(w).alias("actual_at_display"),
        anchor.alias("anchor_open"),
        F.collect_list("open_price_usd").over(w.rowsBetween(-warm_up, -2)).alias("window"))
    return rows.filter((F.col("_n") == test_rows) & (F.col("test_index") >= warm_up)
                       & (F.size("window") == size)).drop("_n")
