"""Price models over windows of many lengths, scored on the held-out rows."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.modeling import EPSILON, K_MAX, MIN_WINDOWS, TEST_ROWS

# Python workers receive this module's functions by value, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LENGTHS = range(11, 31)

_ROWS = "symbol string, window_length int, n long, previous double, row array<double>"
_SCORES = "symbol string, window_length int, n_windows long, mse double, naive_mse double"


def window_features(x: np.ndarray, k_max: int, epsilon: float) -> np.ndarray:
    """The model's ten features (see ``modeling.fractal_features``) of many windows, one a row."""
    n = x.shape[1]
    scale = (n - 1) / ((n - k_max) * k_max) / (2 * (n // k_max)) / (np.square(x).mean(axis=1) + epsilon)
    features = []
    for k in range(1, k_max + 1):
        means = [x[:, j : j + k].sum(axis=1) / k for j in range(0, n, k_max)] + [np.zeros(len(x))]
        length = np.abs(np.diff(means, axis=0)).sum(axis=0)
        with np.errstate(divide="ignore"):
            features.append(np.log(length * scale) / np.log(k + 1))
    return np.column_stack(features)


def length_scores(prices: DataFrame, lengths: range = LENGTHS, value: str = "open_price_usd") -> DataFrame:
    """Per symbol and window length, the squared error of its least-squares model on the last 40 rows.

    Models learn from the windows before those rows; ``naive_mse`` is the error of
    repeating the previous value, and ``best`` marks a symbol's least ``mse`` (the shorter
    window in a tie).  Lengths with fewer than 12 training windows have no row.  Windows
    of zeros have no features and are left out.

    Each row's last values are read once for all lengths.  Training rows are reduced to
    one small triangular block for each model before the shuffle; only the 40 test rows
    of a model travel as they are.
    """
    longest, k_max, epsilon, least = max(lengths), K_MAX, EPSILON, MIN_WINDOWS
    by_day = Window.partitionBy("symbol").orderBy("price_date")
    age = F.row_number().over(Window.partitionBy("symbol").orderBy(F.desc("price_date")))
    opens = prices.select("symbol", "price_date", F.col(value).cast("double").alias("target"))
    rows = opens.select("symbol", "target", (age <= TEST_ROWS).alias("test"), F.collect_list("target").over(by_day.rowsBetween(-longest, -1)).alias("before"))

    def reduce_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        blocks, counts = {}, {}
        for pdf in batches:
            for symbol, g in pdf.groupby("symbol", sort=False):
                size = g["before"].map(len).to_numpy()
                before = np.stack([np.pad(b, (longest - len(b), 0)) for b in g["before"]])
                target, test = g["target"].to_numpy(), g["test"].to_numpy()
                for n in lengths:
                    full = np.flatnonzero(size >= n)
                    m = np.column_stack([np.ones(len(full)), window_features(before[full, longest - n :], k_max, epsilon), target[full]])
                    usable = np.isfinite(m).all(axis=1)
                    held = usable & test[full]
                    if held.any():
                        yield pd.DataFrame({"symbol": symbol, "window_length": n, "n": 0, "previous": before[full[held], -1], "row": list(m[held])})
                    m = m[usable & ~test[full]]
                    if len(m):
                        key = symbol, n
                        counts[key] = counts.get(key, 0) + len(m)
                        blocks[key] = np.linalg.qr(np.vstack([blocks[key], m]) if key in blocks else m, mode="r")
        for (symbol, n), r in blocks.items():
            yield pd.DataFrame({"symbol": symbol, "window_length": n, "n": [counts[symbol, n]] + [0] * (len(r) - 1), "previous": None, "row": list(r)})

    def score(pdf: pd.DataFrame) -> pd.DataFrame:
        learnt = pdf["previous"].isna().to_numpy()
        n = int(pdf["n"].sum())
        if n < least or learnt.all():
            return pd.DataFrame(columns=["symbol", "window_length", "n_windows", "mse", "naive_mse"])
        m = np.stack(pdf["row"].to_numpy())
        r, test = np.linalg.qr(m[learnt], mode="r"), m[~learnt]
        weights = np.linalg.lstsq(r[:, :-1], r[:, -1], rcond=None)[0]
        error = lambda predicted: float(np.mean(np.square(test[:, -1] - predicted)))
        return pd.DataFrame({"symbol": pdf["symbol"][:1], "window_length": pdf["window_length"][:1], "n_windows": n,
                             "mse": error(test[:, :-1] @ weights), "naive_mse": error(pdf["previous"].to_numpy(dtype=float)[~learnt])})

    scores = rows.mapInPandas(reduce_rows, _ROWS).groupBy("symbol", "window_length").applyInPandas(score, _SCORES)
    best = F.row_number().over(Window.partitionBy("symbol").orderBy("mse", "window_length")) == 1
    return scores.withColumn("best", best)
