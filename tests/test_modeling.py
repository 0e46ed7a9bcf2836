"""Windows, features and least-squares models against NumPy brute force."""

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricelens.operators import modeling as M
from pricelens.plans import forecasting as FP
from pricelens.sources.tables import read_table

from .helpers import coin_frame


def features_np(x, k_max=10, eps=0.1):
    """The feature definition written out directly in NumPy."""
    n = len(x)
    out = []
    for k in range(1, k_max + 1):
        c = np.zeros(n)
        for j in range(n):
            c[j] = sum(x[m + j * k_max] for m in range(k) if m + j * k_max < n) / k
        s = np.sum(np.abs(np.diff(c)))
        big_k = s * (n - 1) / ((n - k_max) * k_max) / (2 * (n // k_max) * (np.mean(np.square(x)) + eps))
        out.append(math.log(big_k) / math.log(k + 1))
    return out


def test_constant_window_features(spark):
    f = spark.range(1).select(M.fractal_features(F.array(*[F.lit(100.0)] * 14)).alias("f")).first().f
    assert f[0] == pytest.approx(-9.2654, abs=1e-4)
    assert f[9] == pytest.approx(-2.6783, abs=1e-4)
    assert f == pytest.approx(features_np(np.full(14, 100.0)), rel=1e-12)


def test_features_match_numpy(spark, sf001):
    rows = FP.price_windows(spark, sf001).limit(50).collect()
    feats = FP.fractal_features(spark, sf001)
    got = {(r.symbol, r.target_date): r.features for r in feats.collect()}
    for r in rows:
        assert got[(r.symbol, r.target_date)] == pytest.approx(features_np(np.array(r.window)), rel=1e-9)


def test_hundred_row_series(spark):
    opens = [100 + 5 * math.sin(i / 3) + i * 0.1 for i in range(100)]
    prices = coin_frame(spark, [round(o, 6) for o in opens])
    split = M.holdout_split(prices)
    assert split.filter("split = 'train'").count() == 60
    assert [r.test_index for r in split.filter("split = 'test'").orderBy("price_date").collect()] == list(range(40))
    assert M.training_windows(prices).count() == 46
    assert M.price_windows(prices).count() == 86
    scored = M.walk_forward_windows(prices).orderBy("test_index").collect()
    assert len(scored) == 25 and scored[0].test_index == 15
    test = [r.open_price_usd for r in split.filter("split = 'test'").orderBy("price_date").collect()]
    # Windows hold actual opens t[i-15..i-2]; the estimate is for row i-1.
    for r in scored:
        i = r.test_index
        assert r.window == test[i - 15:i - 1] and r.actual == test[i - 1]
    assert scored[-1].display_date == dt.date(2024, 1, 1) + dt.timedelta(days=100)


def test_short_series_is_all_test(spark):
    split = M.holdout_split(coin_frame(spark, list(range(1, 11)))).collect()
    assert {r.split for r in split} == {"test"} and sorted(r.test_index for r in split) == list(range(10))


def _lstsq_rmse(x, y):
    a = np.column_stack([np.ones(len(x)), x])
    beta, *_ = np.linalg.lstsq(a, y, rcond=None)
    return math.sqrt(np.mean((a @ beta - y) ** 2)), beta


def test_per_symbol_models_reach_least_squares_minimum(spark, sf001):
    models = {r.symbol: r for r in FP.price_models(spark, sf001).collect()}
    windows = M.training_windows(read_table(spark, sf001, "coin_history")).collect()
    by_symbol = {}
    for w in windows:
        by_symbol.setdefault(w.symbol, []).append(w)
    assert set(models) == {s for s, ws in by_symbol.items() if len(ws) >= 12}
    for sym, ws in by_symbol.items():
        x = np.array([w.features for w in ws])
        y = np.array([w.target for w in ws])
        best, _ = _lstsq_rmse(x, y)
        m = models[sym]
        assert m.n_windows == len(ws)
        pred = m.intercept + x @ np.array(m.coefficients)
        assert math.sqrt(np.mean((pred - y) ** 2)) == pytest.approx(best, rel=1e-6)
        assert m.train_rmse == pytest.approx(best, rel=1e-6)


def test_pooled_model(spark, sf001):
    pooled = FP.pooled_price_model(spark, sf001).collect()
    assert len(pooled) == 1
    windows = M.training_windows(read_table(spark, sf001, "coin_history")).collect()
    x = np.array([w.features for w in windows])
    y = np.array([w.target for w in windows])
    best, _ = _lstsq_rmse(x, y)
    assert pooled[0].n_windows == len(windows)
    assert pooled[0].n_symbols == len({w.symbol for w in windows})
    assert pooled[0].train_rmse == pytest.approx(best, rel=1e-6)


def test_walk_forward_and_anchoring(spark, sf001):
    preds = FP.walk_forward_forecast(spark, sf001).collect()
    per_symbol = {}
    for p in preds:
        per_symbol.setdefault(p.symbol, []).append(p)
    assert all(len(v) == 25 for v in per_symbol.values())
    anchored = {(r.symbol, r.test_index): r for r in FP.anchored_forecast(spark, sf001).collect()}
    split = FP.holdout_split(spark, sf001).filter("split = 'test'").collect()
    t15 = {r.symbol: r.open_price_usd for r in split if r.test_index == 15}
    for sym in per_symbol:
        assert anchored[(sym, 15)].scaled == pytest.approx(t15[sym], rel=1e-9)
        assert anchored[(sym, 39)].actual_at_display is None
    errors = {r.symbol: r for r in FP.forecast_error(spark, sf001).collect()}
    for sym, ps in per_symbol.items():
        mse = np.mean([(p.actual - p.predicted) ** 2 for p in ps])
        assert errors[sym].n_predictions == 25 and errors[sym].mse == pytest.approx(mse, rel=1e-9)
