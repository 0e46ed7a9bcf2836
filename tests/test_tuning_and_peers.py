"""Window lengths and correlated assets against plain NumPy."""

import datetime as dt

import numpy as np
import pytest

from pricelens.operators import peers
from pricelens.operators.tuning import length_scores

from .helpers import coin_frame
from .test_modeling import features_np


def test_window_lengths_match_direct_least_squares(spark):
    rng = np.random.default_rng(4)
    opens = [round(float(x), 6) for x in 100 * np.exp(np.cumsum(rng.normal(0, 0.03, 85)))]
    prices = coin_frame(spark, opens).unionByName(coin_frame(spark, opens[:50], "SHORT")).unionByName(coin_frame(spark, [0] * 90, "ZERO"))
    got = {r.window_length: r for r in length_scores(prices).collect()}
    assert {r.symbol for r in got.values()} == {"AAA"}
    for n in range(11, 31):
        rows = [(features_np(np.array(opens[i - n : i])), opens[i], opens[i - 1]) for i in range(n, 85)]
        f, y, before = (np.array(c) for c in zip(*rows))
        m = np.column_stack([np.ones(len(f)), f])
        weights = np.linalg.lstsq(m[:-40], y[:-40], rcond=None)[0]
        r = got[n]
        assert r.n_windows == 85 - 40 - n and r.naive_mse == pytest.approx(np.mean((y - before)[-40:] ** 2))
        assert r.mse == pytest.approx(np.mean((y - m @ weights)[-40:] ** 2), rel=1e-5)
    assert [r.window_length for r in got.values() if r.best] == [min(got.values(), key=lambda r: r.mse).window_length]


def test_peers_match_pairwise_correlation(spark, monkeypatch):
    rng = np.random.default_rng(2)
    base = rng.normal(size=400)
    series = {("coin", f"C{i}"): base * rng.normal() + rng.normal(size=400) for i in range(12)}
    series["stock", "COPY"] = series["stock", "C0"] = series["coin", "C0"]
    series["stock", "FLAT"] = np.full(400, 0.1)
    # Varies, but not on the days that the others have.
    series["stock", "LATE"] = np.where(np.arange(400) < 20, base, 0.3)
    series["stock", "FEW"] = np.where(np.arange(400) < 200, base, np.nan)
    rows = [(*k, d, float(v)) for k, x in series.items() for d, v in enumerate(x) if not np.isnan(v) and (k[1] == "LATE" or d >= 20) and (d % 7 or k[1] != "C3")]
    changes = spark.createDataFrame(rows, "source string, symbol string, day int, change double")
    known = {k: {r[2]: r[3] for r in rows if r[:2] == k} for k in series}
    want = {}
    for a in series:
        found = []
        for b in series:
            days = sorted(known[a].keys() & known[b].keys())
            x, y = ([known[k][d] for d in days] for k in (a, b))
            if a != b and len(days) >= 250 and len(set(x)) > 1 and len(set(y)) > 1:
                found.append((-round(float(np.corrcoef(x, y)[0, 1]), 6), *b, len(days)))
        want.update({(*a, i + 1): (p[1], p[2], -p[0], p[3]) for i, p in enumerate(sorted(found)[:5])})
    for size in (256, 4):  # all assets in one block, or spread over several
        monkeypatch.setattr(peers, "BLOCK", size)
        got = {tuple(r[:3]): tuple(r[3:]) for r in peers.correlated_peers(changes).collect()}
        assert got.keys() == want.keys() and len(got) == 13 * 5 + 5
        assert all(got[k][:2] == want[k][:2] and got[k][3] == want[k][3] and abs(got[k][2] - want[k][2]) < 2e-6 for k in want)


def test_changes_need_neighbouring_trading_days(spark):
    day = lambda i: dt.date(2024, 1, i)
    rows = [("coin", "A", day(1), 1.0), ("coin", "A", day(2), 9.0), ("coin", "A", day(3), 2.0), ("coin", "A", day(5), 3.0), ("coin", "A", day(6), 0.0), ("coin", "A", day(7), 1.0)]
    prices = spark.createDataFrame(rows, "source string, symbol string, price_date date, open double")
    days = spark.createDataFrame([(day(i),) for i in (1, 3, 4, 5, 6, 7)], "price_date date")
    assert sorted((r.day, r.change) for r in peers.daily_changes_on(prices, days).collect()) == [(1, 1.0), (4, -1.0)]
