"""Hand-worked cases for the per-symbol series operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.functions.buckets import MOVE_EDGES, change_bucket, move_bucket
from pricelens.operators import regimes as R
from pricelens.operators import series as S

from .helpers import coin_frame

D = dt.date


def test_changes_buckets_and_stats(spark):
    prices = coin_frame(spark, [100, 105, 105, 94.5, 141.75])
    ch = S.daily_changes(prices).orderBy("price_date").collect()
    assert [r.change_perc for r in ch] == [None, pytest.approx(5), 0, pytest.approx(-10), pytest.approx(50)]
    assert [r.bucket for r in ch] == [None, 6, 1, -10, None]
    stats = S.daily_change_stats(S.daily_changes(prices)).collect()[0]
    assert stats.n_changes == 4
    assert stats.avg_change == pytest.approx(11.25)
    assert stats.avg_abs_change == pytest.approx(16.25)
    assert (stats.max_change, stats.min_change) == (pytest.approx(50), pytest.approx(-10))
    assert (stats.min_abs_change, stats.max_abs_change) == (0, pytest.approx(50))


def test_single_row_symbol_has_no_statistics(spark):
    stats = S.daily_change_stats(S.daily_changes(coin_frame(spark, [7]))).collect()[0]
    assert stats.n_changes == 0 and stats.avg_change is None


def test_histogram_shares(spark):
    prices = coin_frame(spark, [100, 105, 105, 94.5, 141.75])
    hist = {r.bucket: (r.n_days, r.share_perc) for r in S.change_histogram(S.daily_changes(prices)).collect()}
    assert hist == {None: (2, pytest.approx(40)), 6: (1, pytest.approx(20)),
                    1: (1, pytest.approx(20)), -10: (1, pytest.approx(20))}


def test_bucket_edges_are_exact(spark):
    # Moves of exactly -40, -4, -1, 1, 4 and 40 percent from a price of 3.
    prev = [3] * 6
    new = ["1.8", "2.88", "2.97", "3.03", "3.12", "4.2"]
    df = spark.createDataFrame([(p, n) for p, n in zip(prev, new)], "p int, n string").select(
        F.col("p").cast("decimal(28,18)").alias("p"), F.col("n").cast("decimal(28,18)").alias("n"))
    got = [r.b for r in df.select(move_bucket(F.col("n"), F.col("p")).alias("b")).collect()]
    assert got == [None, -4, -1, 1, 4, 40]


def test_change_bucket_on_doubles(spark):
    vals = [-40.0, -4.0, -1.0, 1.0, 4.0, 40.0, 4.0000001, 40.0001, None]
    df = spark.createDataFrame([(v,) for v in vals], "c double")
    got = [r.b for r in df.select(change_bucket(F.col("c")).alias("b")).collect()]
    assert got == [None, -4, -1, 1, 4, 40, 6, None, None]
    assert list(MOVE_EDGES) == sorted(MOVE_EDGES)


def test_boxes_example(spark):
    prices = coin_frame(spark, [100, 101, 102, 101, 100, 110, 111, 112, 111, 110])
    boxes = R.box_periods(prices).collect()
    assert len(boxes) == 1
    b = boxes[0]
    assert (b.box_start, b.box_end, b.n_days) == (D(2024, 1, 1), D(2024, 1, 5), 5)
    regimes = R.price_regimes(prices).orderBy("price_date").collect()
    assert [r.flagged for r in regimes] == [False] * 5 + [True] + [False] * 4
    assert [r.regime for r in regimes] == [0] * 5 + [1] * 5
    assert [r.regime_unflagged for r in regimes] == [5] * 5 + [4] * 5


def test_band_follows_previous_row(spark):
    # A steady 2% daily climb never leaves the band, so it is one box.
    opens = [round(100 * 1.02 ** i, 6) for i in range(8)]
    boxes = R.box_periods(coin_frame(spark, opens)).collect()
    assert [(b.n_days, b.regime) for b in boxes] == [(8, 0)]


def test_band_edge_is_inside(spark):
    # Exactly 3% up then exactly 3% down stay unflagged.
    regimes = R.price_regimes(coin_frame(spark, [100, 103, "99.91"])).orderBy("price_date").collect()
    assert [r.flagged for r in regimes] == [False, False, False]


def test_low_volume_boxes_drop_loud_days(spark):
    opens = [100, 100, 100, 100, 100, 100, 100]
    vols = [10, 5, 4, 3, 2, 1, 100]
    boxes = R.box_periods(coin_frame(spark, opens, volumes=vols), low_volume=True).collect()
    # Day 1 equals its own average (not below); the last day is loud.
    assert [(b.box_start, b.n_days) for b in boxes] == [(D(2024, 1, 2), 5)]


def test_annual_open_returns(spark):
    prices = coin_frame(spark, [100, 150, 75], dates=[D(2020, 1, 1), D(2021, 1, 1), D(2022, 1, 1)])
    rows = S.period_open_returns(prices, "year").orderBy("year").collect()
    assert [r.year for r in rows] == [2020, 2021, 2022]
    assert [r.return_perc for r in rows] == [pytest.approx(50), pytest.approx(-50), None]


def test_missing_period_start_spans_to_next(spark):
    prices = coin_frame(spark, [100, 200], dates=[D(2020, 1, 1), D(2022, 1, 1)])
    r = S.period_open_returns(prices, "year").orderBy("year").first()
    assert r.next_date == D(2022, 1, 1) and r.return_perc == pytest.approx(100)


def test_monthly_candles(spark):
    prices = coin_frame(spark, [10, 14, 8, 12], start=D(2024, 3, 3))
    c = S.monthly_candles(prices).collect()[0]
    assert (c.open, c.high, c.low, c.close, c.n_days) == (10, 14, 8, 12, 4)


def test_large_move_gaps(spark):
    prices = coin_frame(spark, [100, 106, 106, 113, 200, 212])
    up = S.large_move_gaps(S.daily_changes(prices), "up").orderBy("price_date").collect()
    # The +77% move is outside every bucket and is left out.
    assert [(r.price_date, r.prev_date, r.n_days) for r in up] == [
        (D(2024, 1, 2), None, None), (D(2024, 1, 4), D(2024, 1, 2), 2), (D(2024, 1, 6), D(2024, 1, 4), 2)]


def test_rank_in_month_counts_stored_days(spark):
    prices = coin_frame(spark, [1, 2, 3], start=D(2024, 1, 30))
    rows = S.rank_in_month(prices).orderBy("price_date").collect()
    assert [(r.rank_from_start, r.rank_from_end) for r in rows] == [(1, 2), (2, 1), (1, 1)]


def test_expanding_average_is_cumulative(spark):
    prices = coin_frame(spark, [1, 1, 1], volumes=[10, 20, 60])
    rows = S.expanding_avg_volume(prices).orderBy("price_date").collect()
    assert [r.avg_volume for r in rows] == [10, 15, 30]


def test_symbols_do_not_affect_each_other(spark):
    a = coin_frame(spark, [100, 105, 99], symbol="AAA")
    b = coin_frame(spark, [5, 6, 7], symbol="BBB")
    alone = S.daily_changes(a).collect()
    together = S.daily_changes(a.unionByName(b)).filter("symbol = 'AAA'").collect()
    assert sorted(alone) == sorted(together)


def test_approx_percentiles_hold_their_rank_bound(spark, sf001):
    from pricelens.plans import coin_reports
    changes = {}
    for r in coin_reports.daily_changes(spark, sf001).collect():
        if r.change_perc is not None:
            changes.setdefault(r.symbol, []).append(r.change_perc)
    rows = coin_reports.approx_change_percentiles(spark, sf001).collect()
    assert {r.symbol for r in rows} == set(changes)
    for r in rows:
        vals = changes[r.symbol]
        n = len(vals)
        assert r.n_changes == n
        for q, v in ((0.05, r.p05), (0.5, r.p50), (0.95, r.p95)):
            assert v in vals
            at_most = sum(1 for x in vals if x <= v)
            assert (q - 0.01) * n <= at_most <= (q + 0.01) * n + 1


def test_rank_in_year(spark):
    prices = coin_frame(spark, [1, 2, 3], dates=[D(2023, 12, 31), D(2024, 1, 1), D(2024, 6, 1)])
    rows = S.rank_in_period(prices, "year").orderBy("price_date").collect()
    assert [(r.year_start, r.rank_from_start, r.rank_from_end) for r in rows] == [
        (D(2023, 1, 1), 1, 1), (D(2024, 1, 1), 1, 2), (D(2024, 1, 1), 2, 1)]


def test_histogram_shares_sum_to_100(spark, sf001):
    from pricelens.plans import coin_reports
    rows = coin_reports.change_histogram(spark, sf001).collect()
    totals = {}
    for r in rows:
        totals[r.symbol] = totals.get(r.symbol, 0.0) + r.share_perc
    assert totals and all(t == pytest.approx(100.0) for t in totals.values())
