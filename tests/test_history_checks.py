"""Gaps, landed price outcomes, holdings and forecasts by hand-worked cases.  All rows are made up."""

import datetime as dt
from decimal import Decimal

import numpy as np

from pricelens.operators import modeling as M
from pricelens.operators.cycles import cycle_moves
from pricelens.operators.gaps import missing_runs, number_days
from pricelens.operators.portfolio import month_prices, monthly_value
from pricelens.plans.corrections import correct_table
from pricelens.schemas import STOCK_HISTORY

from .helpers import coin_frame

D = dt.date
POINTS = "payload_id long, pos int, symbol string, price_date date, fetched_at timestamp, bad_columns array<string>"


def test_gaps(spark):
    days = lambda *x: spark.createDataFrame([("A", n) for n in x] + [("B", 7)], "symbol string, number int")
    got = missing_runs(days(1, 2, 5, 7, 7), days(0, 3, 5, 6, 6, 9)).collect()
    assert sorted(tuple(r) for r in got) == [("A", 3, 4, 2, 1), ("A", 6, 6, 1, 1)]
    dates = spark.createDataFrame([(D(2024, 1, 5),), (D(2024, 1, 8),), (D(2024, 1, 5),), (None,)], "price_date date")
    assert sorted(tuple(r) for r in number_days(dates).collect()) == [(D(2024, 1, 5), 1), (D(2024, 1, 8), 2)]


def test_holdings_at_month_ends(spark):
    t = lambda s, m, d, kind, amount, price: (s, dt.datetime(2024, m, d, 23), kind, amount, price, 1.0)
    trades = [t("C", 1, 31, "buy", 2.0, 10.0), t("C", 3, 1, "sell", 3.0, 20.0), t("C", 3, 2, "gift", 9.0, 1.0), t("C", 3, 2, "buy", float("nan"), 1.0), t("N", 4, 1, "buy", 1.0, 1.0)]
    trades = spark.createDataFrame(trades, "symbol string, traded_at timestamp, type string, amount double, price double, fee double")
    coins = coin_frame(spark, [5, 7], "C", dates=[D(2023, 12, 1), D(2024, 2, 5)])
    got = monthly_value(trades, month_prices(coins, spark.createDataFrame([], STOCK_HISTORY)), D(2024, 4, 1)).collect()
    assert [tuple(r) for r in sorted(got)] == [
        ("C", D(2024, 1, 31), Decimal("2.00000000"), 20.0, 0.0, D(2023, 12, 1), 5.0, 10.0, -10.0),
        ("C", D(2024, 2, 29), Decimal("2.00000000"), 20.0, 0.0, D(2024, 2, 5), 7.0, 14.0, -6.0),
        ("C", D(2024, 3, 31), Decimal("-1.00000000"), 20.0, 60.0, D(2024, 2, 5), 7.0, -7.0, 33.0),
        ("C", D(2024, 4, 30), Decimal("-1.00000000"), 20.0, 60.0, D(2024, 2, 5), 7.0, -7.0, 33.0),
        ("N", D(2024, 4, 30), Decimal("1.00000000"), 1.0, 0.0, None, None, None, None),
    ]


def test_latest_windows(spark):
    opens = list(np.arange(1.0, 21.0))
    got = M.latest_windows(coin_frame(spark, opens).union(coin_frame(spark, opens[:14], "SHORT"))).collect()
    assert [(r.symbol, r.last_value, r.own_window, r.next_window) for r in got] == [("AAA", 20.0, opens[5:19], opens[6:])]


def test_rise_and_worst_fall_of_a_cycle(spark):
    days = [D(2020, 5, 10), *(D(2020, 6, i) for i in range(1, 6)), D(2024, 4, 19)]
    got = sorted(tuple(r) for r in cycle_moves(coin_frame(spark, [999, 100, 150, 90, 200, 130, 7], dates=days)).collect())
    assert got[0][1] == D(2016, 7, 9) and got[2][1:] == (D(2024, 4, 19), 1, D(2024, 4, 19), 7.0, D(2024, 4, 19), 7.0, 0, 0.0, 0.0)
    assert got[1][1:] == (D(2020, 5, 11), 5, D(2020, 6, 1), 100.0, D(2020, 6, 4), 200.0, 24, 100.0, 40.0)


def test_corrections(spark, scratch):
    values = ["close_price_usd", "adj_close_price_usd"]
    row = lambda day, adjusted, loaded: ("A", D(2024, 1, day), *[Decimal(1)] * 3, Decimal(5), Decimal(adjusted), Decimal(1), dt.datetime(2024, 2, loaded))
    stored = spark.createDataFrame([row(1, 5, 1), row(2, 4, 1), row(3, 5, 9), row(4, 5, 1)], STOCK_HISTORY)
    new = [("A", D(2024, 1, d), v, dt.datetime(2024, 2, 5), 7) for d, v in ((1, "6.005"), (2, "6"), (3, "6"), (4, "1e30"), (5, "6"))]
    new = spark.createDataFrame(new, "symbol string, price_date date, close_price_usd string, fetched_at timestamp, payload_id long")
    correct = lambda table, path: sorted(tuple(r)[1:5] for r in correct_table(table, new, values, {values[1]: values[0]}, path).collect())
    assert correct(stored, f"{scratch}-1") == [(D(2024, 1, 1), values[1], 5.0, 6.01), (D(2024, 1, 1), values[0], 5.0, 6.01), (D(2024, 1, 2), values[0], 5.0, 6.0)]
    corrected = spark.read.schema(STOCK_HISTORY).parquet(f"{scratch}-1")
    assert corrected.count() == 4 and correct(corrected, f"{scratch}-2") == []
