"""Landed responses: parsing, rejection of bad payloads, per-key choice.

Every response body below is made up for the tests.
"""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from pricelens.sources import payloads as P

UTC = dt.timezone.utc
DAY = 86_400_000
T0 = 1_735_689_600_000  # 2025-01-01T00:00:00Z


def charts(spark, rows):
    return spark.createDataFrame(rows, "payload_id bigint, coin_id string, request_days int, "
                                       "fetched_at timestamp, http_status int, body string")


def body(n, start=T0, scale=1.0, skew=0):
    pts = [[start + i * DAY, scale * (i + 1)] for i in range(n)] + [[start + n * DAY - 3600_000, 99.0]]
    caps = [[t + (skew if i == 1 else 0), v * 10] for i, (t, v) in enumerate(pts)]
    return json.dumps({"prices": pts, "market_caps": caps, "total_volumes": [[t, 5e9] for t, _ in pts]})


def test_market_chart_points(spark):
    fetched = dt.datetime(2025, 1, 4, 12, tzinfo=UTC)
    df = charts(spark, [
        (1, " velora ", 3, fetched, 200, body(3)),
        (1, " velora ", 3, fetched, 200, body(3)),            # delivered twice
        (2, "kitonex", 3, fetched, 200, body(3, skew=1000)),  # timestamps off by a second
        (3, "mazuna", 3, fetched, 429, '{"status": {"error_code": 429}}'),
        (4, "newcoin", 3, fetched, 200, '{"prices": [], "market_caps": [], "total_volumes": []}'),
    ])
    rows = P.latest_per_key(P.market_chart_points(df), ["symbol", "price_date"], ["open_price_usd"]).collect()
    got = sorted((r.symbol, r.price_date, r.open_price_usd) for r in rows)
    # The trailing intraday quote (99.0) is dropped; only the aligned response counts.
    assert got == [("VLR", dt.date(2025, 1, 1), 1.0), ("VLR", dt.date(2025, 1, 2), 2.0),
                   ("VLR", dt.date(2025, 1, 3), 3.0)]
    flags = {r.payload_id: (r.has_arrays, r.aligned) for r in P.parse_market_charts(df).collect()}
    assert flags == {1: (True, True), 2: (True, False), 3: (False, False), 4: (True, True)}


def test_latest_fetch_wins_with_payload_tie_break(spark):
    t1 = dt.datetime(2025, 1, 4, tzinfo=UTC)
    t2 = dt.datetime(2025, 1, 5, tzinfo=UTC)
    df = charts(spark, [(1, "velora", 3, t1, 200, body(2, scale=1)),
                        (2, "velora", 3, t2, 200, body(2, scale=2)),
                        (3, "velora", 3, t2, 200, body(2, scale=3))])
    pts = P.market_chart_points(df)
    latest = P.latest_per_key(pts, ["symbol", "price_date"], ["open_price_usd"]).collect()
    earliest = P.latest_per_key(pts, ["symbol", "price_date"], ["open_price_usd"], earliest=True).collect()
    assert {r.payload_id for r in latest} == {3}
    assert {r.payload_id for r in earliest} == {1}


def test_exponent_numbers(spark):
    b = '{"prices": [[1735689600000, 2.5e-07], [1735776000000, 1e+05]], "market_caps": [[1735689600000, 1], [1735776000000, 2]], "total_volumes": [[1735689600000, 3], [1735776000000, 4]]}'
    df = charts(spark, [(1, "x", 2, dt.datetime(2025, 1, 2, tzinfo=UTC), 200, b)])
    r = P.market_chart_points(df).collect()
    assert [(x.symbol, x.open_price_usd) for x in r] == [("X", 2.5e-07)]


def bars(spark, rows):
    return spark.createDataFrame(rows, "payload_id bigint, symbol string, fetched_at timestamp, body string")


def series(days):
    return {"Meta Data": {}, "Time Series (Daily)": {
        d: {"1. open": "1.005", "2. high": "2", "3. low": "0.5", "4. close": "1.5", "5. volume": "100"}
        for d in days}}


def test_bar_status_classification(spark):
    t = dt.datetime(2025, 1, 2, tzinfo=UTC)
    df = bars(spark, [
        (1, " HALVO ", t, json.dumps(series(["2025-01-02", "2025-01-01"]))),
        (2, "HALVO", t, json.dumps({"Information": "Our STANDARD API rate limit is 25 requests per day."})),
        (3, "HALVO", t, json.dumps({"Note": "Please slow down."})),
        (4, "HALVO", t, "{}"),
        (5, "HALVO", t, json.dumps({"Error Message": "Invalid call."})),
        (6, "HALVO", t, json.dumps(series([]))),
        (7, "HALVO", t, json.dumps({"Information": "", "Note": "Thank you, slow down."})),
    ])
    got = {r.payload_id: (r.symbol, r.status, r.n_days) for r in P.parse_daily_bars(df).collect()}
    assert got == {1: ("HALVO", "ok", 2), 2: ("HALVO", "daily_limit", 0), 3: ("HALVO", "throttled", 0),
                   4: ("HALVO", "missing", 0), 5: ("HALVO", "missing", 0), 6: ("HALVO", "missing", 0),
                   7: ("HALVO", "throttled", 0)}


def test_bar_values_and_decimal_rounding(spark):
    t = dt.datetime(2025, 1, 2, tzinfo=UTC)
    df = bars(spark, [(1, "HALVO", t, json.dumps(series(["2025-01-02"])))])
    d = P.daily_bar_points(df).collect()[0]
    assert (d.open_price_usd, d.close_price_usd, d.adj_close_price_usd, d.volume) == (1.005, 1.5, 1.5, 100)
    dec = P.daily_bar_points(df, as_decimal=True).collect()[0]
    assert str(dec.open_price_usd) == "1.01"  # half up


@pytest.mark.parametrize("coin,symbol", [(" velora", "VLR"), ("kitonex ", "KTO"), ("mazuna", "MZN"),
                                         ("lanebiba", "LANEBIBA")])
def test_coin_symbols(spark, coin, symbol):
    r = spark.createDataFrame([(coin,)], "c string").select(P.coin_symbol(F.col("c")).alias("s")).first()
    assert r.s == symbol


def test_unreadable_bar_dates_are_dropped(spark):
    t = dt.datetime(2025, 1, 2, tzinfo=UTC)
    df = bars(spark, [(1, "HALVO", t, json.dumps(series(["2025-01-02", "2025-13-45", "soon"])))])
    assert [r.price_date for r in P.daily_bar_points(df).collect()] == [dt.date(2025, 1, 2)]


def test_input_order_does_not_matter(spark, odd):
    from pricelens.plans import ingest
    from pricelens.sources.tables import read_table
    charts = read_table(spark, odd, "coin_charts")
    keys, values = ["symbol", "price_date"], ["open_price_usd", "total_volume_usd", "market_cap_usd"]
    a = P.latest_per_key(P.market_chart_points(charts), keys, values).collect()
    shuffled = charts.orderBy(F.rand(7)).repartition(5)
    b = P.latest_per_key(P.market_chart_points(shuffled), keys, values).collect()
    assert sorted(a) == sorted(b)
    assert len(a) == ingest.coin_chart_rows(spark, odd).count()
