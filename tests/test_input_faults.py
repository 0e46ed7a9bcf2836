"""Inputs that real feeds bring now and then; all pages and rows here are made up."""

import datetime as dt

from pyspark.sql import functions as F

from pricelens.functions.dates import parse_date, parse_market_time
from pricelens.operators.trades import complete_trades
from pricelens.sources.payloads import coin_symbol

POSTED = '<span class="post-date">Jan 5, 2026 1:00 PM</span>'.replace("Jan", "January")
PAGES = "page_id long, symbol string, url string, fetched_at timestamp, html string"


def page(spark, *htmls):
    return spark.createDataFrame([(i, "AAA", "u", dt.datetime(2026, 1, 5, i), h) for i, h in enumerate(htmls)], PAGES)


def test_dates_do_not_depend_on_the_session_zone(spark):
    zone = spark.conf.get("spark.sql.session.timeZone")
    df = spark.createDataFrame([("2024-01-01",)], "d string").select(F.date_format(parse_date(F.col("d"), "yyyy-MM-dd"), "yyyy-MM-dd"))
    try:
        for other in ("UTC", "America/New_York", "Asia/Tokyo"):
            spark.conf.set("spark.sql.session.timeZone", other)
            assert df.first()[0] == "2024-01-01"
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_market_time_with_offset(spark):
    df = spark.createDataFrame([("2024-01-01 02:00:00+02:00",), ("2024-01-01T00:00:00Z",)], "d string")
    assert {r[0] for r in df.select(F.unix_seconds(parse_market_time(F.col("d")))).collect()} == {1704067200}


def test_trades_keep_amounts_that_are_not_numbers(spark):
    row = ("w", 2, "AAA", dt.datetime(2024, 1, 1), "\tBUY ", float("nan"), 1.0, 0.0)
    df = spark.createDataFrame([row], "workbook string, row_num int, symbol string, trade_date timestamp, type string, amount double, price double, fee double")
    assert [r.type for r in complete_trades(df).collect()] == ["buy"]
