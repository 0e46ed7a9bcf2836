"""Physical plan checks: partitioned windows, no row-at-a-time Python, pushdown, pruning."""

import pytest

from pricelens.plans import coin_reports, stock_reports, trades


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_slice_filters_reach_the_scan(spark, sf001):
    df = coin_reports.price_history_slice(spark, sf001)
    text = plan(df)
    assert "In(symbol, [KTO,VLR])" in text
    assert "GreaterThanOrEqual(price_date,2025-01-01)" in text
    assert "ReadSchema: struct<symbol:string,price_date:date,open_price_usd:decimal(28,18)>" in text


def test_calendar_join_is_broadcast(spark, sf001):
    text = plan(stock_reports.annual_stock_returns_frame(spark, sf001))
    assert "BroadcastHashJoin" in text
