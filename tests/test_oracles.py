"""Each job against its SQL statement, run by DuckDB over the same tables."""

import duckdb
import pytest

from pricelens.plans import  stock_reports, trades

TABLES = ["coin_history", "stock_history", "coin_charts", "bar_payloads", "forecast_pages",
          "forecast_files", "ledger_rows", "watchlists"]


def _duck(folder):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def test_watchlist_report_is_ordered(spark, sf001):
    rows = stock_reports.watchlist_annual_report(spark, sf001).collect()
    keys = [(r.symbol, r.year) for r in rows]
    assert keys == sorted(keys) and len(keys) > 0
