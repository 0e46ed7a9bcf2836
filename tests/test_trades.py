"""Trade ledger numbering, appends and monthly summaries."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from pricelens.operators import trades as TR
from pricelens.plans.trades import append_ledger
from pricelens.sources.tables import read_table

UTC = dt.timezone.utc


def test_ledger_append_and_rerun(spark, odd, scratch):
    rows = read_table(spark, odd, "ledger_rows")
    first = append_ledger(spark, rows, scratch)
    complete = rows.dropna(subset=TR.REQUIRED).count()
    assert first.count() == complete
    assert first.select("type").distinct().rdd.map(lambda r: r[0]).collect().__len__() <= 2
    assert {r.type for r in first.select("type").distinct().collect()} <= {"buy", "sell"}
    # seq is 1..n per symbol.
    per = first.groupBy("symbol").agg(F.min("seq").alias("lo"), F.max("seq").alias("hi"),
                                      F.count(F.lit(1)).alias("n")).collect()
    assert all(r.lo == 1 and r.hi == r.n for r in per)
    again = append_ledger(spark, rows, scratch)
    assert again.count() == 0


def test_only_rows_past_stored_count_are_appended(spark, scratch):
    schema = ("workbook string, row_num int, symbol string, trade_date timestamp, type string, "
              "amount double, price double, fee double, memo string")
    t = dt.datetime(2024, 1, 1, tzinfo=UTC)
    base = [("w", i + 2, "AAA", t, " Buy ", 1.0, 10.0, 0.0, None) for i in range(3)]
    append_ledger(spark, spark.createDataFrame(base, schema), scratch)
    more = base + [("w", 5, "AAA", t, "SELL", 1.0, 10.0, 0.0, None),
                   ("w", 6, "AAA", t, "sell", 1.0, 10.0, 0.0, None)]  # identical trades stay
    added = append_ledger(spark, spark.createDataFrame(more, schema), scratch).collect()
    assert sorted(r.seq for r in added) == [4, 5] and {r.type for r in added} == {"sell"}


def test_monthly_summary_example(spark):
    t = dt.datetime(2024, 5, 3, tzinfo=UTC)
    trades = spark.createDataFrame(
        [("AAA", t, "buy", 1.0, 100.0, 1.0), ("AAA", t, "buy", 3.0, 200.0, 9.0),
         ("AAA", dt.datetime(2027, 1, 1, tzinfo=UTC), "buy", 1.0, 1.0, 0.0),
         ("AAA", t, "sell", 0.0, 5.0, 0.0)],
        "symbol string, traded_at timestamp, type string, amount double, price double, fee double")
    rows = {(r.month, r.type): r for r in TR.monthly_trade_summary(trades).collect()}
    assert set(rows) == {("2024-05", "buy"), ("2024-05", "sell")}
    b = rows[("2024-05", "buy")]
    assert (b.n_trades, b.total_amount, b.avg_price) == (2, 4.0, pytest.approx(175.0))
    assert rows[("2024-05", "sell")].avg_price is None
