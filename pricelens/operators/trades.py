"""Trade worksheets to a numbered trade table, and monthly trade summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.cleaning import strip_ws
from pricelens.functions.dates import utc_date
from pricelens.operators.loading import after_high_water_mark
from pricelens.operators.numbering import number_within

REQUIRED = ["trade_date", "type", "amount", "price", "fee"]


def complete_trades(ledger_rows: DataFrame) -> DataFrame:
    """Worksheet rows with every trade field present; ``type`` trimmed and lower-cased."""
    kept = ledger_rows.filter(" and ".join(f"{c} is not null" for c in REQUIRED))
    return kept.select(
        "symbol", F.col("trade_date").alias("traded_at"),
        F.lower(strip_ws(F.col("type"))).alias("type"),
        "amount", "price", "fee", "workbook", "row_num")


def number_trades(trades: DataFrame) -> DataFrame:
    """``seq`` = 1, 2, ... per symbol in (workbook, row_num) order.

    A symbol holding a large share of all trades is numbered across many tasks,
    one workbook's trades at a time.
    """
    numbered = number_within(trades, "symbol", ["workbook", "row_num"], out="seq")
    return numbered.select("symbol", "seq", "traded_at", "type", "amount", "price", "fee",
                           "workbook", "row_num")


def trades_to_append(numbered: DataFrame, stored: DataFrame) -> DataFrame:
    """Trades past each symbol's stored count; identical trades on other rows all stay."""
    return after_high_water_mark(numbered, stored, "seq")


def monthly_trade_summary(trades: DataFrame, start: str = "2015-01-01",
                          end: str = "2027-01-01") -> DataFrame:
    """Per (symbol, yyyy-MM of traded_at in UTC, type): count, total amount and the
    amount-weighted average price over ``[start, end)``; fees are ignored."""
    ts = F.col("traded_at")
    lo = F.to_timestamp(F.lit(start + " 00:00:00 +0000"), "yyyy-MM-dd HH:mm:ss Z")
    hi = F.to_timestamp(F.lit(end + " 00:00:00 +0000"), "yyyy-MM-dd HH:mm:ss Z")
    return (trades.filter((ts >= lo) & (ts < hi))
            .groupBy("symbol", F.date_format(utc_date(ts), "yyyy-MM").alias("month"), "type")
            .agg(F.count(F.lit(1)).alias("n_trades"),
                 F.sum("amount").alias("total_amount"),
                 F.try_divide(F.sum(F.col("price") * F.col("amount")), F.sum("amount")).alias("avg_price")))
