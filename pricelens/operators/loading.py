"""Incremental-load bookkeeping: high-water marks, backfill windows, insert-if-absent.

Marks and windows are one row per symbol.  Marks are counted before they are joined:
up to BROADCAST_MARKS they are broadcast, so that a symbol with a large share of the
incoming rows is not gathered in one task; beyond that, adaptive execution splits it.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.sources.tablestore import stage

KEYS = ["symbol", "price_date"]
#: Most symbols whose marks are broadcast.
BROADCAST_MARKS = 500_000


def high_water_marks(tables: dict[str, DataFrame], column: str = "price_date") -> DataFrame:
    """Per (source, symbol): earliest and latest ``column`` and the row count."""
    out = None
    for name, df in tables.items():
        m = (df.groupBy("symbol")
             .agg(F.min(column).alias("earliest_date"), F.max(column).alias("latest_date"),
                  F.count(F.lit(1)).alias("n_rows"))
             .select(F.lit(name).alias("source"), "symbol", "earliest_date", "latest_date", "n_rows"))
        out = m if out is None else out.unionByName(m)
    return out


def latest_marks(stored: DataFrame, column: str = "price_date") -> DataFrame:
    """Latest ``column`` per symbol (the point an incremental load resumes after)."""
    return stored.groupBy("symbol").agg(F.max(column).alias("mark"))


def backfill_ranges(tickers: DataFrame, stored: DataFrame, end_date: date,
                    first_day: date) -> DataFrame:
    """Date range each ticker still lacks: from the day after its latest stored day
    (or ``first_day`` without history) to ``end_date``; fetch when it is non-empty.

    The stored table is first cut to the listed tickers by a semi join against
    the (small, configured) ticker list, so marks are computed only for them.
    """
    listed = stored.select("symbol", "price_date").join(F.broadcast(tickers), "symbol", "left_semi")
    marks = latest_marks(listed)
    end = F.lit(end_date).cast("date")
    start = F.coalesce(F.date_add("mark", 1), F.lit(first_day).cast("date"))
    out = tickers.join(marks, "symbol", "left").select(
        "symbol", F.col("mark").isNotNull().alias("has_history"),
        start.alias("start_date"), end.alias("end_date"))
    n = F.datediff("end_date", "start_date")
    return out.select("*", n.alias("n_days"), (n > 0).alias("fetch"))


def coin_fetch_days(stored: DataFrame, extra_coins: DataFrame, today: date) -> DataFrame:
    """Days of market chart to request per coin under the lake and the database rules.

    Lake: ``max(today - latest + 1, 1)``, or 5 without history.  Database:
    ``today - latest`` when positive, else null; 365 without history.
    """
    marks = stored.groupBy("symbol").agg(F.max("price_date").alias("latest_date"))
    coins = stored.select("symbol").unionByName(extra_coins.select("symbol")).distinct()
    t = F.lit(today).cast("date")
    gap = F.datediff(t, F.col("latest_date"))
    return coins.join(marks, "symbol", "left").select(
        "symbol", "latest_date",
        F.when(F.col("latest_date").isNull(), 5).otherwise(F.greatest(gap + 1, F.lit(1)))
        .cast("int").alias("lake_days"),
        F.when(F.col("latest_date").isNull(), 365).when(gap > 0, gap).cast("int").alias("db_days"))


def new_rows(incoming: DataFrame, existing: DataFrame, keys=KEYS) -> DataFrame:
    """Incoming rows whose key is not stored (stored rows win)."""
    return incoming.join(existing.select(*keys), list(keys), "left_anti")


def with_marks(incoming: DataFrame, marks: DataFrame, key: str = "symbol") -> DataFrame:
    """Incoming rows with the ``mark`` of their ``key``, null if it has none."""
    marks = stage(incoming.sparkSession, marks, "marks")
    small = marks.limit(BROADCAST_MARKS + 1).count() <= BROADCAST_MARKS
    return incoming.join(F.broadcast(marks) if small else marks, key, "left")


def after_high_water_mark(incoming: DataFrame, stored: DataFrame,
                          column: str = "price_date") -> DataFrame:
    """Incoming rows strictly newer than their symbol's latest stored ``column``.

    Symbols without a mark keep everything; late rows at or before the mark are
    dropped even when they would fill a gap.
    """
    marked = with_marks(incoming, latest_marks(stored, column))
    return marked.filter(F.col("mark").isNull() | (F.col(column) > F.col("mark"))).drop("mark")


def load_report(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Rows held and rows a merge adds per year of ``price_date``, years with none added included."""
    added = new_rows(incoming.select(*KEYS).distinct(), existing)
    held = existing.select(F.year("price_date").alias("year"), F.lit(1).alias("h"), F.lit(0).alias("a"))
    add = added.select(F.year("price_date").alias("year"), F.lit(0).alias("h"), F.lit(1).alias("a"))
    return (held.unionByName(add).groupBy("year")
            .agg(F.sum("h").cast("long").alias("rows_held"), F.sum("a").cast("long").alias("rows_added"))
            .select("year", "rows_held", "rows_added",
                    (F.col("rows_held") + F.col("rows_added")).alias("rows_total")))
