"""Per-symbol daily series: changes, move buckets, histograms, gaps, period returns.

Every window is partitioned by symbol.  A symbol holds at most one row per
calendar day of the fixed history span (the stored tables are unique on
(symbol, price_date)), so a window group is bounded by the number of days in
the span however many symbols the table holds; the work spreads over symbols.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.buckets import move_bucket
from pricelens.functions.periods import is_period_start, month_label, month_start

def by_symbol(order: str = "price_date") -> Window:
    """Rows of one symbol in date order."""
    return Window.partitionBy("symbol").orderBy(order)


def with_previous(prices: DataFrame, value: str = "open_price_usd") -> DataFrame:
    """Adds ``prev_value``: the previous stored row's value (any date gap)."""
    return prices.withColumn("prev_value", F.lag(value).over(by_symbol()))


def daily_changes(prices: DataFrame, value: str = "open_price_usd") -> DataFrame:
    """Percent change of ``value`` against the previous stored row, per symbol.

    Keeps the exact move bucket (computed on the stored decimals) alongside
    the double-valued change so later operators need no second window.
    """
    w = with_previous(prices.select("symbol", "price_date", value), value)
    o = F.col(value).cast("double")
    p = F.col("prev_value").cast("double")
    return w.select(
        "symbol", "price_date",
        o.alias("open_price_usd"),
        p.alias("prev_open_price_usd"),
        (F.try_divide(o - p, p) * F.lit(100.0)).alias("change_perc"),
        move_bucket(F.col(value), F.col("prev_value")).alias("bucket"),
    )


def daily_change_stats(changes: DataFrame) -> DataFrame:
    """Mean, max and min of each symbol's changes and of their absolute values."""
    c = F.col("change_perc")
    return changes.groupBy("symbol").agg(
        F.count(c).alias("n_changes"),
        F.avg(c).alias("avg_change"),
        F.avg(F.abs(c)).alias("avg_abs_change"),
        F.max(c).alias("max_change"),
        F.min(c).alias("min_change"),
        F.min(F.abs(c)).alias("min_abs_change"),
        F.max(F.abs(c)).alias("max_abs_change"),
    )


def change_histogram(changes: DataFrame) -> DataFrame:
    """Days per (symbol, bucket), null bucket included, with percent shares.

    The per-bucket counts are aggregated first (map-side combine), so the
    share window only sees at most one row per bucket of each symbol.
    """
    counts = changes.groupBy("symbol", "bucket").agg(F.count(F.lit(1)).alias("n_days"))
    total = F.sum("n_days").over(Window.partitionBy("symbol"))
    return counts.select(
        "symbol", "bucket", "n_days",
        (F.lit(100.0) * F.col("n_days") / total).alias("share_perc"),
    )


def large_move_gaps(changes: DataFrame, direction: str) -> DataFrame:
    """Big up days (bucket >= 6) or down days (bucket <= -4) and the gap since the previous one."""
    if direction == "up":
        big = changes.filter(F.col("bucket") >= 6)
    elif direction == "down":
        big = changes.filter(F.col("bucket") <= -4)
    else:
        raise ValueError("direction must be 'up' or 'down'")
    prev_date = F.lag("price_date").over(by_symbol())
    return big.select(
        "symbol", "price_date", "change_perc", "bucket",
        prev_date.alias("prev_date"),
        F.lag("bucket").over(by_symbol()).alias("prev_bucket"),
        F.datediff(F.col("price_date"), prev_date).alias("n_days"),
    )


def period_open_returns(prices: DataFrame, period: str) -> DataFrame:
    """Return from each period-start open to the next stored period-start open.

    A missing period start is not filled; ``next_date`` shows how far the
    return reaches.
    """
    starts = prices.filter(is_period_start(F.col("price_date"), period)).select(
        "symbol", "price_date", F.col("open_price_usd").cast("double").alias("open_price_usd"))
    nxt_date = F.lead("price_date").over(by_symbol())
    nxt_open = F.lead("open_price_usd").over(by_symbol())
    label = F.year("price_date").alias("year") if period == "year" else month_label(F.col("price_date")).alias("month")
    return starts.select(
        "symbol", label, "price_date", "open_price_usd",
        nxt_date.alias("next_date"), nxt_open.alias("next_open"),
        ((F.try_divide(nxt_open, F.col("open_price_usd")) - F.lit(1.0)) * F.lit(100.0)).alias("return_perc"),
    )


def rank_in_period(prices: DataFrame, period: str = "month") -> DataFrame:
    """Position of each stored day from the start and from the end of its month or year."""
    start = f"{period}_start"
    base = prices.select("symbol", "price_date", F.trunc("price_date", period).alias(start))
    part = Window.partitionBy("symbol", start)
    return base.select(
        "symbol", "price_date", start,
        F.row_number().over(part.orderBy("price_date")).alias("rank_from_start"),
        F.row_number().over(part.orderBy(F.col("price_date").desc())).alias("rank_from_end"),
    )


def rank_in_month(prices: DataFrame) -> DataFrame:
    """Position of each stored day from the start and from the end of its month."""
    ms = month_start(F.col("price_date"))
    base = prices.select("symbol", "price_date", ms.alias("month_start"))
    part = Window.partitionBy("symbol", "month_start")
    return base.select(
        "symbol", "price_date", "month_start",
        F.row_number().over(part.orderBy("price_date")).alias("rank_from_start"),
        F.row_number().over(part.orderBy(F.col("price_date").desc())).alias("rank_from_end"),
    )


def monthly_candles(prices: DataFrame, start: str = "2015-01-01",
                    value: str = "open_price_usd") -> DataFrame:
    """Monthly open/high/low/close built from daily values, in one aggregate.

    ``min_by``/``max_by`` on the date pick the first and last value, so no
    window or self-join is needed and the aggregate combines map-side.
    """
    v = F.col(value).cast("double")
    return (prices.filter(F.col("price_date") >= F.lit(start).cast("date"))
            .groupBy("symbol", month_start(F.col("price_date")).alias("month_start"))
            .agg(F.min_by(v, F.col("price_date")).alias("open"),
                 F.max(v).alias("high"),
                 F.min(v).alias("low"),
                 F.max_by(v, F.col("price_date")).alias("close"),
                 F.count(F.lit(1)).cast("int").alias("n_days")))


def expanding_avg_volume(prices: DataFrame, volume: str = "total_volume_usd") -> DataFrame:
    """Mean volume from the symbol's first stored day up to each day (cumulative frame)."""
    frame = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vol = F.col(volume).cast("double")
    return prices.select(
        "symbol", "price_date", vol.alias(volume),
        F.avg(vol).over(frame).alias("avg_volume"))
