"""Rises and falls of a coin within market cycles."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Days on which the reward for new bitcoins was halved; price reports are read cycle by cycle.
HALVINGS = (date(2012, 11, 28), date(2016, 7, 9), date(2020, 5, 11), date(2024, 4, 19))


def cycle_moves(prices: DataFrame, starts: tuple[date, ...] = HALVINGS) -> DataFrame:
    """Per symbol and cycle: first and highest open, the gain between them, and the worst fall.

    A cycle ends the day before the next one starts; days before the first are left out.
    The worst fall is that from any open to a later one of the cycle, in percent of the
    earlier one: for each day, the highest open so far is all it needs, so one pass over
    a window bounded by the cycle's days is enough.
    """
    day = F.col("price_date")
    start = F.lit(None).cast("date")
    for s in sorted(starts, reverse=True):
        start = F.coalesce(start, F.when(day >= F.lit(s), F.lit(s)))
    opens = prices.select("symbol", "price_date", F.col("open_price_usd").cast("double").alias("open"), start.alias("cycle_start")).where("cycle_start is not null")
    so_far = Window.partitionBy("symbol", "cycle_start").orderBy("price_date").rowsBetween(Window.unboundedPreceding, 0)
    high = F.max("open").over(so_far)
    fallen = opens.withColumn("drop", F.coalesce(F.try_divide(high - F.col("open"), high) * 100, F.lit(0.0)))
    # Of equal peaks the earliest counts.
    peak = F.max_by("price_date", F.struct("open", -F.unix_date("price_date")))
    cycles = fallen.groupBy("symbol", "cycle_start").agg(
        F.count("*").alias("n_days"),
        F.min("price_date").alias("first_date"),
        F.min_by("open", "price_date").alias("first_open"),
        peak.alias("peak_date"),
        F.max("open").alias("peak_open"),
        F.max("drop").alias("max_drop_perc"),
    )
    return cycles.select(
        "symbol",
        "cycle_start",
        "n_days",
        "first_date",
        "first_open",
        "peak_date",
        "peak_open",
        F.datediff("peak_date", "cycle_start").alias("days_to_peak"),
        ((F.try_divide("peak_open", "first_open") - 1) * 100).alias("gain_perc"),
        "max_drop_perc",
    )
