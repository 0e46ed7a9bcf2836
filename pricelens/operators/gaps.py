"""Runs of missing days in stored price series.

Days are compared by their number in a calendar, so a weekend between two trading
days is no gap.  Neither the days of a series nor those of a gap are listed: a gap
is what lies between two stored days whose numbers are not successive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def number_days(days: DataFrame) -> DataFrame:
    """Number the distinct dates of ``days`` (column ``price_date``) from 1: price_date, number.

    The window has no partition because the calendar of one exchange is a few
    thousand rows, whatever the number of symbols.
    """
    distinct = days.select("price_date").where("price_date is not null").distinct()
    return distinct.select("price_date", F.row_number().over(Window.orderBy("price_date")).alias("number"))


def missing_runs(stored: DataFrame, landed: DataFrame) -> DataFrame:
    """Gaps per symbol between its first and last stored day.

    ``stored`` and ``landed`` hold ``symbol`` and ``number``; repeats don't matter.
    Returns symbol, first_number and last_number of each gap, n_days, and
    n_fillable, how many of its days ``landed`` holds.
    """
    both = stored.select("symbol", "number", F.lit(1).alias("kept")).union(landed.select("symbol", "number", F.lit(0)))
    days = both.where("number is not null").groupBy("symbol", "number").agg(F.max("kept").alias("kept"))
    series = Window.partitionBy("symbol").orderBy("number")
    # Landed days belong to the stored day before them; what comes before the first stored day to none.
    after = days.withColumn("after", F.max(F.when(F.col("kept") == 1, F.col("number"))).over(series)).where("after is not null")
    runs = after.groupBy("symbol", "after").agg(F.count_if(F.col("kept") == 0).alias("n_fillable"))
    until = F.lead("after").over(Window.partitionBy("symbol").orderBy("after"))
    gaps = runs.withColumn("until", until).where("until > after + 1")
    return gaps.select(
        "symbol",
        (F.col("after") + 1).alias("first_number"),
        (F.col("until") - 1).alias("last_number"),
        (F.col("until") - F.col("after") - 1).cast("long").alias("n_days"),
        "n_fillable",
    )
