"""Price regimes and sideways ranges ("boxes").

A day is flagged when its price leaves the band ``[0.97 * prev, 1.03 * prev]``
around the previous stored day's price (the first day is its own previous day).
Flagged days start regimes; a regime with enough unflagged days is a box.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.operators.series import by_symbol


def _dec(x: float | str) -> F.Column:
    d = Decimal(str(x))
    digits = len(d.as_tuple().digits)
    scale = max(-d.as_tuple().exponent, 0)
    return F.lit(str(d)).cast(T.DecimalType(max(digits, scale) + 1, scale))


def price_regimes(prices: DataFrame, band: float = 0.03,
                  value: str = "open_price_usd",
                  keep: tuple[str, ...] = ()) -> DataFrame:
    """Flags band breaks, numbers regimes by the running count of flags, and
    counts each regime's unflagged rows.  Band tests run on the stored decimals."""
    v = F.col(value)
    prev = F.coalesce(F.lag(value).over(by_symbol()), v)
    share = Decimal(str(band))
    lo, hi = _dec(1 - share), _dec(1 + share)
    base = prices.select("symbol", "price_date", v.alias("_v"), prev.alias("_prev"), *keep)
    inside = (base["_v"] >= base["_prev"] * lo) & (base["_v"] <= base["_prev"] * hi)
    flagged = base.withColumn("flagged", ~inside)
    running = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    regimes = flagged.withColumn(
        "regime", F.sum(F.col("flagged").cast("long")).over(running))
    per_regime = Window.partitionBy("symbol", "regime")
    return regimes.select(
        "symbol", "price_date",
        F.col("_v").cast("double").alias("open_price_usd"),
        F.col("_prev").cast("double").alias("prev_open"),
        "flagged", "regime",
        F.sum(F.when(~F.col("flagged"), 1).otherwise(0)).over(per_regime).cast("long")
        .alias("regime_unflagged"),
        *keep)


def boxes_from_regimes(regimes: DataFrame, min_days: int = 5,
                       extra_filter: F.Column | None = None) -> DataFrame:
    """Regimes with at least ``min_days`` remaining unflagged rows, as date ranges."""
    kept = regimes.filter(~F.col("flagged"))
    if extra_filter is not None:
        kept = kept.filter(extra_filter)
    return (kept.groupBy("symbol", "regime")
            .agg(F.min("price_date").alias("box_start"),
                 F.max("price_date").alias("box_end"),
                 F.count(F.lit(1)).alias("n_days"))
            .filter(F.col("n_days") >= min_days))


def box_periods(prices: DataFrame, band: float = 0.03, min_days: int = 5,
                low_volume: bool = False, value: str = "open_price_usd",
                volume: str = "total_volume_usd") -> DataFrame:
    """Sideways ranges per symbol.

    With ``low_volume`` only quiet days count: days whose volume is below the
    symbol's expanding average volume (which includes the day itself).  Loud
    days are removed from the count but do not start regimes.
    """
    if not low_volume:
        return boxes_from_regimes(price_regimes(prices, band, value), min_days)
    frame = by_symbol().rowsBetween(Window.unboundedPreceding, Window.currentRow)
    vol = F.col(volume).cast("double")
    with_avg = prices.select(
        "symbol", "price_date", value, vol.alias("_vol"),
        F.avg(vol).over(frame).alias("_avg_vol"))
    regimes = price_regimes(with_avg, band, value, keep=("_vol", "_avg_vol"))
    return boxes_from_regimes(regimes, min_days, F.col("_vol") < F.col("_avg_vol"))
