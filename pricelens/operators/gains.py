"""Realized gains: which purchases a sale came from, first bought first sold."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.portfolio import UNITS, finite, usable_trades
from pricelens.sources.tablestore import stage

#: Units are added up as whole steps of 1e-8, since sums of wide decimals with a scale lose digits.
STEPS = "decimal(38,0)"
STEP = Decimal("0.00000001")
#: A symbol's trades are added up by periods of so many seconds (30 days).
PERIOD = 30 * 86400
#: About as many of a symbol's trades are matched in one task.
MATCHED_TOGETHER = 500_000
#: With more periods than this, their totals are joined by a shuffle instead of a broadcast.
BROADCAST_PERIODS = 200_000


def _positions(trades: DataFrame) -> DataFrame:
    """Every trade with the units ``bought`` and ``sold`` since its period began, and the ``low`` of the position before each trade."""
    steps = (F.col("units").try_cast("decimal(28,8)") * F.lit(10**8)).cast(STEPS)
    period = F.coalesce(F.floor(F.unix_seconds("traded_at") / PERIOD), F.lit(-(2**40)))
    kept = usable_trades(trades).where(finite(F.col("fee"))).select(
        "symbol", period.alias("period"), "seq", "traded_at", (F.col("type") == "buy").alias("buy"), steps.alias("steps"), "price", "fee")
    so_far = Window.partitionBy("symbol", "period").orderBy("traded_at", "seq").rowsBetween(Window.unboundedPreceding, 0)
    none = F.lit(0).cast(STEPS)
    total = lambda counted: F.sum(F.when(counted, F.col("steps")).otherwise(none)).over(so_far).cast(STEPS)
    sums = kept.where("steps > 0").withColumn("bought", total(F.col("buy"))).withColumn("sold", total(~F.col("buy")))
    before = F.col("bought") - F.col("sold") + F.when(F.col("buy"), -F.col("steps")).otherwise(F.col("steps"))
    return sums.withColumn("low", F.min(before).over(so_far).cast(STEPS))


def _periods(positions: DataFrame, together: int) -> DataFrame:
    """For each symbol and period, the totals of the periods before it, and where the symbol's line may be cut behind it.

    ``cuts`` are the ends of the last purchase and the last covered sale; they are
    null unless another ``together`` trades are full.
    """
    ends = positions.groupBy("symbol", "period").agg(F.max("bought").alias("b"), F.max("sold").alias("s"), F.min("low").alias("l"), F.count("*").alias("n"))
    so_far = Window.partitionBy("symbol").orderBy("period").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.sum(c).over(so_far).cast(STEPS)
    sums = ends.withColumn("bought", total("b")).withColumn("sold", total("s")).withColumn("trades", F.sum("n").over(so_far))
    first = sums.withColumn("had_bought", F.col("bought") - F.col("b")).withColumn("had_sold", F.col("sold") - F.col("s"))
    low = first.withColumn("lowest", F.min(F.col("had_bought") - F.col("had_sold") + F.col("l")).over(so_far))
    full = F.floor(F.col("trades") / together) > F.floor((F.col("trades") - F.col("n")) / together)
    cuts = F.array("bought", F.col("sold") + F.least("lowest", F.col("bought") - F.col("sold")))
    return low.select("symbol", "period", "had_bought", "had_sold", "lowest", F.when(full, cuts).alias("cuts"))


def _spans(positions: DataFrame, periods: DataFrame) -> DataFrame:
    """Every trade with the stretch (``start``, ``end``] of its symbol's line of bought units that it adds or takes.

    Sales take units in the order in which they were bought, so the covered units of all
    sales fill the same line from its beginning.  ``short`` counts a sale's units beyond
    those held: the new low of the running position, were such sales allowed.
    """
    few = periods.count() <= BROADCAST_PERIODS
    earlier = Window.partitionBy("symbol").orderBy("period")
    carried = periods.select(F.col("symbol").alias("_symbol"), F.col("period").alias("_period"), "had_bought", "had_sold", F.lag("lowest").over(earlier).alias("had_low"))
    same = F.col("symbol").eqNullSafe(F.col("_symbol")) & (F.col("period") == F.col("_period"))
    rows = positions.join(F.broadcast(carried) if few else carried, same)
    bought, sold = F.col("had_bought") + F.col("bought"), F.col("had_sold") + F.col("sold")
    low = F.least("had_low", F.col("had_bought") - F.col("had_sold") + F.col("low"))
    rows = rows.select("symbol", "seq", "traded_at", "buy", "steps", "price", "fee", bought.alias("bought"), sold.alias("sold"), low.alias("low"))
    new_low = F.least("low", F.col("bought") - F.col("sold"))
    short = F.col("low") - new_low
    end = F.when(F.col("buy"), F.col("bought")).otherwise(F.col("sold") + new_low)
    return rows.select("symbol", "seq", "traded_at", "buy", "steps", "price", "fee", short.alias("short"), end.alias("end"), (end - F.col("steps") + short).alias("start"))


def _with_stretch(spans: DataFrame, periods: DataFrame) -> DataFrame:
    """Each trade once for every ``stretch`` between two cuts of its symbol's line that it reaches into."""
    cuts = periods.where("cuts is not null").groupBy(F.col("symbol").alias("_symbol")).agg(F.array_distinct(F.flatten(F.collect_list("cuts"))).alias("cuts"))
    rows = spans.join(F.broadcast(cuts), F.col("symbol").eqNullSafe(F.col("_symbol")), "left")
    first, last = F.size(F.filter("cuts", lambda c: c <= F.col("start"))), F.size(F.filter("cuts", lambda c: c < F.col("end")))
    stretches = F.when(F.col("cuts").isNull(), F.array(F.lit(0))).otherwise(F.sequence(first, last))
    return rows.withColumn("stretch", F.explode(stretches)).drop("cuts", "_symbol")


def _units(steps: Column) -> Column:
    return (steps.cast("decimal(29,0)") * F.lit(STEP)).cast(UNITS)


def realized_gains(trades: DataFrame, together: int = MATCHED_TOGETHER) -> DataFrame:
    """One row per sale and purchase that share units, and one per sale of units that were not held.

    ``trades`` are numbered per symbol (``seq``) and run by traded_at, then seq.  Fees are
    shared out by units.  Trades of 1e20 units or more, of none or with a number missing
    are left out.  Purchases and sales cut the line of bought units; going down that
    line, every cut lies in the last purchase and the last sale seen, which are the pair
    that shares the units below it.  So no purchase is compared with every sale.  The
    line of a symbol with more than ``together`` trades is matched in stretches.  Those
    end where a purchase or a covered sale ends, so no pair shares units on both sides.
    """
    spark = trades.sparkSession
    positions = stage(spark, _positions(trades), "positions")
    periods = stage(spark, _periods(positions, together), "periods")
    with_spans = _spans(positions, periods)
    trade = F.struct("start", "end", "seq", "traded_at", "steps", "price", "fee")
    down = Window.partitionBy("symbol", "stretch").orderBy(F.desc("end"), "buy").rowsBetween(Window.unboundedPreceding, 0)
    last = lambda which: F.last(F.when(which, trade), ignorenulls=True).over(down)
    pairs = _with_stretch(with_spans.where(F.col("end") > F.col("start")), periods).select("symbol", last(F.col("buy")).alias("b"), last(~F.col("buy")).alias("s"))
    shared = F.least("b.end", "s.end") - F.greatest("b.start", "s.start")
    matched = pairs.where(F.col("b").isNotNull() & F.col("s").isNotNull()).select("symbol", "s", "b", shared.alias("shared"))
    unheld = with_spans.where("short > 0").select("symbol", trade.alias("s"), F.lit(None).alias("b"), F.col("short").alias("shared"))
    rows = matched.where("shared > 0").unionByName(unheld).withColumn("units", _units(F.col("shared")))
    units = F.col("units").cast("double")
    fee = lambda t: F.col(f"{t}.fee") * units / _units(F.col(f"{t}.steps")).cast("double")
    proceeds = units * F.col("s.price") - fee("s")
    cost = units * F.col("b.price") + fee("b")
    return rows.select(
        "symbol",
        F.col("s.seq").alias("sell_seq"),
        F.col("b.seq").alias("buy_seq"),
        F.col("s.traded_at").alias("sold_at"),
        F.col("b.traded_at").alias("bought_at"),
        "units",
        proceeds.alias("proceeds_usd"),
        cost.alias("cost_usd"),
        (proceeds - cost).alias("gain_usd"),
    )
