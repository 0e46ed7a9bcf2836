"""What the trades of a ledger are worth: holdings at month ends."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.dates import utc_date

#: Units are counted exactly, in steps of 1e-8.
UNITS = "decimal(38,8)"


def finite(value: Column) -> Column:
    """Whether a double is a number other than an infinity."""
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) != float("inf"))


def usable_trades(trades: DataFrame) -> DataFrame:
    """Buys and sells with a finite amount and price; ``units`` is the amount as an exact decimal."""
    kept = trades.where(F.col("type").isin("buy", "sell") & finite(F.col("amount")) & finite(F.col("price")))
    return kept.withColumn("units", F.col("amount").try_cast(UNITS))


def month_prices(coins: DataFrame, stocks: DataFrame) -> DataFrame:
    """Each symbol's last stored day of every month and its price: symbol, month, price_date, price_usd.

    Coins count by their open, stocks by their close; a symbol in both tables is a coin.
    """
    coin = coins.select("symbol", "price_date", F.col("open_price_usd").cast("double").alias("price_usd"))
    stock = stocks.select("symbol", "price_date", F.col("close_price_usd").cast("double").alias("price_usd"))
    stock = stock.join(coins.select("symbol").distinct(), "symbol", "left_anti")
    last = coin.union(stock).groupBy("symbol", F.trunc("price_date", "month").alias("month"))
    return last.agg(F.max("price_date").alias("price_date"), F.max_by("price_usd", "price_date").alias("price_usd"))


def monthly_value(trades: DataFrame, prices: DataFrame, last_month: date) -> DataFrame:
    """Value of each traded symbol's holdings at the end of every month up to ``last_month``.

    Trades and prices (see ``month_prices``) are reduced to one row per symbol and
    month first, so the running totals and the carried price of a symbol span at most
    the months of the history, however much it was traded.  Without a price, the value
    and gain are null.  Selling more than was bought leaves negative units.
    """
    buy, sell = F.col("type") == "buy", F.col("type") == "sell"
    paid = F.col("price") * F.col("amount")
    month = F.trunc(utc_date(F.col("traded_at")), "month")
    traded = usable_trades(trades).groupBy("symbol", month.alias("month")).agg(
        F.sum(F.when(buy, F.col("units")).otherwise(-F.col("units"))).cast(UNITS).alias("units"),
        F.sum(F.when(buy, paid)).alias("paid"),
        F.sum(F.when(sell, paid)).alias("received"),
    )
    end = F.lit(last_month).cast("date")
    first = traded.groupBy("symbol").agg(F.min("month").alias("first")).where(F.col("first") <= end)
    calendar = first.select("symbol", F.explode(F.sequence("first", end, F.expr("interval 1 month"))).alias("month"), F.lit(True).alias("listed"))
    known = prices.join(first, "symbol", "left_semi")
    rows = calendar.unionByName(traded, allowMissingColumns=True).unionByName(known, allowMissingColumns=True)
    months = rows.groupBy("symbol", "month").agg(*(F.max(c).alias(c) for c in ("listed", "units", "paid", "received", "price_date", "price_usd")))
    so_far = Window.partitionBy("symbol").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0.0))
    price = F.last(F.when(F.col("price_date").isNotNull(), F.struct("price_date", "price_usd")), ignorenulls=True).over(so_far)
    held = months.select(
        "symbol",
        "listed",
        F.last_day("month").alias("month_end"),
        F.coalesce(F.sum("units").over(so_far), F.lit(0)).cast(UNITS).alias("units"),
        total("paid").alias("paid_usd"),
        total("received").alias("received_usd"),
        price.alias("p"),
    ).where("listed")
    value = F.col("units").cast("double") * F.col("p.price_usd")
    return held.select(
        "symbol",
        "month_end",
        "units",
        "paid_usd",
        "received_usd",
        "p.price_date",
        "p.price_usd",
        value.alias("value_usd"),
        (value + F.col("received_usd") - F.col("paid_usd")).alias("gain_usd"),
    )
