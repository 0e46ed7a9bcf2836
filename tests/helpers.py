import datetime as dt
import math
from decimal import Decimal

from pyspark.sql import types as T

COIN_SCHEMA = "symbol string, price_date date, open_price_usd decimal(28,18), total_volume_usd decimal(38,18), market_cap_usd decimal(38,18), loaded_at timestamp"


def coin_frame(spark, opens, symbol="AAA", start=dt.date(2024, 1, 1), volumes=None, step=1, dates=None):
    """A small coin price table: one row per open, ``step`` days apart (or on ``dates``)."""
    rows = []
    for i, o in enumerate(opens):
        day = dates[i] if dates else start + dt.timedelta(days=i * step)
        vol = Decimal(str(volumes[i])) if volumes else Decimal(1000)
        rows.append((symbol, day, Decimal(str(o)), vol,
                     Decimal(str(o)) * 1000, dt.datetime(2024, 1, 1)))
    return spark.createDataFrame(rows, COIN_SCHEMA)


def norm(v):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return None if math.isnan(v) else float("%.9g" % v)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def same_rows(a, b) -> bool:
    x = sorted([tuple(map(norm, r)) for r in a], key=str)
    y = sorted([tuple(map(norm, r)) for r in b], key=str)
    return x == y
