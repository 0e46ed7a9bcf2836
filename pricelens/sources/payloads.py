"""Landed API responses (JSON bodies) to typed price rows.

Everything here is a narrow, per-row transformation (``from_json``, array and
map functions, ``posexplode``): parsing runs where the payload is read and no
body string is ever shuffled.  Repeated deliveries of one payload produce
identical points, which the per-key choice downstream absorbs, so payloads
need no separate de-duplication shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricelens.functions.cleaning import strip_ws
from pricelens.functions.dates import parse_date, utc_date_of_millis

#: Provider coin ids of the stored coins and their tickers; other ids are
#: upper-cased.
COIN_TICKERS = {"velora": "VLR", "kitonex": "KTO", "mazuna": "MZN"}

_PAIRS = T.ArrayType(T.ArrayType(T.DoubleType()))
CHART_BODY = T.StructType([
    T.StructField("prices", _PAIRS),
    T.StructField("market_caps", _PAIRS),
    T.StructField("total_volumes", _PAIRS),
])

SERIES_KEY = "Time Series (Daily)"
BAR_BODY = T.StructType([
    T.StructField(SERIES_KEY, T.MapType(T.StringType(), T.MapType(T.StringType(), T.StringType()))),
    T.StructField("Information", T.StringType()),
    T.StructField("Note", T.StringType()),
    T.StructField("Error Message", T.StringType()),
])

#: Lower-cased text of the provider's daily-quota refusal.
DAILY_LIMIT_PHRASE = "standard api rate limit is 25 requests per day"


def coin_symbol(coin_id: Column, tickers: dict[str, str] | None = None) -> Column:
    """Ticker of a provider coin id: trimmed, mapped when known, else upper-cased."""
    tickers = COIN_TICKERS if tickers is None else tickers
    cid = strip_ws(coin_id)
    expr = None
    for k, v in tickers.items():
        expr = (F.when(cid == k, F.lit(v)) if expr is None else expr.when(cid == k, F.lit(v)))
    return expr.otherwise(F.upper(cid)) if expr is not None else F.upper(cid)


def _times(arr: Column) -> Column:
    return F.transform(arr, lambda p: F.get(p, 0))


def parse_market_charts(charts: DataFrame) -> DataFrame:
    """Parse each response body; adds ``symbol``, the three arrays and ``aligned``.

    ``aligned`` is true when the three arrays have equal length and equal
    timestamps position by position (three empty arrays are aligned).  Error
    responses and bodies without the arrays get null arrays.
    """
    body = F.from_json(F.col("body"), CHART_BODY)
    parsed = charts.select(
        "payload_id", "coin_id", "fetched_at", "http_status",
        coin_symbol(F.col("coin_id")).alias("symbol"),
        F.when(F.col("http_status") == 200, body).alias("b"))
    p, m, v = F.col("b.prices"), F.col("b.market_caps"), F.col("b.total_volumes")
    aligned = ((F.size(p) == F.size(m)) & (F.size(p) == F.size(v))
               & (_times(p) == _times(m)) & (_times(p) == _times(v)))
    return parsed.select(
        "payload_id", "symbol", "fetched_at", "http_status",
        p.alias("prices"), m.alias("market_caps"), v.alias("total_volumes"),
        (p.isNotNull() & m.isNotNull() & v.isNotNull()).alias("has_arrays"),
        F.coalesce(aligned, F.lit(False)).alias("aligned"))


def market_chart_points(charts: DataFrame, drop_trailing_quote: bool = True) -> DataFrame:
    """Daily points of the usable responses (HTTP 200, arrays aligned).

    Each response's last point is an intraday quote at fetch time and is dropped
    by default.  One row per (payload, position) with the UTC date of the
    timestamp and the three values.
    """
    parsed = parse_market_charts(charts).filter(F.col("has_arrays") & F.col("aligned"))
    zipped = F.arrays_zip(F.col("prices"), F.col("market_caps"), F.col("total_volumes"))
    pts = parsed.select("payload_id", "symbol", "fetched_at",
                        F.size("prices").alias("n"),
                        F.posexplode(zipped).alias("pos", "pt"))
    if drop_trailing_quote:
        pts = pts.filter(F.col("pos") < F.col("n") - 1)
    return pts.select(
        "payload_id", "symbol", "fetched_at", "pos",
        utc_date_of_millis(F.get(F.col("pt.prices"), 0).try_cast("long")).alias("price_date"),
        F.get(F.col("pt.prices"), 1).alias("open_price_usd"),
        F.get(F.col("pt.total_volumes"), 1).alias("total_volume_usd"),
        F.get(F.col("pt.market_caps"), 1).alias("market_cap_usd"))


def parse_daily_bars(payloads: DataFrame) -> DataFrame:
    """Parse each bar response: symbol, series map, refusal message and status.

    Status, first rule that holds: ``ok`` (non-empty series), ``daily_limit``
    (the message holds the daily-quota phrase, any case), ``throttled`` (any
    other message), ``missing`` (``{}``, error bodies, empty series).
    """
    b = F.from_json(F.col("body"), BAR_BODY)
    parsed = payloads.select("payload_id", strip_ws(F.col("symbol")).alias("symbol"),
                             "fetched_at", b.alias("b"))
    series = F.col("b").getField(SERIES_KEY)
    info = F.col("b.Information")
    msg = F.when(info.isNotNull() & (info != ""), info).otherwise(F.col("b.Note"))
    n_days = F.coalesce(F.size(series), F.lit(0))
    status = (F.when(n_days > 0, "ok")
              .when(F.lower(msg).contains(DAILY_LIMIT_PHRASE), "daily_limit")
              .when(msg.isNotNull() & (msg != ""), "throttled")
              .otherwise("missing"))
    return parsed.select("payload_id", "symbol", "fetched_at",
                         F.when(n_days > 0, series).alias("series"),
                         status.alias("status"), n_days.cast("int").alias("n_days"))


def daily_bar_points(payloads: DataFrame, as_decimal: bool = False) -> DataFrame:
    """Every bar of every usable response, one row per (payload, date).

    Values are read from the payload text as doubles (volume as an integer), or
    with ``as_decimal`` as the stored bar types (prices decimal(20,2) and volume
    decimal(30,2), rounded half up).  The adjusted close is the close.  Entries
    whose date key does not read as yyyy-MM-dd are dropped.
    """
    bars = parse_daily_bars(payloads).filter(F.col("status") == "ok")
    ex = bars.select("payload_id", "symbol", "fetched_at",
                     F.explode("series").alias("day", "f"))
    if as_decimal:
        px, vol = T.DecimalType(20, 2), T.DecimalType(30, 2)
    else:
        px, vol = T.DoubleType(), T.LongType()

    def val(key: str, typ) -> Column:
        if isinstance(typ, T.LongType):
            return F.col("f")[key].try_cast(T.DecimalType(38, 0)).try_cast(typ)
        return F.col("f")[key].try_cast(typ)

    close = val("4. close", px)
    return ex.select(
        "payload_id", "symbol", "fetched_at",
        parse_date(F.col("day"), "yyyy-MM-dd").alias("price_date"),
        val("1. open", px).alias("open_price_usd"),
        val("2. high", px).alias("high_price_usd"),
        val("3. low", px).alias("low_price_usd"),
        close.alias("close_price_usd"),
        close.alias("adj_close_price_usd"),
        val("5. volume", vol).alias("volume")).filter(F.col("price_date").isNotNull())


def latest_per_key(points: DataFrame, keys: list[str], values: list[str],
                   order: tuple[str, ...] = ("fetched_at", "payload_id"),
                   earliest: bool = False) -> DataFrame:
    """One row per key: the values of the row with the greatest (or least) ``order``.

    A single hash aggregate with ``max_by``/``min_by`` over a struct: it combines
    map-side, so a key restated by many payloads never gathers its rows in one
    place before reduction.
    """
    rank = F.struct(*[F.col(c) for c in order])
    row = F.struct(*[F.col(c) for c in values + list(order)])
    pick = F.min_by(row, rank) if earliest else F.max_by(row, rank)
    return points.groupBy(*keys).agg(pick.alias("_r")).select(
        *keys, *[F.col(f"_r.{c}").alias(c) for c in values + list(order)])
