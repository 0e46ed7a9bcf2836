"""Time parsing that does not depend on the session time zone.

Landed data states instants in UTC (epoch milliseconds, UTC page times, US
dates meaning UTC midnight).  These helpers fix the zone in the expression
itself, so results are the same whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_MICROS_PER_DAY = 86_400_000_000
_MILLIS_PER_DAY = 86_400_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_day(df: DataFrame, name: str) -> Column:
    """The day of a date, timestamp or ISO text column, in UTC; null for unreadable text."""
    kind, value = df.schema[name].dataType, F.col(name)
    if isinstance(kind, T.StringType):
        return F.substring(value, 1, 10).try_cast("date")
    return utc_date(value) if isinstance(kind, T.TimestampType) else value.cast("date")


def utc_date_of_millis(ms: Column) -> Column:
    """Calendar date in UTC of epoch milliseconds."""
    return F.date_from_unix_date(F.floor(ms / F.lit(_MILLIS_PER_DAY)).cast("int"))


def parse_utc_timestamp(text: Column, pattern: str) -> Column:
    """Parse wall-clock text known to be UTC; null when it does not match ``pattern``."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def parse_date(text: Column, pattern: str) -> Column:
    """Parse a date; null when it does not match ``pattern``."""
    return utc_date(parse_utc_timestamp(text, pattern))


#: Text layouts of market times: ISO instants and dates, US dates, "Month Year"
#: and bare years, tried in this order.
MARKET_TIME_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy",
                       "MMMM yyyy", "MMM yyyy", "yyyy")


#: Layouts that may be followed by an offset such as +02:00 or Z.
OFFSET_FORMATS = ("yyyy-MM-dd'T'HH:mm:ss", "yyyy-MM-dd HH:mm:ss")


def parse_market_time(c: Column, formats=MARKET_TIME_FORMATS) -> Column:
    """A market time as an instant: epoch milliseconds (numbers), a date and time with
    its offset, or text in any of ``formats`` read as UTC; null when nothing matches."""
    text = F.trim(c.cast("string"))
    millis = F.when(text.rlike(r"^[0-9]{11,}$"), F.timestamp_millis(text.try_cast("long")))
    parsed = [parse_utc_timestamp(text, f) for f in formats]
    with_offset = [F.try_to_timestamp(text, F.lit(f + "XXX")) for f in OFFSET_FORMATS]
    return F.coalesce(millis, *parsed, *with_offset)


def render_utc(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss+00:00`` text of an instant, whatever the session time zone."""
    wall = F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))
    secs = F.pmod(F.floor(F.unix_micros(ts) / F.lit(1_000_000)), F.lit(86_400))
    clock = F.format_string("%02d:%02d:%02d", (secs / 3600).cast("int"), ((secs % 3600) / 60).cast("int"),
                            (secs % 60).cast("int"))
    return F.concat(F.date_format(wall, "yyyy-MM-dd"), F.lit(" "), clock, F.lit("+00:00"))
