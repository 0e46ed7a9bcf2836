"""Cleaners for scraped text values (money, percents, counts) and typed casts.

Bad text gives null instead of failing the job; callers that must explain a
rejection use ``is_number`` and ``fits`` to tell unreadable text from a value
too large for its column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMBER = r"^[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?$"


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space, newlines included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def strip_spaces(c: Column) -> Column:
    """Remove leading and trailing white space; a cheap path when there is none."""
    return F.when(c.rlike(r"^\s|\s$"), strip_ws(c)).otherwise(c)


def clean_money(c: Column) -> Column:
    """``$1,234.50`` -> ``1234.50``: drops dollar signs and thousands commas."""
    return strip_spaces(F.translate(c, "$,", ""))


def clean_percent(c: Column) -> Column:
    """``-2.5%`` -> ``-2.5``: drops the percent sign, keeps the sign, no scaling."""
    return strip_ws(F.regexp_replace(c, "%", ""))


def digits_only(c: Column) -> Column:
    """``72 (Greed)`` -> ``72``: keeps digits only (signs and decimal points are lost)."""
    return F.regexp_replace(c, "[^0-9]", "")


def bracketed_percent(c: Column) -> Column:
    """``17/30 (57%)`` -> ``57``: the number inside ``(NN%)``."""
    return F.regexp_extract(c, r"\(\s*([-+]?[0-9]*\.?[0-9]+)\s*%\s*\)", 1)


def first_number(c: Column) -> Column:
    """``$ 45,100 (3.2%)`` -> ``45100``: money-cleaned, then the first run of digits and dots."""
    return F.regexp_extract(F.regexp_replace(c, r"[$,]", ""), r"[0-9.]+", 0)


def is_number(text: Column) -> Column:
    """True when the cleaned text is a plain decimal number."""
    return F.coalesce(text.rlike(_NUMBER), F.lit(False))


def to_type(text: Column, dtype: T.DataType) -> Column:
    """Cast cleaned text to ``dtype``; decimals round half up; null if unreadable or too large."""
    if isinstance(dtype, T.LongType):
        return F.when(is_number(text), text.try_cast(T.DecimalType(38, 0)).try_cast(T.LongType()))
    return F.when(is_number(text), text.try_cast(dtype))


def money(c: Column, dtype: T.DataType = T.DecimalType(20, 2)) -> Column:
    return to_type(clean_money(c), dtype)


def percent(c: Column, dtype: T.DataType = T.DecimalType(5, 2)) -> Column:
    return to_type(clean_percent(c), dtype)
