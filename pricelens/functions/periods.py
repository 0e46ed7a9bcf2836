"""Period keys of a date: year, two-digit month, yyyy-MM label, period starts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def month_digits(d: Column) -> Column:
    """Two-digit month, 01 to 12."""
    return F.date_format(d, "MM")


def month_label(d: Column) -> Column:
    """``yyyy-MM`` label of a date's month."""
    return F.date_format(d, "yyyy-MM")


def month_start(d: Column) -> Column:
    return F.trunc(d, "month")


def year_start(d: Column) -> Column:
    return F.trunc(d, "year")


def is_period_start(d: Column, period: str) -> Column:
    """True on the first calendar day of the ``year`` or ``month``."""
    return d == F.trunc(d, period)


def us_date_text(d: Column) -> Column:
    """``MM/dd/yyyy`` with zero padding."""
    return F.date_format(d, "MM/dd/yyyy")
