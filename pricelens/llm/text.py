"""Column expressions for text that run inside Spark, shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: ASCII white space, as a regular expression and as characters.
SPACE = r"[\x20\x09-\x0D]"
SPACE_CHARS = " \t\n\x0b\f\r"
#: Characters outside ASCII whose lower case is an ASCII letter (the Kelvin sign and the dotted capital I).
FOLDS_TO_ASCII = "[Kİ]"


def ascii_lower(text: Column) -> Column:
    """Lower-case text so that exactly A-Z become the ASCII letters a-z.

    Other capitals are lower-cased too, which no comparison with ASCII words can tell;
    the slow exact form runs only for texts with one of the two characters that it could.
    """
    return F.when(text.rlike(FOLDS_TO_ASCII), F.translate(text, ascii_uppercase, ascii_lowercase)).otherwise(F.lower(text))


def space_words(text: Column) -> Column:
    """Words between ASCII white space; an empty array for null and for text without a word."""
    trimmed = F.btrim(text, F.lit(SPACE_CHARS))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, f"{SPACE}+")).otherwise(F.array().cast("array<string>"))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, with ``value`` computed once for the row.

    Needed wherever a lambda uses an array for each of its elements: the optimizer
    may otherwise move the array's own expression into the lambda.
    """
    return F.transform(F.array(value), body)[0]


def carrying(rows: DataFrame, needed: Sequence[str], added: Sequence[str], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work`` on the ``needed`` columns alone; then all columns of ``rows`` and the ``added`` ones.

    The other columns travel in one struct, so they can't clash with columns that
    ``work`` makes for itself.  Those named like an added column are replaced.
    """
    others = [c for c in rows.columns if c not in needed and c not in added]
    name = lambda c: F.col(f"`{c}`")
    packed = F.struct(*map(name, others)) if others else F.lit(0)
    done = work(rows.select(*map(name, needed), packed.alias("_others")))
    kept = [name(c) if c in needed else F.col("_others").getField(c).alias(c) for c in rows.columns if c not in added]
    return done.select(*kept, *added)
