"""Move buckets for percent changes.

A change falls in bucket ``(low, high]`` and is labelled ``high``.  There is no
edge at zero; a change at or below the first edge, above the last edge, or null
has no bucket.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Bucket edges in percent, ascending.
MOVE_EDGES = (-40, -30, -20, -10, -8, -6, -4, -2, -1, 1, 2, 4, 6, 8, 10, 20, 30, 40)


def _at_most(change_times_100: Column, prev: Column, edge: int) -> Column:
    """Exact test ``(new - prev) / prev * 100 <= edge`` without dividing."""
    edge_lit = F.lit(edge).cast(T.DecimalType(3, 0))
    rhs = prev * edge_lit
    return F.when(prev > 0, change_times_100 <= rhs).otherwise(change_times_100 >= rhs)


def move_bucket(new: Column, prev: Column, edges=MOVE_EDGES) -> Column:
    """Bucket of the percent move from ``prev`` to ``new``, compared exactly.

    Both arguments should be decimals (or integers): the bucket edge test
    cross-multiplies instead of dividing, so a move of exactly 4% lands in the
    bucket labelled 4 whatever the scale of the prices.
    """
    diff100 = (new - prev) * F.lit(100).cast(T.DecimalType(3, 0))
    expr = F.when(new.isNull() | prev.isNull() | (prev == 0), F.lit(None))
    expr = expr.when(_at_most(diff100, prev, edges[0]), F.lit(None))
    for edge in edges[1:]:
        expr = expr.when(_at_most(diff100, prev, edge), F.lit(edge))
    return expr.otherwise(F.lit(None)).cast(T.IntegerType())


def change_bucket(change: Column, edges=MOVE_EDGES) -> Column:
    """Bucket of an already computed percent change (a double)."""
    expr = F.when(change.isNull() | (change <= edges[0]), F.lit(None))
    for edge in edges[1:]:
        expr = expr.when(change <= edge, F.lit(edge))
    return expr.otherwise(F.lit(None)).cast(T.IntegerType())
