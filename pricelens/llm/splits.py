"""Which documents models may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: One document in this many is held out of training.
FOLDS = 5
PARTS = 1_000_000


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing; without an id it is."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % FOLDS == 0, F.lit(True))


def bounded_sample(rows: DataFrame, most: int, doc_id: str = "doc_id") -> DataFrame:
    """About ``most`` rows, or all if there are fewer, chosen by a hash of the id and so the same in every run."""
    total = rows.count()
    if total <= most:
        return rows
    return rows.where(F.pmod(F.xxhash64(doc_id), F.lit(PARTS)) < int(PARTS * most / total))


def balanced_sample(rows: DataFrame, most: int, group: str, doc_id: str = "doc_id") -> DataFrame:
    """About ``most`` rows, shared out evenly over the values of ``group``; groups smaller than their share are taken whole.

    Chosen by a hash of the id, and so the same in every run.  The values of
    ``group`` must be few enough to list; rows where it is null are left out.
    """
    sizes = sorted((r["count"], r[group]) for r in rows.where(F.col(group).isNotNull()).groupBy(group).count().collect())
    left, parts = most, []
    for i, (size, value) in enumerate(sizes):
        share = min(size, max(1, left // (len(sizes) - i)))
        left -= share
        parts.append((value, share / size))
    chosen = F.broadcast(rows.sparkSession.createDataFrame(parts, f"`{group}` string, _part double"))
    # The hash as a number from 0 to 1.
    place = F.xxhash64(doc_id) / F.lit(2.0**64) + 0.5
    return rows.join(chosen, group).where((F.col("_part") >= 1) | (place < F.col("_part"))).drop("_part")
