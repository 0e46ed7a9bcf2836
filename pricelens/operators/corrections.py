"""Correcting stored prices that a later response restates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def restated_prices(stored: DataFrame, incoming: DataFrame, values: list[str], follows: dict[str, str] | None = None) -> DataFrame:
    """Stored rows with ``changes``, the values that newer incoming rows replace.

    ``incoming`` has one row per (symbol, price_date) with fetched_at and payload_id; it
    counts if it was fetched after the stored row was loaded.  Its values are rounded half
    up to the stored column's scale.  One that is missing, unreadable or too large replaces
    nothing.  ``follows`` names columns that responses lack: each changes with another
    column where both were equal, and otherwise never.

    ``changes`` lists column_name, old_value and new_value as doubles and payload_id; the
    corrected values take the place of the old ones in the rows.
    """
    follows = follows or {}
    types = {f.name: f.dataType for f in stored.schema}
    read = [c for c in values if c not in follows]
    new = incoming.select("symbol", "price_date", "fetched_at", "payload_id", *(F.col(c).try_cast(types[c]).alias(f"new_{c}") for c in read))
    rows = stored.join(new, ["symbol", "price_date"], "left")
    newer = F.coalesce(F.col("fetched_at") > F.col("loaded_at"), F.lit(False))
    after = {c: F.when(newer, F.coalesce(f"new_{c}", c)).otherwise(F.col(c)) for c in read}
    after |= {c: F.when(F.col(c) == F.col(other), after[other]).otherwise(F.col(c)) for c, other in follows.items()}
    change = lambda c: F.when(F.col(c) != after[c], F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("old_value"), after[c].cast("double").alias("new_value"), "payload_id"))
    changes = F.filter(F.array(*map(change, values)), lambda x: x.isNotNull())
    kept = [after[c].cast(types[c]).alias(c) if c in values else F.col(c) for c in stored.columns]
    return rows.select(*kept, changes.alias("changes"))


def change_log(restated: DataFrame) -> DataFrame:
    """One row per replaced value: symbol, price_date, column_name, old_value, new_value, payload_id."""
    return restated.where(F.size("changes") > 0).select("symbol", "price_date", F.inline("changes"))
