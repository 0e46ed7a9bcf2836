"""Assets whose daily price changes move together."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Python workers receive this module's functions by value, so executors need only NumPy and pandas.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

ASSET = ["source", "symbol"]
MIN_DAYS = 250
PEERS = 5
#: Assets in a block on average.  Two blocks of ten thousand days each take about 40 MB a matrix.
BLOCK = 256

_PEERS = "source string, symbol string, peer_source string, peer_symbol string, correlation double, n_days long"


def daily_changes_on(prices: DataFrame, days: DataFrame) -> DataFrame:
    """Each asset's relative change from one of the ``days`` to the next: source, symbol, day (numbered from 0), change.

    ``prices`` has source, symbol, price_date and open.  Both days need an open, and the
    earlier one must not be 0.  The days are one calendar, so they are broadcast.
    """
    calendar = days.agg(F.sort_array(F.collect_set("price_date")).alias("d")).select(F.posexplode("d").alias("day", "price_date"))
    before = F.lag(F.struct("day", "open")).over(Window.partitionBy(*ASSET).orderBy("day"))
    rows = prices.join(F.broadcast(calendar), "price_date").select(*ASSET, "day", "open", before.alias("b"))
    return rows.where((F.col("b.day") == F.col("day") - 1) & (F.col("b.open") != 0)).select(*ASSET, "day", (F.col("open") / F.col("b.open") - 1).alias("change"))


def _correlations(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Correlation and number of common days of each row of ``a`` with each of ``b``; NaN days are missing.

    Pairs that don't count have a correlation of -inf.
    """
    def parts(x):
        # A shift and a scale leave correlations as they are and keep the sums precise.
        spread = np.nanstd(x, axis=1, keepdims=True)
        known = ~np.isnan(x)
        z = np.where(known, (x - np.nanmean(x, axis=1, keepdims=True)) / np.where(spread > 0, spread, 1), 0)
        return known.astype(float), z, z * z

    (ka, za, qa), (kb, zb, qb) = parts(a), parts(b)
    n = ka @ kb.T
    with np.errstate(all="ignore"):
        sa, sb = za @ kb.T, ka @ zb.T
        qa, qb = qa @ kb.T, ka @ qb.T
        va, vb = qa - sa * sa / n, qb - sb * sb / n
        r = (za @ zb.T - sa * sb / n) / np.sqrt(va * vb)
        # Hardly any spread on the common days: the sums can't tell it from none.
        flat = (n >= MIN_DAYS) & ~((va > 1e-6 * qa) & (vb > 1e-6 * qb) & (va > 1e-9) & (vb > 1e-9))
    r[n < MIN_DAYS] = -np.inf
    constant = [np.nanmin(x, axis=1) == np.nanmax(x, axis=1) for x in (a, b)]
    never = constant[0][:, None] | constant[1][None, :]
    r[never] = -np.inf
    for i, j in zip(*np.nonzero(flat & ~never)):
        common = ~np.isnan(a[i]) & ~np.isnan(b[j])
        x, y = a[i, common], b[j, common]
        r[i, j] = np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else -np.inf
    return np.round(np.clip(r, -np.inf, 1), 6) + 0.0, n.astype(int)


def _block_peers(pdf: pd.DataFrame) -> pd.DataFrame:
    """The best peers of every asset of either block in the other one (or in its own, if both are the same)."""
    pdf = pdf.sort_values(ASSET, ignore_index=True)
    values = np.full((len(pdf), 1 + max(d[-1] for d in pdf["days"])), np.nan)
    for row, days, changes in zip(values, pdf["days"], pdf["changes"]):
        row[days] = changes
    names = pdf[ASSET].to_numpy()
    low, high = (np.flatnonzero(pdf["block"] == pdf[side]) for side in ("low", "high"))
    found = []
    r, n = _correlations(values[low], values[high])
    if pdf["low"][0] == pdf["high"][0]:
        np.fill_diagonal(r, -np.inf)
        sides = [(low, high, r, n)]
    else:
        sides = [(low, high, r, n), (high, low, r.T, n.T)]
    for own, others, r, n in sides:
        # Assets are in order of name, so a stable sort settles ties by it.
        best = np.argsort(-r, axis=1, kind="stable")[:, :PEERS]
        i, k = np.nonzero(np.take_along_axis(r, best, axis=1) > -np.inf)
        j = best[i, k]
        found.append(pd.DataFrame({"source": names[own[i], 0], "symbol": names[own[i], 1], "peer_source": names[others[j], 0], "peer_symbol": names[others[j], 1],
                                   "correlation": r[i, j], "n_days": n[i, j]}))
    return pd.concat(found)


def correlated_peers(changes: DataFrame) -> DataFrame:
    """For each asset the five others with the highest correlation of changes over common days.

    ``changes`` comes from ``daily_changes_on``.  Pairs with fewer than 250 common days,
    or without any spread on them, don't count.  An asset's changes are one short array.
    Assets are split into blocks; a task correlates two blocks by matrix products and
    returns only each asset's five best, so no table of all pairs is ever made.
    """
    series = changes.groupBy(*ASSET).agg(F.sort_array(F.collect_list(F.struct("day", "change"))).alias("s"))
    series = series.where(F.size("s") >= MIN_DAYS).select(*ASSET, F.col("s.day").alias("days"), F.col("s.change").alias("changes"))
    blocks = -(-changes.select(*ASSET).distinct().count() // BLOCK) or 1
    block = F.pmod(F.xxhash64(*ASSET), F.lit(blocks)).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    paired = series.withColumn("block", block).withColumn("other", other)
    paired = paired.select(*ASSET, "days", "changes", "block", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))
    found = paired.groupBy("low", "high").applyInPandas(_block_peers, _PEERS)
    rank = F.row_number().over(Window.partitionBy(*ASSET).orderBy(F.desc("correlation"), "peer_source", "peer_symbol"))
    return found.withColumn("peer_rank", rank).where(F.col("peer_rank") <= PEERS).select(*ASSET, "peer_rank", "peer_source", "peer_symbol", "correlation", "n_days")
