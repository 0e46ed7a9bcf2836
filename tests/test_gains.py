"""Sales matched to purchases, against a queue of lots kept by hand."""

import collections
import datetime as dt
from decimal import Decimal

import numpy as np
import pytest

from pricelens.operators import gains
from pricelens.operators.gains import realized_gains

SCHEMA = "symbol string, seq long, traded_at timestamp, type string, amount double, price double, fee double"
START = dt.datetime(2024, 1, 1)


def by_queue(trades):
    """The matches of one symbol's trades: (sale, purchase or None) to units."""
    lots, out = collections.deque(), collections.Counter()
    for _, seq, _, kind, amount, _, _ in sorted(trades, key=lambda t: (t[2], t[1])):
        units = Decimal(repr(amount)).quantize(Decimal("1e-8"), "ROUND_HALF_UP")
        if units <= 0:
            continue
        if kind == "buy":
            lots.append([seq, units])
            continue
        while units and lots:
            taken = min(units, lots[0][1])
            out[seq, lots[0][0]] += taken
            units -= taken
            lots[0][1] -= taken
            if not lots[0][1]:
                lots.popleft()
        if units:
            out[seq, None] += units
    return dict(out)


def test_sale_beyond_the_units_held(spark):
    kinds = [("buy", 2.0, 10.0, 1.0), ("sell", 3.0, 20.0, 3.0), ("buy", 4.0, 5.0, 2.0), ("sell", 1.0, 8.0, 0.5)]
    rows = [("A", i + 1, START + dt.timedelta(days=i), *k) for i, k in enumerate(kinds)]
    got = {(r.sell_seq, r.buy_seq): (float(r.units), r.proceeds_usd, r.cost_usd, r.gain_usd) for r in realized_gains(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(2, 1): (2, 38, 21, 17), (2, None): (1, 19, None, None), (4, 3): (1, 7.5, 5.5, 2)}


@pytest.mark.parametrize("seed", range(2))
def test_matches_a_queue_of_lots(spark, seed):
    rng = np.random.default_rng(seed)
    # Amounts from a small set, so that sales often use up a lot exactly; many trades share a time.
    amounts = [0.0, -1.0, 1e-9, 1e-8, 0.1, 0.2, 0.3, 1.0, 2.5, 3e10]
    rows = []
    for symbol, n in (("HOT", 1500), ("B", 40), ("C", 3)):
        rows += [(symbol, i + 1, START + dt.timedelta(days=int(rng.integers(n // 2 + 1))), str(rng.choice(["buy", "sell"])), float(rng.choice(amounts)), 2.0, 0.0) for i in range(n)]
    odd = [("B", 90, START, "gift", 1.0, 1.0, 0.0), ("B", 91, START, "buy", float("inf"), 1.0, 0.0), ("B", 92, START, "buy", 1.0, 1.0, float("nan")), ("B", 93, START, "buy", None, 1.0, 0.0)]
    got = realized_gains(spark.createDataFrame(rows + odd, SCHEMA)).collect()
    assert len({(r.symbol, r.sell_seq, r.buy_seq) for r in got}) == len(got)
    for symbol in ("HOT", "B", "C"):
        assert {(r.sell_seq, r.buy_seq): r.units for r in got if r.symbol == symbol} == by_queue([r for r in rows if r[0] == symbol])


def test_no_trades(spark):
    assert realized_gains(spark.createDataFrame([], SCHEMA)).collect() == []


def random_trades(n, seed=5):
    rng = np.random.default_rng(seed)
    return [("HOT", i + 1, START + dt.timedelta(days=int(rng.integers(900))), str(rng.choice(["buy", "sell"])), float(rng.choice([0.5, 1.0, 3.0, 40.0])), 2.0, 0.0) for i in range(n)]


@pytest.mark.parametrize("together", [1, 60])
def test_a_long_line_is_matched_in_stretches(spark, together):
    # One purchase covers many later sales, and one sale takes many purchases.
    late = [("HOT", 801, START + dt.timedelta(days=901), "buy", 5000.0, 2.0, 0.0)]
    late += [("HOT", 802 + i, START + dt.timedelta(days=902 + i), "sell", 7.0, 2.0, 0.0) for i in range(200)]
    late += [("HOT", 1002 + i, START + dt.timedelta(days=1200 + i), "buy", 9.0, 2.0, 0.0) for i in range(200)]
    late += [("HOT", 1202, START + dt.timedelta(days=1500), "sell", 5200.0, 2.0, 0.0)]
    rows = random_trades(800) + late
    got = realized_gains(spark.createDataFrame(rows, SCHEMA), together=together).collect()
    assert len(got) == len({(r.sell_seq, r.buy_seq) for r in got})
    assert {(r.sell_seq, r.buy_seq): r.units for r in got} == by_queue(rows)


def test_trades_are_written_once(spark, monkeypatch):
    written = []

    def counted(spark, df, name, stage=gains.stage):
        written.append((out := stage(spark, df, name)).count())
        return out

    monkeypatch.setattr(gains, "stage", counted)
    realized_gains(spark.createDataFrame(random_trades(2000), SCHEMA)).collect()
    assert sum(written) < 1.5 * 2000
