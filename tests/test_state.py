"""Keyed state machines against a plain sequential run over the same rows."""

import random

import pytest

from tests.tables import amount_rows, at, write_table
from tidewater.operators.scan import Cuts
from tidewater.operators.state import rising_alerts
from tidewater.plans import alerts


def sequential_alerts(rows, hold_ms):
    """One ordered pass: global watermark, per-key (amount, deadline), timers fire before each row."""
    state, out, hw = {}, [], None
    for _, key, amount, ts in sorted(rows):
        if amount is None:
            continue
        if hw is not None:
            for k, (a, d) in list(state.items()):
                if d and d < hw:
                    out.append((k, a, d))
                    state[k] = (0.0, 0)
        a, d = state.get(key, (0.0, 0))
        if amount >= a:
            state[key] = (amount, d or ts + hold_ms)
        else:
            state[key] = (0.0, 0)
        hw = ts if hw is None else max(hw, ts)
    out += [(k, a, d) for k, (a, d) in state.items() if d]
    return sorted(out)


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_rising_alerts_match_sequential_run(spark, seed):
    rnd = random.Random(seed)
    rows, t = [], 0.0
    for off in range(1, 1501):
        t += rnd.choice([0.2, 0.5, 1.0, 3.0, 12.0])
        late = rnd.random() < 0.1
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 12)  # one hot key
        amount = rnd.choice([None, -5.0, 0.0] + [float(rnd.randint(1, 20)) for _ in range(8)])
        rows.append((off, key, amount, at(t - (rnd.uniform(0, 30) if late else 0))))
    df = spark.createDataFrame(rows, "event_offset long, brand_id long, amount double, event_ms long")
    got = sorted((r.brand_id, r.amount, r.deadline_ms) for r in
                 rising_alerts(df, "brand_id", "event_offset", "event_ms", "amount", 10_000).collect())
    assert got == sequential_alerts(rows, 10_000)


def test_rising_alert_edges(spark, tmp_path):
    # equal amounts rise; a fall clears without starting a run; a negative amount never starts one;
    # another key's row crossing the deadline fires it.
    rows = amount_rows([(1, 1, 5.0, 0), (2, 1, 5.0, 1), (3, 1, 3.0, 2), (4, 1, 4.0, 3), (5, 2, -1.0, 4),
                        (6, 3, 1.0, 20), (7, 2, 2.0, 21)])
    write_table(spark, str(tmp_path), "amount_events", rows)
    got = sorted((r.brand_id, r.amount, r.deadline_ms) for r in alerts.rising_amount_alert(spark, str(tmp_path)).collect())
    assert got == [(1, 4.0, at(13)), (2, 2.0, at(31)), (3, 1.0, at(30))]


@pytest.mark.parametrize("case", ["mixed", "one key", "never falls", "few rows"])
def test_alerts_of_a_hot_key_are_found_in_parallel(spark, case):
    rnd = random.Random(case)
    rows, ts = [], 1_700_000_000_000
    for i in range(12 if case == "few rows" else 3000):
        ts += rnd.choice([0, 1, 300, 900, 4000])
        key = rnd.choice([1, 1, 1, 2, 3, -4]) if case == "mixed" else 1
        amount = 5.0 if case == "never falls" else rnd.choice([None, -1.0, 0.0, 1.0, 2.0, 2.0, 3.0, 3.0, 9.0])
        rows.append((i * 3, key, amount, ts - rnd.choice([0, 0, 0, 2000, 30_000])))
    events = spark.createDataFrame(rows, "o long, k long, v double, ts long")
    last = rows[-1][0]
    for cuts in Cuts(), Cuts(tuple(range(50, last, 400)), 1, 0, last), Cuts(tuple(range(1, min(last, 300), 3)), 2, 0, last):
        found = rising_alerts(events.union(events.limit(5)), "k", "o", "ts", "v", 10_000, cuts)
        assert sorted(map(tuple, found.collect())) == sequential_alerts(rows, 10_000)
