"""Windows over silent partitions against a replay in plain Python."""

import random

import pytest

from tidewater.operators.idle import window_closings

SIZE, DELAY, IDLE = 10_000, 2_000, 2_000


def replay(reads, skip_idle):
    """Closing time and late rows of each window, one read after the other; idleness is judged between them."""
    marks, last, closed, late, watermark = {}, {}, {}, {}, None
    windows = {ts // SIZE * SIZE + SIZE for _, _, _, ts in reads}
    partitions = {p for p, *_ in reads}

    def advance(now, idle):
        nonlocal watermark
        if skip_idle:
            active = [m for p, m in marks.items() if p not in idle]
            mark = min(active) if active else max(marks.values())
        else:
            mark = min(marks.values()) if len(marks) == len(partitions) else None
        if mark is not None and (watermark is None or mark - DELAY > watermark):
            watermark = mark - DELAY
        for w in windows - set(closed):
            if watermark is not None and watermark >= w:
                closed[w] = now

    def silences(until):
        """Partitions fall idle one by one, in the order in which they were last read."""
        for at, _, p in sorted((t + IDLE, seq, p) for p, (t, seq) in last.items()):
            if skip_idle and p not in idle and (until is None or at < until):
                idle.add(p)
                advance(at, idle)

    idle = set()
    for partition, seq, now, ts in sorted(reads, key=lambda r: r[1]):
        silences(now)
        w = ts // SIZE * SIZE + SIZE
        late[w] = late.get(w, 0) + (w in closed)
        idle.discard(partition)
        marks[partition] = max(ts, marks.get(partition, ts))
        last[partition] = now, seq
        advance(now, idle)
    silences(None)
    return {w: (closed.get(w), late[w]) for w in windows}


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_windows_close_as_in_a_replay(spark, seed):
    rng = random.Random(seed)
    reads, now = [], 1_700_000_000_000
    for seq in range(700):
        now += rng.choice([0, 0, 200, 700, 700, 1500, 30_000 if seq % 90 == 0 else 100])
        partition = rng.choice([0, 1, 2]) if seq % 200 < 120 else rng.choice([0, 1])  # the last one falls silent
        reads.append((partition, seq * 7, now, now - rng.choice([0, 50, 400, 9_000 if seq % 11 == 0 else 0])))
    rows = spark.createDataFrame(reads, "part long, seq long, clock long, ts long")
    found = window_closings(rows.union(rows.limit(9)), "part", "seq", "clock", "ts", SIZE, DELAY, IDLE).collect()
    skipping, strict = replay(reads, True), replay(reads, False)
    assert {r.window_end_ms: (r.closed_ms, r.n_late) for r in found} == skipping
    assert {r.window_end_ms: (r.strict_closed_ms, r.strict_n_late) for r in found} == strict
    assert sum(r.n_rows for r in found) == len(reads)
    assert skipping != strict


def test_hits_are_scanned_once_for_both_rules(spark):
    rows = spark.createDataFrame([(p, 10 * i + p, 1000 * i, 990 * i) for i in range(50) for p in range(3)], "part long, seq long, clock long, ts long")
    plan = window_closings(rows, "part", "seq", "clock", "ts", SIZE, DELAY, IDLE)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Window [") == 3  # marks of the partitions, moments, window ends
