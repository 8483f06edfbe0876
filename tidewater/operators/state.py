"""Keyed state over arrival order: alerts with event-time deadlines, TTL counters.

Batch forms read the whole ordered input; the streaming forms in
:mod:`tidewater.streaming.stateful` keep the same state per key across
micro-batches.  Both read a row's watermark as the largest event time of all
earlier rows, so the results do not depend on batching.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import last_value, plan_cuts, running_count, running_max, segmented_scan, with_high_water
from tidewater.operators.scan import Cuts, bucket_expr

ALERT_SCHEMA = "k bigint, amount double, deadline bigint"
CHUNK_SCHEMA = "k bigint, chunk bigint, first double, last double, bounds array<bigint>, exits array<bigint>"
ENTRY_SCHEMA = "k bigint, chunk bigint, amount double, deadline bigint"
EMPTY, UNCHANGED = -(2**63), -(2**63) + 1  # how a chunk can leave the state, besides a deadline


@dataclass
class _Runs:
    """Rows of several chunks, and for each row the course of a run that starts there.

    A run stores the amount of its latest row.  So it ends where an amount is below the one before it, or
    with an alert where the watermark is past the deadline that its first row set.
    """

    starts: np.ndarray  # first row of each chunk, and the number of rows
    after: np.ndarray  # the first row that finds the state empty again, at most the chunk's end
    alerts: np.ndarray
    is_open: np.ndarray  # whether the run outlives its chunk
    falls: np.ndarray  # the next row with a smaller amount than the one before it, at most the chunk's end
    hw: np.ndarray


def _runs(rows: pa.Table) -> _Runs:
    k, chunk, amount, deadline = (rows.column(c).to_numpy() for c in ("k", "chunk", "amount", "deadline"))
    n, row = len(k), np.arange(len(k))
    starts = np.r_[0, np.flatnonzero((np.diff(k) != 0) | (np.diff(chunk) != 0)) + 1, n]
    part = np.repeat(np.arange(len(starts) - 1), np.diff(starts))
    end = starts[part + 1]
    hw = rows.column("hw").fill_null(2**63 - 1).to_numpy()
    low = min(hw.min(), deadline.min()) - 1
    hw = np.where(hw == 2**63 - 1, low, hw)  # a row without a watermark before it passes no deadline
    smaller = np.r_[False, amount[1:] < amount[:-1]]
    falls = np.minimum(np.r_[np.minimum.accumulate(np.where(smaller, row, n)[::-1])[::-1][1:], n], end)
    # The watermark never falls within a chunk, so with the chunk's number in front the whole column is sorted.
    span = max(hw.max(), deadline.max()) - low + 1
    passed = np.searchsorted(part * span + hw - low, part * span + deadline - low, "right")
    passed = np.clip(passed, row + 1, end)
    begins = amount >= 0
    alerts = begins & (passed < end) & (passed <= falls)
    after = np.where(begins, np.where(alerts, passed, np.minimum(falls + 1, end)), row + 1)
    return _Runs(starts, after, alerts, begins & (passed == end) & (falls == end), falls, hw)


def _whole_chunks(batches):
    """Tables of whole chunks from batches that are sorted by key and chunk."""
    held, last = [], None
    for batch in batches:
        if not batch.num_rows:
            continue
        k, chunk = batch.column("k").to_numpy(), batch.column("chunk").to_numpy()
        cuts = np.flatnonzero((np.diff(k) != 0) | (np.diff(chunk) != 0)) + 1
        cut = int(cuts[-1]) if len(cuts) else 0
        if held and (cut or last != (k[0], chunk[0])) or cut:
            yield pa.Table.from_batches([*held, batch.slice(0, cut)])
            held = []
        held.append(batch.slice(cut))
        last = k[-1], chunk[-1]
    if held:
        yield pa.Table.from_batches(held)


def _passages(hold_ms: int):
    """What each chunk does to the state: the deadline it leaves behind, by the deadline it is entered with.

    Every row points at the row after its run; jumping along these links, twice as far each time, takes all
    rows to the last run of their chunk at once.  A deadline lies at most ``hold_ms`` past the watermark, so
    only the rows within that time can end the run that a chunk is entered with.
    """

    def run(batches):
        for rows in _whole_chunks(batches):
            r = _runs(rows)
            end = np.repeat(r.starts[1:], np.diff(r.starts))
            last = np.where(r.after == end, np.arange(len(end)), np.minimum(r.after, len(end) - 1))
            while (last[last] != last).any():
                last = last[last]
            leaves = np.append(np.where(r.is_open, rows.column("deadline").to_numpy(), EMPTY)[last], EMPTY)
            from_row = lambda i, b: int(leaves[i]) if i < b else EMPTY
            k, chunk, amount = (rows.column(c).to_numpy() for c in ("k", "chunk", "amount"))
            found = []
            for a, b in zip(r.starts, r.starts[1:]):
                fall = r.falls[a]
                near = a + 1 + np.searchsorted(r.hw[a + 1 : min(fall + 1, b)], r.hw[a] + hold_ms, "right")
                ends = np.arange(a + 1, min(near + 1, fall + 1, b))
                ends = ends[r.hw[ends] > r.hw[ends - 1]]
                found.append({"k": k[a], "chunk": chunk[a], "first": amount[a], "last": amount[b - 1],
                              "bounds": [r.hw[a], *r.hw[ends]],
                              "exits": [from_row(a, b), from_row(a + 1, b), *leaves[ends], from_row(fall + 1, b) if fall < b else UNCHANGED]})
            yield pa.RecordBatch.from_pylist(found, pa.schema([
                ("k", pa.int64()), ("chunk", pa.int64()), ("first", pa.float64()), ("last", pa.float64()),
                ("bounds", pa.list_(pa.int64())), ("exits", pa.list_(pa.int64()))]))

    return run


def _entries(batches):
    """The open run with which each chunk of a key is entered; a null chunk stands for the end of input."""
    schema = pa.schema([("k", pa.int64()), ("chunk", pa.int64()), ("amount", pa.float64()), ("deadline", pa.int64())])
    key, stored, deadline = None, 0.0, EMPTY
    for batch in batches:
        found = []
        for row in batch.to_pylist():
            if row["k"] != key:
                if deadline != EMPTY:
                    found.append((key, None, stored, deadline))
                key, deadline = row["k"], EMPTY
            bounds, exits = row["bounds"], row["exits"]
            if deadline == EMPTY:
                deadline = exits[0]
            else:
                found.append((key, row["chunk"], stored, deadline))
                if deadline < bounds[0]:
                    left = exits[0]
                elif row["first"] < stored:
                    left = exits[1]
                else:
                    left = exits[1 + int(np.searchsorted(bounds, deadline, "right"))]
                deadline = deadline if left == UNCHANGED else left
            stored = row["last"]
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, f)) for f in found], schema)
    if deadline != EMPTY:
        yield pa.RecordBatch.from_pylist([{"k": key, "chunk": None, "amount": stored, "deadline": deadline}], schema)


def _alerts(is_whole: bool):
    """Follow the runs of each chunk from its first row; open runs alert too if a chunk is all of its key."""

    def run(batches):
        for rows in _whole_chunks(batches):
            r, seen = _runs(rows), []
            after = r.after.tolist()
            for a, b in zip(r.starts.tolist(), r.starts[1:].tolist()):
                while a < b:
                    seen.append(a)
                    a = after[a]
            seen = np.array(seen)
            seen = seen[r.alerts[seen] | (r.is_open[seen] & is_whole)]
            amount = rows.column("amount").to_numpy()[r.after[seen] - 1]
            yield pa.RecordBatch.from_arrays([pa.array(rows.column("k").to_numpy()[seen]), pa.array(amount),
                                              pa.array(rows.column("deadline").to_numpy()[seen])], ["k", "amount", "deadline"])

    return run


def rising_alerts(events: DataFrame, key: str, order: str, ts: str, value: str, hold_ms: int, cuts: Cuts | None = None) -> DataFrame:
    """Alert per key when ``value`` has not fallen for ``hold_ms`` of event time.

    Returns the key, ``amount`` (the value last stored) and ``deadline_ms``.  Rows without a value play no
    part; ``key`` is a number and not null.

    The rows of a key form a sequence, but where a run ends depends only on the row that starts it.  So the
    order is cut into chunks, and all chunks of a key work at the same time: first each finds how it would
    change any state it may be entered with, then these few changes are applied one after the other, and at
    last each chunk follows its runs from the state that it is really entered with.
    """
    rows = events.where(F.col(value).isNotNull())
    if cuts is None:
        cuts = plan_cuts(rows, F.col(order), min_buckets=rows.sparkSession.sparkContext.defaultParallelism)
    chunk = bucket_expr(F.col(order), cuts) if cuts else F.lit(0)
    steps = with_high_water(rows, order, ts, cuts=cuts).select(
        F.col(key).cast("bigint").alias("k"), chunk.cast("bigint").alias("chunk"), F.col(order).cast("bigint").alias("o"),
        F.col(value).cast("double").alias("amount"), (F.col(ts) + F.lit(hold_ms)).cast("bigint").alias("deadline"), F.col("hw").cast("bigint").alias("hw"))
    sort = lambda df: df.repartition("k", "chunk").sortWithinPartitions("k", "chunk", "o")
    if not cuts:
        found = sort(steps).mapInArrow(_alerts(True), ALERT_SCHEMA)
    else:
        passages = sort(steps).mapInArrow(_passages(hold_ms), CHUNK_SCHEMA)
        entries = passages.repartition("k").sortWithinPartitions("k", "chunk").mapInArrow(_entries, ENTRY_SCHEMA)
        # An open run enters its chunk as a row before all others.
        carried = entries.where("chunk is not null").select("k", "chunk", F.lit(-(2**63)).alias("o"), "amount", "deadline",
                                                            F.lit(None).cast("bigint").alias("hw"))
        found = (sort(steps.unionByName(carried)).mapInArrow(_alerts(False), ALERT_SCHEMA)
                 .unionByName(entries.where("chunk is null").select("k", "amount", "deadline")))
    return found.select(F.col("k").alias(key), "amount", F.col("deadline").alias("deadline_ms"))


def ttl_counts(events: DataFrame, key: str, order: str, arrival: str, ttl_seconds: int) -> DataFrame:
    """Running count per key that restarts when a row comes more than ``ttl_seconds`` after the key's previous row."""
    cuts = plan_cuts(events, F.col(order))
    prev = segmented_scan(events, [key], [order], {
        "_tw_prev": last_value([order], F.col(arrival), inclusive=False),
        "_tw_n": running_count(),
    }, distinct_on=[order], cuts=cuts)
    gap = F.col(arrival).cast("double") - F.col("_tw_prev.v").cast("double")
    restart = F.col("_tw_prev").isNull() | (gap > F.lit(float(ttl_seconds)))
    flagged = prev.withColumn("_tw_restart_at", F.when(restart, F.col("_tw_n")))
    scanned = segmented_scan(flagged, [key], [order], {"_tw_last_restart": running_max(F.col("_tw_restart_at"))},
                             cuts=cuts)
    return scanned.withColumn("cnt", F.col("_tw_n") - F.col("_tw_last_restart") + F.lit(1)).drop(
        "_tw_prev", "_tw_n", "_tw_restart_at", "_tw_last_restart")
