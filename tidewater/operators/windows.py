"""Time windows, session windows, cumulating windows and count windows.

Time windows are half-open and aligned to the epoch, as ``F.window`` builds
them: a row exactly on a boundary opens the next window.  Count windows and
sessions depend on arrival or event-time order within a key; they use the
segmented scan so a hot key is cut into parallel chunks.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordering import (
    ROWS_PER_KEY,
    Cuts,
    Running,
    bounded_frame_list,
    by_key_size,
    last_value,
    plan_cuts,
    running_count,
    segmented_scan,
)

#: An aggregate of rows, and the aggregate function that merges its values: ``(F.count("*"), F.sum)``.
Merged = tuple[Column, Callable[[Column], Column]]


def ms_window_start(ts_ms: Column, size_ms: int) -> Column:
    """Start (as a timestamp) of the epoch-aligned window of ``size_ms`` holding epoch-ms ``ts_ms``."""
    return F.timestamp_millis(F.floor(ts_ms / F.lit(size_ms)).cast("bigint") * F.lit(size_ms))


def _window_agg(df: DataFrame, window: Column, keys: list[str], aggs: tuple[Column, ...]) -> DataFrame:
    out = df.groupBy(*keys, window.alias("_tw_w")).agg(*aggs)
    rest = [c for c in out.columns if c not in keys and c != "_tw_w"]
    return out.select(*keys, F.col("_tw_w.start").alias("window_start"),
                      F.col("_tw_w.end").alias("window_end"), *rest)


def tumbling(df: DataFrame, ts: str, size: str, keys: list[str], *aggs: Column) -> DataFrame:
    """Aggregate per key and tumbling window of ``size`` on timestamp column ``ts``."""
    return _window_agg(df, F.window(ts, size), keys, aggs)


def _by_pane(df: DataFrame, keys: list[str], pane: dict[str, Column], aggs: dict[str, Merged]) -> DataFrame:
    return df.groupBy(*keys, *(c.alias(name) for name, c in pane.items())).agg(*(part.alias(name) for name, (part, _) in aggs.items()))


def sliding(df: DataFrame, ts_ms: str, size_ms: int, slide_ms: int, keys: list[str], aggs: dict[str, Merged]) -> DataFrame:
    """Aggregate per key and sliding window; each row counts once in every window that holds it.

    Rows are aggregated once, in panes that no window cuts.  The first pane of a window then looks ahead to
    the window's end, so a task holds its panes but never one total for each row and window.
    """
    pane_ms = math.gcd(size_ms, slide_ms)
    at = F.col("_tw_pane")
    panes = _by_pane(df, keys, {"_tw_pane": F.floor(F.col(ts_ms) / F.lit(pane_ms)).cast("bigint") * F.lit(pane_ms)}, aggs)
    order = Window.partitionBy(*keys).orderBy("_tw_pane")
    ahead = {name: F.array(*[merge(F.col(name)).over(order.rangeBetween(0, i * pane_ms)) for i in range(size_ms // pane_ms)])
             for name, (_, merge) in aggs.items()}
    seen = panes.select(*keys, "_tw_pane", F.lag("_tw_pane").over(order).alias("_tw_before"), *(c.alias(name) for name, c in ahead.items()))
    # The windows that hold this pane and none before it.
    slot = lambda x: F.floor(x / F.lit(slide_ms)).cast("bigint") * F.lit(slide_ms)
    first, last = slot(F.greatest("_tw_before", at - F.lit(size_ms))) + F.lit(slide_ms), slot(at)
    start = F.col("_tw_start")
    reach = ((start + F.lit(size_ms) - at) / F.lit(pane_ms)).cast("int")
    return (seen.withColumn("_tw_start", F.explode(F.when(first <= last, F.sequence(first, last, F.lit(slide_ms).cast("bigint")))))
            .select(*keys, F.timestamp_millis(start).alias("window_start"), F.timestamp_millis(start + F.lit(size_ms)).alias("window_end"),
                    *(F.element_at(name, reach).alias(name) for name in aggs)))


def cumulate(df: DataFrame, ts_ms: str, max_ms: int, step_ms: int, keys: list[str], aggs: dict[str, Merged]) -> DataFrame:
    """Cumulating windows (fixed start every ``max_ms``, end growing by ``step_ms``): one row per key and end that holds a row.

    Rows are aggregated once, in their own step; the steps of a period are then merged in order, and a total
    stands for all ends up to the key's next step.
    """
    floor = lambda x, size: F.floor(x / F.lit(size)).cast("bigint") * F.lit(size)
    steps = _by_pane(df, keys, {"_tw_start": floor(F.col(ts_ms), max_ms), "_tw_end": floor(F.col(ts_ms), step_ms) + F.lit(step_ms)}, aggs)
    order = Window.partitionBy(*keys, "_tw_start").orderBy("_tw_end")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    until = F.coalesce(F.lead("_tw_end").over(order) - F.lit(step_ms), F.col("_tw_start") + F.lit(max_ms))
    merged = steps.select(*keys, "_tw_start", "_tw_end", until.alias("_tw_until"), *(merge(F.col(name)).over(so_far).alias(name) for name, (_, merge) in aggs.items()))
    return (merged.withColumn("_tw_end", F.explode(F.sequence("_tw_end", "_tw_until", F.lit(step_ms).cast("bigint"))))
            .select(*keys, F.timestamp_millis("_tw_start").alias("window_start"), F.timestamp_millis("_tw_end").alias("window_end"), *aggs))


def sessions(df: DataFrame, keys: list[str], ts: str, gap_ms: int, tie: list[str] | None = None) -> DataFrame:
    """Assign sessions per key: sorted by time, a gap greater than ``gap_ms`` starts a new one.

    ``ts`` is epoch milliseconds and ``tie`` makes the time order total.
    Adds ``session_start`` (the time of the session's first row), which
    identifies the session within its key.  Two prefix scans: the previous
    row's time, then the latest session opening.
    """
    order = [ts] + (tie or [])
    cuts = plan_cuts(df, F.col(ts), None, ROWS_PER_KEY, keys=keys)

    def opened(rows: DataFrame, cuts: Cuts) -> DataFrame:
        prev = segmented_scan(rows, keys, order, {"_tw_prev": last_value(order, F.col(ts), inclusive=False)},
                              bucket_by=ts, cuts=cuts)
        opens = (F.col("_tw_prev").isNull()) | (F.col(ts) - F.col("_tw_prev.v") > F.lit(gap_ms))
        flagged = prev.withColumn("_tw_open", F.when(opens, F.struct(*[F.col(c) for c in order], F.col(ts).alias("v"))))
        return segmented_scan(flagged, keys, order, {"_tw_last_open": Running("max", F.col("_tw_open"))},
                              bucket_by=ts, cuts=cuts)

    return (by_key_size(df, keys, cuts, opened).withColumn("session_start", F.col("_tw_last_open.v"))
            .drop("_tw_prev", "_tw_open", "_tw_last_open"))


def count_groups(df: DataFrame, keys: list[str], order: str, n: int, value: str) -> DataFrame:
    """Tumbling count windows of ``n`` rows per key in ``order``; incomplete last groups are dropped."""
    numbered = segmented_scan(df, keys, [order], {"_tw_rn": running_count()})
    grouped = (numbered.withColumn("group_no", F.floor((F.col("_tw_rn") - 1) / F.lit(n)).cast("bigint"))
               .groupBy(*keys, "group_no")
               .agg(F.count(F.lit(1)).alias("_tw_n"), F.min(order).alias("first_offset"),
                    F.max(order).alias("last_offset"), F.sum(value).alias("total")))
    return grouped.where(F.col("_tw_n") == n).drop("_tw_n")


def count_sliding(df: DataFrame, keys: list[str], order: str, size: int, every: int, value: str,
                  buckets: int | None = None) -> DataFrame:
    """Every ``every`` rows of a key, the count and sum over its last ``size`` rows (or fewer)."""
    cuts = plan_cuts(df, F.col(order), buckets, ROWS_PER_KEY, keys=keys)

    def fired(rows: DataFrame, cuts: Cuts) -> DataFrame:
        numbered = segmented_scan(rows, keys, [order], {"_tw_n": running_count()}, cuts=cuts)
        framed = bounded_frame_list(numbered, keys, order, size, F.col(value), "_tw_frame", cuts=cuts)
        return framed.where(F.col("_tw_n") % every == 0)

    return by_key_size(df, keys, cuts, fired).select(
        *keys, F.col(order).alias("trigger_offset"),
        F.least(F.col("_tw_n"), F.lit(size)).cast("int").alias("cnt"),
        F.aggregate(F.col("_tw_frame"), F.lit(None).cast("double"),
                    lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x)).alias("total"),
    )


def top_n_per_group(df: DataFrame, group: list[str], score: str, tie: str, n: int, spread: int = 256) -> DataFrame:
    """The ``n`` best rows per group by ``score`` desc then ``tie`` asc, with ``rank`` 1..n.

    Two rounds keep every sort bounded when a group is large: first the best
    ``n`` within each of ``spread`` hash slices of the group, then the best
    ``n`` among those at most ``n * spread`` candidates.
    """
    order = [F.col(score).desc(), F.col(tie).asc()]
    sliced = df.withColumn("_tw_slice", F.pmod(F.xxhash64(F.col(tie)), F.lit(spread)))
    local = sliced.withColumn("_tw_r", F.row_number().over(Window.partitionBy(*group, "_tw_slice").orderBy(*order)))
    candidates = local.where(F.col("_tw_r") <= n).drop("_tw_slice", "_tw_r")
    ranked = candidates.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.where(F.col("rank") <= n)
