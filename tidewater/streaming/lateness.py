"""Windows with allowed lateness and a late-row output on a stream, independent of batch boundaries.

The rows come from :func:`tidewater.streaming.stateful.stamp_watermark`, each with the largest event time
before it, so a row is on time, late or too late by the same rule as in a batch job
(:mod:`tidewater.operators.lateness`).  Open windows are Spark's keyed state; timers let a window's first
result out when the watermark passes its end, and drop the window when its lateness is over.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tidewater.operators.joins import join_dimension
from tidewater.operators.lateness import lateness_kind, window_end_ms
from tidewater.streaming.stateful import in_order, open_state, with_clock

RESULT_SCHEMA = "brand_id bigint, window_end_ms bigint, kind string, trigger_offset bigint, cnt bigint, total double"
RESULT_COLUMNS = ["brand_id", "window_end_ms", "kind", "trigger_offset", "cnt", "total"]


def classified(stamped: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int, ts: str = "event_ms") -> DataFrame:
    """Stamped rows with window_end_ms, watermark_ms and kind; those of the kind ``too_late`` are the late-row output."""
    rows = stamped.withColumns({"window_end_ms": window_end_ms(F.col(ts), size_ms), "watermark_ms": F.col("hw") - F.lit(delay_ms)})
    return rows.withColumn("kind", lateness_kind(lateness_ms))


class WindowCounts(StatefulProcessor):
    """Counts and totals of a key's open windows: one result when a window closes, and one for each late row."""

    def __init__(self, delay_ms: int, lateness_ms: int):
        self.delay_ms, self.lateness_ms = delay_ms, lateness_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.windows = handle.getMapState("windows", "window_end_ms bigint", "cnt bigint, total double, closed boolean")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        found, seen = [], {}
        for end, is_late, o, v in in_order(rows, "o")[["window_end_ms", "is_late", "o", "v"]].itertuples(index=False):
            end = int(end)
            if end not in seen:
                known = self.windows.containsKey((end,))
                seen[end] = self.windows.getValue((end,)) if known else (0, None, bool(is_late))
                if not known:
                    self.handle.registerTimer(end + self.delay_ms)
                    self.handle.registerTimer(end + self.delay_ms + self.lateness_ms)
            cnt, total, closed = seen[end]
            if is_late and not closed:  # the window closed within this batch, before its timer
                found.append((key[0], end, "on_time", None, cnt, total))
                closed = True
            cnt, total = cnt + 1, total if pd.isna(v) else float(v) + (total or 0.0)
            seen[end] = cnt, total, closed
            if is_late:
                found.append((key[0], end, "late", int(o), cnt, total))
        for end, window in seen.items():
            self.windows.updateValue((end,), window)
        yield self._rows(found)

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        at, found = expiredTimerInfo.getExpiryTimeInMs() - self.delay_ms, []
        if self.windows.containsKey((at,)):
            cnt, total, closed = self.windows.getValue((at,))
            if not closed:
                found.append((key[0], at, "on_time", None, cnt, total))
                self.windows.updateValue((at,), (cnt, total, True))
        if self.windows.containsKey((at - self.lateness_ms,)):
            self.windows.removeKey((at - self.lateness_ms,))
        yield self._rows(found)

    @staticmethod
    def _rows(found: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(found, columns=RESULT_COLUMNS).astype({"trigger_offset": "Int64", "total": "float64"})

    def close(self) -> None:
        pass


def window_counts_stream(stamped: DataFrame, size_ms: int, delay_ms: int, lateness_ms: int, key: str = "brand_id",
                         order: str = "event_offset", ts: str = "event_ms", value: str | None = None) -> DataFrame:
    """Window results per key on a stream: ``on_time`` once when a window closes, then ``late`` for each late row.

    ``cnt`` and ``total`` (the sum of ``value``, null without any) cover all rows of the window so far.
    """
    v = F.col(value).cast("double") if value else F.lit(None).cast("double")
    rows = with_clock(classified(stamped, size_ms, delay_ms, lateness_ms, ts).where("kind <> 'too_late'"), ts)
    rows = rows.select(F.col(key).alias("brand_id"), F.col(order).alias("o"), "window_end_ms", (F.col("kind") == "late").alias("is_late"), v.alias("v"), "clock")
    return rows.groupBy("brand_id").transformWithStateInPandas(WindowCounts(delay_ms, lateness_ms), RESULT_SCHEMA, "Append", "EventTime")


def open_windows(spark: SparkSession, checkpoint: str) -> DataFrame:
    """The results of windows that were still open when the stream stopped, as if its input had ended."""
    state = open_state(spark, checkpoint, "windows").where("not value.closed")
    return state.select("key.brand_id", "map_key.window_end_ms", F.lit("on_time").alias("kind"), F.lit(None).cast("bigint").alias("trigger_offset"),
                        "value.cnt", "value.total")


HOUR_MS = 3_600_000
REVENUE_DELAY_MS = 600_000


def hourly_revenue_stream(stamped: DataFrame) -> DataFrame:
    """Hourly amount totals per brand under a 10-minute watermark delay; each window comes once, when it closes."""
    return window_counts_stream(stamped, HOUR_MS, REVENUE_DELAY_MS, 0, value="amount")


def named_revenue(closed: DataFrame, names: DataFrame) -> DataFrame:
    """Closed hourly windows with the names of a brand dimension (``brand_id``, ``brand_name``)."""
    return join_dimension(closed, names, ["brand_id"], "left").select(
        "brand_id", F.timestamp_millis(F.col("window_end_ms") - F.lit(HOUR_MS)).alias("window_start"), "brand_name", "cnt", F.col("total").alias("revenue"))
