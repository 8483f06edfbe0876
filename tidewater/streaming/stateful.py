"""Keyed state with timers on a stream, kept by Spark in the query's checkpoint.

A rule that compares a row with the watermark before it depends on every earlier row, whatever its key.
:func:`stamp_watermark` therefore first writes each row with the largest event time before it.  The keyed
processors read those rows, so their results don't depend on where micro-batches are cut; timers only let
results out, and drop state, once nothing can change them any more.

State lives in RocksDB (``spark.sql.streaming.stateStore.providerClass``) and is restored from the
checkpoint after a stop.  What is still open at the end of an input can be read with :func:`open_state`.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructType

from tidewater.operators.ordering import with_high_water
from tidewater.session import path_exists
from tidewater.streaming.jobs import finish


def stamp_watermark(stream: DataFrame, folder: str, checkpoint: str, order: str, ts: str) -> DataFrame:
    """Write the available rows with ``hw``, the largest ``ts`` of all rows before, and return them as a stream.

    Rows must come in the order of ``order`` from batch to batch; copies in one batch are dropped.  A batch
    that is repeated after a failure replaces what it wrote, and finds the earlier maximum in the rows that
    the batches before it wrote.
    """
    spark = stream.sparkSession
    schema = StructType([*stream.schema.fields]).add("hw", LongType())

    def write(batch: DataFrame, batch_id: int) -> None:
        before = None
        if path_exists(spark, folder):
            written = spark.read.schema(f"`{ts}` bigint, hw bigint, batch bigint").parquet(folder).where(F.col("batch") < batch_id)
            before = written.agg(F.max(F.greatest(ts, "hw"))).first()[0]
        marked = with_high_water(batch, order, ts).withColumn("hw", F.greatest("hw", F.lit(before).cast("bigint")))
        marked.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    finish(stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start())
    return spark.readStream.schema(schema).option("recursiveFileLookup", "true").parquet(folder)


def with_clock(rows: DataFrame, ts: str) -> DataFrame:
    """Give stamped rows to Spark as never late: their ``clock`` is the watermark they are read at."""
    clock = F.timestamp_millis(F.greatest(F.col(ts), F.col("hw")))
    return rows.withColumn("clock", clock).withWatermark("clock", "1 millisecond")


def in_order(chunks: Iterator[pd.DataFrame], order: str) -> pd.DataFrame:
    """The rows that one micro-batch has for a key, in arrival order."""
    return pd.concat(list(chunks)).sort_values(order)


def open_state(spark: SparkSession, checkpoint: str, name: str) -> DataFrame:
    """What state variable ``name`` holds after the last finished micro-batch: key, value and, for a map, map_key."""
    state = spark.read.format("statestore").option("stateVarName", name).load(checkpoint)
    return state.withColumnsRenamed({"user_map_key": "map_key", "user_map_value": "value"}).drop("partition_id")


class RisingRuns(StatefulProcessor):
    """Alert when a key's amount has not fallen for ``hold_ms`` of event time."""

    OUTPUT = "brand_id bigint, amount double, deadline_ms bigint"

    def __init__(self, hold_ms: int):
        self.hold_ms = hold_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.run = handle.getValueState("run", "amount double, deadline bigint")

    def _set(self, run: tuple | None, old: tuple | None) -> None:
        if old and (run is None or run[1] != old[1]):
            self.handle.deleteTimer(old[1])
        if run and (old is None or run[1] != old[1]):
            self.handle.registerTimer(run[1])
        self.run.update(run) if run else self.run.clear()

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        old = run = self.run.get()
        found = []
        for amount, ts, hw in in_order(rows, "o")[["amount", "ts", "hw"]].itertuples(index=False):
            if run and run[1] < hw:  # never for the first row of all, which has no watermark before it
                found.append((key[0], *run))
                run = None
            if amount >= (run[0] if run else 0):
                run = float(amount), run[1] if run else int(ts) + self.hold_ms
            else:
                run = None
        self._set(run, old)
        yield pd.DataFrame(found, columns=["brand_id", "amount", "deadline_ms"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        run = self.run.get()
        found = []
        if run and run[1] == expiredTimerInfo.getExpiryTimeInMs():
            found.append((key[0], *run))
            self.run.clear()
        yield pd.DataFrame(found, columns=["brand_id", "amount", "deadline_ms"])

    def close(self) -> None:
        pass


def rising_alerts_stream(stamped: DataFrame, hold_ms: int, key: str = "brand_id", order: str = "event_offset",
                         ts: str = "event_ms", value: str = "amount") -> DataFrame:
    """The rising-amount alert over rows of :func:`stamp_watermark`; rows without a value must not be among them."""
    rows = with_clock(stamped, ts).select(F.col(key).alias("brand_id"), F.col(order).alias("o"), F.col(value).cast("double").alias("amount"),
                                          F.col(ts).alias("ts"), "hw", "clock")
    return rows.groupBy("brand_id").transformWithStateInPandas(RisingRuns(hold_ms), RisingRuns.OUTPUT, "Append", "EventTime")


class RestartingCount(StatefulProcessor):
    """Count a key's rows; the count restarts after ``ttl_ms`` of silence, and a timer drops it when that is certain."""

    OUTPUT = "event_offset bigint, brand_id bigint, cnt bigint"

    def __init__(self, ttl_us: int):
        self.ttl_us = ttl_us

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.last = handle.getValueState("last", "t bigint, n bigint")

    def _expiry(self, t: int) -> int:
        return (t + self.ttl_us) // 1000 + 1

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        old = self.last.get()
        last, n = old or (None, 0)
        found = []
        for o, t in in_order(rows, "o")[["o", "t"]].itertuples(index=False):
            n = 1 if last is None or t - last > self.ttl_us else n + 1
            last = int(t)
            found.append((int(o), key[0], n))
        if old:
            self.handle.deleteTimer(self._expiry(old[0]))
        self.handle.registerTimer(self._expiry(last))
        self.last.update((last, n))
        yield pd.DataFrame(found, columns=["event_offset", "brand_id", "cnt"])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        self.last.clear()
        yield pd.DataFrame({"event_offset": [], "brand_id": [], "cnt": []})

    def close(self) -> None:
        pass


def ttl_counts_stream(stream: DataFrame, ttl_seconds: int, key: str = "brand_id", order: str = "event_offset",
                      arrival: str = "ingest_ts", disorder: str = "10 minutes") -> DataFrame:
    """The running count that restarts after silence, one row per input row.

    Rows come in the order of ``order`` from batch to batch; ``arrival`` may fall back by ``disorder`` at most.
    """
    rows = stream.withWatermark(arrival, disorder).select(
        F.col(key).alias("brand_id"), F.col(order).alias("o"), F.unix_micros(arrival).alias("t"), arrival)
    return rows.groupBy("brand_id").transformWithStateInPandas(
        RestartingCount(ttl_seconds * 1_000_000), RestartingCount.OUTPUT, "Append", "EventTime")


CHANGELOG_OUTPUT = "recv_seq bigint, op string, guid bigint, session_id string, event_id string, cnt bigint"


def count_changelog_with_state(rows: DataFrame, group: list[str], order: str = "recv_seq") -> DataFrame:
    """A running count per group emitted as a changelog on a stream, on Spark's keyed state.

    The first row of a group gives ``+I`` with count 1; each later row gives
    ``-U`` with the previous count and ``+U`` with the new one.  A group's
    rows within a micro-batch are sorted by ``order``; the count is the state.
    Use in append mode.
    """
    def step(key_value, chunks, state):
        import pandas as pd

        pdf = pd.concat(list(chunks)).sort_values(order)
        n = state.get[0] if state.exists else 0
        out = []
        for seq in pdf[order].to_numpy():
            n += 1
            if n == 1:
                out.append((int(seq), "+I", *key_value, 1))
            else:
                out.append((int(seq), "-U", *key_value, n - 1))
                out.append((int(seq), "+U", *key_value, n))
        state.update((n,))
        yield pd.DataFrame(out, columns=[order, "op", *group, "cnt"])

    return rows.select(order, *group).groupBy(*group).applyInPandasWithState(
        step, CHANGELOG_OUTPUT, "n bigint", "append", "NoTimeout")
