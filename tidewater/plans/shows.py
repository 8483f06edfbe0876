"""Page hits of live sale shows: windows over silent partitions, and how far the job falls behind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators.idle import window_closings
from tidewater.operators.scan import running_sum, segmented_scan
from tidewater.sources.tables import read_table

WINDOW_MS = 10_000
DELAY_MS = 2_000
IDLE_MS = 2_000


def live_window_closing(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each 10-second window of hits closes, with silent partitions skipped after 2 seconds and without.

    ``n_late`` counts hits that were read after their window had closed: what skipping a partition costs if
    its hits were only held back.  Times are those of the job's wall clock; null if the input ends before.
    """
    hits = read_table(spark, base_dir, "live_hits").withColumn("read_ms", F.unix_millis("read_ts"))
    found = window_closings(hits, "input_partition", "hit_seq", "read_ms", "event_ms", WINDOW_MS, DELAY_MS, IDLE_MS)
    return found.select(F.timestamp_millis(F.col("window_end_ms") - WINDOW_MS).alias("window_start"), F.col("n_rows").alias("hits"),
                        F.timestamp_millis("closed_ms").alias("closed_at"), "n_late",
                        F.timestamp_millis("strict_closed_ms").alias("strict_closed_at"), "strict_n_late")


def partition_backlog_hourly(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per input partition and hour of arrival: hits, the longest wait, and the most hits waiting at once.

    A hit waits from its arrival at the broker until just before the job reads it.  Arrivals add one and
    reads take one away; the changes of one moment are added up first, so the running sum is what waits
    after all of them.
    """
    hits = read_table(spark, base_dir, "live_hits").select("hit_seq", "input_partition", "broker_ts", "read_ts").dropDuplicates(["hit_seq"])
    at = lambda c, change: F.struct(F.unix_micros(c).alias("at"), F.lit(change).alias("change"))
    changes = (hits.select("input_partition", F.explode(F.array(at("broker_ts", 1), at("read_ts", -1))).alias("c"))
               .groupBy("input_partition", "c.at").agg(F.sum("c.change").alias("change"), F.max("c.change").alias("arrives")))
    waiting = segmented_scan(changes, ["input_partition"], ["at"], {"waiting": running_sum(F.col("change"))}).where("arrives = 1")
    hour_of = lambda micros: F.timestamp_micros(F.floor(micros / 3_600_000_000).cast("bigint") * 3_600_000_000)
    backlog = waiting.groupBy("input_partition", hour_of(F.col("at")).alias("hour_start")).agg(F.max("waiting").alias("max_backlog"))
    waits = hits.groupBy("input_partition", hour_of(F.unix_micros("broker_ts")).alias("hour_start")).agg(
        F.count("*").alias("hits"), F.max(F.unix_millis("read_ts") - F.unix_millis("broker_ts")).alias("max_wait_ms"))
    return waits.join(backlog, ["input_partition", "hour_start"]).select("input_partition", "hour_start", "hits", "max_wait_ms", "max_backlog")


PARTITION_BACKLOG_HOURLY_SQL = """
WITH h AS (SELECT DISTINCT hit_seq, input_partition, broker_ts, read_ts FROM live_hits),
c AS (SELECT input_partition, broker_ts AS moment, 1 AS change FROM h UNION ALL SELECT input_partition, read_ts, -1 FROM h),
w AS (SELECT input_partition, moment, sum(change) OVER (PARTITION BY input_partition ORDER BY moment RANGE UNBOUNDED PRECEDING) AS waiting FROM c)
SELECT h.input_partition, date_trunc('hour', h.broker_ts) AS hour_start, count(DISTINCT hit_seq) AS hits,
       max(epoch_ms(h.read_ts) - epoch_ms(h.broker_ts)) AS max_wait_ms, CAST(max(w.waiting) AS BIGINT) AS max_backlog
FROM h JOIN w ON w.input_partition = h.input_partition AND w.moment = h.broker_ts GROUP BY 1, 2
"""
