"""Keyed state over the amount stream: rising-amount alerts with event-time timers, TTL counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tidewater.operators.state import rising_alerts, ttl_counts
from tidewater.plans.amounts import DEDUP_EVENTS
from tidewater.sources.tables import read_table

HOLD_MS = 10_000
TTL_SECONDS = 60


def rising_amount_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert per brand when its amount has not fallen for 10 seconds of event time.

    The timer is the watermark of the single ordered stream (largest earlier
    event time over all brands); all open deadlines fire at end of input.
    """
    ev = read_table(spark, base_dir, "amount_events")  # copies are dropped inside the high-water scan
    return rising_alerts(ev, "brand_id", "event_offset", "event_ms", "amount", HOLD_MS)


def ttl_counter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running count per brand that restarts after 60 seconds of arrival-time silence."""
    ev = read_table(spark, base_dir, "amount_events")
    return ttl_counts(ev, "brand_id", "event_offset", "ingest_ts", TTL_SECONDS).select("event_offset", "brand_id", "cnt")


TTL_COUNTER_SQL = f"""
WITH g AS (SELECT event_offset, brand_id,
                  CASE WHEN lag(ingest_ts) OVER w IS NULL OR ingest_ts - lag(ingest_ts) OVER w > INTERVAL {TTL_SECONDS} SECOND
                       THEN 1 ELSE 0 END AS restart
           FROM {DEDUP_EVENTS} WINDOW w AS (PARTITION BY brand_id ORDER BY event_offset)),
s AS (SELECT *, sum(restart) OVER (PARTITION BY brand_id ORDER BY event_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS seg FROM g)
SELECT event_offset, brand_id, row_number() OVER (PARTITION BY brand_id, seg ORDER BY event_offset) AS cnt FROM s
"""
