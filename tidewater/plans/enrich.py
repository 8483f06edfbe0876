"""Jobs that bring brand data to amount events: dimension lookups, window, session,
interval and as-of joins, co-groups and connected streams.

Amount events arrive at ``ingest_ts`` and happen at ``event_ms``; brand
changes commit at ``commit_ts``.  Only inserts and update after-images carry
a usable brand image, so joins on changes use ``+I`` and ``+U`` rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.operators import joins, windows
from tidewater.plans.amounts import DEDUP_EVENTS, events
from tidewater.sources.tables import read_table

DEDUP_CHANGES = "(SELECT DISTINCT * FROM brand_changes)"
IMAGES = f"(SELECT * FROM {DEDUP_CHANGES} WHERE op IN ('+I', '+U'))"


def changes(spark: SparkSession, base_dir: str, ops: tuple[str, ...] | None = None) -> DataFrame:
    """Brand changes, one row per log position (copies dropped), optionally only the given ops.

    Copies are identical, so the op filter runs first, in the Parquet scan.
    """
    raw = read_table(spark, base_dir, "brand_changes")
    return (raw.where(F.col("op").isin(*ops)) if ops else raw).dropDuplicates(["change_seq"])


def images(spark: SparkSession, base_dir: str) -> DataFrame:
    """Inserts and update after-images: the rows that carry a brand's new state."""
    return changes(spark, base_dir, ("+I", "+U"))


def broadcast_enrich(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with the brand name from the brand dimension (null when the brand is unknown).

    The dimension is broadcast after its size is measured; past the limit
    the same left join runs as a shuffle join.
    """
    ev = events(spark, base_dir).select("event_offset", "brand_id", "amount")
    dim = read_table(spark, base_dir, "brand_info").select("brand_id", "brand_name")
    out = joins.join_dimension(ev, dim, ["brand_id"], "left")
    return out.select("event_offset", "brand_id", "brand_name", "amount")


BROADCAST_ENRICH_SQL = f"""
SELECT e.event_offset, e.brand_id, b.brand_name, e.amount
FROM {DEDUP_EVENTS} e LEFT JOIN brand_info b ON b.brand_id = e.brand_id
"""


def join_lookup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event enriched with the brand table's current name and status (a lookup join)."""
    ev = events(spark, base_dir).select("event_offset", "brand_id", "amount")
    dim = read_table(spark, base_dir, "brand_info").select("brand_id", "brand_name", "brand_status")
    out = joins.join_dimension(ev, dim, ["brand_id"], "left")
    return out.select("event_offset", "brand_id", "brand_name", "brand_status", "amount")


JOIN_LOOKUP_SQL = f"""
SELECT e.event_offset, e.brand_id, b.brand_name, b.brand_status, e.amount
FROM {DEDUP_EVENTS} e LEFT JOIN brand_info b ON b.brand_id = e.brand_id
"""


def _left(spark: SparkSession, base_dir: str) -> DataFrame:
    return events(spark, base_dir).select("event_offset", "brand_id", "amount", "ingest_ts")


def _right(spark: SparkSession, base_dir: str) -> DataFrame:
    return images(spark, base_dir).select("change_seq", "brand_id", "brand_name", "commit_ts")


def join_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events joined with brand changes of the same brand inside one 5-second window."""
    out = joins.window_join(_left(spark, base_dir), _right(spark, base_dir), "brand_id", "ingest_ts", "commit_ts", 5_000)
    return out.select("event_offset", "change_seq", "brand_id", "amount", "brand_name", "window_start")


JOIN_TUMBLING_SQL = f"""
SELECT e.event_offset, c.change_seq, e.brand_id, e.amount, c.brand_name,
       make_timestamp(epoch_us(e.ingest_ts) // 1000 // 5000 * 5000 * 1000) AS window_start
FROM {DEDUP_EVENTS} e JOIN {IMAGES} c
  ON c.brand_id = e.brand_id AND epoch_us(c.commit_ts) // 1000 // 5000 = epoch_us(e.ingest_ts) // 1000 // 5000
"""


def join_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events joined with brand changes per brand in 10-second windows sliding every 5 seconds."""
    out = joins.window_join(_left(spark, base_dir), _right(spark, base_dir), "brand_id", "ingest_ts", "commit_ts",
                            10_000, 5_000)
    return out.select("event_offset", "change_seq", "window_start", "brand_id", "amount", "brand_name")


JOIN_SLIDING_SQL = f"""
WITH l AS (SELECT *, unnest(generate_series(epoch_us(ingest_ts) // 1000 // 5000 * 5000 - 5000,
                                            epoch_us(ingest_ts) // 1000 // 5000 * 5000, 5000)) AS ws FROM {DEDUP_EVENTS}),
     r AS (SELECT *, unnest(generate_series(epoch_us(commit_ts) // 1000 // 5000 * 5000 - 5000,
                                            epoch_us(commit_ts) // 1000 // 5000 * 5000, 5000)) AS ws FROM {IMAGES})
SELECT l.event_offset, r.change_seq, make_timestamp(l.ws * 1000) AS window_start, l.brand_id, l.amount, r.brand_name
FROM l JOIN r ON l.brand_id = r.brand_id AND l.ws = r.ws
"""


def join_window_outer(spark: SparkSession, base_dir: str) -> DataFrame:
    """Full outer window join per brand and 5-second window, keeping unmatched rows of both sides."""
    out = joins.window_join(_left(spark, base_dir), _right(spark, base_dir), "brand_id", "ingest_ts", "commit_ts",
                            5_000, how="full")
    return out.select("brand_id", "window_start", "event_offset", "change_seq", "amount", "brand_name")


JOIN_WINDOW_OUTER_SQL = f"""
WITH l AS (SELECT *, epoch_us(ingest_ts) // 1000 // 5000 * 5000 AS ws FROM {DEDUP_EVENTS}),
     r AS (SELECT *, epoch_us(commit_ts) // 1000 // 5000 * 5000 AS ws FROM {IMAGES})
SELECT coalesce(l.brand_id, r.brand_id) AS brand_id, make_timestamp(coalesce(l.ws, r.ws) * 1000) AS window_start,
       l.event_offset, r.change_seq, l.amount, r.brand_name
FROM l FULL OUTER JOIN r ON l.brand_id = r.brand_id AND l.ws = r.ws
"""


SESSION_GAP_US = 10 * 60 * 1_000_000


def join_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events and brand changes paired inside per-brand sessions formed over both (10-minute gap)."""
    left = _left(spark, base_dir).select("brand_id", "event_offset", "amount",
                                         F.unix_micros("ingest_ts").alias("_t"), F.col("event_offset").alias("_id"))
    right = _right(spark, base_dir).select("brand_id", "change_seq",
                                           F.unix_micros("commit_ts").alias("_t"), F.col("change_seq").alias("_id"))

    def sessions_of(tagged: DataFrame) -> DataFrame:
        return windows.sessions(tagged, ["brand_id"], "_t", SESSION_GAP_US, tie=["_tw_side", "_id"])

    return _session_pairs(left, right, sessions_of)


def _session_pairs(left: DataFrame, right: DataFrame, sessions_of) -> DataFrame:
    """Tag both sides, form sessions over their union, then pair left and right rows per session.

    A pair takes its amount from the row that has one.  So both sides read
    the same columns of the sessions, and these are formed once.
    """
    tagged = (left.withColumn("_tw_side", F.lit(0))
              .unionByName(right.withColumn("_tw_side", F.lit(1)), allowMissingColumns=True))
    s = sessions_of(tagged)
    lrows = s.where(F.col("_tw_side") == 0).alias("l")
    rrows = s.where(F.col("_tw_side") == 1).alias("r")
    out = lrows.join(rrows, ["brand_id", "session_start"])
    return out.select(F.col("l._id").alias("event_offset"), F.col("r._id").alias("change_seq"), "brand_id",
                      F.timestamp_micros(F.col("session_start")).alias("session_start"),
                      F.coalesce("l.amount", "r.amount").alias("amount"))


JOIN_SESSION_SQL = f"""
WITH u AS (
  SELECT brand_id, epoch_us(ingest_ts) AS t, 0 AS side, event_offset AS id, event_offset, NULL::BIGINT AS change_seq, amount
  FROM {DEDUP_EVENTS}
  UNION ALL
  SELECT brand_id, epoch_us(commit_ts), 1, change_seq, NULL, change_seq, NULL FROM {IMAGES}),
g AS (SELECT *, CASE WHEN lag(t) OVER w IS NULL OR t - lag(t) OVER w > {SESSION_GAP_US} THEN 1 ELSE 0 END AS new
      FROM u WINDOW w AS (PARTITION BY brand_id ORDER BY t, side, id)),
s AS (SELECT *, sum(new) OVER (PARTITION BY brand_id ORDER BY t, side, id ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g),
b AS (SELECT *, min(t) OVER (PARTITION BY brand_id, sid) AS st FROM s)
SELECT l.event_offset, r.change_seq, l.brand_id, make_timestamp(l.st) AS session_start, l.amount
FROM b l JOIN b r ON l.brand_id = r.brand_id AND l.sid = r.sid AND l.side = 0 AND r.side = 1
"""


def join_interval(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each brand change paired with events of its brand from 0 to 60 s after the commit (inclusive)."""
    left = _right(spark, base_dir).select("change_seq", "brand_id", F.unix_millis("commit_ts").alias("t"))
    right = events(spark, base_dir).select("event_offset", "brand_id", "amount", "event_ms")
    out = joins.interval_join(left, right, "brand_id", "t", "event_ms", 0, 60_000)
    return out.select("change_seq", "event_offset", "brand_id", "amount")


JOIN_INTERVAL_SQL = f"""
SELECT c.change_seq, e.event_offset, e.brand_id, e.amount
FROM {IMAGES} c JOIN {DEDUP_EVENTS} e
  ON e.brand_id = c.brand_id AND e.event_ms BETWEEN epoch_us(c.commit_ts) // 1000 AND epoch_us(c.commit_ts) // 1000 + 60000
"""


SNAPSHOT_TIME = -(2 ** 62)


def brand_versions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Versions of each brand: the snapshot from the start, then each change from its commit time.

    A deletion is a version with a null image, so it ends validity.
    Columns: brand_id, t (microseconds), tie (log position), brand_name, brand_status.
    """
    snap = read_table(spark, base_dir, "brand_info").select(
        "brand_id", F.lit(SNAPSHOT_TIME).cast("bigint").alias("t"), F.lit(-1).cast("bigint").alias("tie"),
        "brand_name", "brand_status")
    deleted = F.col("op") == "-D"
    feed = changes(spark, base_dir, ("+I", "+U", "-D")).select(
        "brand_id", F.unix_micros("commit_ts").alias("t"), F.col("change_seq").alias("tie"),
        F.when(~deleted, F.col("brand_name")).alias("brand_name"),
        F.when(~deleted, F.col("brand_status")).alias("brand_status"))
    return snap.unionByName(feed)


def join_temporal(spark: SparkSession, base_dir: str) -> DataFrame:
    """As-of join: each event gets the brand version valid at its event time."""
    facts = events(spark, base_dir).select("event_offset", "brand_id", "amount",
                                           (F.col("event_ms") * F.lit(1000)).alias("_ft"))
    out = joins.as_of(facts, brand_versions(spark, base_dir), "brand_id", "_ft", "t", "tie", "event_offset",
                      ["brand_name", "brand_status"])
    return out.select("event_offset", "brand_id", "amount", "brand_name", "brand_status")


JOIN_TEMPORAL_SQL = f"""
WITH u AS (
  SELECT brand_id, {SNAPSHOT_TIME}::BIGINT AS t, 0 AS kind, -1::BIGINT AS tie,
         {{'n': brand_name, 's': brand_status}} AS ver, NULL::BIGINT AS event_offset, NULL::DOUBLE AS amount
  FROM brand_info
  UNION ALL
  SELECT brand_id, epoch_us(commit_ts), 0, change_seq,
         CASE WHEN op = '-D' THEN {{'n': NULL::VARCHAR, 's': NULL::INTEGER}} ELSE {{'n': brand_name, 's': brand_status}} END,
         NULL, NULL
  FROM {DEDUP_CHANGES} WHERE op IN ('+I', '+U', '-D')
  UNION ALL
  SELECT brand_id, event_ms * 1000, 1, event_offset, NULL, event_offset, amount FROM {DEDUP_EVENTS}),
s AS (SELECT *, last_value(ver IGNORE NULLS) OVER (PARTITION BY brand_id ORDER BY t, kind, tie
                                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur FROM u)
SELECT event_offset, brand_id, amount, cur.n AS brand_name, cur.s AS brand_status FROM s WHERE kind = 1
"""


def cogroup_window(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand and 5-second window, the events' amounts and the changes' ops side by side."""
    left = events(spark, base_dir).withColumn("window_start", F.window("ingest_ts", "5 seconds").start)
    right = changes(spark, base_dir).withColumn("window_start", F.window("commit_ts", "5 seconds").start)
    out = joins.cogroup_arrays(left, right, ["brand_id", "window_start"], F.col("amount"), "event_offset",
                               F.col("op"), "change_seq", "amounts", "ops")
    return out.select("brand_id", "window_start", "amounts", "ops")


COGROUP_WINDOW_SQL = f"""
WITH l AS (SELECT brand_id, make_timestamp(epoch_us(ingest_ts) // 5000000 * 5000000) AS window_start,
                  list(amount ORDER BY event_offset) AS amounts FROM {DEDUP_EVENTS} GROUP BY 1, 2),
     r AS (SELECT brand_id, make_timestamp(epoch_us(commit_ts) // 5000000 * 5000000) AS window_start,
                  list(op ORDER BY change_seq) AS ops FROM {DEDUP_CHANGES} GROUP BY 1, 2)
SELECT coalesce(l.brand_id, r.brand_id) AS brand_id, coalesce(l.window_start, r.window_start) AS window_start,
       coalesce(l.amounts, []::DOUBLE[]) AS amounts, coalesce(r.ops, []::VARCHAR[]) AS ops
FROM l FULL OUTER JOIN r ON l.brand_id = r.brand_id AND l.window_start = r.window_start
"""


def brand_activity_connect(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amounts and changes merged in arrival order; each amount carries its brand's latest known status.

    This is a connected pair of streams with shared per-brand state, computed
    as an as-of merge on arrival time (a change arriving at the same instant
    as an amount is seen first; a delete resets the status to null).
    """
    facts = events(spark, base_dir).select("event_offset", "brand_id", "amount",
                                           F.unix_micros("ingest_ts").alias("_ft"))
    ch = changes(spark, base_dir, ("+I", "+U", "-D")).select(
        "brand_id", F.unix_micros("commit_ts").alias("t"), "change_seq",
        F.when(F.col("op") != "-D", F.col("brand_status")).alias("status_seen"))
    out = joins.as_of(facts, ch, "brand_id", "_ft", "t", "change_seq", "event_offset", ["status_seen"])
    return out.select("event_offset", "brand_id", "amount", "status_seen")


BRAND_ACTIVITY_CONNECT_SQL = f"""
WITH u AS (
  SELECT brand_id, epoch_us(commit_ts) AS t, 0 AS kind, change_seq AS tie,
         {{'s': CASE WHEN op = '-D' THEN NULL ELSE brand_status END}} AS st, NULL::BIGINT AS event_offset, NULL::DOUBLE AS amount
  FROM {DEDUP_CHANGES} WHERE op IN ('+I', '+U', '-D')
  UNION ALL
  SELECT brand_id, epoch_us(ingest_ts), 1, event_offset, NULL, event_offset, amount FROM {DEDUP_EVENTS}),
s AS (SELECT *, last_value(st IGNORE NULLS) OVER (PARTITION BY brand_id ORDER BY t, kind, tie
                                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cur FROM u)
SELECT event_offset, brand_id, amount, cur.s AS status_seen FROM s WHERE kind = 1
"""
