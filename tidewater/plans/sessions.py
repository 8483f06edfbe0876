"""Jobs over the client session log: JSON decoding, validation, SQL counts and sessions.

Each log row carries one JSON object.  Decoding keeps JSON types strict (a
quoted number is not a number) and marks rows that are not one complete
object as corrupt.  Arrival order is ``recv_seq``; event time is the
decoded ``event_time`` in epoch milliseconds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import check_session_log, countable_sessions, decode_session_log
from tidewater.operators import windows
from tidewater.operators.changelog import count_changelog
from tidewater.operators.lateness import ascending_violations
from tidewater.sinks.routes import routed
from tidewater.sources.tables import read_table

# The decoded log in SQL: strict JSON types, a payload that is not one JSON
# object decodes to nulls.
DECODED_LOG = """
(SELECT recv_seq, recv_ts, payload, ok AS whole,
        CASE WHEN ok AND try(json_type(payload, '$.guid')) IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(payload, '$.guid') AS BIGINT) END AS guid,
        CASE WHEN ok AND try(json_type(payload, '$.sessionId')) = 'VARCHAR' THEN json_extract_string(payload, '$.sessionId') END AS session_id,
        CASE WHEN ok AND try(json_type(payload, '$.eventId')) = 'VARCHAR' THEN json_extract_string(payload, '$.eventId') END AS event_id,
        CASE WHEN ok AND try(json_type(payload, '$.eventTime')) IN ('BIGINT', 'UBIGINT')
             THEN try_cast(json_extract(payload, '$.eventTime') AS BIGINT) END AS event_time,
        CASE WHEN ok AND try(json_type(payload, '$.channel')) = 'VARCHAR' THEN json_extract_string(payload, '$.channel') END AS channel
 FROM (SELECT *, coalesce(json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false) AS ok FROM session_log))
"""

COUNTED = f"(SELECT * FROM {DECODED_LOG} WHERE guid IS NOT NULL AND session_id IS NOT NULL AND event_id IS NOT NULL)"


def parse_json(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode every log line into typed columns with a ``corrupt`` flag."""
    return decode_session_log(read_table(spark, base_dir, "session_log")).select(
        "recv_seq", "guid", "session_id", "event_id", "event_time", "channel", "corrupt")


PARSE_JSON_SQL = f"""
SELECT recv_seq, guid, session_id, event_id, event_time, channel, NOT whole AS corrupt FROM {DECODED_LOG}
"""


SESSION_COUNTS_QUERY = """
SELECT guid, session_id, event_id, count(1) AS cnt
FROM session_events
GROUP BY guid, session_id, event_id
"""


def session_event_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows per (user, session, event id), as a SQL group-by over the decoded log registered as a view."""
    countable_sessions(read_table(spark, base_dir, "session_log")).createOrReplaceTempView("session_events")
    return spark.sql(SESSION_COUNTS_QUERY)


def session_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reject output of the session count: rows that do not decode to a countable event."""
    decoded = decode_session_log(read_table(spark, base_dir, "session_log"))
    return decoded.where(~F.col("countable")).drop("countable")


SESSION_EVENT_COUNTS_SQL = f"""
SELECT guid, session_id, event_id, count(*) AS cnt FROM {COUNTED} GROUP BY guid, session_id, event_id
"""


def session_event_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The session event count as a changelog in arrival order: +I, then -U/+U pairs."""
    rows = countable_sessions(read_table(spark, base_dir, "session_log"))
    out = count_changelog(rows, ["guid", "session_id", "event_id"], "recv_seq")
    return out.select("recv_seq", "op", "guid", "session_id", "event_id", "cnt")


SESSION_EVENT_CHANGELOG_SQL = f"""
WITH n AS (SELECT recv_seq, guid, session_id, event_id,
                  row_number() OVER (PARTITION BY guid, session_id, event_id ORDER BY recv_seq) AS n FROM {COUNTED})
SELECT recv_seq, '+I' AS op, guid, session_id, event_id, 1::BIGINT AS cnt FROM n WHERE n = 1
UNION ALL SELECT recv_seq, '-U', guid, session_id, event_id, n - 1 FROM n WHERE n > 1
UNION ALL SELECT recv_seq, '+U', guid, session_id, event_id, n FROM n WHERE n > 1
"""


def _timed(spark: SparkSession, base_dir: str) -> DataFrame:
    d = decode_session_log(read_table(spark, base_dir, "session_log"))
    return d.where(~F.col("corrupt") & F.col("guid").isNotNull() & F.col("event_time").isNotNull())


def window_distinct_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct users per 5-minute event-time window and channel."""
    d = _timed(spark, base_dir).withColumn("window_start", windows.ms_window_start(F.col("event_time"), 300_000))
    return d.groupBy("window_start", "channel").agg(F.count_distinct("guid").alias("users"))


WINDOW_DISTINCT_USERS_SQL = f"""
SELECT make_timestamp(event_time // 300000 * 300000 * 1000) AS window_start, channel, count(DISTINCT guid) AS users
FROM {DECODED_LOG} WHERE guid IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2
"""

# Relative standard deviation of the distinct-count sketch; well inside the
# 5% error budget of the daily estimate.
APPROX_RSD = 0.01


def window_distinct_users_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day and channel, with a fixed-size sketch per group."""
    d = _timed(spark, base_dir).withColumn("window_start", windows.ms_window_start(F.col("event_time"), 86_400_000))
    return d.groupBy("window_start", "channel").agg(F.approx_count_distinct("guid", APPROX_RSD).alias("users_est"))


def watermark_ascending(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flag log rows whose event time is below the largest earlier one (a monotonous watermark)."""
    d = decode_session_log(read_table(spark, base_dir, "session_log")).where(F.col("event_time").isNotNull())
    out = ascending_violations(d.select("recv_seq", "event_time"), "recv_seq", "event_time")
    return out.select("recv_seq", "event_time", "hw", "late")


WATERMARK_ASCENDING_SQL = f"""
SELECT recv_seq, event_time, hw, coalesce(event_time < hw, false) AS late
FROM (SELECT recv_seq, event_time,
             max(event_time) OVER (ORDER BY recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw
      FROM {DECODED_LOG} WHERE event_time IS NOT NULL)
"""

SESSION_GAP_MS = 30 * 60 * 1000


def window_session(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, sessions of events separated by more than 30 minutes of inactivity."""
    d = _timed(spark, base_dir).select("guid", "event_time", "recv_seq")
    s = windows.sessions(d, ["guid"], "event_time", SESSION_GAP_MS, tie=["recv_seq"])
    out = s.groupBy("guid", "session_start").agg(F.max("event_time").alias("_last"), F.count(F.lit(1)).alias("cnt"))
    return out.select("guid", F.timestamp_millis("session_start").alias("session_start"),
                      F.timestamp_millis(F.col("_last") + F.lit(SESSION_GAP_MS)).alias("session_end"), "cnt")


WINDOW_SESSION_SQL = f"""
WITH d AS (SELECT guid, event_time, recv_seq FROM {DECODED_LOG} WHERE guid IS NOT NULL AND event_time IS NOT NULL),
g AS (SELECT *, CASE WHEN event_time - lag(event_time) OVER w > {SESSION_GAP_MS} OR lag(event_time) OVER w IS NULL
                     THEN 1 ELSE 0 END AS new
      FROM d WINDOW w AS (PARTITION BY guid ORDER BY event_time, recv_seq)),
s AS (SELECT *, sum(new) OVER (PARTITION BY guid ORDER BY event_time, recv_seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM g)
SELECT guid, make_timestamp(min(event_time) * 1000) AS session_start,
       make_timestamp((max(event_time) + {SESSION_GAP_MS}) * 1000) AS session_end, count(*) AS cnt
FROM s GROUP BY guid, sid
"""


def validated_log(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every log row with ``status`` ('valid' or 'rejected'), the first failed check and the raw payload."""
    return check_session_log(read_table(spark, base_dir, "session_log")).withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("valid")).otherwise(F.lit("rejected")))


def session_log_validate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Check each log line against the event schema; bad lines go to a quarantine table with their first failure."""
    return routed(validated_log(spark, base_dir), "session-log", "status").select("recv_seq", "status", "reason")


SESSION_LOG_VALIDATE_SQL = """
WITH c AS (SELECT recv_seq, payload, coalesce(json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false) AS ok
           FROM session_log),
r AS (SELECT recv_seq,
             CASE WHEN NOT ok THEN 'malformed'
                  WHEN coalesce(try(json_type(payload, '$.guid')), 'NULL') = 'NULL' THEN 'missing_guid'
                  WHEN coalesce(try(json_type(payload, '$.eventId')), 'NULL') = 'NULL' THEN 'missing_event'
                  WHEN coalesce(try(json_type(payload, '$.eventTime')), 'NULL') NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')
                       THEN 'bad_time' END AS reason
      FROM c)
SELECT recv_seq, CASE WHEN reason IS NULL THEN 'valid' ELSE 'rejected' END AS status, reason FROM r
"""
