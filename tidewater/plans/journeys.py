"""Where clients come from, how they move through the client, and whether they return."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.functions.records import decode_session_log
from tidewater.functions.timefmt import utc_date, utc_date_of_ms
from tidewater.operators.ordering import Running, last_value, segmented_scan
from tidewater.plans.sessions import DECODED_LOG
from tidewater.plans.topics import BEHAVIOR_DECODED_SQL, USER_LATEST_PROFILE_SQL, behavior_decoded, user_latest_profile
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table


def timed_events(spark: SparkSession, base_dir: str) -> DataFrame:
    """Client log events that name their user and time."""
    return decode_session_log(read_table(spark, base_dir, "session_log")).where("guid is not null and event_time is not null")


def user_retention_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Of the users first seen on a day, how many are active again each number of days later."""
    active = timed_events(spark, base_dir).select("guid", utc_date_of_ms(F.col("event_time")).alias("day")).distinct()
    # A user has one row a day here, so a window of one user is short however busy the user is.
    cohorts = active.withColumn("cohort_day", F.min("day").over(Window.partitionBy("guid")))
    counted = cohorts.groupBy("cohort_day", F.date_diff("day", "cohort_day").alias("days_after")).agg(F.count("*").alias("users"))
    whole = F.max(F.when(F.col("days_after") == 0, F.col("users"))).over(Window.partitionBy("cohort_day"))
    return counted.withColumn("cohort_users", whole)


USER_RETENTION_DAILY_SQL = f"""
WITH a AS (SELECT DISTINCT guid, CAST(make_timestamp(event_time * 1000) AS DATE) AS day FROM {DECODED_LOG}
           WHERE guid IS NOT NULL AND event_time IS NOT NULL),
f AS (SELECT guid, min(day) AS cohort_day FROM a GROUP BY guid)
SELECT cohort_day, CAST(day - cohort_day AS INTEGER) AS days_after, count(*) AS users,
       (SELECT count(*) FROM f g WHERE g.cohort_day = f.cohort_day) AS cohort_users
FROM a JOIN f USING (guid) GROUP BY 1, 2
"""


def purchase_channel_attribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Purchases and buyers per day and channel: each purchase belongs to the channel of the buyer's latest visit.

    Visits and purchases lie on one time line per user, a visit before a purchase of the same
    millisecond; the latest visit is carried along it, so a busy user is spread over many tasks.
    """
    visits = timed_events(spark, base_dir).where("channel is not null").select(
        F.col("guid").alias("user_id"), F.col("event_time").alias("t"), F.lit(0).alias("buys"), F.col("recv_seq").alias("seq"),
        F.lower("channel").alias("seen"))
    bought = behavior_decoded(spark, base_dir).where(F.lower("behavior") == "buy").select(
        "user_id", F.unix_millis("msg_ts").alias("t"), F.lit(1).alias("buys"), utc_date(F.col("msg_ts")).alias("day"))
    visit = Running("max", F.when(F.col("buys") == 0, F.struct("t", "seq", "seen")))
    line = segmented_scan(visits.unionByName(bought, allowMissingColumns=True), ["user_id"], ["t", "buys", "seq"], {"visit": visit})
    return line.where("buys = 1").groupBy("day", F.col("visit.seen").alias("channel")).agg(
        F.count("*").alias("purchases"), F.count_distinct("user_id").alias("buyers"))


PURCHASE_CHANNEL_ATTRIBUTION_SQL = f"""
WITH v AS (SELECT guid, event_time, recv_seq, lower(channel) AS channel FROM {DECODED_LOG}
           WHERE guid IS NOT NULL AND event_time IS NOT NULL AND channel IS NOT NULL),
b AS (SELECT topic_partition, topic_offset, user_id, msg_ts FROM {BEHAVIOR_DECODED_SQL} WHERE lower(behavior) = 'buy'),
p AS (SELECT b.user_id, b.msg_ts, arg_max(v.channel, (v.event_time, v.recv_seq)) AS channel
      FROM b LEFT JOIN v ON v.guid = b.user_id AND make_timestamp(v.event_time * 1000) <= b.msg_ts
      GROUP BY b.topic_partition, b.topic_offset, b.user_id, b.msg_ts)
SELECT CAST(msg_ts AS DATE) AS day, channel, count(*) AS purchases, count(DISTINCT user_id) AS buyers FROM p GROUP BY 1, 2
"""

_EDGES = r"^\s+|\s+$"


def client_event_flow(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which event follows which within a session, how often, and where sessions end (no next event).

    A payload that was sent again is one event, received when it first came.
    """
    first = read_table(spark, base_dir, "session_log").groupBy("payload").agg(F.min("recv_seq").alias("recv_seq"), F.min("recv_ts").alias("recv_ts"))
    events = decode_session_log(first).where("countable and event_time is not null").select(
        "guid", F.lower(F.regexp_replace("session_id", _EDGES, "")).alias("session"), "event_id",
        (-F.col("event_time")).alias("back"), (-F.col("recv_seq")).alias("back_seq"))
    # Read from the end, the row before an event is the one that follows it.
    back = ["back", "back_seq"]
    moves = segmented_scan(events, ["guid", "session"], back, {"next": last_value(back, F.col("event_id"), inclusive=False)})
    counted = moves.groupBy("event_id", F.col("next.v").alias("next_event_id")).agg(F.count("*").alias("moves"))
    return counted.withColumn("share", F.col("moves") / F.sum("moves").over(Window.partitionBy("event_id")))


CLIENT_EVENT_FLOW_SQL = rf"""
WITH e AS (SELECT guid, lower(regexp_replace(session_id, '{_EDGES}', '', 'g')) AS session, event_id, event_time, min(recv_seq) AS seq
           FROM {DECODED_LOG} WHERE guid IS NOT NULL AND session_id IS NOT NULL AND event_id IS NOT NULL AND event_time IS NOT NULL
           GROUP BY payload, guid, session_id, event_id, event_time),
n AS (SELECT event_id, lead(event_id) OVER (PARTITION BY guid, session ORDER BY event_time, seq) AS next_event_id FROM e)
SELECT event_id, next_event_id, count(*) AS moves, count(*) / sum(count(*)) OVER (PARTITION BY event_id) AS share
FROM n GROUP BY event_id, next_event_id
"""


def user_overview(profiles: DataFrame, records: DataFrame, events: DataFrame) -> DataFrame:
    """One row per user found in profiles, behaviour records or client events.

    Every source is reduced to one row per user first; the three then meet in one aggregate.
    """
    did = lambda name: F.lower("behavior") == name
    count = lambda condition: F.count(F.when(condition, 1))
    # Per item first: the distinct items of a busy user are then counted without a list of them.
    acts = records.groupBy("user_id", "item_id").agg(
        count(did("pv")).alias("views"), count(did("cart")).alias("carts"), count(did("buy")).alias("purchases"), F.max("msg_ts").alias("last_seen"))
    acts = acts.groupBy("user_id").agg(*(F.sum(c).alias(c) for c in ("views", "carts", "purchases")),
                                       count(F.col("purchases") > 0).alias("items_bought"), F.max("last_seen").alias("last_seen"))
    days = events.groupBy(F.col("guid").alias("user_id"), F.lower("channel").alias("channel"), utc_date_of_ms(F.col("event_time")).alias("day")).agg(
        F.max("event_time").alias("last"))
    seen = days.groupBy("user_id").agg(F.count_distinct("day").alias("active_days"), F.timestamp_millis(F.max("last")).alias("last_seen"))
    main = (days.where("channel is not null").groupBy("user_id", "channel").agg(F.count("*").alias("n"))
            .groupBy("user_id").agg(F.min(F.struct(-F.col("n"), "channel"))["channel"].alias("main_channel")))
    rows = profiles.select(F.col("id").alias("user_id"), "name", "age")
    for part in acts, seen, main:
        rows = rows.unionByName(part, allowMissingColumns=True)
    known: list[Column] = [F.max(c).alias(c) for c in ("name", "age")]
    counts = [F.coalesce(F.max(c), F.lit(0)).alias(c) for c in ("views", "carts", "purchases", "items_bought", "active_days")]
    return rows.groupBy("user_id").agg(*known, *counts, F.max("main_channel").alias("main_channel"), F.max("last_seen").alias("last_seen"))


def user_overview_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """One wide row per user, written as the table that segments, reports and lookups start from."""
    folder = new_work_dir(spark, "user-overview") + "/table"
    user_overview(user_latest_profile(spark, base_dir), behavior_decoded(spark, base_dir), timed_events(spark, base_dir)).write.parquet(folder)
    return spark.read.parquet(folder)


USER_OVERVIEW_TABLE_SQL = f"""
WITH r AS (SELECT user_id, count(*) FILTER (lower(behavior) = 'pv') AS views, count(*) FILTER (lower(behavior) = 'cart') AS carts,
                  count(*) FILTER (lower(behavior) = 'buy') AS purchases,
                  count(DISTINCT CASE WHEN lower(behavior) = 'buy' THEN item_id END) AS items_bought, max(msg_ts) AS seen
           FROM {BEHAVIOR_DECODED_SQL} GROUP BY user_id),
e AS (SELECT guid AS user_id, lower(channel) AS channel, make_timestamp(event_time * 1000) AS t FROM {DECODED_LOG}
      WHERE guid IS NOT NULL AND event_time IS NOT NULL),
d AS (SELECT user_id, count(DISTINCT CAST(t AS DATE)) AS active_days, max(t) AS seen FROM e GROUP BY user_id),
c AS (SELECT user_id, channel, row_number() OVER (PARTITION BY user_id ORDER BY count(DISTINCT CAST(t AS DATE)) DESC, channel) AS rn
      FROM e WHERE channel IS NOT NULL GROUP BY user_id, channel)
SELECT user_id, name, age, coalesce(views, 0) AS views, coalesce(carts, 0) AS carts, coalesce(purchases, 0) AS purchases,
       coalesce(items_bought, 0) AS items_bought, coalesce(active_days, 0) AS active_days, c.channel AS main_channel,
       greatest(r.seen, d.seen) AS last_seen
FROM (SELECT id AS user_id, name, age FROM ({USER_LATEST_PROFILE_SQL})) FULL JOIN r USING (user_id) FULL JOIN d USING (user_id)
LEFT JOIN (SELECT user_id, channel FROM c WHERE rn = 1) c USING (user_id)
"""
