"""Jobs over the two message topics: user behaviour (pipe-delimited) and user profiles (JSON).

A topic record is identified by ``(topic_partition, topic_offset)``; a
re-read of the same position is an identical copy and counts once.  The
broker timestamp ``msg_ts`` is the record's arrival time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import behavior_value, decode_user_topic
from tidewater.functions.timefmt import utc_date, utc_format, utc_hour
from tidewater.operators.changelog import latest_per_key
from tidewater.operators.ordering import last_value, segmented_scan
from tidewater.session import new_work_dir
from tidewater.sinks.store import KeyedStore
from tidewater.sources.tables import read_table

POSITION = ["topic_partition", "topic_offset"]


def behavior_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour topic records, one per position, with the decoded fields and an ``ok`` flag."""
    raw = read_table(spark, base_dir, "behavior_topic").dropDuplicates(POSITION)
    dec = behavior_value(F.col("msg_value"))
    return raw.select(*raw.columns, *[c.alias(n) for n, c in dec.items()])


def behavior_decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded behaviour records, tombstones skipped and undecodable values set aside."""
    return behavior_records(spark, base_dir).where(F.col("msg_value").isNotNull() & F.col("ok"))


def behavior_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """The reject output: non-tombstone records whose value does not decode."""
    return behavior_records(spark, base_dir).where(F.col("msg_value").isNotNull() & ~F.col("ok"))


def behavior_topic_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode the behaviour topic from its earliest offset into typed columns with broker metadata."""
    d = behavior_decoded(spark, base_dir)
    return d.select("topic_partition", "topic_offset", "user_id", "item_id", "behavior", F.col("msg_ts").alias("ts"))


# One field of a '|'-separated value with '"' quotes (a doubled quote escapes
# one); three fields exactly.  Ids must be decimal integers as written.
_FIELD = r'("(?:[^"]|"")*"|[^|"]*)'
_VALUE_RE = rf"^{_FIELD}\|{_FIELD}\|{_FIELD}$"

_UNQUOTE = "CASE WHEN starts_with({f}, '\"') THEN replace({f}[2:-2], '\"\"', '\"') ELSE {f} END"


def _decoded_sql() -> str:
    f = [_UNQUOTE.format(f=f"regexp_extract(msg_value, '{_VALUE_RE}', {i})") for i in (1, 2, 3)]
    return f"""
(SELECT *, CASE WHEN ok THEN TRY_CAST(f1 AS BIGINT) END AS user_id, CASE WHEN ok THEN TRY_CAST(f2 AS BIGINT) END AS item_id,
        CASE WHEN ok THEN f3 END AS behavior
 FROM (SELECT *, coalesce(m AND regexp_full_match(f1, '[+-]?[0-9]+') AND regexp_full_match(f2, '[+-]?[0-9]+')
                          AND TRY_CAST(f1 AS BIGINT) IS NOT NULL AND TRY_CAST(f2 AS BIGINT) IS NOT NULL, false) AS ok
       FROM (SELECT *, regexp_matches(msg_value, '{_VALUE_RE}') AS m, {f[0]} AS f1, {f[1]} AS f2, {f[2]} AS f3
             FROM (SELECT DISTINCT * FROM behavior_topic))))
"""


BEHAVIOR_RECORDS_SQL = _decoded_sql()
BEHAVIOR_DECODED_SQL = f"(SELECT * FROM {BEHAVIOR_RECORDS_SQL} WHERE msg_value IS NOT NULL AND ok)"

BEHAVIOR_TOPIC_DECODE_SQL = f"""
SELECT topic_partition, topic_offset, user_id, item_id, behavior, msg_ts AS ts FROM {BEHAVIOR_DECODED_SQL}
"""


def behavior_upsert_table(spark: SparkSession, base_dir: str) -> DataFrame:
    """The behaviour topic as an upsert table: latest record per message key; a tombstone deletes the key."""
    recs = behavior_records(spark, base_dir).where(F.col("msg_key").isNotNull())
    latest = latest_per_key(recs, ["msg_key"], [F.col("msg_ts"), F.col("topic_partition"), F.col("topic_offset")],
                            ["msg_value", "user_id", "item_id", "behavior", "msg_ts"])
    return latest.where(F.col("msg_value").isNotNull()).select(
        "msg_key", "user_id", "item_id", "behavior", F.col("msg_ts").alias("ts"))


BEHAVIOR_UPSERT_TABLE_SQL = f"""
SELECT msg_key, user_id, item_id, behavior, msg_ts AS ts FROM (
  SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY msg_ts DESC, topic_partition DESC, topic_offset DESC) AS rn
  FROM {BEHAVIOR_RECORDS_SQL} WHERE msg_key IS NOT NULL)
WHERE rn = 1 AND msg_value IS NOT NULL
"""


def agg_rollup(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rollup of behaviour record counts by behaviour, UTC day and hour."""
    d = behavior_decoded(spark, base_dir).select("behavior", utc_date(F.col("msg_ts")).alias("day"),
                                                 utc_hour(F.col("msg_ts")).alias("hour"))
    return d.rollup("behavior", "day", "hour").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("cnt")).select(
        "behavior", "day", "hour", "grouping_id", "cnt")


AGG_ROLLUP_SQL = f"""
SELECT behavior, day, hour, CAST(GROUPING(behavior, day, hour) AS INTEGER) AS grouping_id, count(*) AS cnt
FROM (SELECT behavior, CAST(msg_ts AS DATE) AS day, CAST(hour(msg_ts) AS INTEGER) AS hour FROM {BEHAVIOR_DECODED_SQL})
GROUP BY ROLLUP (behavior, day, hour)
"""


def window_processing_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour record counts per behaviour in 1-minute windows of broker arrival time."""
    d = behavior_decoded(spark, base_dir)
    return d.groupBy(F.window("msg_ts", "1 minute").start.alias("window_start"), "behavior").agg(
        F.count(F.lit(1)).alias("cnt"))


WINDOW_PROCESSING_TIME_SQL = f"""
SELECT make_timestamp(epoch_us(msg_ts) // 60000000 * 60000000) AS window_start, behavior, count(*) AS cnt
FROM {BEHAVIOR_DECODED_SQL} GROUP BY 1, 2
"""


def state_map(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per user, a map from behaviour to its record count (a per-key profile).

    Counts are taken per (user, behaviour) first, so each user's map is built
    from at most one entry per distinct behaviour.
    """
    d = behavior_decoded(spark, base_dir)
    counts = d.groupBy("user_id", "behavior").agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("user_id").agg(
        F.map_from_entries(F.collect_list(F.struct("behavior", "n"))).alias("profile"))


STATE_MAP_SQL = f"""
SELECT user_id, map_from_entries(list((behavior, n))) AS profile
FROM (SELECT user_id, behavior, count(*) AS n FROM {BEHAVIOR_DECODED_SQL} GROUP BY 1, 2)
GROUP BY user_id
"""


# ---------------------------------------------------------------- user profiles


def user_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """User topic records, one per position, decoded with the fixed nested schema."""
    raw = read_table(spark, base_dir, "user_topic").dropDuplicates(POSITION)
    return decode_user_topic(raw)


def user_profile_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decode user JSON: scalar fields, a millisecond registration time and an array of friend structs."""
    return user_records(spark, base_dir).select(
        "topic_partition", "topic_offset", "id", "name", "nick", "age", "gender", "reg_time", "friends", "corrupt")


_USER_OK = "coalesce(json_valid(payload) AND try(json_type(payload)) = 'OBJECT', false)"
FRIENDS_JSON_TYPE = '[{"name":"VARCHAR","info":{"addr":"VARCHAR","gender":"VARCHAR"}}]'

USER_DECODED_SQL = f"""
(SELECT topic_partition, topic_offset, msg_ts, msg_key, payload, NOT ok AS corrupt,
        CASE WHEN ok AND try(json_type(payload, '$.id')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(payload, '$.id') AS BIGINT) END AS id,
        CASE WHEN ok AND try(json_type(payload, '$.name')) = 'VARCHAR' THEN json_extract_string(payload, '$.name') END AS name,
        CASE WHEN ok AND try(json_type(payload, '$.nick')) = 'VARCHAR' THEN json_extract_string(payload, '$.nick') END AS nick,
        CASE WHEN ok AND try(json_type(payload, '$.age')) IN ('BIGINT', 'UBIGINT') THEN try_cast(json_extract(payload, '$.age') AS INTEGER) END AS age,
        CASE WHEN ok AND try(json_type(payload, '$.gender')) = 'VARCHAR' THEN json_extract_string(payload, '$.gender') END AS gender,
        CASE WHEN ok AND try(json_type(payload, '$.regTime')) = 'VARCHAR'
             THEN try_strptime(json_extract_string(payload, '$.regTime'), '%Y-%m-%d %H:%M:%S.%g') END AS reg_time,
        CASE WHEN ok AND try(json_type(payload, '$.friends')) = 'ARRAY'
             THEN json_transform(json_extract(payload, '$.friends'), '{FRIENDS_JSON_TYPE}') END AS friends
 FROM (SELECT *, {_USER_OK} AS ok FROM (SELECT DISTINCT * FROM user_topic)))
"""

USER_PROFILE_DECODE_SQL = f"""
SELECT topic_partition, topic_offset, id, name, nick, age, gender, reg_time, friends, corrupt FROM {USER_DECODED_SQL}
"""


def user_friends_flatten(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per friend of each decoded user, nested fields addressed by path."""
    d = user_records(spark, base_dir)
    f = d.select("topic_partition", "topic_offset", "id", F.posexplode("friends").alias("pos", "f"))
    return f.select("topic_partition", "topic_offset", "id", F.col("pos").cast("int").alias("pos"),
                    F.col("f.name").alias("friend_name"), F.col("f.info.addr").alias("addr"),
                    F.col("f.info.gender").alias("friend_gender"))


USER_FRIENDS_FLATTEN_SQL = f"""
SELECT topic_partition, topic_offset, id, CAST(pos - 1 AS INTEGER) AS pos, f.name AS friend_name,
       f.info.addr AS addr, f.info.gender AS friend_gender
FROM (SELECT topic_partition, topic_offset, id, unnest(friends) AS f, unnest(generate_series(1, len(friends))) AS pos
      FROM {USER_DECODED_SQL} WHERE len(friends) > 0)
"""


def computed_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded users with computed columns (guid, age plus ten) and source metadata (offset, broker time)."""
    d = user_records(spark, base_dir)
    return d.select("topic_partition", F.col("topic_offset").alias("offs"), F.col("msg_ts").alias("ts"), "id",
                    F.col("id").alias("guid"), "name", "nick", "age", (F.col("age") + F.lit(10)).alias("big_age"),
                    "gender")


COMPUTED_COLUMNS_SQL = f"""
SELECT topic_partition, topic_offset AS offs, msg_ts AS ts, id, id AS guid, name, nick, age, age + 10 AS big_age, gender
FROM {USER_DECODED_SQL}
"""


def _profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    return user_records(spark, base_dir).where(~F.col("corrupt") & F.col("id").isNotNull())


def user_latest_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """The latest profile per user id (largest broker time, then position); nulls do not fall back."""
    latest = latest_per_key(_profiles(spark, base_dir), ["id"],
                            [F.col("msg_ts"), F.col("topic_partition"), F.col("topic_offset")],
                            ["name", "nick", "age", "gender", "reg_time"])
    return latest


USER_LATEST_PROFILE_SQL = f"""
SELECT id, name, nick, age, gender, reg_time FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY msg_ts DESC, topic_partition DESC, topic_offset DESC) AS rn
  FROM {USER_DECODED_SQL} WHERE NOT corrupt AND id IS NOT NULL)
WHERE rn = 1
"""


def user_profile_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows for the wide-column user table: row key ``id_yyyyMMddHHmmss`` of arrival, family ``info``."""
    d = _profiles(spark, base_dir)
    rowkey = F.concat(F.col("id").cast("string"), F.lit("_"), utc_format(F.col("msg_ts"), "yyyyMMddHHmmss"))
    return d.select(rowkey.alias("rowkey"), F.struct("id", "name", "age").alias("info"), *POSITION)


def user_profile_wide_column(spark: SparkSession, base_dir: str) -> DataFrame:
    """Load decoded users into the wide-column user table: the last record per row key wins."""
    table = KeyedStore(spark, new_work_dir(spark, "wide-users"), ["rowkey"], ["info"])
    table.write(user_profile_rows(spark, base_dir), 1, order=F.struct(*POSITION))
    return table.read().select("rowkey", "info")


USER_PROFILE_WIDE_COLUMN_SQL = f"""
SELECT rowkey, info FROM (
  SELECT id || '_' || strftime(msg_ts, '%Y%m%d%H%M%S') AS rowkey, {{'id': id, 'name': name, 'age': age}} AS info,
         row_number() OVER (PARTITION BY id || '_' || strftime(msg_ts, '%Y%m%d%H%M%S')
                            ORDER BY topic_partition DESC, topic_offset DESC) AS rn
  FROM {USER_DECODED_SQL} WHERE NOT corrupt AND id IS NOT NULL)
WHERE rn = 1
"""


def join_regular(spark: SparkSession, base_dir: str) -> DataFrame:
    """Behaviour records joined with every profile record of the same user, regardless of time."""
    b = behavior_decoded(spark, base_dir).select("topic_partition", "topic_offset", "user_id", "behavior")
    p = _profiles(spark, base_dir).select(F.col("topic_partition").alias("profile_partition"),
                                          F.col("topic_offset").alias("profile_offset"),
                                          F.col("id").alias("user_id"), "name")
    out = b.join(p, "user_id")
    return out.select("topic_partition", "topic_offset", "profile_partition", "profile_offset", "user_id",
                      "behavior", "name")


JOIN_REGULAR_SQL = f"""
SELECT b.topic_partition, b.topic_offset, p.topic_partition AS profile_partition, p.topic_offset AS profile_offset,
       b.user_id, b.behavior, p.name
FROM {BEHAVIOR_DECODED_SQL} b JOIN {USER_DECODED_SQL} p ON p.id = b.user_id AND NOT p.corrupt
"""


IDLE_AFTER_MS = 2_000


def watermark_idle_input(spark: SparkSession, base_dir: str) -> DataFrame:
    """When each topic partition counts as idle: from 2 s after its last record until its next one.

    A watermark combined over partitions takes the minimum of the active
    partitions only; a partition that falls silent for more than 2 s of
    broker time is left out until it produces again, so windows keep closing.
    One row per idle period: the partition, when it turned idle, when it
    resumed (null if it never did before the topic's last record) and the
    length of the silence.  Records are ordered by broker time then offset
    within a partition; tombstones count as records.
    """
    recs = read_table(spark, base_dir, "behavior_topic").dropDuplicates(POSITION).select(
        "topic_partition", "topic_offset", F.unix_micros("msg_ts").alias("t"))
    prev = segmented_scan(recs, ["topic_partition"], ["t", "topic_offset"],
                          {"_prev": last_value(["t", "topic_offset"], F.col("t"), inclusive=False)}, bucket_by="t")
    idle_us = IDLE_AFTER_MS * 1000
    gaps = prev.where(F.col("t") - F.col("_prev.v") > F.lit(idle_us)).select(
        "topic_partition", (F.col("_prev.v") + F.lit(idle_us)).alias("from_us"), F.col("t").alias("until_us"),
        ((F.col("t") - F.col("_prev.v")) / F.lit(1000)).cast("bigint").alias("silent_ms"))
    last = recs.groupBy("topic_partition").agg(F.max("t").alias("last_us"))
    end_us = recs.agg(F.max("t").alias("e")).first()["e"]
    end = F.lit(end_us).cast("bigint")
    tail = last.where(end - F.col("last_us") > F.lit(idle_us)).select(
        "topic_partition", (F.col("last_us") + F.lit(idle_us)).alias("from_us"), F.lit(None).cast("bigint").alias("until_us"),
        ((end - F.col("last_us")) / F.lit(1000)).cast("bigint").alias("silent_ms"))
    out = gaps.unionByName(tail)
    return out.select("topic_partition", F.timestamp_micros("from_us").alias("idle_from"),
                      F.timestamp_micros("until_us").alias("idle_until"), "silent_ms")


WATERMARK_IDLE_INPUT_SQL = f"""
WITH r AS (SELECT DISTINCT topic_partition, topic_offset, epoch_us(msg_ts) AS t FROM behavior_topic),
g AS (SELECT *, lag(t) OVER (PARTITION BY topic_partition ORDER BY t, topic_offset) AS p FROM r),
e AS (SELECT max(t) AS end_us FROM r)
SELECT topic_partition, make_timestamp(p + {IDLE_AFTER_MS * 1000}) AS idle_from, make_timestamp(t) AS idle_until,
       (t - p) // 1000 AS silent_ms
FROM g WHERE t - p > {IDLE_AFTER_MS * 1000}
UNION ALL
SELECT topic_partition, make_timestamp(max(t) + {IDLE_AFTER_MS * 1000}), NULL, (any_value(end_us) - max(t)) // 1000
FROM r, e GROUP BY topic_partition HAVING any_value(end_us) - max(t) > {IDLE_AFTER_MS * 1000}
"""


FUNNEL_STEPS = ["pv", "cart", "buy"]


def behavior_funnel_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day, how many users viewed, carted and bought, and how many did all three.

    Behaviours are compared after trimming and lower-casing, so ``PV`` and
    `` pv`` count as views.  Users are counted once per day and step: the
    records are first reduced to distinct (day, user, step) in a partial
    aggregate, so a hot user costs one row per day and step.
    """
    d = behavior_decoded(spark, base_dir).select(
        utc_date(F.col("msg_ts")).alias("day"), "user_id", F.lower(F.trim("behavior")).alias("step"))
    steps = d.where(F.col("step").isin(*FUNNEL_STEPS)).groupBy("day", "user_id").agg(
        *[F.max((F.col("step") == s).cast("int")).alias(s) for s in FUNNEL_STEPS])
    return steps.groupBy("day").agg(
        *[F.sum(s).alias(f"{s}_users") for s in FUNNEL_STEPS],
        F.sum(F.col("pv") * F.col("cart") * F.col("buy")).alias("all_steps_users")).select(
        "day", *[F.col(f"{s}_users").cast("bigint") for s in FUNNEL_STEPS], F.col("all_steps_users").cast("bigint"))


BEHAVIOR_FUNNEL_DAILY_SQL = f"""
WITH s AS (SELECT CAST(msg_ts AS DATE) AS day, user_id,
                  max(CASE WHEN lower(trim(behavior)) = 'pv' THEN 1 ELSE 0 END) AS pv,
                  max(CASE WHEN lower(trim(behavior)) = 'cart' THEN 1 ELSE 0 END) AS cart,
                  max(CASE WHEN lower(trim(behavior)) = 'buy' THEN 1 ELSE 0 END) AS buy
           FROM {BEHAVIOR_DECODED_SQL} WHERE lower(trim(behavior)) IN ('pv', 'cart', 'buy') GROUP BY 1, 2)
SELECT day, CAST(sum(pv) AS BIGINT) AS pv_users, CAST(sum(cart) AS BIGINT) AS cart_users,
       CAST(sum(buy) AS BIGINT) AS buy_users, CAST(sum(pv * cart * buy) AS BIGINT) AS all_steps_users
FROM s GROUP BY day
"""
