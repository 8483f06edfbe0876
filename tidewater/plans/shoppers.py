"""What shoppers view together, leave in the cart, and how many of them are active."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.records import decode_session_log
from tidewater.functions.timefmt import utc_date_of_ms
from tidewater.operators.ordering import last_value, running_sum, segmented_scan
from tidewater.operators.together import top_companions
from tidewater.plans.sessions import DECODED_LOG
from tidewater.plans.topics import BEHAVIOR_DECODED_SQL, behavior_decoded
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

ALSO_VIEWED = 5


def item_also_viewed(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every item, the 5 other items that most of its viewers also viewed."""
    views = behavior_decoded(spark, base_dir).where(F.lower("behavior") == "pv")
    return top_companions(views, "user_id", "item_id", ALSO_VIEWED).select(
        F.col("item").alias("item_id"), "rank", F.col("other").alias("other_item_id"), F.col("members").alias("viewers"))


ITEM_ALSO_VIEWED_SQL = f"""
WITH v AS (SELECT DISTINCT user_id, item_id FROM {BEHAVIOR_DECODED_SQL} WHERE lower(behavior) = 'pv'),
p AS (SELECT a.item_id, b.item_id AS other_item_id, count(*) AS viewers
      FROM v a JOIN v b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY 1, 2)
SELECT item_id, CAST(rank AS INTEGER) AS rank, other_item_id, viewers
FROM (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY viewers DESC, other_item_id) AS rank FROM p) WHERE rank <= {ALSO_VIEWED}
"""

CART_HOURS = 24


def cart_abandonment_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Alert when a user has put items in the cart and then neither added to it nor bought anything for 24 hours.

    A cart begins with the user's first record, after a purchase, or after a pause of more than 24 hours; it
    is left behind unless a purchase ends it.  A deadline past the last record of the topic is still open.
    """
    wait_us = CART_HOURS * 3_600_000_000
    end = read_table(spark, base_dir, "behavior_topic").agg(F.max(F.unix_micros("msg_ts"))).first()[0]
    records = behavior_decoded(spark, base_dir).select(
        "user_id", "item_id", F.unix_micros("msg_ts").alias("t"), "topic_partition", "topic_offset",
        (F.lower("behavior") == "buy").alias("buys"), F.lower("behavior").alias("behavior")).where(F.col("behavior").isin("cart", "buy"))
    order = ["t", "topic_partition", "topic_offset"]
    before = segmented_scan(records, ["user_id"], order, {"_before": last_value(order, F.col("buys"), inclusive=False)})
    begins = F.col("_before").isNull() | F.col("_before.v") | (F.col("t") - F.col("_before.t") > wait_us)
    carts = segmented_scan(before.withColumn("_begins", begins.cast("int")), ["user_id"], order, {"cart": running_sum(F.col("_begins"))})
    left = carts.groupBy("user_id", "cart").agg(
        F.max("t").alias("last"), F.max("buys").alias("bought"), F.array_sort(F.collect_set("item_id")).alias("items")).where(~F.col("bought"))
    return left.where(F.col("last") + wait_us <= F.lit(end)).select(
        "user_id", F.timestamp_micros("last").alias("last_cart_ts"), F.timestamp_micros(F.col("last") + wait_us).alias("alert_ts"), "items")


CART_ABANDONMENT_ALERT_SQL = f"""
WITH r AS (SELECT user_id, item_id, msg_ts, topic_partition, topic_offset, lower(behavior) = 'buy' AS buys
           FROM {BEHAVIOR_DECODED_SQL} WHERE lower(behavior) IN ('cart', 'buy')),
b AS (SELECT *, coalesce(lag(buys) OVER w OR msg_ts > lag(msg_ts) OVER w + INTERVAL {CART_HOURS} HOUR, true) AS begins
      FROM r WINDOW w AS (PARTITION BY user_id ORDER BY msg_ts, topic_partition, topic_offset)),
c AS (SELECT *, sum(begins::INT) OVER (PARTITION BY user_id ORDER BY msg_ts, topic_partition, topic_offset) AS cart FROM b)
SELECT user_id, max(msg_ts) AS last_cart_ts, max(msg_ts) + INTERVAL {CART_HOURS} HOUR AS alert_ts, list_sort(list(DISTINCT item_id)) AS items
FROM c GROUP BY user_id, cart
HAVING NOT bool_or(buys) AND max(msg_ts) + INTERVAL {CART_HOURS} HOUR <= (SELECT max(msg_ts) FROM behavior_topic)
"""

SKETCH_BITS = 14  # 16,384 registers a day: the estimates' standard error is 0.8%
PERIODS = {"users_1d": 1, "users_7d": 7, "users_30d": 30}


def daily_user_summaries(spark: SparkSession, base_dir: str, folder: str) -> DataFrame:
    """One row per UTC date with any active user, with a sketch of bounded size, stored under ``folder``."""
    active = decode_session_log(read_table(spark, base_dir, "session_log")).where("guid is not null and event_time is not null")
    (active.groupBy(utc_date_of_ms(F.col("event_time")).alias("day")).agg(F.hll_sketch_agg("guid", SKETCH_BITS).alias("users"))
     .write.parquet(folder))
    return spark.read.schema("day date, users binary").parquet(folder)


def active_users(summaries: DataFrame) -> DataFrame:
    """Distinct users of the 1, 7 and 30 days that end with each day, from the stored summaries alone."""
    longest = max(PERIODS.values())
    counted = summaries.select("users", F.posexplode(F.transform(F.sequence(F.lit(0), F.lit(longest - 1)), lambda i: F.date_add("day", i))).alias("age", "day"))
    within = lambda days: F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("users"))))
    return (counted.join(summaries.select("day"), "day", "left_semi").groupBy("day")
            .agg(*(within(days).alias(name) for name, days in PERIODS.items())))


def active_users_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Estimated daily, weekly and monthly active users; no period reads the log again."""
    return active_users(daily_user_summaries(spark, base_dir, new_work_dir(spark, "active-users") + "/days"))


# The exact numbers, which the estimates come close to.
ACTIVE_USERS_EXACT_SQL = f"""
WITH a AS (SELECT DISTINCT CAST(make_timestamp(event_time * 1000) AS DATE) AS day, guid FROM {DECODED_LOG} WHERE guid IS NOT NULL AND event_time IS NOT NULL),
d AS (SELECT DISTINCT day FROM a)
SELECT d.day, {', '.join(f"count(DISTINCT CASE WHEN a.day > d.day - {n} THEN guid END) AS {name}" for name, n in PERIODS.items())}
FROM d JOIN a ON a.day <= d.day AND a.day > d.day - {max(PERIODS.values())} GROUP BY d.day
"""
