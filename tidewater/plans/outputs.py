"""Jobs whose product is written somewhere: text folders, archives, topics and keyed stores.

Each job writes into folders it creates under the session's work root (the
cluster's checkpoint folder), then reads the written result back, so the
returned DataFrame is what a consumer of the output would see.  Streaming
jobs run twice on the same checkpoint: the second run resumes from the
first and must add nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import shortest_double_text
from tidewater.functions.timefmt import utc_date_of_ms
from tidewater.operators.changelog import latest_per_key
from tidewater.plans.amounts import DEDUP_EVENTS, events
from tidewater.plans.feeds import feed_cells
from tidewater.session import new_work_dir
from tidewater.sinks.store import KeyedStore
from tidewater.sinks.wide_column import CELL_KEYS
from tidewater.sources.tables import SCHEMAS
from tidewater.streaming import jobs


def brand_count_lines(ev: DataFrame) -> DataFrame:
    """Per brand, the event count rendered as the text line ``brand_id,cnt``."""
    counts = ev.groupBy("brand_id").agg(F.count(F.lit(1)).alias("cnt"))
    return counts.select(F.format_string("%d,%d", "brand_id", "cnt").alias("line"))


def _replace_text(lines: DataFrame, folder: str) -> None:
    """Write a text column to ``folder`` (one this job created), replacing what it wrote there before."""
    lines.write.mode("overwrite").option("lineSep", "\n").text(folder)


def sink_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-brand event counts written as text lines to a folder (twice: the rewrite replaces the first)."""
    folder = new_work_dir(spark, "brand-counts-text")
    lines = brand_count_lines(events(spark, base_dir))
    _replace_text(lines, folder)
    _replace_text(lines, folder)
    return jobs.read_text_archive(spark, folder)


SINK_TEXT_SQL = f"SELECT brand_id || ',' || count(*) AS line FROM {DEDUP_EVENTS} GROUP BY brand_id"

KV_VALUES = ["value"]


def latest_amount_entries(ev: DataFrame, hash_key: str = "brand_latest_amount") -> DataFrame:
    """Hash entries ``(kv_key, field, value)``: per brand the amount of its latest event, as shortest text."""
    latest = latest_per_key(ev.where(F.col("amount").isNotNull()), ["brand_id"], [F.col("event_offset")], ["amount"])
    return latest.select(F.lit(hash_key).alias("kv_key"), F.col("brand_id").cast("string").alias("field"),
                         shortest_double_text(F.col("amount")).alias("value"))


def sink_kv_hash(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each brand's latest amount stored as a field of one hash in a key-value store."""
    store = KeyedStore(spark, new_work_dir(spark, "kv-latest-amount"), ["kv_key", "field"], KV_VALUES)
    store.write(latest_amount_entries(events(spark, base_dir)), 1)
    return store.read().select("kv_key", "field", "value")


SINK_KV_HASH_SQL = f"""
SELECT 'brand_latest_amount' AS kv_key, CAST(brand_id AS VARCHAR) AS field, CAST(arg_max(amount, event_offset) AS VARCHAR) AS value
FROM {DEDUP_EVENTS} WHERE amount IS NOT NULL GROUP BY brand_id
"""


def brand_wide_column_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines written as cells of family ``cf`` keyed by brand id; the load runs twice with no change."""
    store = KeyedStore(spark, new_work_dir(spark, "wide-brand"), CELL_KEYS, ["value"])
    cells = feed_cells(spark, base_dir)
    for batch in (1, 2):
        store.write(cells, batch, order=F.col("version"))
    return store.read().select("rowkey", "family", "qualifier", "value")


def stream_resume(spark: SparkSession, base_dir: str) -> DataFrame:
    """A checkpointed running count and total per brand, stopped after its first file and resumed from the checkpoint."""
    work = new_work_dir(spark, "stream-resume")
    store = KeyedStore(spark, f"{work}/state", ["brand_id"], ["cnt", "total"])
    for files, batches in (1, 1), (None, None):
        stream = jobs.table_stream(spark, f"{base_dir}/amount_events.parquet", "amount_events", files)
        jobs.running_totals(jobs.deduplicated(stream, "event_offset"), f"{work}/checkpoint", store, batches=batches)
    return store.read().select("brand_id", "cnt", "total")


STREAM_RESUME_SQL = f"SELECT brand_id, count(*) AS cnt, sum(amount) AS total FROM {DEDUP_EVENTS} GROUP BY brand_id"


def hourly_parquet_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount events archived as Parquet in hourly buckets, committed per micro-batch, then read back."""
    work = new_work_dir(spark, "hourly-archive")
    for _ in range(2):
        jobs.hourly_archive(jobs.table_stream(spark, f"{base_dir}/amount_events.parquet", "amount_events"),
                            f"{work}/checkpoint", f"{work}/archive")
    cols = ["bucket"] + [f.name for f in SCHEMAS["amount_events"].fields]
    return jobs.read_archive(spark, f"{work}/archive", "amount_events").select(*cols)


HOURLY_PARQUET_ARCHIVE_SQL = """
SELECT strftime(ingest_ts, '%Y-%m-%d--%H') AS bucket, * FROM amount_events
"""


def rolling_text_archive(spark: SparkSession, base_dir: str) -> DataFrame:
    """Feed lines written as rolling UTF-8 text files and read back."""
    work = new_work_dir(spark, "rolling-text")
    for _ in range(2):
        jobs.rolling_text(jobs.table_stream(spark, f"{base_dir}/raw_lines.parquet", "raw_lines"),
                          f"{work}/checkpoint", f"{work}/files")
    return jobs.read_text_archive(spark, f"{work}/files")


ROLLING_TEXT_ARCHIVE_SQL = "SELECT line FROM raw_lines"


def relay_to_topic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every feed line forwarded as a string message with a null key; the topic's values read back."""
    work = new_work_dir(spark, "relay")
    for _ in range(2):
        jobs.relay(jobs.table_stream(spark, f"{base_dir}/raw_lines.parquet", "raw_lines"), f"{work}/checkpoint", "line",
                   topic_dir=f"{work}/topic")
    return jobs.read_topic_dir(spark, f"{work}/topic").select("value")


RELAY_TO_TOPIC_SQL = "SELECT line AS value FROM raw_lines"


def running_count_to_kv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count polled brand rows with a checkpointed running count; store it under two keys and read the store."""
    work = new_work_dir(spark, "count-to-kv")
    store = KeyedStore(spark, f"{work}/kv", ["kv_key", "field"], KV_VALUES)
    for _ in range(2):
        jobs.count_to_kv(jobs.table_stream(spark, f"{base_dir}/brand_info.parquet", "brand_info"), f"{work}/checkpoint", store)
    return store.read().select("kv_key", "field", "value")


RUNNING_COUNT_TO_KV_SQL = """
SELECT 'cnt_set' AS kv_key, NULL::VARCHAR AS field, CAST(count(*) AS VARCHAR) AS value FROM brand_info
UNION ALL SELECT 'cnt_hset', 'count', CAST(count(*) AS VARCHAR) FROM brand_info
"""


def revenue_messages(ev: DataFrame) -> DataFrame:
    """One JSON message per brand and UTC day: revenue by status, with exact decimals written plainly.

    A missing status has the member name ``null``.  Names are quoted by the JSON writer, and numbers are
    decimals as text, so no sum turns into an exponent or loses its cents.
    """
    sums = (ev.where("amount is not null")
            .groupBy("brand_id", utc_date_of_ms(F.col("event_ms")).alias("day"), F.coalesce("brand_status", F.lit("null")).alias("status"))
            .agg(F.sum(F.col("amount").cast("decimal(28,2)")).alias("total")))
    name = F.regexp_extract(F.to_json(F.array("status")), r"(?s)^\[(.*)\]$", 1)
    member = F.struct("status", F.concat(name, F.lit(":"), F.col("total").cast("string")).alias("text"))
    members = F.array_join(F.transform(F.array_sort(F.collect_list(member)), lambda m: m["text"]), ",")
    return sums.groupBy("brand_id", "day").agg(members.alias("members")).select(
        F.col("brand_id").cast("string").alias("key"), "day",
        F.format_string('{"brand_id":%d,"day":"%s","revenue":{%s}}', "brand_id", F.col("day").cast("string"), "members").alias("value"))


def brand_revenue_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each brand's daily revenue by status, published to a folder topic and read back."""
    topic = new_work_dir(spark, "revenue-messages") + "/topic"
    revenue_messages(events(spark, base_dir)).write.parquet(topic)
    return spark.read.schema("key string, day date, value string").parquet(topic)


BRAND_REVENUE_MESSAGES_SQL = f"""
WITH s AS (SELECT brand_id, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, coalesce(brand_status, 'null') AS status,
                  sum(CAST(amount AS DECIMAL(28, 2))) AS total
           FROM {DEDUP_EVENTS} WHERE amount IS NOT NULL GROUP BY 1, 2, 3)
SELECT CAST(brand_id AS VARCHAR) AS key, day,
       '{{"brand_id":' || brand_id || ',"day":"' || day || '","revenue":{{' ||
       string_agg(CAST(to_json(status) AS VARCHAR) || ':' || total, ',' ORDER BY status) || '}}}}' AS value
FROM s GROUP BY brand_id, day
"""
