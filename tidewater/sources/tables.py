"""The shop's tables, read with fixed schemas.

Schemas are declared, never inferred, so a reader fails fast on a changed
layout and Catalyst can prune columns and push filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

BRAND_INFO = T.StructType([
    T.StructField("brand_id", T.LongType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("telephone", T.StringType()),
    T.StructField("brand_web", T.StringType()),
    T.StructField("brand_logo", T.StringType()),
    T.StructField("brand_desc", T.StringType()),
    T.StructField("brand_status", T.IntegerType()),
    T.StructField("brand_order", T.IntegerType()),
    T.StructField("modified_time", T.TimestampType()),
])

BRAND_CHANGES = T.StructType([
    T.StructField("change_seq", T.LongType()),
    T.StructField("op", T.StringType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("telephone", T.StringType()),
    T.StructField("brand_status", T.IntegerType()),
    T.StructField("brand_order", T.IntegerType()),
    T.StructField("modified_time", T.TimestampType()),
    T.StructField("commit_ts", T.TimestampType()),
])

AMOUNT_EVENTS = T.StructType([
    T.StructField("event_offset", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("brand_name", T.StringType()),
    T.StructField("brand_status", T.StringType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("ingest_ts", T.TimestampType()),
])

RAW_LINES = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("file_mtime", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("line", T.StringType()),
])

BEHAVIOR_TOPIC = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_value", T.StringType()),
])

SESSION_LOG = T.StructType([
    T.StructField("recv_seq", T.LongType()),
    T.StructField("recv_ts", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])

USER_TOPIC = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("topic_offset", T.LongType()),
    T.StructField("msg_ts", T.TimestampType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
])

LIVE_HITS = T.StructType([
    T.StructField("hit_seq", T.LongType()),
    T.StructField("input_partition", T.LongType()),
    T.StructField("brand_id", T.LongType()),
    T.StructField("event_ms", T.LongType()),
    T.StructField("broker_ts", T.TimestampType()),
    T.StructField("read_ts", T.TimestampType()),
])

SCHEMAS = {
    "brand_info": BRAND_INFO,
    "brand_changes": BRAND_CHANGES,
    "amount_events": AMOUNT_EVENTS,
    "raw_lines": RAW_LINES,
    "behavior_topic": BEHAVIOR_TOPIC,
    "session_log": SESSION_LOG,
    "user_topic": USER_TOPIC,
    "live_hits": LIVE_HITS,
}


def table_path(base_dir: str, name: str) -> str:
    """Where table ``name`` lies under ``base_dir``."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one of the shop's tables from ``base_dir/<name>.parquet``."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))
