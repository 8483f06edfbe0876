"""Message topics read from a Kafka cluster, in the column layout the jobs use.

The connector is not bundled with Spark; with it on the class path,
``topic_stream`` yields ``topic_partition, topic_offset, msg_ts, msg_key,
msg_value`` (key and value as UTF-8 text), the same layout as the
``behavior_topic`` and ``user_topic`` tables, so every decoder and job runs
unchanged on the live topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def topic_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                 options: dict[str, str] | None = None) -> DataFrame:
    """Stream a topic from ``starting`` offsets (``earliest`` or ``latest``)."""
    reader = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic).option("startingOffsets", starting))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return as_topic_rows(reader.load())


def as_topic_rows(records: DataFrame) -> DataFrame:
    """Kafka source rows as ``topic_partition, topic_offset, msg_ts, msg_key, msg_value``."""
    return records.select(F.col("partition").alias("topic_partition"), F.col("offset").alias("topic_offset"),
                          F.col("timestamp").alias("msg_ts"), F.col("key").cast("string").alias("msg_key"),
                          F.col("value").cast("string").alias("msg_value"))
