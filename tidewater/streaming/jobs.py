"""Structured Streaming jobs: checkpointed aggregates, archives, relays and keyed stores.

Each job takes a streaming DataFrame and the folders it owns (checkpoint,
output) and runs until the available input is processed.  Progress and
state live in the checkpoint, so running the same job again on the same
checkpoint resumes where it stopped: no row is counted twice or lost.
Writes are keyed by micro-batch id, so a batch replayed after a failure
overwrites its own earlier attempt.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tidewater.functions.timefmt import utc_format
from tidewater.sinks.store import KeyedStore
from tidewater.sources.tables import SCHEMAS

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def table_stream(spark: SparkSession, path: str, name: str, max_files: int | None = None,
                 file_glob: str | None = None) -> DataFrame:
    """Stream a table's Parquet files with its fixed schema.

    ``path`` is a file, or a folder searched recursively (files added later are picked
    up by the next micro-batch); ``file_glob`` keeps only matching file names,
    for a folder that holds several tables side by side.
    """
    reader = spark.readStream.schema(SCHEMAS[name]).option("recursiveFileLookup", "true")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    return reader.parquet(path)


def finish(query: StreamingQuery, batches: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, or to end ``batches`` micro-batches, and stop it; re-raise its failure."""
    try:
        while query.isActive and (batches is None or len(query.recentProgress) < batches):
            query.awaitTermination(1)
    finally:
        query.stop()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def deduplicated(stream: DataFrame, key: str, remembered: str = "1 hour") -> DataFrame:
    """Drop redelivered copies: of rows with the same ``key``, the first one read stays.

    A key is remembered for ``remembered`` on the clock of the job, not on a clock in the data.  So a first
    delivery is never taken for a late one, in whatever order files come, and the state still stays bounded.
    """
    read = stream.withColumn("_read_at", F.current_timestamp()).withWatermark("_read_at", remembered)
    return read.dropDuplicatesWithinWatermark([key]).drop("_read_at")


def running_totals(stream: DataFrame, checkpoint: str, store: KeyedStore, key: str = "brand_id",
                   value: str = "amount", batches: int | None = None) -> None:
    """Checkpointed count and sum per key; each micro-batch upserts the changed keys into ``store``.

    With ``batches`` the job stops after so many micro-batches; the next run goes on from there."""
    totals = stream.groupBy(key).agg(F.count(F.lit(1)).alias("cnt"), F.sum(value).alias("total"))

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, batch_id)

    q = (totals.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    finish(q, batches)


def hourly_archive(stream: DataFrame, checkpoint: str, out_dir: str, clock: str = "ingest_ts") -> None:
    """Archive rows as Parquet in hourly ``yyyy-MM-dd--HH`` buckets of ``clock`` (UTC).

    The file sink commits each micro-batch's files to its log at the end of
    the batch; readers of ``out_dir`` see committed files only, so a restart
    neither loses rows nor exposes partial files.
    """
    bucketed = stream.withColumn("bucket", utc_format(F.col(clock), "yyyy-MM-dd--HH"))
    q = (bucketed.writeStream.format("parquet").partitionBy("bucket").option("checkpointLocation", checkpoint)
         .trigger(availableNow=True).start(out_dir))
    finish(q)


def read_archive(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The archive's committed rows with their bucket."""
    schema = T.StructType(SCHEMAS[name].fields + [T.StructField("bucket", T.StringType())])
    return spark.read.schema(schema).parquet(out_dir)


MIB = 1024 * 1024


def rolling_text(stream: DataFrame, checkpoint: str, out_dir: str, column: str = "line", roll_seconds: int = 30,
                 max_bytes: int = 100 * MIB, available_now: bool = True) -> StreamingQuery | None:
    """Write one text column as UTF-8 line files, a new set every ``roll_seconds`` and none over ``max_bytes``.

    Each micro-batch writes its own folder (replaced on a retry).  The row
    cap per file comes from the batch's longest line, so a file can never
    exceed ``max_bytes``.  Files appear only when their batch commits.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        longest = batch.agg(F.max(F.octet_length(column)).alias("m")).first()["m"]
        if longest is None:
            return
        per_file = max(1, max_bytes // (int(longest) + 1))
        (batch.select(column).write.mode("overwrite").option("lineSep", "\n").option("maxRecordsPerFile", per_file)
         .text(f"{out_dir}/batch={batch_id}"))

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        finish(writer.trigger(availableNow=True).start())
        return None
    return writer.trigger(processingTime=f"{roll_seconds} seconds").start()


def read_text_archive(spark: SparkSession, out_dir: str) -> DataFrame:
    """The lines of every committed text file under ``out_dir``."""
    return spark.read.option("lineSep", "\n").text(out_dir).select(F.col("value").alias("line"))


def relay(stream: DataFrame, checkpoint: str, value: str, topic_dir: str | None = None,
          kafka_options: dict[str, str] | None = None) -> None:
    """Forward a text column as string messages with a null key, at least once.

    With ``kafka_options`` (``kafka.bootstrap.servers``, ``topic``) the
    messages go to a Kafka topic; otherwise to a folder topic under
    ``topic_dir`` with one file set per micro-batch.
    """
    msgs = stream.select(F.lit(None).cast("string").alias("key"), F.col(value).alias("value"))
    w = msgs.writeStream.option("checkpointLocation", checkpoint).trigger(availableNow=True)
    if kafka_options:
        finish(w.format("kafka").options(**kafka_options).start())
        return

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{topic_dir}/batch={batch_id}")

    finish(w.foreachBatch(write).start())


def read_topic_dir(spark: SparkSession, topic_dir: str) -> DataFrame:
    """The messages of a folder topic, with the batch that wrote them."""
    return spark.read.schema("key string, value string, batch bigint").parquet(topic_dir)


def count_to_kv(stream: DataFrame, checkpoint: str, store: KeyedStore) -> None:
    """A checkpointed running count of all records, stored as a plain value and as a hash field.

    After each micro-batch the latest count is written under ``cnt_set``
    (no field) and under hash ``cnt_hset`` field ``count``.
    """
    counts = stream.groupBy().agg(F.count(F.lit(1)).alias("n"))

    def write(batch: DataFrame, batch_id: int) -> None:
        entries = batch.select(F.explode(F.array(
            F.struct(F.lit("cnt_set").alias("kv_key"), F.lit(None).cast("string").alias("field"),
                     F.col("n").cast("string").alias("value")),
            F.struct(F.lit("cnt_hset").alias("kv_key"), F.lit("count").alias("field"),
                     F.col("n").cast("string").alias("value")))).alias("e")).select("e.*")
        store.write(entries, batch_id)

    q = (counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    finish(q)


def session_counts_stream(stream: DataFrame, checkpoint: str, store: KeyedStore) -> None:
    """The session event count on a stream: decode, register a view, aggregate in SQL, upsert changed groups."""
    from tidewater.functions.records import countable_sessions
    from tidewater.plans.sessions import SESSION_COUNTS_QUERY

    countable_sessions(stream).createOrReplaceTempView("session_events")
    counts = stream.sparkSession.sql(SESSION_COUNTS_QUERY)

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, batch_id)

    q = (counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    finish(q)


__all__ = ["STATE_STORE", "table_stream", "finish", "deduplicated", "running_totals", "hourly_archive",
           "read_archive", "rolling_text", "read_text_archive", "relay", "read_topic_dir", "count_to_kv",
           "session_counts_stream", "upsert_latest"]


def upsert_latest(stream: DataFrame, checkpoint: str, store: KeyedStore, keys: list[str], order: list[str],
                  values: list[str], deleted: str | None = None) -> None:
    """Keep ``store`` at the latest row per key of a stream (largest ``order``), resuming from ``checkpoint``.

    The per-key latest row is streaming state (``max_by`` in update mode);
    each micro-batch upserts only the keys it changed, under its batch id
    plus one (batch 0 is left for an initial snapshot).
    With ``deleted`` (a boolean column), a key whose latest row is a delete
    is removed from the store.
    """
    payload = values + ([deleted] if deleted else [])
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*[F.col(c) for c in order])).alias("_tw_best")
    latest = stream.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_tw_best.{c}").alias(c) for c in payload])

    def write(batch: DataFrame, batch_id: int) -> None:
        store.write(batch, batch_id + 1, deleted=F.col(deleted) if deleted else None)

    q = (latest.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
         .foreachBatch(write).trigger(availableNow=True).start())
    finish(q)
