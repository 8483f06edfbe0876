"""Jump consistent hashing: stable keys to shards without a ring table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def jump_shard(key: Column, shards: int) -> Column:
    """Shard (0 to ``shards - 1``) of a key; with one more shard, keys move only into the new one.

    Each step draws the next shard count at which the key would move, until that lies beyond
    ``shards``.  The draws are a chain of 64-bit hashes of the key.  A null key has a shard too.
    """
    first = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"),
                     F.xxhash64(F.coalesce(key.cast("string"), F.lit("")), F.lit("shard")).alias("draw"))

    def step(s: Column, _: Column) -> Column:
        draw = F.xxhash64(s["draw"])
        jump = (s["next"] + 1) * (F.lit(float(1 << 31)) / (F.shiftrightunsigned(draw, 33) + 1))
        moved = F.struct(s["next"].alias("shard"), F.floor(jump).cast("long").alias("next"), draw.alias("draw"))
        return F.when(s["next"] < shards, moved).otherwise(s)

    steps = F.sequence(F.lit(1), F.lit(shards))  # "next" grows by one at least
    return F.aggregate(steps, first, step, lambda s: s["shard"].cast("int"))


def numbered(df: DataFrame, group: list[str], spread: list[str], name: str, parts: int) -> DataFrame:
    """Number the rows of each group from 0 without gaps, in ``parts`` independent pieces per group.

    Rows are dealt to the pieces by the hash of the ``spread`` columns; each piece counts on from
    the total of the pieces before it, so that no task ever holds a whole group.
    """
    df = df.withColumn("_part", F.pmod(F.xxhash64(*spread), F.lit(parts)))
    before = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (df.groupBy(*group, "_part").agg(F.count("*").alias("_n"))
              .select(*group, "_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")))
    within = F.row_number().over(Window.partitionBy(*group, "_part").orderBy(*spread))
    return (df.join(starts, [*group, "_part"]).withColumn(name, (F.col("_start") + within - 1).cast("long"))
            .drop("_part", "_start"))


def shard_documents(docs: DataFrame, shards: int, parts: int = 64) -> DataFrame:
    """Place every document in one of ``shards`` shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, shard, slot (place in the
    shard) and grown_shard (the shard if there were one more).  Null texts are empty; repeated
    rows each get a slot; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        jump_shard(F.col("doc_id"), shards).alias("shard"), jump_shard(F.col("doc_id"), shards + 1).alias("grown_shard"))
    return numbered(rows, ["shard"], ["doc_id", "text_crc32"], "slot", parts)
