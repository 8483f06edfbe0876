"""Change feeds: applying them, emitting them, and upsert logs.

A change feed carries an ``op`` (``+I`` insert, ``-U`` update before-image,
``+U`` update after-image, ``-D`` delete) and a log position.  Applying a
feed to a snapshot is a per-key "latest change wins", computed with
``max_by`` so that the reduction is partial (map-side) and a hot key costs
no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import running_count, segmented_scan

SNAPSHOT_POSITION = -1


def latest_per_key(df: DataFrame, keys: list[str], order: list[Column], payload: list[str]) -> DataFrame:
    """One row per key: the payload of the row with the largest ``order`` (a struct of columns)."""
    best = F.max_by(F.struct(*[F.col(c) for c in payload]), F.struct(*order)).alias("_tw_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col(f"_tw_best.{c}").alias(c) for c in payload])


def apply_changes(snapshot: DataFrame, changes: DataFrame, key: str, position: str, columns: list[str],
                  op: str = "op") -> DataFrame:
    """The table after applying ``changes`` to ``snapshot`` in ``position`` order.

    Copies of a change (equal position) apply once; before-images are
    ignored; inserts and after-images set the row; deletes remove it.  The
    snapshot counts as position -1, so any change supersedes it.
    """
    snap = snapshot.select(key, *columns, F.lit("+I").alias(op), F.lit(SNAPSHOT_POSITION).cast("bigint").alias(position))
    feed = changes.where(F.col(op) != "-U").select(key, *columns, op, position)
    merged = snap.unionByName(feed)
    latest = latest_per_key(merged, [key], [F.col(position)], columns + [op])
    return latest.where(F.col(op) != "-D").drop(op)


def count_changelog(rows: DataFrame, group: list[str], order: str) -> DataFrame:
    """A running count per group emitted as a changelog.

    The first row of a group gives ``+I`` with count 1; each later row gives a
    ``-U`` row with the previous count and a ``+U`` row with the new one.
    Every output row carries ``order`` of the row that caused it.
    """
    counted = segmented_scan(rows, group, [order], {"_tw_n": running_count()})
    first = F.array(F.struct(F.lit("+I").alias("op"), F.lit(1).cast("bigint").alias("cnt")))
    update = F.array(F.struct(F.lit("-U").alias("op"), (F.col("_tw_n") - 1).alias("cnt")),
                     F.struct(F.lit("+U").alias("op"), F.col("_tw_n").alias("cnt")))
    changes = F.explode(F.when(F.col("_tw_n") == 1, first).otherwise(update)).alias("_tw_c")
    return counted.select(order, *group, changes).select(order, F.col("_tw_c.op").alias("op"), *group,
                                                         F.col("_tw_c.cnt").alias("cnt"))


def upsert_messages(changes: DataFrame, key: str, position: str, value_fields: list[Column], op: str = "op") -> DataFrame:
    """Upsert-log messages of a change feed: JSON value for inserts and updates, null for deletes.

    Before-images are dropped (the after-image supersedes them).  Null fields
    are written as JSON null so a consumer sees the full row.
    """
    kept = changes.where(F.col(op) != "-U")
    value = F.to_json(F.struct(*value_fields), {"ignoreNullFields": "false"})
    return kept.select(F.col(position).alias("seq"), F.col(key).cast("string").alias("key"),
                       F.when(F.col(op) == "-D", F.lit(None).cast("string")).otherwise(value).alias("value"))
