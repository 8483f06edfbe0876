"""Arrival order as data: high-water marks, running aggregates and bounded frames.

Streams in this library carry their arrival order as a column (an offset or
log position).  Everything here is computed from that column with the
skew-safe segmented scan in :mod:`tidewater.operators.scan`, so neither a hot
key nor a global (un-keyed) order sends all rows to one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.scan import (
    ROWS_PER_KEY,
    Cuts,
    Running,
    bucket_expr,
    by_key_size,
    first_value,
    last_value,
    plan_cuts,
    running_count,
    running_max,
    running_min,
    running_sum,
    segmented_scan,
)

__all__ = [
    "ROWS_PER_KEY", "Cuts", "Running", "by_key_size", "first_value", "last_value", "running_count", "running_max", "running_min",
    "running_sum", "segmented_scan", "plan_cuts", "with_high_water", "bounded_frame_list", "distinct_rows",
    "running_metrics",
]


def distinct_rows(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per value of ``keys``; used where copies of a row are identical."""
    return df.dropDuplicates(keys)


def with_high_water(df: DataFrame, order: str, ts: str, name: str = "hw",
                    buckets: int | None = None, cuts: Cuts | None = None) -> DataFrame:
    """Add ``name``: the largest ``ts`` among all rows earlier in ``order`` (null for the first).

    This is the watermark a single ordered stream would have seen just before
    the row arrived, over all keys.  Copies of a row (equal ``order``) are
    dropped in the same shuffle.
    """
    return segmented_scan(df, [], [order], {name: running_max(F.col(ts), inclusive=False)},
                          buckets=buckets, distinct_on=[order], cuts=cuts)


def bounded_frame_list(df: DataFrame, keys: list[str], order: str, n: int, value: Column,
                       name: str = "frame", buckets: int | None = None, cuts: Cuts | None = None) -> DataFrame:
    """Add ``name``: the values of the last ``n`` rows of the key up to and including each row.

    The array is oldest first and keeps nulls.  Rows are cut into chunks of
    ``(keys, bucket)`` like the segmented scan; each chunk receives the last
    ``n - 1`` rows of its key that precede it (from however many earlier
    chunks) as context, so a hot key is processed in parallel.  ``order``
    must be a numeric, unique-within-key column.
    """
    b = "_tw_fb"
    if cuts is None:
        cuts = plan_cuts(df, F.col(order), buckets)
    v = "_tw_fv"
    base = df.withColumns({
        b: _bucket_of(F.col(order), cuts),
        v: F.struct(value.alias("x")),
    })
    part = keys + [b]
    # No explicit repartition: the last window's exchange (over the rows plus
    # their context) is the only shuffle of the full rows; the chunk tails and
    # the chunk list are limited or de-duplicated before their shuffles.
    rows = base
    in_chunk = Window.partitionBy(*part).orderBy(order)
    if not cuts:
        framed = rows.withColumn(name, F.transform(
            F.collect_list(v).over(in_chunk.rowsBetween(-(n - 1), 0)), lambda s: s["x"]))
        return framed.drop(b, v)

    # The last n-1 rows of every chunk, and for each such row the list of the
    # key's n-1 rows ending with it, taken across chunk boundaries.
    back = Window.partitionBy(*part).orderBy(F.col(order).desc())
    tails = rows.withColumn("_tw_rk", F.row_number().over(back)).where(F.col("_tw_rk") <= n - 1)
    across = Window.partitionBy(*keys).orderBy(order)
    tails = tails.select(*part, order, v, F.col("_tw_rk"),
                         F.collect_list(v).over(across.rowsBetween(-(n - 2), 0)).alias("_tw_ctx"))
    chunk_last = tails.where(F.col("_tw_rk") == 1)
    # The chunk a context list feeds is the key's next non-empty chunk.
    chunks = rows.select(*part).distinct()
    nxt = chunks.withColumn("_tw_next", F.lead(b).over(Window.partitionBy(*keys).orderBy(b)))
    ctx = chunk_last.join(nxt, part).where(F.col("_tw_next").isNotNull()).select(
        *[F.col(k) for k in keys], F.col("_tw_next").alias(b), F.col("_tw_ctx"))
    ctx_rows = ctx.select(*part, F.posexplode("_tw_ctx").alias("_tw_pos", v)).withColumn("_tw_ctxrow", F.lit(True))
    # Context rows sort before the chunk's own rows; ordering is by a synthetic
    # key (context position first, then the order column).
    own = rows.withColumns({"_tw_ctxrow": F.lit(False), "_tw_pos": F.lit(None).cast("int")})
    allrows = own.unionByName(ctx_rows, allowMissingColumns=True)
    w = Window.partitionBy(*part).orderBy(F.col("_tw_ctxrow").desc(), "_tw_pos", order)
    framed = allrows.withColumn(name, F.transform(F.collect_list(v).over(w.rowsBetween(-(n - 1), 0)),
                                                  lambda s: s["x"]))
    return framed.where(~F.col("_tw_ctxrow")).drop(b, v, "_tw_ctxrow", "_tw_pos")


def _bucket_of(x: Column, cuts: Cuts) -> Column:
    return bucket_expr(x, cuts) if cuts else F.lit(0)


def running_metrics(df: DataFrame, keys: list[str], order: str, aggs: dict[str, Running],
                    buckets: int | None = None, cuts: Cuts | None = None) -> DataFrame:
    """Running aggregates per key in ``order``, dropping copies of rows with equal ``order``."""
    return segmented_scan(df, keys, [order], aggs, buckets=buckets, distinct_on=[order], cuts=cuts)

