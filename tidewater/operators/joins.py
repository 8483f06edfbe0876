"""Stream-style joins expressed as DataFrame joins.

* window joins (tumbling, sliding, outer): both sides carry the window as a
  column and join on ``(key, window)``, so no pair spans two windows;
* session joins: sessions form over both inputs together, then pairs join
  on ``(key, session)``;
* interval joins: an equi-join on ``(key, time bin)`` plus the range
  predicate, so each pair is found in exactly one bin;
* as-of (temporal) joins: facts and versions are merged per key in time
  order and each fact takes the latest version before it, by a prefix scan
  that a hot key cannot funnel into one task;
* dimension joins: broadcast only after measuring the dimension, otherwise
  an ordinary shuffle join (which adaptive execution may still turn into a
  broadcast at run time).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.ordering import Running, segmented_scan

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def measured_bytes(df: DataFrame) -> int:
    """Approximate in-memory size of ``df``: text lengths plus 16 bytes per other value, per row.

    One aggregate job over the (already projected) DataFrame; the number that
    comes back is the check that guards a broadcast.
    """
    parts = [F.lit(16 * len(df.columns))]
    for name, kind in df.dtypes:
        if kind == "string":
            parts.append(F.coalesce(F.octet_length(F.col(name)), F.lit(0)))
    row = df.agg(F.sum(sum(parts[1:], parts[0])).alias("b")).first()
    return int(row["b"] or 0)


def join_dimension(facts: DataFrame, dim: DataFrame, on: list[str], how: str = "left",
                   limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """Join a dimension, broadcasting it only when its measured size is below ``limit_bytes``."""
    if measured_bytes(dim) <= limit_bytes:
        return facts.join(F.broadcast(dim), on, how)
    return facts.join(dim, on, how)


def window_join(left: DataFrame, right: DataFrame, key: str, left_ts: str, right_ts: str, size_ms: int,
                slide_ms: int | None = None, how: str = "inner") -> DataFrame:
    """Join rows of equal ``key`` that share a tumbling (or sliding) window; adds ``window_start``.

    Times are timestamp columns; windows are epoch aligned and half-open.
    With a slide, each row is exploded into every window that holds it and a
    pair appears once per shared window.
    """
    step = slide_ms or size_ms

    def windows(df: DataFrame, ts: str) -> DataFrame:
        ms = F.unix_millis(F.col(ts))
        last = F.floor(ms / F.lit(step)).cast("bigint") * F.lit(step)
        if step == size_ms:
            start = last
        else:
            start = F.explode(F.sequence(last - F.lit(size_ms - step), last, F.lit(step).cast("bigint")))
        return df.withColumn("_tw_ws", start)

    joined = windows(left, left_ts).join(windows(right, right_ts), [key, "_tw_ws"], how)
    return joined.withColumn("window_start", F.timestamp_millis(F.col("_tw_ws"))).drop("_tw_ws")


def interval_join(left: DataFrame, right: DataFrame, key: str, left_ms: str, right_ms: str,
                  lo_ms: int, hi_ms: int) -> DataFrame:
    """Pairs with equal ``key`` and ``left_ms + lo_ms <= right_ms <= left_ms + hi_ms``.

    Right rows fall in one bin of width ``hi_ms - lo_ms + 1``; each left row
    is sent to the (at most two) bins its range touches.
    """
    width = hi_ms - lo_ms + 1
    r = right.withColumn("_tw_bin", F.floor(F.col(right_ms) / F.lit(width)).cast("bigint"))
    lo = F.floor((F.col(left_ms) + F.lit(lo_ms)) / F.lit(width)).cast("bigint")
    hi = F.floor((F.col(left_ms) + F.lit(hi_ms)) / F.lit(width)).cast("bigint")
    lft = left.withColumn("_tw_bin", F.explode(F.sequence(lo, hi)))
    cond = ((F.col(right_ms) >= F.col(left_ms) + F.lit(lo_ms)) & (F.col(right_ms) <= F.col(left_ms) + F.lit(hi_ms)))
    return lft.join(r, [key, "_tw_bin"]).where(cond).drop("_tw_bin")


def as_of(facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str,
          version_tie: str, fact_tie: str, payload: list[str], versions_first: bool = True) -> DataFrame:
    """Each fact gets the payload of the latest version of its key at or before its time.

    ``versions`` rows carry ``payload`` columns (all null for a deletion,
    which ends validity).  Times are numeric (microseconds or milliseconds,
    the same unit on both sides).  At equal times versions apply before facts
    when ``versions_first``; versions at equal time apply in
    ``version_tie`` order.  Facts keep all their columns; a fact with no
    version gets null payload columns.
    """
    kind_v, kind_f = (0, 1) if versions_first else (1, 0)
    v = versions.select(F.col(key), F.col(version_time).alias("_tw_t"), F.lit(kind_v).alias("_tw_kind"),
                        F.col(version_tie).cast("bigint").alias("_tw_tie"),
                        F.struct(*[F.col(c) for c in payload]).alias("_tw_payload"))
    f = facts.select(*facts.columns, F.col(fact_time).alias("_tw_t"), F.lit(kind_f).alias("_tw_kind"),
                     F.col(fact_tie).cast("bigint").alias("_tw_tie"),
                     F.lit(None).cast(v.schema["_tw_payload"].dataType).alias("_tw_payload"))
    merged = f.unionByName(v, allowMissingColumns=True)
    order = ["_tw_t", "_tw_kind", "_tw_tie"]
    latest = Running("max", F.when(F.col("_tw_kind") == kind_v,
                                   F.struct(F.col("_tw_t"), F.col("_tw_tie"), F.col("_tw_payload").alias("p"))))
    scanned = segmented_scan(merged, [key], order, {"_tw_ver": latest}, bucket_by="_tw_t")
    out = scanned.where(F.col("_tw_kind") == kind_f)
    return out.select(*facts.columns, *[F.col("_tw_ver.p").getField(c).alias(c) for c in payload])


def cogroup_arrays(left: DataFrame, right: DataFrame, keys: list[str], left_value: Column, left_order: str,
                   right_value: Column, right_order: str, left_name: str, right_name: str) -> DataFrame:
    """Both sides' values per key, as arrays in their own order; a missing side gives an empty array."""
    def grouped(df: DataFrame, value: Column, order: str, name: str) -> DataFrame:
        g = df.groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), value.alias("x")))).alias("_a"))
        return g.select(*keys, F.transform("_a", lambda s: s["x"]).alias(name))

    lg = grouped(left, left_value, left_order, left_name)
    rg = grouped(right, right_value, right_order, right_name)
    joined = lg.join(rg, keys, "full")
    lt = lg.schema[left_name].dataType
    rt = rg.schema[right_name].dataType
    return joined.select(*keys, F.coalesce(F.col(left_name), F.array().cast(lt)).alias(left_name),
                         F.coalesce(F.col(right_name), F.array().cast(rt)).alias(right_name))
