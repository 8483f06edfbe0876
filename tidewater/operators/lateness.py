"""Event-time windows with an explicit watermark, allowed lateness and a late-row output.

A single ordered stream has, before each row, a watermark ``hw - delay``
where ``hw`` is the largest event time seen so far over all keys.  For a row
whose window ends at ``e``, with allowed lateness ``L``:

* ``on_time``  – no watermark yet, or ``watermark < e``: counted in the window's first result;
* ``late``     – ``e <= watermark < e + L``: counted, and re-emits the window's result;
* ``too_late`` – ``watermark >= e + L``: not counted, routed to the late output.

Spark's own ``withWatermark`` advances per micro-batch and so depends on how
the input is batched; this rule depends only on arrival order, so batch and
stream runs agree.  The high-water mark comes from the skew-safe prefix scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.operators.ordering import with_high_water


def window_end_ms(ts_ms, size_ms: int):
    """End of the epoch-aligned, half-open window of ``size_ms`` holding ``ts_ms``."""
    return F.floor(ts_ms / F.lit(size_ms)).cast("bigint") * F.lit(size_ms) + F.lit(size_ms)


def lateness_kind(lateness_ms: int):
    """``on_time``, ``late`` or ``too_late``, from ``watermark_ms`` (null before the first row) and ``window_end_ms``."""
    wm, e = F.col("watermark_ms"), F.col("window_end_ms")
    return (F.when(wm.isNull() | (wm < e), F.lit("on_time")).when(wm < e + F.lit(lateness_ms), F.lit("late"))
            .otherwise(F.lit("too_late")))


def classify_lateness(events: DataFrame, order: str, ts: str, size_ms: int, delay_ms: int,
                      lateness_ms: int = 0) -> DataFrame:
    """Add ``hw``, ``watermark_ms``, ``window_end_ms`` and ``kind`` to distinct rows of ``order``."""
    with_hw = with_high_water(events, order, ts)
    marked = with_hw.withColumns({"window_end_ms": window_end_ms(F.col(ts), size_ms), "watermark_ms": F.col("hw") - F.lit(delay_ms)})
    return marked.withColumn("kind", lateness_kind(lateness_ms))


def late_window_counts(classified: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Window results with re-emission on late rows.

    One ``on_time`` row per key and window holding its on-time count, fired
    once (the window's first result), and one ``late`` row per late arrival
    holding on-time plus late rows up to and including it.  Windows with only
    late rows have no on-time firing; their late rows still count from zero.
    """
    group = keys + ["window_end_ms"]
    counted = classified.where(F.col("kind") != "too_late")
    on_time = (counted.where(F.col("kind") == "on_time").groupBy(*group)
               .agg(F.count(F.lit(1)).alias("cnt")))
    late = counted.where(F.col("kind") == "late")
    # A (key, window) group holds at most the rows of one key in one window, so
    # a plain window over it stays bounded.
    late_running = late.withColumn("n_late", F.row_number().over(Window.partitionBy(*group).orderBy(order)))
    late_rows = (late_running.join(on_time.withColumnRenamed("cnt", "_on_time"), group, "left")
                 .select(*group, F.lit("late").alias("kind"), F.col(order).alias("trigger_offset"),
                         (F.coalesce(F.col("_on_time"), F.lit(0)) + F.col("n_late")).alias("cnt")))
    fired = on_time.select(*group, F.lit("on_time").alias("kind"),
                           F.lit(None).cast("bigint").alias("trigger_offset"), "cnt")
    return fired.unionByName(late_rows)


def dropping_window_counts(classified: DataFrame, keys: list[str], size_ms: int) -> DataFrame:
    """Counts of non-``too_late`` rows per key and window (lateness 0 drops every late row)."""
    kept = classified.where(F.col("kind") != "too_late")
    return (kept.groupBy(*keys, "window_end_ms").agg(F.count(F.lit(1)).alias("cnt"))
            .withColumn("window_start_ms", F.col("window_end_ms") - F.lit(size_ms)))


def too_late_rows(classified: DataFrame) -> DataFrame:
    """The late-row output: rows past their window's allowed lateness."""
    return classified.where(F.col("kind") == "too_late")


def ascending_violations(rows: DataFrame, order: str, ts: str) -> DataFrame:
    """Flag rows whose event time is below the largest earlier one (a monotonous watermark)."""
    with_hw = with_high_water(rows, order, ts)
    return with_hw.withColumn("late", F.coalesce(F.col(ts) < F.col("hw"), F.lit(False)))

