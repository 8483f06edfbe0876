"""Jobs over the amount event stream: projections, routing, running aggregates, windows.

Every job takes ``(spark, base_dir)`` and returns a DataFrame.  Amount events
can be redelivered (an identical copy under the same ``event_offset``), so
each job first reduces to one row per offset.  Arrival order is
``event_offset``; event time is ``event_ms``.

The ``*_SQL`` constants state the same results in plain SQL over the tables
(registered as views under their names); the tests compare the two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.functions.text import bracketed
from tidewater.functions.timefmt import utc_date_of_ms, utc_hour_of_ms
from tidewater.operators import lateness, windows
from tidewater.operators.joins import join_dimension
from tidewater.operators.ordering import (
    Running,
    bounded_frame_list,
    first_value,
    running_count,
    running_metrics,
    running_min,
    running_sum,
)
from tidewater.sinks.routes import routed
from tidewater.sources.tables import read_table

DEDUP_EVENTS = "(SELECT DISTINCT * FROM amount_events)"


def events(spark: SparkSession, base_dir: str, where=None) -> DataFrame:
    """Amount events, one row per event offset (redelivered copies dropped).

    Copies are identical rows, so a row filter ``where`` is applied before the
    copies are dropped: it reaches the Parquet scan and shrinks the shuffle.
    """
    raw = read_table(spark, base_dir, "amount_events")
    return (raw.where(where) if where is not None else raw).dropDuplicates(["event_offset"])


# ---------------------------------------------------------------- projections and routing


def bonus_amount(offset_col: str = "event_offset"):
    """A whole amount from 1 to 100 drawn from a hash of the row id, so a rerun gives the same value."""
    return (F.pmod(F.xxhash64(F.col(offset_col)), F.lit(100)) + F.lit(1)).cast("int")


def map_project(spark: SparkSession, base_dir: str) -> DataFrame:
    """Wrap each event's brand name in corner brackets and attach a repeatable bonus amount."""
    ev = events(spark, base_dir)
    return ev.select("event_offset", "brand_id", bracketed(F.col("brand_name")).alias("tagged_name"),
                     bonus_amount().alias("bonus"))


def filter_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Events of enabled brands only (status exactly '1')."""
    ev = events(spark, base_dir, F.col("brand_status") == "1")
    return ev.select(
        "event_offset", "brand_id", "brand_name", "brand_status", "amount", "event_ms")


FILTER_ROWS_SQL = f"""
SELECT event_offset, brand_id, brand_name, brand_status, amount, event_ms
FROM {DEDUP_EVENTS} WHERE brand_status = '1'
"""


def flat_map_filter(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filter and project in one step: enabled-brand events with bracketed names."""
    ev = events(spark, base_dir, F.col("brand_status") == "1")
    return ev.select(
        "event_offset", "brand_id", bracketed(F.col("brand_name")).alias("tagged_name"), "amount")


FLAT_MAP_FILTER_SQL = f"""
SELECT event_offset, brand_id, '【' || brand_name || '】' AS tagged_name, amount
FROM {DEDUP_EVENTS} WHERE brand_status = '1'
"""


def status_routes(ev: DataFrame) -> DataFrame:
    """Route column: every row to 'main', and a copy of disabled-brand rows to 'disabled'."""
    routes = F.when(F.col("brand_status") == "0", F.array(F.lit("main"), F.lit("disabled"))).otherwise(
        F.array(F.lit("main")))
    return ev.withColumn("route", F.explode(routes))


def brand_status_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Main table with every event plus a side table copying events of disabled brands, written in one pass."""
    rows = status_routes(events(spark, base_dir)).select("event_offset", "route", "brand_id", "brand_status", "amount")
    return routed(rows, "brand-status", "route")


BRAND_STATUS_SPLIT_SQL = f"""
SELECT event_offset, 'main' AS route, brand_id, brand_status, amount FROM {DEDUP_EVENTS}
UNION ALL
SELECT event_offset, 'disabled', brand_id, brand_status, amount FROM {DEDUP_EVENTS} WHERE brand_status = '0'
"""


def event_dedup(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per event offset: the first delivery of each event."""
    return events(spark, base_dir)


EVENT_DEDUP_SQL = f"SELECT * FROM {DEDUP_EVENTS}"


# ---------------------------------------------------------------- running aggregates per brand


def _raw(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "amount_events")


def running_sum_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, the running sum of amounts in arrival order, one row per event."""
    out = running_metrics(_raw(spark, base_dir), ["brand_id"], "event_offset",
                          {"running_sum": running_sum(F.col("amount"))})
    return out.select("event_offset", "brand_id", "running_sum")


RUNNING_SUM_SQL = f"""
SELECT event_offset, brand_id,
       sum(amount) OVER (PARTITION BY brand_id ORDER BY event_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_sum
FROM {DEDUP_EVENTS}
"""


def running_count_global(spark: SparkSession, base_dir: str) -> DataFrame:
    """A single running count over all events in arrival order."""
    ids = _raw(spark, base_dir).select("event_offset")
    out = running_metrics(ids, [], "event_offset", {"cnt": running_count()})
    return out.select("event_offset", "cnt")


RUNNING_COUNT_GLOBAL_SQL = """
SELECT event_offset, row_number() OVER (ORDER BY event_offset) AS cnt
FROM (SELECT DISTINCT event_offset FROM amount_events)
"""


def running_max_by(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, the whole row with the largest amount so far; the earlier row wins ties."""
    rows = _raw(spark, base_dir).where(F.col("amount").isNotNull())
    best = Running("max", F.struct(F.col("amount").alias("a"), (-F.col("event_offset")).alias("n"),
                                   F.col("event_offset").alias("o"), F.col("brand_name").alias("name")))
    out = running_metrics(rows, ["brand_id"], "event_offset", {"best": best})
    return out.select(F.col("event_offset").alias("trigger_offset"), "brand_id",
                      F.col("best.o").alias("max_offset"), F.col("best.name").alias("brand_name"),
                      F.col("best.a").alias("amount"))


RUNNING_MAX_BY_SQL = f"""
SELECT event_offset AS trigger_offset, brand_id, best.o AS max_offset, best.nm AS brand_name, best.a AS amount
FROM (
  SELECT event_offset, brand_id,
         max({{'a': amount, 'n': -event_offset, 'o': event_offset, 'nm': brand_name}})
           OVER (PARTITION BY brand_id ORDER BY event_offset
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best
  FROM {DEDUP_EVENTS} WHERE amount IS NOT NULL)
"""


def running_min_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, the running minimum amount; name and status stay those of the brand's first row."""
    rows = _raw(spark, base_dir).where(F.col("amount").isNotNull())
    out = running_metrics(rows, ["brand_id"], "event_offset", {
        "min_amount": running_min(F.col("amount")),
        "first": first_value(["event_offset"], F.struct("brand_name", "brand_status")),
    })
    return out.select("event_offset", "brand_id", F.col("first.v.brand_name").alias("brand_name"),
                      F.col("first.v.brand_status").alias("brand_status"), "min_amount")


RUNNING_MIN_SQL = f"""
SELECT event_offset, brand_id,
       first_value(brand_name) OVER w AS brand_name,
       first_value(brand_status) OVER w AS brand_status,
       min(amount) OVER w AS min_amount
FROM {DEDUP_EVENTS} WHERE amount IS NOT NULL
WINDOW w AS (PARTITION BY brand_id ORDER BY event_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""


def running_reduce(spark: SparkSession, base_dir: str) -> DataFrame:
    """A running reduce per brand: total so far, the first row's name, status '0' after the first row.

    A null amount poisons the total from then on, as adding a null does.
    """
    out = running_metrics(_raw(spark, base_dir), ["brand_id"], "event_offset", {
        "_n": running_count(),
        "_nulls": running_sum(F.col("amount").isNull().cast("long")),
        "_sum": running_sum(F.col("amount")),
        "_first": first_value(["event_offset"], F.col("brand_name")),
    })
    first = F.col("_n") == 1
    return out.select(
        "event_offset", "brand_id",
        F.when(first, F.col("brand_name")).otherwise(F.col("_first.v")).alias("brand_name"),
        F.when(first, F.col("brand_status")).otherwise(F.lit("0")).alias("brand_status"),
        F.when(F.col("_nulls") > 0, F.lit(None).cast("double")).otherwise(F.col("_sum")).alias("total"),
    )


RUNNING_REDUCE_SQL = f"""
SELECT event_offset, brand_id,
       CASE WHEN n = 1 THEN brand_name ELSE first_name END AS brand_name,
       CASE WHEN n = 1 THEN brand_status ELSE '0' END AS brand_status,
       CASE WHEN nulls > 0 THEN NULL ELSE s END AS total
FROM (
  SELECT *, row_number() OVER w AS n, first_value(brand_name) OVER w AS first_name,
         sum(CASE WHEN amount IS NULL THEN 1 ELSE 0 END) OVER w AS nulls, sum(amount) OVER w AS s
  FROM {DEDUP_EVENTS}
  WINDOW w AS (PARTITION BY brand_id ORDER BY event_offset ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
"""


def state_list(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, the amounts of its last five events (oldest first, nulls kept) after each event."""
    rows = _raw(spark, base_dir).dropDuplicates(["event_offset"])
    out = bounded_frame_list(rows, ["brand_id"], "event_offset", 5, F.col("amount"), "recent")
    return out.select("event_offset", "brand_id", "recent")


STATE_LIST_SQL = f"""
SELECT event_offset, brand_id,
       list(amount) OVER (PARTITION BY brand_id ORDER BY event_offset ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS recent
FROM {DEDUP_EVENTS}
"""


def state_aggregating(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, the running mean amount; the state is a (sum, count) pair, not an amount."""
    out = running_metrics(_raw(spark, base_dir), ["brand_id"], "event_offset", {
        "_s": running_sum(F.col("amount")), "_c": running_count(F.col("amount")),
    })
    return out.select("event_offset", "brand_id",
                      F.when(F.col("_c") > 0, F.col("_s") / F.col("_c")).alias("avg_amount"))


STATE_AGGREGATING_SQL = f"""
SELECT event_offset, brand_id,
       avg(amount) OVER (PARTITION BY brand_id ORDER BY event_offset
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS avg_amount
FROM {DEDUP_EVENTS}
"""


def udaf_mergeable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, count, sum, min, max and mean of amounts as one mergeable aggregate.

    Every part has an associative merge, so Spark computes partial results
    before the shuffle and the outcome does not depend on partitioning.
    """
    ev = events(spark, base_dir)
    return ev.groupBy("brand_id").agg(
        F.count("amount").alias("n"), F.sum("amount").alias("total"), F.min("amount").alias("min_amount"),
        F.max("amount").alias("max_amount"), F.avg("amount").alias("mean_amount"))


UDAF_MERGEABLE_SQL = f"""
SELECT brand_id, count(amount) AS n, sum(amount) AS total, min(amount) AS min_amount,
       max(amount) AS max_amount, avg(amount) AS mean_amount
FROM {DEDUP_EVENTS} GROUP BY brand_id
"""


# ---------------------------------------------------------------- time windows


def _event_time(ev: DataFrame) -> DataFrame:
    return ev.withColumn("event_ts", F.timestamp_millis(F.col("event_ms")))


def window_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, count and amount total in 1-hour tumbling event-time windows."""
    ev = _event_time(events(spark, base_dir))
    return windows.tumbling(ev, "event_ts", "1 hour", ["brand_id"],
                            F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("total"))


WINDOW_TUMBLING_SQL = f"""
SELECT brand_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS cnt, sum(amount) AS total
FROM (SELECT *, (event_ms // 3600000) * 3600000 AS ws FROM {DEDUP_EVENTS})
GROUP BY brand_id, ws
"""


def window_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, event counts in 1-hour windows sliding every 15 minutes."""
    ev = events(spark, base_dir)
    return windows.sliding(ev, "event_ms", 3_600_000, 900_000, ["brand_id"], {"cnt": (F.count(F.lit(1)), F.sum)})


WINDOW_SLIDING_SQL = f"""
SELECT brand_id, make_timestamp(ws * 1000) AS window_start, make_timestamp((ws + 3600000) * 1000) AS window_end,
       count(*) AS cnt
FROM (SELECT brand_id, unnest(generate_series((event_ms // 900000) * 900000 - 2700000,
                                              (event_ms // 900000) * 900000, 900000)) AS ws
      FROM {DEDUP_EVENTS})
GROUP BY brand_id, ws
"""


def window_cumulate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, cumulative daily totals emitted every hour (fixed day start, growing end)."""
    ev = events(spark, base_dir, F.col("amount").isNotNull())
    out = windows.cumulate(ev, "event_ms", 86_400_000, 3_600_000, ["brand_id"], {"total": (F.sum("amount"), F.sum)})
    return out.select("brand_id", "window_start", "window_end", "total")


WINDOW_CUMULATE_SQL = f"""
SELECT brand_id, make_timestamp((we - 1) // 86400000 * 86400000 * 1000) AS window_start,
       make_timestamp(we * 1000) AS window_end, sum(amount) AS total
FROM (SELECT brand_id, amount,
             unnest(generate_series((event_ms // 3600000) * 3600000 + 3600000,
                                    (event_ms // 86400000) * 86400000 + 86400000, 3600000)) AS we
      FROM {DEDUP_EVENTS} WHERE amount IS NOT NULL)
GROUP BY brand_id, we
"""


def window_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Count per brand and 10-second window, rendered as 'ID:<id>,Count:<n>,EndTime:<end ms>'."""
    ev = events(spark, base_dir)
    counts = (ev.withColumn("window_end_ms", lateness.window_end_ms(F.col("event_ms"), 10_000))
              .groupBy("brand_id", "window_end_ms").agg(F.count(F.lit(1)).alias("cnt")))
    return counts.withColumn("line", F.format_string("ID:%d,Count:%d,EndTime:%d", "brand_id", "cnt", "window_end_ms"))


WINDOW_AGGREGATE_SQL = f"""
SELECT brand_id, we AS window_end_ms, count(*) AS cnt,
       'ID:' || brand_id || ',Count:' || count(*) || ',EndTime:' || we AS line
FROM (SELECT brand_id, (event_ms // 10000) * 10000 + 10000 AS we FROM {DEDUP_EVENTS})
GROUP BY brand_id, we
"""


def window_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per 1-hour window over all brands: rows, distinct brands, min, max and exact median amount.

    The median is Spark's exact percentile, whose buffer is a value-to-count
    map merged across partial aggregates, so memory follows distinct amounts,
    not rows.
    """
    ev = events(spark, base_dir, F.col("amount").isNotNull())
    ev = ev.withColumn("window_start", windows.ms_window_start(F.col("event_ms"), 3_600_000))
    return ev.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("cnt"), F.count_distinct("brand_id").alias("brands"),
        F.min("amount").alias("min_amount"), F.max("amount").alias("max_amount"),
        F.median("amount").alias("median_amount"))


WINDOW_APPLY_SQL = f"""
SELECT make_timestamp(event_ms // 3600000 * 3600000 * 1000) AS window_start, count(*) AS cnt,
       count(DISTINCT brand_id) AS brands, min(amount) AS min_amount, max(amount) AS max_amount,
       quantile_cont(amount, 0.5) AS median_amount
FROM {DEDUP_EVENTS} WHERE amount IS NOT NULL
GROUP BY event_ms // 3600000
"""


def window_top_n(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top 3 brands by amount total in each 1-hour window; ties go to the smaller brand id."""
    ev = events(spark, base_dir, F.col("amount").isNotNull())
    totals = (ev.withColumn("window_start", windows.ms_window_start(F.col("event_ms"), 3_600_000))
              .groupBy("window_start", "brand_id").agg(F.sum("amount").alias("total")))
    top = windows.top_n_per_group(totals, ["window_start"], "total", "brand_id", 3)
    return top.select("window_start", F.col("rank").cast("int").alias("rank"), "brand_id", "total")


WINDOW_TOP_N_SQL = f"""
SELECT window_start, rank, brand_id, total FROM (
  SELECT window_start, brand_id, total,
         CAST(row_number() OVER (PARTITION BY window_start ORDER BY total DESC, brand_id) AS INTEGER) AS rank
  FROM (SELECT make_timestamp(event_ms // 3600000 * 3600000 * 1000) AS window_start, brand_id, sum(amount) AS total
        FROM {DEDUP_EVENTS} WHERE amount IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 3
"""


# ---------------------------------------------------------------- count windows


def window_count_tumbling(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, amount sums over consecutive groups of 10 events; an incomplete last group is dropped."""
    rows = events(spark, base_dir)
    out = windows.count_groups(rows, ["brand_id"], "event_offset", 10, "amount")
    return out.select("brand_id", "group_no", "first_offset", "last_offset", "total")


WINDOW_COUNT_TUMBLING_SQL = f"""
SELECT brand_id, g AS group_no, min(event_offset) AS first_offset, max(event_offset) AS last_offset,
       sum(amount) AS total
FROM (SELECT *, (row_number() OVER (PARTITION BY brand_id ORDER BY event_offset) - 1) // 10 AS g FROM {DEDUP_EVENTS})
GROUP BY brand_id, g HAVING count(*) = 10
"""


def window_count_sliding(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, every 5 events the count and sum over its last 10 events (or fewer)."""
    rows = events(spark, base_dir)
    return windows.count_sliding(rows, ["brand_id"], "event_offset", 10, 5, "amount")


WINDOW_COUNT_SLIDING_SQL = f"""
SELECT brand_id, event_offset AS trigger_offset, CAST(least(n, 10) AS INTEGER) AS cnt, total
FROM (SELECT *, row_number() OVER w AS n,
             sum(amount) OVER (PARTITION BY brand_id ORDER BY event_offset ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS total
      FROM {DEDUP_EVENTS} WINDOW w AS (PARTITION BY brand_id ORDER BY event_offset))
WHERE n % 5 = 0
"""


def window_trigger_evict(spark: SparkSession, base_dir: str) -> DataFrame:
    """Early results in 1-hour windows: every 5 events of a brand, the sum over the window's last 10."""
    rows = events(spark, base_dir).withColumn(
        "window_start", windows.ms_window_start(F.col("event_ms"), 3_600_000))
    out = windows.count_sliding(rows, ["brand_id", "window_start"], "event_offset", 10, 5, "amount")
    return out.select("brand_id", "window_start", "trigger_offset", "cnt", "total")


WINDOW_TRIGGER_EVICT_SQL = f"""
SELECT brand_id, window_start, event_offset AS trigger_offset, CAST(least(n, 10) AS INTEGER) AS cnt, total
FROM (SELECT *, row_number() OVER w AS n,
             sum(amount) OVER (w ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS total
      FROM (SELECT *, make_timestamp(event_ms // 3600000 * 3600000 * 1000) AS window_start FROM {DEDUP_EVENTS})
      WINDOW w AS (PARTITION BY brand_id, window_start ORDER BY event_offset))
WHERE n % 5 = 0
"""


# ---------------------------------------------------------------- watermarks and late data

_HW = f"""
SELECT *, max(event_ms) OVER (ORDER BY event_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw,
       (event_ms // 10000) * 10000 + 10000 AS e
FROM {DEDUP_EVENTS}
"""


def _classified(spark: SparkSession, base_dir: str, lateness_ms: int) -> DataFrame:
    return lateness.classify_lateness(_raw(spark, base_dir), "event_offset", "event_ms", 10_000, 2_000, lateness_ms)


def watermark_bounded(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each event with the bounded-out-of-orderness watermark (2 s) in force on arrival and its lateness."""
    c = _classified(spark, base_dir, 0)
    return c.select("event_offset", "event_ms", "watermark_ms", "window_end_ms",
                    F.coalesce(F.col("watermark_ms") >= F.col("window_end_ms"), F.lit(False)).alias("is_late"))


WATERMARK_BOUNDED_SQL = f"""
SELECT event_offset, event_ms, hw - 2000 AS watermark_ms, e AS window_end_ms,
       coalesce(hw - 2000 >= e, false) AS is_late
FROM ({_HW})
"""


def late_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand, 10-second window counts with a 2 s watermark delay and 3 s allowed lateness.

    Each window fires once with its on-time count; each late row re-emits the
    window's updated count.  Too-late rows are the side output
    (:func:`window_late_rows`).
    """
    c = _classified(spark, base_dir, 3_000)
    return lateness.late_window_counts(c, ["brand_id"], "event_offset").select(
        "brand_id", "window_end_ms", "kind", "trigger_offset", "cnt")


_CLASSIFIED = f"""
SELECT *, CASE WHEN hw IS NULL OR hw - 2000 < e THEN 'on_time'
               WHEN hw - 2000 < e + 3000 THEN 'late' ELSE 'too_late' END AS kind
FROM ({_HW})
"""

LATE_WINDOW_COUNTS_SQL = f"""
WITH c AS ({_CLASSIFIED}),
on_time AS (SELECT brand_id, e, count(*) AS cnt FROM c WHERE kind = 'on_time' GROUP BY brand_id, e)
SELECT brand_id, e AS window_end_ms, 'on_time' AS kind, CAST(NULL AS BIGINT) AS trigger_offset, cnt FROM on_time
UNION ALL
SELECT l.brand_id, l.e, 'late', l.event_offset,
       coalesce(o.cnt, 0) + row_number() OVER (PARTITION BY l.brand_id, l.e ORDER BY l.event_offset)
FROM (SELECT * FROM c WHERE kind = 'late') l LEFT JOIN on_time o ON o.brand_id = l.brand_id AND o.e = l.e
"""


def window_late_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """Side output: events arriving after their window's allowed lateness (3 s past a 2 s watermark)."""
    c = _classified(spark, base_dir, 3_000)
    return lateness.too_late_rows(c).select("event_offset", "brand_id", "event_ms", "window_end_ms", "watermark_ms")


WINDOW_LATE_ROWS_SQL = f"""
SELECT event_offset, brand_id, event_ms, e AS window_end_ms, hw - 2000 AS watermark_ms
FROM ({_CLASSIFIED}) WHERE kind = 'too_late'
"""


def global_window_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts over all brands per 10-second window, dropping rows behind the 2 s watermark."""
    c = _classified(spark, base_dir, 0)
    return lateness.dropping_window_counts(c, [], 10_000).select("window_start_ms", "window_end_ms", "cnt")


GLOBAL_WINDOW_COUNTS_SQL = f"""
SELECT e - 10000 AS window_start_ms, e AS window_end_ms, count(*) AS cnt
FROM ({_HW}) WHERE hw IS NULL OR hw - 2000 < e
GROUP BY e
"""


def brand_hourly_revenue(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hourly revenue per brand under a 10-minute watermark, named from the brand table.

    Too-late rows are excluded here (they are the job's side output); brand
    names are trimmed of white space at both ends.
    """
    c = lateness.classify_lateness(_raw(spark, base_dir), "event_offset", "event_ms", 3_600_000, 600_000, 0)
    kept = c.where(F.col("kind") != "too_late")
    revenue = kept.groupBy("brand_id", "window_end_ms").agg(
        F.count(F.lit(1)).alias("cnt"), F.sum("amount").alias("revenue"))
    names = read_table(spark, base_dir, "brand_info").select(
        "brand_id", F.regexp_replace("brand_name", WHITE_EDGES, "").alias("brand_name"))
    named = join_dimension(revenue, names, ["brand_id"], "left")
    return named.select("brand_id", F.timestamp_millis(F.col("window_end_ms") - F.lit(3_600_000)).alias("window_start"),
                        "brand_name", "cnt", "revenue")


# White space at either end of a name: ASCII controls used as spacing and any
# Unicode space separator (which includes the full-width space U+3000).
WHITE_EDGES = r"^[\t\n\x0B\f\r\p{Z}]+|[\t\n\x0B\f\r\p{Z}]+$"

BRAND_HOURLY_REVENUE_SQL = f"""
WITH c AS (
  SELECT *, max(event_ms) OVER (ORDER BY event_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw,
         (event_ms // 3600000) * 3600000 + 3600000 AS e
  FROM {DEDUP_EVENTS})
SELECT c.brand_id, make_timestamp((e - 3600000) * 1000) AS window_start,
       any_value(regexp_replace(b.brand_name, '{WHITE_EDGES}', '', 'g')) AS brand_name,
       count(*) AS cnt, sum(amount) AS revenue
FROM c LEFT JOIN brand_info b ON b.brand_id = c.brand_id
WHERE hw IS NULL OR hw - 600000 < e
GROUP BY c.brand_id, e
"""


# ---------------------------------------------------------------- grouping sets


def agg_cube(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cube of event counts and totals over event status, UTC day and the brand table's status."""
    ev = events(spark, base_dir)
    dim = read_table(spark, base_dir, "brand_info").select("brand_id", F.col("brand_status").alias("table_status"))
    joined = join_dimension(ev, dim, ["brand_id"], "left").select(
        F.col("brand_status").alias("event_status"), utc_date_of_ms(F.col("event_ms")).alias("day"),
        "table_status", "amount")
    return joined.cube("event_status", "day", "table_status").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("cnt"),
        F.sum("amount").alias("total")).select("event_status", "day", "table_status", "grouping_id", "cnt", "total")


AGG_CUBE_SQL = f"""
SELECT e.brand_status AS event_status, CAST(make_timestamp(e.event_ms * 1000) AS DATE) AS day,
       b.brand_status AS table_status,
       CAST(GROUPING(e.brand_status, CAST(make_timestamp(e.event_ms * 1000) AS DATE), b.brand_status) AS INTEGER) AS grouping_id,
       count(*) AS cnt, sum(e.amount) AS total
FROM {DEDUP_EVENTS} e LEFT JOIN brand_info b ON b.brand_id = e.brand_id
GROUP BY CUBE (e.brand_status, CAST(make_timestamp(e.event_ms * 1000) AS DATE), b.brand_status)
"""


def agg_grouping_sets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Event counts over (status, day), (status, hour), (day) and the grand total."""
    ev = events(spark, base_dir).select(
        "brand_status", utc_date_of_ms(F.col("event_ms")).alias("day"),
        utc_hour_of_ms(F.col("event_ms")).alias("hour"))
    sets = [[F.col("brand_status"), F.col("day")], [F.col("brand_status"), F.col("hour")], [F.col("day")], []]
    out = ev.groupingSets(sets, "brand_status", "day", "hour").agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.count(F.lit(1)).alias("cnt"))
    return out.select("brand_status", "day", "hour", "grouping_id", "cnt")


AGG_GROUPING_SETS_SQL = f"""
SELECT brand_status, day, hour, CAST(GROUPING(brand_status, day, hour) AS INTEGER) AS grouping_id, count(*) AS cnt
FROM (SELECT brand_status, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day,
             CAST((event_ms // 3600000) % 24 AS INTEGER) AS hour FROM {DEDUP_EVENTS})
GROUP BY GROUPING SETS ((brand_status, day), (brand_status, hour), (day), ())
"""


def brand_lateness_daily(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per brand and UTC day of event time: events, and how many arrived late or too late.

    Lateness follows the 10-second window rule with a 2-second watermark
    delay and 3 seconds of allowed lateness, so the shares show which brands'
    senders lag enough to lose data.
    """
    c = _classified(spark, base_dir, 3_000)
    out = c.groupBy("brand_id", utc_date_of_ms(F.col("event_ms")).alias("day")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("kind") == "late", 1)).alias("late"),
        F.count(F.when(F.col("kind") == "too_late", 1)).alias("too_late"))
    return out.select("brand_id", "day", "events", "late", "too_late")


BRAND_LATENESS_DAILY_SQL = f"""
SELECT brand_id, CAST(make_timestamp(event_ms * 1000) AS DATE) AS day, count(*) AS events,
       count(*) FILTER (WHERE kind = 'late') AS late, count(*) FILTER (WHERE kind = 'too_late') AS too_late
FROM ({_CLASSIFIED}) GROUP BY 1, 2
"""
