"""How sales develop: sudden surges, and hourly revenue that late events correct."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewater.operators.lateness import classify_lateness
from tidewater.operators.ordering import running_count, running_sum, segmented_scan
from tidewater.plans.amounts import DEDUP_EVENTS, events
from tidewater.session import new_work_dir
from tidewater.sources.tables import read_table

SURGE_EVENTS, SURGE_TIMES, USUAL_MINUTES = 50, 5, 60


def surges(ev: DataFrame, least: int = SURGE_EVENTS, times: int = SURGE_TIMES, span: int = USUAL_MINUTES) -> DataFrame:
    """Minutes with ``least`` events or more and over ``times`` as many as the average of the ``span`` minutes before.

    Every minute goes to its own block of ``span`` minutes and to the next one, so the minutes before any
    minute are in its block and no task needs all of them.
    """
    minutes = (ev.groupBy(F.floor(F.col("event_ms") / 60_000).cast("bigint").alias("minute"), "brand_id").agg(F.count("*").alias("n"))
               .groupBy("minute").agg(F.sum("n").alias("events"), F.max(F.struct("n", (-F.col("brand_id")).alias("back"))).alias("top")))
    own = F.floor(F.col("minute") / span)
    dealt = minutes.withColumn("block", F.explode(F.array(own, own + 1)))
    before = Window.partitionBy("block").orderBy("minute").rangeBetween(-span, -1)
    levels = dealt.withColumn("before", F.coalesce(F.sum("events").over(before), F.lit(0))).where(F.col("block") == own)
    return levels.where((F.col("events") >= least) & (F.col("events") * span > F.col("before") * times)).select(
        F.timestamp_millis(F.col("minute") * 60_000).alias("minute_start"), "events", (F.col("before") / span).alias("usual"),
        (-F.col("top.back")).alias("top_brand_id"), F.col("top.n").alias("top_events"))


def sales_surge_alert(spark: SparkSession, base_dir: str) -> DataFrame:
    """Minutes in which sales jump far above the hour before, as in a flash sale, with the leading brand."""
    return surges(events(spark, base_dir))


SALES_SURGE_ALERT_SQL = f"""
WITH b AS (SELECT event_ms // 60000 AS minute, brand_id, count(*) AS n FROM {DEDUP_EVENTS} GROUP BY 1, 2),
m AS (SELECT minute, CAST(sum(n) AS BIGINT) AS events, arg_max(brand_id, (n, -brand_id)) AS top_brand_id, max(n) AS top_events FROM b GROUP BY minute),
u AS (SELECT *, coalesce(sum(events) OVER (ORDER BY minute RANGE BETWEEN {USUAL_MINUTES} PRECEDING AND 1 PRECEDING), 0) AS before FROM m)
SELECT make_timestamp(minute * 60000000) AS minute_start, events, before / {USUAL_MINUTES} AS usual, top_brand_id, top_events
FROM u WHERE events >= {SURGE_EVENTS} AND events * {USUAL_MINUTES} > before * {SURGE_TIMES}
"""

HOUR_MS, REVENUE_DELAY_MS = 3_600_000, 600_000


def revenue_changes(ev: DataFrame) -> DataFrame:
    """Hourly revenue per brand as changes: one insert for the rows in time, then a pair for each late row.

    The rows in time are summed up first and stand before the late ones, whose running totals follow.
    """
    rows = classify_lateness(ev, "event_offset", "event_ms", HOUR_MS, REVENUE_DELAY_MS)
    keys = ["brand_id", "window_end_ms"]
    amount = F.coalesce("amount", F.lit(0.0))
    late = F.col("kind") != "on_time"
    in_time = rows.where(~late).groupBy(*keys).agg(F.lit(-1).cast("bigint").alias("at"), F.count("*").alias("n"), F.sum(amount).alias("paid"))
    steps = in_time.unionByName(rows.where(late).select(*keys, F.col("event_offset").alias("at"), F.lit(1).cast("bigint").alias("n"), amount.alias("paid")))
    totals = segmented_scan(steps, keys, ["at"], {
        "step": running_count(), "cnt": running_sum(F.col("n")), "revenue": running_sum(F.col("paid")),
        "old_cnt": running_sum(F.col("n"), inclusive=False), "old_revenue": running_sum(F.col("paid"), inclusive=False)})
    change = lambda op, no, cnt, revenue: F.struct(no.cast("bigint").alias("change_no"), F.lit(op).alias("op"), F.col(cnt).alias("cnt"), F.col(revenue).alias("revenue"))
    new = lambda op: change(op, 2 * F.col("step") - 1, "cnt", "revenue")
    old = change("-U", 2 * F.col("step") - 2, "old_cnt", "old_revenue")
    changes = F.when(F.col("step") == 1, F.array(new("+I"))).otherwise(F.array(old, new("+U")))
    return totals.select("brand_id", F.timestamp_millis(F.col("window_end_ms") - HOUR_MS).alias("window_start"),
                         F.when(F.col("at") >= 0, F.col("at")).alias("trigger_offset"), F.explode(changes).alias("c")).select(
        "brand_id", "window_start", "c.change_no", "c.op", "trigger_offset", "c.cnt", "c.revenue")


def brand_revenue_changelog(spark: SparkSession, base_dir: str) -> DataFrame:
    """The changes of each brand's hourly revenue, written for stores that apply them one by one."""
    folder = new_work_dir(spark, "revenue-changes") + "/changes"
    revenue_changes(read_table(spark, base_dir, "amount_events")).write.parquet(folder)
    return spark.read.parquet(folder)


BRAND_REVENUE_CHANGELOG_SQL = f"""
WITH h AS (SELECT *, max(event_ms) OVER (ORDER BY event_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS hw,
                  event_ms // {HOUR_MS} * {HOUR_MS} AS w FROM {DEDUP_EVENTS}),
l AS (SELECT *, coalesce(hw - {REVENUE_DELAY_MS} >= w + {HOUR_MS}, false) AS late FROM h),
s AS (SELECT brand_id, w, NULL::BIGINT AS trigger_offset, count(*) AS n, coalesce(sum(amount), 0) AS paid FROM l WHERE NOT late GROUP BY brand_id, w
      UNION ALL SELECT brand_id, w, event_offset, 1, coalesce(amount, 0) FROM l WHERE late),
t AS (SELECT *, row_number() OVER o AS step, CAST(sum(n) OVER o AS BIGINT) AS cnt, sum(paid) OVER o AS revenue FROM s
      WINDOW o AS (PARTITION BY brand_id, w ORDER BY trigger_offset NULLS FIRST)),
c AS (SELECT brand_id, w, 2 * step - 1 AS change_no, CASE WHEN step = 1 THEN '+I' ELSE '+U' END AS op, trigger_offset, cnt, revenue FROM t
      UNION ALL SELECT brand_id, w, 2 * step - 2, '-U', trigger_offset, CAST(cnt - n AS BIGINT), revenue - paid FROM t WHERE step > 1)
SELECT brand_id, make_timestamp(w * 1000) AS window_start, change_no, op, trigger_offset, cnt, revenue FROM c
"""
