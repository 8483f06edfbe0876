"""Windows over several input partitions that close although one partition is silent.

Each partition has its own watermark, the largest event time read from it.  The job's watermark is the
smallest of them, so a partition without input holds every window open.  With the idle rule, a partition
from which nothing was read for a while no longer counts, until it delivers again.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewater.operators.lateness import window_end_ms
from tidewater.operators.scan import Cuts, Running, last_value, plan_cuts, running_max, segmented_scan

READ, IDLE = 0, 1


def partition_clocks(reads: DataFrame, partition: str, order: str, clock: str, ts: str, idle_ms: int) -> DataFrame:
    """Moments at which a partition's watermark or its idleness changes.

    Returns at (milliseconds), kind (``READ`` or ``IDLE``), seq, partition and mark (its largest event time
    so far).  A partition turns idle ``idle_ms`` after its last read if the next one is later than that.
    """
    seen = segmented_scan(reads.select(partition, order, clock, ts), [partition], [order], {
        "_mark": running_max(F.col(ts)),
        "_before": last_value([order], F.struct(F.col(clock).alias("at"), F.col(ts).alias("ts")), inclusive=False),
        "_mark_before": running_max(F.col(ts), inclusive=False),
    })
    silent_since = F.col("_before.v.at")
    moment = lambda at, kind, seq, mark: F.struct(at.alias("at"), F.lit(kind).alias("kind"), seq.alias("seq"), mark.alias("mark"))
    read = moment(F.col(clock), READ, F.col(order), F.col("_mark"))
    paused = moment(silent_since + idle_ms, IDLE, F.col("_before")[order], F.col("_mark_before"))
    changes = seen.select(partition, F.inline(F.when(F.col(clock) - silent_since > idle_ms, F.array(read, paused)).otherwise(F.array(read))))
    ended = reads.groupBy(partition).agg(F.max(clock).alias("at"), F.max(order).alias("seq"), F.max(ts).alias("mark")).select(
        partition, (F.col("at") + idle_ms).alias("at"), F.lit(IDLE).alias("kind"), "seq", "mark")
    return changes.unionByName(ended)


def closing_moments(clocks: DataFrame, partition: str, names: list, ends: DataFrame, size_ms: int, delay_ms: int, cuts: Cuts) -> DataFrame:
    """For each window end in ``ends`` (window_end_ms): the first moments with the watermark at or past it.

    The watermark is the smallest mark of the partitions less ``delay_ms``: for ``closed``, of those not idle,
    or the largest mark if all are; for ``strict``, of all.  Null if the input ends before.  The partitions
    (``names``) are the columns of one scan over all moments, so their number is that of a topic's partitions,
    not of its keys.  ``cuts`` split the moments by time.
    """
    state = {f"_p{i}": Running("max", F.when(F.col(partition) == name, F.struct("at", "kind", "seq", "mark"))) for i, name in enumerate(names)}
    marked = segmented_scan(clocks, [], ["at", "kind", "seq"], state, cuts=cuts)
    marks = [F.col(f"_p{i}.mark") for i in range(len(names))]
    nothing = [F.lit(None).cast("bigint")] * 2  # least and greatest skip nulls, and want two columns
    active = [F.when(F.col(f"_p{i}.kind") == READ, m) for i, m in enumerate(marks)]
    closed = F.coalesce(F.least(*active, *nothing), F.greatest(*marks, *nothing))
    strict = F.when(reduce(Column.__and__, [m.isNotNull() for m in marks], F.lit(True)), F.least(*marks, *nothing))
    # A watermark closes all windows up to the last end that it has reached, so one moment for each end will do.
    down = lambda mark: -F.floor((mark - delay_ms) / F.lit(size_ms)).cast("bigint") * F.lit(size_ms)
    moment, rules = F.struct("at", "kind", "seq"), {"closed": closed, "strict": strict}
    reached = (marked.select(moment.alias("moment"), F.explode(F.array(*[F.struct(F.lit(r).alias("rule"), down(m).alias("down")) for r, m in rules.items()])).alias("end"))
               .where("end.down is not null").groupBy("end.down").agg(*(F.min(F.when(F.col("end.rule") == r, F.col("moment"))).alias(r) for r in rules)))
    wanted = ends.select((-F.col("window_end_ms")).alias("down"), F.lit(1).alias("asks"), "window_end_ms")
    # From the largest end down, the earliest moment so far is the first one at which the watermark was as high.
    both = wanted.unionByName(reached.withColumn("asks", F.lit(0)), allowMissingColumns=True)
    spread = plan_cuts(wanted, F.col("down"), min_buckets=ends.sparkSession.sparkContext.defaultParallelism)
    found = segmented_scan(both, [], ["down", "asks"], {f"_{r}": Running("min", F.col(r)) for r in rules}, cuts=spread)
    return found.where("asks = 1").select("window_end_ms", *(F.col(f"_{r}").alias(r) for r in rules))


def window_closings(reads: DataFrame, partition: str, order: str, clock: str, ts: str, size_ms: int, delay_ms: int, idle_ms: int) -> DataFrame:
    """One row per event-time window: when it closes with and without the idle rule, and what that costs.

    ``clock`` is the wall clock of each read in milliseconds, never falling along ``order``.  Returns
    window_end_ms, n_rows, closed_ms and n_late (rows read after the window had closed) under the idle rule,
    and strict_closed_ms and strict_n_late without it.
    """
    reads = reads.select(partition, order, clock, ts, window_end_ms(F.col(ts), size_ms).alias("window_end_ms")).dropDuplicates([order])
    clocks = partition_clocks(reads, partition, order, clock, ts, idle_ms)
    ends = reads.select("window_end_ms").distinct()
    names = sorted(r[0] for r in reads.select(partition).distinct().collect())
    cuts = plan_cuts(reads, F.col(clock), min_buckets=reads.sparkSession.sparkContext.defaultParallelism)
    closings = closing_moments(clocks, partition, names, ends, size_ms, delay_ms, cuts)
    late = lambda c: F.count(F.when(F.struct(F.col(clock).alias("at"), F.lit(READ).alias("kind"), F.col(order).alias("seq")) > F.col(c), 1))
    return (reads.join(closings, "window_end_ms").groupBy("window_end_ms")
            .agg(F.count("*").alias("n_rows"), F.first("closed.at").alias("closed_ms"), late("closed").alias("n_late"),
                 F.first("strict.at").alias("strict_closed_ms"), late("strict").alias("strict_n_late")))
