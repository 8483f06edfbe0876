"""Running aggregates in arrival order that stay parallel under key skew.

A running aggregate (``sum(v) OVER (PARTITION BY k ORDER BY seq)``) sends
every row of a key to one task, and a global one (no ``k``) sends the whole
input there.  This module computes the same values as a *segmented prefix
scan*:

1. The ordering column is cut into ranges of about equal row count: up to
   1024 quantile ranges (``percentile_approx``), each split again into
   equal-width sub-ranges when the data needs more buckets, so a bucket stays
   near two million rows at any size.  A row's range is its *bucket*; a
   bucket bounds the size of a chunk ``(key, bucket)`` whatever the key skew.
2. Inside each chunk an ordinary window computes the local running value.
3. Each chunk is reduced to one total; a window over the small chunk table
   gives every chunk the combined total of the chunks before it (the carry).
4. The carry joins back to its chunk and is combined with the local value.

Only associative aggregates are allowed: ``sum``, ``count``, ``min`` and
``max``.  ``min``/``max`` over a struct whose first field is the order gives
"first"/"last" values and whole-row arg-min/arg-max.

Everything stays in DataFrame operations: one shuffle of the rows on
``(key, bucket)`` (reused by the chunk totals), a small shuffle of the chunk
table, and a join that keeps the rows' partitioning.  When the input fits one
bucket the operator is a plain window over the key columns, so later windows
over the same keys need no further shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 2_000_000
ROWS_PER_KEY = 250_000
KEY_SLICES = 8192
QUANTILE_BUCKETS = 1024
BROADCAST_CARRY_BUCKETS = 65_536
MIN_ROWS_PER_BUCKET = 1_000
_QUANTILE_STEPS = 1024

_AGG = {"sum": F.sum, "count": F.count, "min": F.min, "max": F.max}


@dataclass(frozen=True)
class Running:
    """One running aggregate: ``kind`` over ``expr``.

    ``inclusive=False`` excludes the current row (the frame ends one row
    before it), as needed for "largest value among earlier rows".
    """

    kind: str
    expr: Column
    inclusive: bool = True


def running_sum(expr: Column, inclusive: bool = True) -> Running:
    """Running sum of ``expr`` (null until a non-null value is seen)."""
    return Running("sum", expr, inclusive)


def running_count(expr: Column | None = None, inclusive: bool = True) -> Running:
    """Running count of non-null ``expr`` (of rows when ``expr`` is omitted)."""
    return Running("count", expr if expr is not None else F.lit(1), inclusive)


def running_min(expr: Column, inclusive: bool = True) -> Running:
    """Running minimum of ``expr``."""
    return Running("min", expr, inclusive)


def running_max(expr: Column, inclusive: bool = True) -> Running:
    """Running maximum of ``expr``; a struct gives a whole-row arg-max."""
    return Running("max", expr, inclusive)


def _combine(kind: str, carry: Column, local: Column) -> Column:
    if kind == "count":
        return F.coalesce(carry, F.lit(0)) + local
    if kind == "sum":
        return F.when(carry.isNull(), local).when(local.isNull(), carry).otherwise(carry + local)
    if kind == "min":
        return F.least(carry, local)
    return F.greatest(carry, local)


@dataclass(frozen=True)
class Cuts:
    """How an order column is cut into buckets of about equal row count.

    ``edges`` are quantile cut points (at most ``QUANTILE_BUCKETS - 1``);
    each quantile range is split again into ``sub`` equal-width ranges, so
    the bucket count grows with the data while the per-row bucket lookup
    stays a comparison tree of fixed depth plus one array lookup.  ``lo`` and
    ``hi`` are the smallest and largest values.  ``slices`` are the slices of
    keys that the cuts are for; empty if they are for every key.
    """

    edges: tuple[int, ...] = ()
    sub: int = 1
    lo: int = 0
    hi: int = 0
    slices: tuple[int, ...] = ()

    @property
    def count(self) -> int:
        return (len(self.edges) + 1) * self.sub

    def __bool__(self) -> bool:
        return self.count > 1


def bucket_expr(x: Column, cuts: Cuts) -> Column:
    """Bucket id of ``x``: its quantile range (a balanced comparison tree), refined by equal-width sub-ranges."""
    edges = list(cuts.edges)

    def build(lo: int, hi: int) -> Column:
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi + 1) // 2
        return F.when(x < F.lit(edges[mid - 1]), build(lo, mid - 1)).otherwise(build(mid, hi))

    q = build(0, len(edges))
    if cuts.sub == 1:
        return q
    lower = F.element_at(F.array(*[F.lit(v) for v in [cuts.lo] + edges]), q + 1)
    upper = F.element_at(F.array(*[F.lit(v) for v in edges + [cuts.hi + 1]]), q + 1)
    frac = (x - lower).cast("double") / (upper - lower).cast("double")
    s = F.least(F.greatest(F.floor(frac * F.lit(cuts.sub)), F.lit(0)), F.lit(cuts.sub - 1)).cast("int")
    return q * F.lit(cuts.sub) + s


def _slice_of(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_SLICES))


def by_key_size(df: DataFrame, keys: list[str], cuts: Cuts, scan: Callable[[DataFrame, Cuts], DataFrame]) -> DataFrame:
    """``scan(rows, cuts)`` of the keys that ``cuts`` are for, and ``scan(rows, Cuts())`` of all others."""
    if not cuts.slices:
        return scan(df, cuts)
    large = _slice_of(keys).isin(*cuts.slices)
    return scan(df.where(~large), Cuts()).unionByName(scan(df.where(large), cuts))


def plan_cuts(df: DataFrame, by: Column, buckets: int | None = None, rows_per_bucket: int = ROWS_PER_BUCKET,
              quantile_buckets: int = QUANTILE_BUCKETS, min_buckets: int = 1, keys: list[str] | None = None) -> Cuts:
    """Cuts splitting ``by`` into ranges of about ``rows_per_bucket`` rows each.

    Runs one aggregate job (count, min, max and a quantile sketch); only the
    cut points come back to the driver.  ``buckets`` forces the bucket count;
    ``min_buckets`` asks for at least that many (with at least
    ``MIN_ROWS_PER_BUCKET`` rows each), so an order with no key is spread
    over the cluster even when it is small.

    With ``keys``, only keys of more than ``rows_per_bucket`` rows are cut
    (see :func:`by_key_size`).  They are counted in slices, so a task sends
    at most ``KEY_SLICES`` counts however many keys there are; a slice has at
    least the rows of its largest key.
    """
    slices: tuple[int, ...] = ()
    if keys and buckets is None:
        counts = df.groupBy(_slice_of(keys).alias("slice")).count().where(F.col("count") > rows_per_bucket)
        slices = tuple(sorted(r["slice"] for r in counts.collect()))
        if not slices:
            return Cuts()
        df = df.where(_slice_of(keys).isin(*slices))
    steps = _QUANTILE_STEPS
    probs = [i / steps for i in range(1, steps)]
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(by).alias("lo"), F.max(by).alias("hi"),
                 F.percentile_approx(by, probs, 20 * steps).alias("q")).first()
    total = row["n"] or 0
    n = buckets if buckets is not None else max(1, math.ceil(total / rows_per_bucket),
                                                min(min_buckets, total // MIN_ROWS_PER_BUCKET))
    if n <= 1 or not row["q"]:
        return Cuts()
    qn = min(n, quantile_buckets)
    qs = row["q"]
    edges = tuple(sorted({int(qs[min(len(qs) - 1, round(i * steps / qn) - 1)]) for i in range(1, qn)}))
    return Cuts(edges, max(1, math.ceil(n / qn)), int(row["lo"]), int(row["hi"]), slices)


def segmented_scan(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    aggs: dict[str, Running],
    bucket_by: str | None = None,
    buckets: int | None = None,
    distinct_on: list[str] | None = None,
    cuts: Cuts | None = None,
) -> DataFrame:
    """Add one column per entry of ``aggs``: its running value over ``order`` within ``keys``.

    ``order`` must be a total order within a key (ties make frames
    ambiguous).  ``bucket_by`` (default: the first order column) must be a
    numeric column that never decreases along ``order``.  ``distinct_on``
    drops copies of rows with equal values there, inside the same shuffle.
    """
    by = bucket_by or order[0]
    if cuts is None:
        spread = 1 if keys else df.sparkSession.sparkContext.defaultParallelism
        cuts = plan_cuts(df, F.col(by), buckets, min_buckets=spread)

    def frame(part: list[str], inclusive: bool):
        w = Window.partitionBy(*part).orderBy(*order)
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow if inclusive else -1)

    if keys and not cuts:
        rows = df.repartition(*keys)
        if distinct_on:
            rows = rows.dropDuplicates(keys + distinct_on)
        return rows.withColumns({name: _AGG[a.kind](a.expr).over(frame(keys, a.inclusive)) for name, a in aggs.items()})

    b = "_tw_bucket"
    kc = "_tw_key"
    vals = {name: f"_tw_v_{name}" for name in aggs}
    base = df.withColumns({b: bucket_expr(F.col(by), cuts) if cuts else F.lit(0)})
    # The key travels as one struct: never null (a null key is a struct
    # holding a null), so plain equality on (key, bucket) matches null keys
    # too and the carry join reuses the rows' partitioning.
    if keys:
        base = base.withColumn(kc, F.struct(*[F.col(k) for k in keys]))
    base = base.withColumns({vals[n]: a.expr for n, a in aggs.items()})
    part = ([kc] if keys else []) + [b]
    parts = base.repartition(*[F.col(c) for c in part])
    if distinct_on:
        parts = parts.dropDuplicates(part + distinct_on)

    local = parts.withColumns({
        name: _AGG[a.kind](F.col(vals[name])).over(frame(part, a.inclusive)) for name, a in aggs.items()
    })
    helpers = [b, *vals.values()] + ([kc] if keys else [])
    if not cuts:
        return local.drop(*helpers)

    totals = parts.groupBy(*part).agg(*[_AGG[a.kind](F.col(vals[n])).alias(f"_tw_t_{n}") for n, a in aggs.items()])
    # The chunk table has one row per (key, bucket); with no key it is one
    # partition of at most ``cuts.count`` rows, never the data itself.
    before = Window.partitionBy(*part[:-1]).orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    carry_fn = {"sum": F.sum, "count": F.sum, "min": F.min, "max": F.max}
    carry = totals.select(*part, *[
        carry_fn[a.kind](F.col(f"_tw_t_{n}")).over(before).alias(f"_tw_c_{n}") for n, a in aggs.items()
    ])
    if not keys and cuts.count <= BROADCAST_CARRY_BUCKETS:
        carry = F.broadcast(carry)  # one row per bucket, and the bucket count is bounded here
    joined = local.join(carry, part, "left")
    out = joined.select(
        *[F.col(c) for c in local.columns if c not in aggs],
        *[_combine(a.kind, F.col(f"_tw_c_{n}"), F.col(n)).alias(n) for n, a in aggs.items()],
    )
    return out.drop(*helpers)


def first_value(order: list[str], value: Column) -> Running:
    """Value of the first row in order (ties impossible: order is total)."""
    return Running("min", F.struct(*[F.col(c) for c in order], value.alias("v")))


def last_value(order: list[str], value: Column, inclusive: bool = True) -> Running:
    """Value of the latest row in order (``inclusive=False``: the row before the current one)."""
    return Running("max", F.struct(*[F.col(c) for c in order], value.alias("v")), inclusive)
