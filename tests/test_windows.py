"""Sliding and cumulating windows against plain Python, and how many totals they hold at once."""

import random

import pytest
from pyspark.sql import functions as F

from tidewater.operators import windows


def aggregates():
    return {"n": (F.count(F.lit(1)), F.sum), "total": (F.sum("v"), F.sum), "least": (F.min("v"), F.min)}


def rows(seed):
    rng = random.Random(seed)
    return [(rng.choice([None, 1, 2]), rng.choice([None, *range(-500, 3000)]), rng.choice([None, *range(9)])) for _ in range(300)]


def totals(held):
    """Count, sum and minimum of the rows in each window."""
    known = {w: [v for v in values if v is not None] for w, values in held.items()}
    return {w: (len(values), sum(known[w]) if known[w] else None, min(known[w], default=None)) for w, values in held.items()}


def found(df):
    return {(r.k, r.s, r.e): (r.n, r.total, r.least) for r in df.select(
        "k", F.unix_millis("window_start").alias("s"), F.unix_millis("window_end").alias("e"), "n", "total", "least").collect()}


@pytest.mark.parametrize(("size", "slide"), [(60, 15), (50, 20), (40, 40)])
def test_sliding_windows_hold_the_rows_between_their_bounds(spark, size, slide):
    data, held = rows(size), {}
    for k, ts, v in data:
        for start in range(-600, 3000, slide) if ts is not None else ():
            start -= start % slide
            if start <= ts < start + size:
                held.setdefault((k, start, start + size), []).append(v)
    df = spark.createDataFrame(data, "k long, ts long, v long")
    assert found(windows.sliding(df, "ts", size, slide, ["k"], aggregates())) == totals(held)


def test_cumulating_windows_hold_the_rows_since_their_start(spark):
    data, held = rows(7), {}
    for k, ts, v in data:
        if ts is not None:
            start = ts // 240 * 240
            for end in range(start + 20, start + 241, 20):
                if ts < end:
                    held.setdefault((k, start, end), []).append(v)
    df = spark.createDataFrame(data, "k long, ts long, v long")
    assert found(windows.cumulate(df, "ts", 240, 20, ["k"], aggregates())) == totals(held)


@pytest.mark.parametrize("job", ["sliding", "cumulate"])
def test_rows_are_not_multiplied_before_they_are_added_up(spark, job):
    df = spark.range(1000).selectExpr("id as k", "id * 7 as ts", "id as v")
    plan = getattr(windows, job)(df, "ts", 240, 20, ["k"], aggregates())._jdf.queryExecution().optimizedPlan().toString()
    above, below = plan.split("Aggregate", 1)
    assert "Generate explode" in above and "Generate" not in below and "Expand" not in below
