"""Order-dependent operators give the same rows whatever the bucket count (hot key included)."""

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators import windows
from tidewater.operators.joins import as_of
from tidewater.operators.ordering import bounded_frame_list, plan_cuts


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(11)
    data = []
    for seq in range(1, 2001):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 40)
        v = None if rnd.random() < 0.05 else float(rnd.randint(-5, 50))
        data.append((seq, key, v, seq * 1000 + rnd.randint(0, 900_000)))
    return spark.createDataFrame(data, "seq long, k long, v double, ts long")


@pytest.mark.parametrize("buckets", [1, 3, 17])
def test_bounded_frame_matches_window(spark, rows, buckets):
    got = bounded_frame_list(rows, ["k"], "seq", 5, F.col("v"), "recent", buckets=buckets).select("seq", "recent")
    w = Window.partitionBy("k").orderBy("seq").rowsBetween(-4, 0)
    want = rows.select("seq", F.transform(F.collect_list(F.struct("v")).over(w), lambda s: s["v"]).alias("recent"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("buckets", [None, 4])
def test_count_sliding_matches_window(spark, rows, buckets):
    got = windows.count_sliding(rows, ["k"], "seq", 10, 5, "v", buckets=buckets)
    w = Window.partitionBy("k").orderBy("seq")
    want = (rows.withColumn("n", F.row_number().over(w))
            .withColumn("total", F.sum("v").over(w.rowsBetween(-9, 0)))
            .where(F.col("n") % 5 == 0)
            .select("k", F.col("seq").alias("trigger_offset"), F.least("n", F.lit(10)).cast("int").alias("cnt"), "total"))
    assert sorted(got.collect()) == sorted(want.collect())


def test_count_sliding_cuts_only_the_large_keys(spark, rows, monkeypatch):
    """Key 1 has some 800 rows and is cut; the others, one of them null, are taken whole."""
    rows = rows.unionByName(rows.where("k = 2").withColumns({"k": F.lit(None).cast("long"), "seq": F.col("seq") + 5000}))
    whole = windows.count_sliding(rows, ["k"], "seq", 10, 5, "v").collect()
    monkeypatch.setattr(windows, "ROWS_PER_KEY", 200)
    cuts = plan_cuts(rows, F.col("seq"), None, 200, keys=["k"])
    assert len(cuts.slices) == 1 and cuts.count >= 4
    assert Counter(windows.count_sliding(rows, ["k"], "seq", 10, 5, "v").collect()) == Counter(whole)
    assert {r.k for r in whole} >= {None, 1, 2}


def test_sessions_gap_is_inclusive(spark):
    df = spark.createDataFrame([(1, 0, 1), (1, 600_000, 2), (1, 1_200_001, 3), (2, 5, 4)], "k long, t long, id long")
    got = sorted((r.k, r.t, r.session_start) for r in windows.sessions(df, ["k"], "t", 600_000, tie=["id"]).collect())
    assert got == [(1, 0, 0), (1, 600_000, 0), (1, 1_200_001, 1_200_001), (2, 5, 5)]


def test_sessions_cut_only_the_large_keys(spark, rows, monkeypatch):
    rows = rows.unionByName(rows.where("k = 2").withColumns({"k": F.lit(None).cast("long"), "seq": F.col("seq") + 5000}))
    whole = windows.sessions(rows, ["k"], "ts", 2_000, tie=["seq"]).select("seq", "k", "session_start").collect()
    opened, before = {}, {}
    for r in sorted(rows.collect(), key=lambda r: (r.ts, r.seq)):
        new = r.k not in before or r.ts - before[r.k] > 2_000
        opened[r.k] = r.ts if new else opened[r.k]
        before[r.k] = r.ts
        assert (r.seq, r.k, opened[r.k]) in whole
    monkeypatch.setattr(windows, "ROWS_PER_KEY", 200)
    assert Counter(windows.sessions(rows, ["k"], "ts", 2_000, tie=["seq"]).select("seq", "k", "session_start").collect()) == Counter(whole)


def test_as_of_takes_version_at_or_before_fact(spark):
    versions = spark.createDataFrame([(1, 10, 1, "a"), (1, 20, 2, "b"), (1, 20, 3, "c"), (1, 30, 4, None), (2, 5, 5, "z")],
                                     "k long, t long, seq long, name string")
    facts = spark.createDataFrame([(1, 1, 5), (2, 1, 10), (3, 1, 20), (4, 1, 25), (5, 1, 30), (6, 3, 40)],
                                  "id long, k long, ft long")
    got = sorted((r.id, r.name) for r in as_of(facts, versions, "k", "ft", "t", "seq", "id", ["name"]).collect())
    assert got == [(1, None), (2, "a"), (3, "c"), (4, "c"), (5, None), (6, None)]


def test_distribute_strategies(spark, rows):
    from tidewater.operators.routing import distribute

    n = rows.count()
    for strategy, parts in [("global", 1), ("rebalance", 6), ("shuffle", 6), ("custom", 6), ("range", 6)]:
        out = distribute(rows, strategy, 6, key=["k"])
        assert out.rdd.getNumPartitions() <= parts and out.count() == n
    assert distribute(rows.repartition(6), "rescale", 2).rdd.getNumPartitions() == 2
    first = distribute(rows, "shuffle", 6, key=["seq"]).rdd.glom().map(lambda p: sorted(r.seq for r in p)).collect()
    again = distribute(rows, "shuffle", 6, key=["seq"]).rdd.glom().map(lambda p: sorted(r.seq for r in p)).collect()
    assert first == again
    ranges = distribute(rows, "range", 4, key=["seq"]).rdd.glom().map(lambda p: [r.seq for r in p]).collect()
    bounds = [(min(p), max(p)) for p in ranges if p]
    assert all(a[1] < b[0] for a, b in zip(bounds, bounds[1:]))
