"""The segmented scan equals a plain window, for any bucket count."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tidewater.operators.scan import first_value, last_value, running_count, running_max, running_min, running_sum, segmented_scan


@pytest.fixture(scope="module")
def rows(spark):
    rnd = random.Random(7)
    data = []
    for seq in range(1, 3001):
        key = 1 if rnd.random() < 0.4 else rnd.randint(2, 30)  # one hot key
        v = None if rnd.random() < 0.05 else float(rnd.randint(-5, 50))
        data.append((seq, key if rnd.random() > 0.01 else None, v))
    return spark.createDataFrame(data, "seq long, k long, v double")


@pytest.mark.parametrize("buckets", [1, 2, 7, 40])
def test_keyed_scan_matches_window(spark, rows, buckets):
    aggs = {
        "s": running_sum(F.col("v")),
        "c": running_count(),
        "mn": running_min(F.col("v")),
        "mx_before": running_max(F.col("v"), inclusive=False),
        "first_v": first_value(["seq"], F.col("v")),
        "last_v": last_value(["seq"], F.col("v"), inclusive=False),
    }
    got = segmented_scan(rows, ["k"], ["seq"], aggs, buckets=buckets).select(
        "seq", "s", "c", "mn", "mx_before", F.col("first_v.v").alias("first_v"), F.col("last_v.v").alias("last_v"))
    w = Window.partitionBy("k").orderBy("seq")
    inc = w.rowsBetween(Window.unboundedPreceding, 0)
    exc = w.rowsBetween(Window.unboundedPreceding, -1)
    want = rows.select(
        "seq", F.sum("v").over(inc).alias("s"), F.count(F.lit(1)).over(inc).alias("c"),
        F.min("v").over(inc).alias("mn"), F.max("v").over(exc).alias("mx_before"),
        F.first("v").over(inc).alias("first_v"), F.last("v").over(exc).alias("last_v"))
    assert sorted(got.collect()) == sorted(want.collect())


@pytest.mark.parametrize("buckets", [1, 5])
def test_global_scan_with_copies(spark, rows, buckets):
    copies = rows.unionByName(rows.where(F.col("seq") % 13 == 0))
    got = segmented_scan(copies, [], ["seq"], {"hw": running_max(F.col("v"), inclusive=False)},
                         buckets=buckets, distinct_on=["seq"])
    want = rows.select("seq", F.max("v").over(Window.orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)).alias("hw"))
    assert got.count() == rows.count()
    assert sorted(got.select("seq", "hw").collect()) == sorted(want.collect())


def test_sub_ranges_keep_order_and_results(spark, rows):
    from tidewater.operators.scan import bucket_expr, plan_cuts

    cuts = plan_cuts(rows, F.col("seq"), buckets=12, quantile_buckets=3)
    assert cuts.sub == 4 and cuts.count >= 8
    ids = [r.b for r in rows.select("seq", bucket_expr(F.col("seq"), cuts).alias("b")).orderBy("seq").collect()]
    assert ids == sorted(ids) and len(set(ids)) > 6
    got = segmented_scan(rows, ["k"], ["seq"], {"s": running_sum(F.col("v"))}, cuts=cuts).select("seq", "s")
    want = rows.select("seq", F.sum("v").over(Window.partitionBy("k").orderBy("seq")
                                              .rowsBetween(Window.unboundedPreceding, 0)).alias("s"))
    assert sorted(got.collect()) == sorted(want.collect())
