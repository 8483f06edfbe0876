"""Items in common, against plain counting."""

import random
from collections import Counter, defaultdict
from itertools import permutations

import pytest

from tidewater.operators.together import top_companions


@pytest.mark.parametrize("block_items", [4, 1000])
def test_companions_match_plain_counting(spark, block_items):
    rng = random.Random(3)
    rows = [(rng.randrange(40), int(rng.paretovariate(0.6)) % 60 - 5) for _ in range(600)]
    rows += [(100, i) for i in range(-5, 55)] + [(101, 7), (None, 7), (None, 8), (3, None)]  # one has every item, one a single item
    held, pairs = defaultdict(set), defaultdict(Counter)
    for member, item in rows:
        if member is not None and item is not None:
            held[member].add(item)
    for items in held.values():
        for a, b in permutations(items, 2):
            pairs[a][b] += 1
    wanted = [(a, k, b, n) for a, c in pairs.items() for k, (b, n) in enumerate(sorted(c.items(), key=lambda x: (-x[1], x[0]))[:5], 1)]
    found = top_companions(spark.createDataFrame(rows, "m long, i long"), "m", "i", 5, block_items)
    assert sorted(map(tuple, found.collect())) == sorted(wanted)


def test_one_member_with_very_many_items(spark):
    few = spark.createDataFrame([(1, 5), (1, 6)], "m long, i long")
    robot = spark.range(20_000).selectExpr("0L as m", "id as i")  # 200 million pairs of items
    found = {(r.item, r["rank"]): (r.other, r.members) for r in top_companions(robot.union(few), "m", "i", 2).where("item < 8").collect()}
    assert found[5, 1] == (6, 2) and found[5, 2] == (0, 1) and found[0, 1] == (1, 1) and len(found) == 16


def test_no_job_runs_before_the_result_is_asked_for(spark):
    rows = spark.createDataFrame([(1, 5), (1, 6), (1, 6), (2, 5)], "m long, i long")
    spark.sparkContext.setJobGroup("companions", "planning")
    found = top_companions(rows, "m", "i", 5)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("companions")
    assert sorted(map(tuple, found.collect())) == [(5, 1, 6, 1), (6, 1, 5, 1)]
    assert top_companions(rows.where("i > 9"), "m", "i", 5).collect() == []
