"""Physical plans of every job: no cartesian products, nested-loop joins or row-at-a-time Python."""

import contextlib
import io

import pytest

from tests.conftest import data_dir
from tests.test_jobs_sql import CASES
from tidewater.operators import windows
from tidewater.plans import alerts, amounts, enrich, sessions

FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]
JOBS = [job for job, _ in CASES] + [alerts.rising_amount_alert, amounts.map_project,
                                    sessions.window_distinct_users_approx]


def physical_plan(df, mode: str = "simple") -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode)
    return buf.getvalue()


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_plan_has_no_forbidden_operator(spark, job):
    plan = physical_plan(job(spark, data_dir("sf0.001")))
    assert not [op for op in FORBIDDEN if op in plan]


def test_scans_prune_columns(spark):
    plan = physical_plan(amounts.filter_rows(spark, data_dir("sf0.001")), "formatted")
    assert ("ReadSchema: struct<event_offset:bigint,brand_id:bigint,brand_name:string,brand_status:string,"
            "amount:double,event_ms:bigint>") in plan
    assert "PushedFilters: [IsNotNull(brand_status), EqualTo(brand_status,1)]" in plan
    narrow = physical_plan(amounts.udaf_mergeable(spark, data_dir("sf0.001")), "formatted")
    assert "ReadSchema: struct<event_offset:bigint,brand_id:bigint,amount:double>" in narrow


def test_count_windows_shuffle_the_rows_once(spark):
    df = spark.range(1000).selectExpr("id % 7 as k", "id as seq", "cast(id as double) as v")
    assert physical_plan(windows.count_sliding(df, ["k"], "seq", 10, 5, "v")).count("Exchange") == 1


def test_sessions_shuffle_the_rows_once(spark):
    df = spark.range(1000).selectExpr("id % 7 as k", "id * 10 as t")
    assert physical_plan(windows.sessions(df, ["k"], "t", 60)).count("Exchange") == 1


def test_both_sides_of_a_session_join_read_the_same_columns(spark):
    """Then Spark forms the sessions once and reuses them."""
    plan = physical_plan(enrich.join_session(spark, data_dir("sf0.001")), "formatted")
    read = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "event_offset" in line]
    assert len(read) == 2 and len(set(read)) == 1
