"""Journeys and sales on small rows made up for the tests, with results worked out by hand."""

import json

from tests.tables import BASE_MS, amount_rows, at, ts, write_table
from tidewater.plans import journeys, sales
from tidewater.sinks.routes import read_routes, write_routes
from tidewater.sinks.store import KeyedStore

DAY = 86_400


def log_rows(events):
    """Client log rows from (guid, session, event id, seconds, channel)."""
    names = ("guid", "sessionId", "eventId", "eventTime", "channel")
    return [(i, ts(BASE_MS), json.dumps(dict(zip(names, (g, s, e, at(t), c))))) for i, (g, s, e, t, c) in enumerate(events)]


def test_late_event_moves_a_user_to_an_earlier_cohort(spark, tmp_path):
    events = [(1, "s", "e", DAY, None), (1, "s", "e", 0, None), (2, "s", "e", DAY, None), (2, "s", "e", 3 * DAY, None), (3, "s", "e", 0, None)]
    write_table(spark, str(tmp_path), "session_log", log_rows(events))
    got = sorted((r.days_after, r.users, r.cohort_users) for r in journeys.user_retention_daily(spark, str(tmp_path)).collect())
    assert got == [(0, 1, 1), (0, 2, 2), (1, 1, 2), (2, 1, 1)]


def test_purchase_belongs_to_the_latest_visit_before_it(spark, tmp_path):
    visits = [(1, "s", "e", 0, "WEB"), (1, "s", "e", 0, "app"), (1, "s", "e", 20, "mail"), (2, "s", "e", 50, "web")]
    write_table(spark, str(tmp_path), "session_log", log_rows(visits))
    buys = [(1, 0), (1, 19), (1, 20), (2, 49)]
    write_table(spark, str(tmp_path), "behavior_topic", [(0, i, ts(at(t)), None, f"{u}|7|Buy") for i, (u, t) in enumerate(buys)])
    got = {r.channel: (r.purchases, r.buyers) for r in journeys.purchase_channel_attribution(spark, str(tmp_path)).collect()}
    assert got == {"app": (2, 1), "mail": (1, 1), None: (1, 1)}


def test_event_flow_of_sessions(spark, tmp_path):
    rows = log_rows([(1, "S ", "a", 0, None), (1, "s", "b", 2, None), (1, "s", "a", 1, None), (2, "s", "a", 0, None)])
    rows.append((9, rows[1][1], rows[1][2]))  # the same payload once more
    write_table(spark, str(tmp_path), "session_log", rows)
    got = {(r.event_id, r.next_event_id): (r.moves, round(r.share, 3)) for r in journeys.client_event_flow(spark, str(tmp_path)).collect()}
    assert got == {("a", "a"): (1, 0.333), ("a", "b"): (1, 0.333), ("a", None): (1, 0.333), ("b", None): (1, 1.0)}


def test_surge_limits(spark):
    minute = 1_000_000
    counts = {minute - 61: 500, minute - 60: 599, minute: 50, minute + 60: 50, minute + 200: 49}
    rows = [(m * 60_000 + i, 2 - i % 2) for m, n in counts.items() for i in range(n)]
    found = sales.surges(spark.createDataFrame(rows, "event_ms long, brand_id long"))
    got = [(r.minute_start.timestamp() // 60 - minute, r.events, round(r.usual, 3), r.top_brand_id, r.top_events)
           for r in found.orderBy("minute_start").collect()]
    # After 599 events in the hour before, 50 are just more than 5 times the usual 9.983.
    assert got == [(-61, 500, 0.0, 1, 250), (-60, 599, 8.333, 2, 300), (0, 50, 9.983, 1, 25), (60, 50, 0.833, 1, 25)]
    equal = spark.createDataFrame([(m * 60_000 + i, 1) for m, n in {0: 600, 1: 250}.items() for i in range(n)], "event_ms long, brand_id long")
    assert sales.surges(equal).where("events = 250").count() == 1
    exact = spark.createDataFrame([(m * 60_000 + i, 1) for m, n in {0: 600, 1: 50}.items() for i in range(n)], "event_ms long, brand_id long")
    assert sales.surges(exact).where("events = 50").count() == 0


def test_late_revenue_comes_as_pairs(spark, tmp_path):
    hour = 3600
    start = -(BASE_MS // 1000 % hour)  # seconds from the base time to the start of its hour
    rows = amount_rows([(1, 1, 10.0, start), (2, 1, None, start + 5), (3, 2, 1.0, start + 2 * hour), (4, 1, -4.0, start + 6), (5, 1, 1.5, start + 7),
                        (6, 3, 2.0, start + 8)])
    write_table(spark, str(tmp_path), "amount_events", rows)
    got = [tuple(r)[2:] for r in sales.brand_revenue_changelog(spark, str(tmp_path)).orderBy("brand_id", "change_no").collect()]
    assert got == [(1, "+I", None, 2, 10.0), (2, "-U", 4, 2, 10.0), (3, "+U", 4, 3, 6.0), (4, "-U", 5, 3, 6.0), (5, "+U", 5, 4, 7.5),
                   (1, "+I", None, 1, 1.0), (1, "+I", 6, 1, 2.0)]


def test_complete_batch_is_skipped_and_broken_one_replaced(spark, tmp_path):
    store = KeyedStore(spark, str(tmp_path / "store"), ["k"], ["v"])
    rows = lambda v: spark.createDataFrame([(1, v)], "k long, v string")
    store.write(rows("first"), 1)
    store.write(rows("again"), 1)
    assert [r.v for r in store.read().collect()] == ["first"]
    (tmp_path / "store" / "batch=1" / "_SUCCESS").unlink()  # as if the write had broken off
    store.write(rows("again"), 1)
    assert [r.v for r in store.read().collect()] == ["again"]


def test_routes_are_replaced_by_a_rerun(spark, tmp_path):
    rows = spark.createDataFrame([(1, "main"), (2, "main"), (2, "side")], "id long, route string")
    for _ in range(2):
        write_routes(rows, str(tmp_path / "tables"), "route")
    assert sorted(tuple(r) for r in read_routes(rows, str(tmp_path / "tables")).collect()) == [(1, "main"), (2, "main"), (2, "side")]
    assert spark.read.parquet(str(tmp_path / "tables" / "route=side")).count() == 1
