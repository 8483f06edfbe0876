"""Small worked cases: the late-data trace, the rising alert, TTL counts, word count, running aggregates."""

import pytest
from pyspark.sql import functions as F

from tests.tables import BASE_MS, amount_rows, at, ts, write_table
from tidewater.operators.lateness import classify_lateness
from tidewater.plans import alerts, amounts, feeds, sessions

# The 16-row out-of-order trace: (seq, key, t seconds) and the class of each row
# under 10 s windows, a 2 s watermark delay and 3 s of allowed lateness.
TRACE = [(1, 1, 11), (2, 1, 21), (3, 2, 15), (4, 2, 22), (5, 1, 13), (6, 1, 11), (7, 2, 19), (8, 2, 20),
         (9, 3, 20), (10, 1, 24), (11, 1, 14), (12, 1, 25), (13, 2, 14), (14, 1, 18), (15, 1, 30), (16, 1, 32)]
CLASSES = ["on_time", "on_time", "on_time", "on_time", "late", "late", "late", "on_time", "on_time", "on_time",
           "late", "on_time", "too_late", "too_late", "on_time", "on_time"]


@pytest.fixture()
def trace_dir(spark, tmp_path):
    write_table(spark, str(tmp_path), "amount_events", amount_rows([(s, k, 1.0, t) for s, k, t in TRACE]))
    return str(tmp_path)


def test_trace_classes(spark, trace_dir):
    ev = spark.read.parquet(f"{trace_dir}/amount_events.parquet")
    got = classify_lateness(ev, "event_offset", "event_ms", 10_000, 2_000, 3_000).orderBy("event_offset")
    assert [r.kind for r in got.collect()] == CLASSES


def test_trace_window_results(spark, trace_dir):
    out = amounts.late_window_counts(spark, trace_dir).collect()
    def e(seconds):
        return BASE_MS + seconds * 1000

    got = sorted((r.brand_id, r.window_end_ms, r.kind, r.trigger_offset, r.cnt) for r in out)
    want = sorted([
        (1, e(20), "on_time", None, 1), (2, e(20), "on_time", None, 1),
        (1, e(20), "late", 5, 2), (1, e(20), "late", 6, 3), (2, e(20), "late", 7, 2), (1, e(20), "late", 11, 4),
        (1, e(30), "on_time", None, 3), (2, e(30), "on_time", None, 2), (3, e(30), "on_time", None, 1),
        (1, e(40), "on_time", None, 2),
    ], key=lambda r: (r[0], r[1], r[2], r[3] or 0))
    assert sorted(got, key=lambda r: (r[0], r[1], r[2], r[3] or 0)) == want
    late = amounts.window_late_rows(spark, trace_dir).collect()
    assert sorted(r.event_offset for r in late) == [13, 14]


def test_trace_global_windows_drop_late_rows(spark, trace_dir):
    out = {(r.window_end_ms - BASE_MS) // 1000: r.cnt for r in amounts.global_window_counts(spark, trace_dir).collect()}
    assert out == {20: 2, 30: 6, 40: 2}


def test_rising_alert_sample(spark, tmp_path):
    # The fall at 47 s clears the first run; the second is due at 58 s and seen as due when the row of 63 s comes.
    rows = amount_rows([(1, 8, 35.0, 40), (2, 8, 35.5, 43), (3, 8, 12.0, 47), (4, 8, 60.0, 48), (5, 8, 61.0, 55), (6, 8, 75.0, 59), (7, 8, 80.0, 63)])
    write_table(spark, str(tmp_path), "amount_events", rows)
    got = sorted((r.brand_id, r.amount, r.deadline_ms) for r in alerts.rising_amount_alert(spark, str(tmp_path)).collect())
    assert got == [(8, 75.0, at(58)), (8, 80.0, at(73))]


def test_ttl_counter_restarts_after_gap(spark, tmp_path):
    rows = amount_rows([(1, 1, 1.0, 0, 0), (2, 1, 1.0, 1, 10), (3, 1, 1.0, 2, 70), (4, 1, 1.0, 3, 131), (5, 1, 1.0, 4, 150),
                        (6, 2, 1.0, 5, 200), (7, 2, 1.0, 6, 260)])
    write_table(spark, str(tmp_path), "amount_events", rows)
    got = [r.cnt for r in alerts.ttl_counter(spark, str(tmp_path)).orderBy("event_offset").collect()]
    # 60 s exactly keeps counting (3rd row, 7th row); 61 s restarts (4th row).
    assert got == [1, 2, 3, 1, 2, 1, 2]


def test_word_count_has_no_empty_token(spark, tmp_path):
    lines = [("f1", ts(BASE_MS), 1, "pear,fig,plum,fig,"), ("f1", ts(BASE_MS), 2, "quince,pear")]
    write_table(spark, str(tmp_path), "raw_lines", lines)
    got = {r.word: r.cnt for r in feeds.word_count_file(spark, str(tmp_path)).collect()}
    assert got == {"pear": 2, "fig": 2, "plum": 1, "quince": 1}


def test_running_aggregates_table(spark, tmp_path):
    rows = [(i, 7, name, "1", amt, at(i), ts(at(i))) for i, name, amt in [(1, "a", 30.0), (2, "b", 50.0), (3, "c", 50.0), (4, "d", 10.0)]]
    write_table(spark, str(tmp_path), "amount_events", rows)
    base = str(tmp_path)
    maxby = [(r.brand_name, r.amount) for r in amounts.running_max_by(spark, base).orderBy("trigger_offset").collect()]
    assert maxby == [("a", 30.0), ("b", 50.0), ("b", 50.0), ("b", 50.0)]
    mins = [(r.brand_name, r.min_amount) for r in amounts.running_min_job(spark, base).orderBy("event_offset").collect()]
    assert mins == [("a", 30.0), ("a", 30.0), ("a", 30.0), ("a", 10.0)]
    red = [(r.brand_name, r.brand_status, r.total) for r in amounts.running_reduce(spark, base).orderBy("event_offset").collect()]
    assert red == [("a", "1", 30.0), ("a", "0", 80.0), ("a", "0", 130.0), ("a", "0", 140.0)]


def test_session_counts_and_changelog(spark, tmp_path):
    # Client log events made up for this test.
    events = [(71, "visit-a", "e05", 110), (93, "visit-b", "e11", 90), (71, "visit-a", "e05", 120), (93, "visit-b", "e04", 95),
              (71, "visit-a", "e05", 125)]
    rows = [(i + 1, ts(BASE_MS), f'{{"guid":{g},"sessionId":"{s}","eventId":"{e}","eventTime":{t}}}')
            for i, (g, s, e, t) in enumerate(events)]
    write_table(spark, str(tmp_path), "session_log", rows)
    counts = {(r.guid, r.session_id, r.event_id): r.cnt for r in sessions.session_event_counts(spark, str(tmp_path)).collect()}
    assert counts == {(71, "visit-a", "e05"): 3, (93, "visit-b", "e11"): 1, (93, "visit-b", "e04"): 1}
    log = [(r.recv_seq, r.op, r.cnt) for r in sessions.session_event_changelog(spark, str(tmp_path)).collect()]
    assert sorted(log) == [(1, "+I", 1), (2, "+I", 1), (3, "+U", 2), (3, "-U", 1), (4, "+I", 1), (5, "+U", 3), (5, "-U", 2)]


def test_changelog_columns(spark, tmp_path):
    rows = [(1, ts(BASE_MS), '{"guid":1,"sessionId":"s","eventId":"e","eventTime":1}')]
    write_table(spark, str(tmp_path), "session_log", rows)
    out = sessions.session_event_changelog(spark, str(tmp_path))
    assert out.columns == ["recv_seq", "op", "guid", "session_id", "event_id", "cnt"]
    assert out.where(F.col("op") == "+I").count() == 1


def test_reject_outputs_complete_the_accepted_rows(spark, odd):
    from tidewater.plans import topics
    from tidewater.sources.tables import read_table

    accepted = sessions.session_event_counts(spark, odd).agg(F.sum("cnt")).first()[0]
    rejected = sessions.session_rejects(spark, odd).count()
    assert accepted + rejected == read_table(spark, odd, "session_log").count()
    decoded = topics.behavior_topic_decode(spark, odd).count()
    bad = topics.behavior_rejects(spark, odd).count()
    positions = read_table(spark, odd, "behavior_topic").where(F.col("msg_value").isNotNull()).select(
        "topic_partition", "topic_offset").distinct().count()
    assert decoded + bad == positions
    assert feeds.feed_rejects(spark, odd).count() + feeds.brand_feed_append_load(spark, odd).count() == \
        read_table(spark, odd, "raw_lines").count()


def test_map_project_bonus_is_repeatable_and_in_range(spark, odd):
    first = {r.event_offset: (r.tagged_name, r.bonus) for r in amounts.map_project(spark, odd).collect()}
    again = {r.event_offset: (r.tagged_name, r.bonus) for r in amounts.map_project(spark, odd).collect()}
    assert first == again
    assert all(1 <= b <= 100 for _, b in first.values())
    assert len({b for _, b in first.values()}) == 100
    names = {r.event_offset: r.brand_name for r in
             spark.read.parquet(f"{odd}/amount_events.parquet").select("event_offset", "brand_name").collect()}
    for off, (tagged, _) in first.items():
        assert tagged == (None if names[off] is None else f"【{names[off]}】")


def test_approximate_distinct_users_within_error_budget(spark, sf01):
    from tidewater.functions.records import decode_session_log
    from tidewater.sources.tables import read_table

    d = decode_session_log(read_table(spark, sf01, "session_log")).where(
        ~F.col("corrupt") & F.col("guid").isNotNull() & F.col("event_time").isNotNull())
    day = F.timestamp_millis(F.floor(F.col("event_time") / 86_400_000).cast("bigint") * 86_400_000)
    exact = {(r.d, r.channel): r.n for r in
             d.groupBy(day.alias("d"), "channel").agg(F.count_distinct("guid").alias("n")).collect()}
    est = {(r.window_start, r.channel): r.users_est for r in sessions.window_distinct_users_approx(spark, sf01).collect()}
    assert set(est) == set(exact)
    errors = [(est[k] - exact[k]) / exact[k] for k in exact]
    assert max(abs(e) for e in errors) <= 0.15
    assert (sum(e * e for e in errors) / len(errors)) ** 0.5 <= 0.05
