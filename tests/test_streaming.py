"""Streaming jobs resume from their checkpoint: a stop between inputs loses and repeats nothing."""

import datetime
import random

import pytest
from pyspark.sql import functions as F

from tests.tables import amount_rows, write_table
from tidewater.sinks.store import KeyedStore
from tidewater.streaming import jobs
from tidewater.streaming.stateful import stamp_watermark


def _amounts(n, seed):
    rnd = random.Random(seed)
    items = [(o, rnd.choice([1, 1, 1, 2, 3]), rnd.choice([None, 5.0, 7.5, -2.0]), o * 0.5) for o in range(1, n + 1)]
    rows = amount_rows(items)
    return rows + rows[::17]  # redelivered copies


def test_running_totals_resume(spark, tmp_path):
    src, work = tmp_path / "src", tmp_path / "work"
    rows = _amounts(400, 3)
    first, second = rows[:200], rows[200:]
    write_table(spark, str(src), "amount_events", first, "amount_events-0")
    store = KeyedStore(spark, str(work / "state"), ["brand_id"], ["cnt", "total"])

    def run():
        s = jobs.deduplicated(jobs.table_stream(spark, str(src), "amount_events", max_files=1), "event_offset")
        jobs.running_totals(s, str(work / "ckpt"), store)

    run()
    write_table(spark, str(src), "amount_events", second, "amount_events-1")
    run()
    run()
    got = sorted(tuple(r) for r in store.read().collect())
    whole = spark.createDataFrame(rows, "event_offset long, brand_id long, brand_name string, brand_status string, "
                                        "amount double, event_ms long, ingest_ts timestamp").dropDuplicates(["event_offset"])
    want = sorted(tuple(r) for r in whole.groupBy("brand_id").agg(F.count(F.lit(1)), F.sum("amount")).collect())
    assert got == want


def test_hourly_archive_restart(spark, tmp_path):
    src, work = tmp_path / "src", tmp_path / "work"
    rows = _amounts(300, 5)
    write_table(spark, str(src), "amount_events", rows[:100], "amount_events-0")
    jobs.hourly_archive(jobs.table_stream(spark, str(src), "amount_events", 1), str(work / "ckpt"), str(work / "out"))
    write_table(spark, str(src), "amount_events", rows[100:], "amount_events-1")
    jobs.hourly_archive(jobs.table_stream(spark, str(src), "amount_events", 1), str(work / "ckpt"), str(work / "out"))
    back = jobs.read_archive(spark, str(work / "out"), "amount_events")
    assert back.count() == len(rows)
    assert back.where(~F.col("bucket").rlike(r"^\d{4}-\d{2}-\d{2}--\d{2}$")).count() == 0


def test_count_to_kv_resume(spark, tmp_path):
    src, work = tmp_path / "src", tmp_path / "work"
    brand = [(i, f"n{i}", None, None, None, None, 1, i, None) for i in range(1, 31)]
    write_table(spark, str(src), "brand_info", [b[:8] + (datetime.datetime(2024, 3, 1),) for b in brand[:10]],
                "brand_info-0")
    store = KeyedStore(spark, str(work / "kv"), ["kv_key", "field"], ["value"])
    jobs.count_to_kv(jobs.table_stream(spark, str(src), "brand_info", 1), str(work / "ckpt"), store)
    write_table(spark, str(src), "brand_info", [b[:8] + (datetime.datetime(2024, 3, 1),) for b in brand[10:]],
                "brand_info-1")
    jobs.count_to_kv(jobs.table_stream(spark, str(src), "brand_info", 1), str(work / "ckpt"), store)
    got = sorted((r.kv_key, r.field, r.value) for r in store.read().collect())
    assert got == [("cnt_hset", "count", "30"), ("cnt_set", None, "30")]


def test_relay_and_rolling_text_keep_lines(spark, tmp_path):
    lines = ["", "a,b", "\tpadded ", "全角　空格,1000001", "x123,,", "tail"]
    rows = [("f", datetime.datetime(2024, 3, 1), i + 1, s) for i, s in enumerate(lines)]
    write_table(spark, str(tmp_path / "src"), "raw_lines", rows)
    stream = jobs.table_stream(spark, str(tmp_path / "src"), "raw_lines")
    jobs.rolling_text(stream, str(tmp_path / "ck1"), str(tmp_path / "text"), max_bytes=16)
    assert sorted(r.line for r in jobs.read_text_archive(spark, str(tmp_path / "text")).collect()) == sorted(lines)
    stream = jobs.table_stream(spark, str(tmp_path / "src"), "raw_lines")
    jobs.relay(stream, str(tmp_path / "ck2"), "line", topic_dir=str(tmp_path / "topic"))
    msgs = jobs.read_topic_dir(spark, str(tmp_path / "topic")).collect()
    assert sorted(r.value for r in msgs) == sorted(lines) and all(r.key is None for r in msgs)


def in_two_runs(spark, tmp_path, rows, keyed, state=None):
    """Write ``rows`` as several files; stamp them and run ``keyed`` over them, stopped once and started again.

    Returns what the stream wrote and, with ``state``, what it held in that state variable at the end."""
    work = tmp_path / "work"
    third = len(rows) // 3
    for i, part in enumerate([rows[:third], rows[third : 2 * third], rows[2 * third :]]):
        write_table(spark, str(tmp_path / "src" / f"part{i}"), "amount_events", part)
        if i == 0:
            continue  # the first run finds two files, the second one
        stream = jobs.deduplicated(jobs.table_stream(spark, str(tmp_path / "src"), "amount_events", max_files=1), "event_offset")
        stamped = stamp_watermark(stream.where("amount is not null") if state == "run" else stream,
                                  str(work / "stamped"), str(work / "ck1"), "event_offset", "event_ms")
        jobs.finish(keyed(stamped).writeStream.format("parquet").option("checkpointLocation", str(work / "ck2"))
                    .trigger(availableNow=True).start(str(work / "out")))
    return spark.read.parquet(str(work / "out")), str(work / "ck2"), spark.read.option("recursiveFileLookup", "true").parquet(str(work / "stamped"))


def by_text(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("name", ["trace", "random"])
def test_late_window_counts_stream_equals_batch(spark, tmp_path, name):
    from tests.test_golden import TRACE
    from tidewater.plans import amounts
    from tidewater.streaming.lateness import classified, open_windows, window_counts_stream

    rnd, drawn, t = random.Random(9), [], 100.0
    for off in range(1, 601):
        t += rnd.choice([0.1, 0.3, 0.7, 1.5])
        drawn.append((off, rnd.choice([1, 1, 2, 3, 4]), 1.0, t - rnd.choice([0, 0, 0, 0.5, 1, 2.5, 4, 6, 30])))
    rows = amount_rows(drawn if name == "random" else [(s, k, 1.0, tt) for s, k, tt in TRACE])
    write_table(spark, str(tmp_path / "whole"), "amount_events", rows)
    out, checkpoint, stamped = in_two_runs(spark, tmp_path, rows, lambda s: window_counts_stream(s, 10_000, 2_000, 3_000))
    got = out.unionByName(open_windows(spark, checkpoint)).drop("total")
    assert by_text(got.collect()) == by_text(amounts.late_window_counts(spark, str(tmp_path / "whole")).collect())
    late = classified(stamped, 10_000, 2_000, 3_000).where("kind = 'too_late'")
    assert sorted(r.event_offset for r in late.collect()) == sorted(
        r.event_offset for r in amounts.window_late_rows(spark, str(tmp_path / "whole")).collect())


def test_session_counts_stream_equals_batch(spark, tmp_path):
    from tidewater.plans import sessions

    rnd = random.Random(4)
    rows = []
    # Made-up client log payloads: valid, a quoted guid, and one cut off on purpose.
    for i in range(1, 301):
        g, s, e = rnd.randint(1, 5), rnd.choice(["s1", "S1 ", "s2"]), rnd.choice(["e01", "e02"])
        payload = rnd.choice([f'{{"guid":{g},"sessionId":"{s}","eventId":"{e}","eventTime":{i}}}',
                              f'{{"guid":"{g}","sessionId":"{s}","eventId":"{e}"}}', '{"guid":1,"sess'])
        rows.append((i, datetime.datetime(2024, 3, 1), payload))
    whole, src = tmp_path / "whole", tmp_path / "src"
    write_table(spark, str(whole), "session_log", rows)
    for i, (lo, hi) in enumerate([(0, 90), (90, 200), (200, 300)]):
        write_table(spark, str(src / f"p{i}"), "session_log", rows[lo:hi])
    store = KeyedStore(spark, str(tmp_path / "counts"), ["guid", "session_id", "event_id"], ["cnt"])
    jobs.session_counts_stream(jobs.table_stream(spark, str(src), "session_log", max_files=1), str(tmp_path / "ck"), store)
    got = sorted(tuple(r) for r in store.read().select("guid", "session_id", "event_id", "cnt").collect())
    want = sorted(tuple(r) for r in sessions.session_event_counts(spark, str(whole)).collect())
    assert got == want


def test_dedup_stream_keeps_one_row_per_offset(spark, tmp_path):
    rows = _amounts(2000, 8)
    order = [2, 0, 1]  # files come in no order of time, and copies of early rows in a later batch
    for i, part in enumerate(order):
        write_table(spark, str(tmp_path / "src" / f"p{i}"), "amount_events", rows[part * 700 : part * 700 + 700] + rows[-20:])
    stream = jobs.deduplicated(jobs.table_stream(spark, str(tmp_path / "src"), "amount_events", max_files=1), "event_offset")
    out = tmp_path / "out"
    jobs.finish(stream.writeStream.format("parquet").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True).start(str(out)))
    back = spark.read.parquet(str(out))
    assert sorted(r.event_offset for r in back.collect()) == list(range(1, 2001))
    assert back.columns == jobs.table_stream(spark, str(tmp_path / "src"), "amount_events").columns


def test_keyed_state_streams_equal_batch(spark, tmp_path):
    from tidewater.plans import alerts
    from tidewater.streaming.stateful import open_state, rising_alerts_stream, ttl_counts_stream

    rnd = random.Random(12)
    items, t, ingest = [], 100.0, 100.0
    for off in range(1, 801):
        t += rnd.choice([0.2, 0.5, 1.0, 4.0, 15.0])
        ingest += rnd.choice([0.1, 1.0, 30.0, 61.0])
        amount = rnd.choice([None, -3.0, 0.0] + [float(rnd.randint(1, 30)) for _ in range(6)])
        items.append((off, rnd.choice([1, 1, 1, 2, 3, 4]), amount, t - rnd.choice([0, 0, 0, 2, 20]), ingest))
    rows = amount_rows([*items, (801, 5, 7.0, t + 1, ingest)])  # the last run is open when the input ends
    rows += rows[::31]  # redelivered copies
    write_table(spark, str(tmp_path / "whole"), "amount_events", rows)

    out, checkpoint, _ = in_two_runs(spark, tmp_path / "alert", rows, lambda s: rising_alerts_stream(s, 10_000), "run")
    still_open = open_state(spark, checkpoint, "run").select("key.brand_id", "value.amount", "value.deadline")
    assert still_open.where("brand_id = 5").count() == 1
    assert by_text(out.union(still_open).collect()) == by_text(alerts.rising_amount_alert(spark, str(tmp_path / "whole")).collect())

    out, checkpoint, _ = in_two_runs(spark, tmp_path / "ttl", rows, lambda s: ttl_counts_stream(s, 60))
    assert by_text(out.collect()) == by_text(alerts.ttl_counter(spark, str(tmp_path / "whole")).collect())


def test_hourly_revenue_stream_equals_batch(spark, tmp_path):
    from tidewater.plans import amounts
    from tidewater.plans.amounts import WHITE_EDGES
    from tidewater.streaming.lateness import hourly_revenue_stream, named_revenue, open_windows

    rnd = random.Random(21)
    items, t = [], 0.0
    for off in range(1, 701):
        t += rnd.choice([5.0, 30.0, 120.0, 400.0])
        items.append((off, rnd.choice([1, 2, 3, 9]), rnd.choice([None, -10.0, 5.0, 12.5, 100.0]), t - rnd.choice([0, 0, 0, 60, 900, 3000])))
    rows, whole = amount_rows(items), str(tmp_path / "whole")
    write_table(spark, whole, "amount_events", rows)
    write_table(spark, whole, "brand_info", [(b, f" name{b}\t", None, None, None, None, 1, b, datetime.datetime(2024, 3, 1)) for b in (1, 2, 3)])
    out, checkpoint, _ = in_two_runs(spark, tmp_path, rows, hourly_revenue_stream)
    names = spark.read.parquet(f"{whole}/brand_info.parquet").select("brand_id", F.regexp_replace("brand_name", WHITE_EDGES, "").alias("brand_name"))
    got = named_revenue(out.unionByName(open_windows(spark, checkpoint)), names).collect()
    assert by_text(got) == by_text(amounts.brand_hourly_revenue(spark, whole).collect())


def test_change_feed_and_profiles_upsert_streams_equal_batch(spark, odd, tmp_path):
    from tidewater.functions.records import decode_user_topic
    from tidewater.plans import brands, topics
    from tidewater.plans.brands import MIRROR_COLUMNS
    from tidewater.sources.tables import read_table

    # Split the odd tables' change feed and user topic into three files each, in log order.
    for name, order in [("brand_changes", "change_seq"), ("user_topic", "topic_offset")]:
        rows = read_table(spark, odd, name).orderBy(order).collect()
        third = len(rows) // 3
        for i, (lo, hi) in enumerate([(0, third), (third, 2 * third), (2 * third, len(rows))]):
            write_table(spark, str(tmp_path / name / f"p{i}"), name, [tuple(r) for r in rows[lo:hi]])

    mirror = KeyedStore(spark, str(tmp_path / "mirror"), ["brand_id"], MIRROR_COLUMNS)
    mirror.write(read_table(spark, odd, "brand_info"), 0)
    feed = jobs.table_stream(spark, str(tmp_path / "brand_changes"), "brand_changes", max_files=1)
    feed = feed.where(F.col("op") != "-U").withColumn("gone", F.col("op") == "-D")
    jobs.upsert_latest(feed, str(tmp_path / "ck1"), mirror, ["brand_id"], ["change_seq"], MIRROR_COLUMNS, "gone")
    got = sorted(tuple(r) for r in mirror.read().select("brand_id", *MIRROR_COLUMNS).collect())
    want = sorted(tuple(r) for r in brands.brand_cdc_mirror(spark, odd).collect())
    assert got == want

    profiles = KeyedStore(spark, str(tmp_path / "profiles"), ["id"], ["name", "nick", "age", "gender", "reg_time"])
    users = decode_user_topic(jobs.table_stream(spark, str(tmp_path / "user_topic"), "user_topic", max_files=1))
    users = users.where(~F.col("corrupt") & F.col("id").isNotNull())
    jobs.upsert_latest(users, str(tmp_path / "ck2"), profiles, ["id"], ["msg_ts", "topic_partition", "topic_offset"],
                       ["name", "nick", "age", "gender", "reg_time"])
    got = sorted(tuple(r) for r in profiles.read().select("id", "name", "nick", "age", "gender", "reg_time").collect())
    want = sorted(tuple(r) for r in topics.user_latest_profile(spark, odd).collect())
    assert got == want


def test_session_changelog_with_spark_state_equals_batch(spark, odd, tmp_path):
    from tidewater.functions.records import countable_sessions
    from tidewater.plans import sessions
    from tidewater.sources.tables import read_table
    from tidewater.streaming.stateful import count_changelog_with_state

    rows = read_table(spark, odd, "session_log").orderBy("recv_seq").collect()
    third = len(rows) // 3
    for i, (lo, hi) in enumerate([(0, third), (third, 2 * third), (2 * third, len(rows))]):
        write_table(spark, str(tmp_path / "src" / f"p{i}"), "session_log", [tuple(r) for r in rows[lo:hi]])
    stream = countable_sessions(jobs.table_stream(spark, str(tmp_path / "src"), "session_log", max_files=1))
    out = tmp_path / "out"
    q = (count_changelog_with_state(stream, ["guid", "session_id", "event_id"]).writeStream.format("parquet")
         .outputMode("append").option("checkpointLocation", str(tmp_path / "ck")).trigger(availableNow=True)
         .start(str(out)))
    jobs.finish(q)
    got = sorted(tuple(r) for r in spark.read.parquet(str(out)).collect())
    want = sorted(tuple(r) for r in sessions.session_event_changelog(spark, odd).collect())
    assert got == want
