"""File sources on small files the test writes: numbered lines, the folder watcher, JSON and CSV readers."""

import os

from tidewater.sources.files import FolderWatch, read_csv, read_json_lines, read_lines, tokens


def _write(path, text, mtime):
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    os.utime(path, (mtime, mtime))


def test_read_lines_numbers_lines(spark, tmp_path):
    # Made-up feed lines with padding, an empty line and full-width text.
    _write(tmp_path / "a.txt", "1000001,ACME ,123,1\n\n全角　名,x\n", 1_709_251_200)
    _write(tmp_path / "empty.txt", "", 1_709_251_200)
    got = sorted((os.path.basename(r.file_path), r.line_no, r.line) for r in read_lines(spark, str(tmp_path)).collect())
    assert got == [("a.txt", 1, "1000001,ACME ,123,1"), ("a.txt", 2, ""), ("a.txt", 3, "全角　名,x")]


def test_watch_rereads_changed_file_whole(spark, tmp_path):
    land = tmp_path / "land"
    land.mkdir()
    _write(land / "f1.csv", "1,a,p,1\n2,b,p,0\n", 1_709_251_200)
    watch = FolderWatch(spark, str(land), str(tmp_path / "state"))
    first = sorted((r.line_no, r.line) for r in watch.poll(1).collect())
    assert first == [(1, "1,a,p,1"), (2, "2,b,p,0")]
    assert watch.poll(2).count() == 0
    _write(land / "f1.csv", "1,a,p,1\n2,b,p,0\n3,c,p,1\n", 1_709_251_260)
    again = sorted((r.line_no, r.line) for r in watch.poll(3).collect())
    assert again == [(1, "1,a,p,1"), (2, "2,b,p,0"), (3, "3,c,p,1")]
    # Replaying poll 3 reads the same versions again.
    assert watch.poll(3).count() == 3
    # Files that arrive with an equal or an older time are read as well.
    _write(land / "f2.csv", "4,d,p,1\n", 1_709_251_260)
    _write(land / "f[3].csv", "5,e,p,1\n", 1_709_250_000)
    assert sorted(r.line for r in watch.poll(4).collect()) == ["4,d,p,1", "5,e,p,1"]
    assert watch.poll(5).count() == 0


def test_tokens_drop_trailing_empty(spark):
    df = spark.createDataFrame([(1, "a,b,c,"), (2, ",x,,y"), (3, "")], "id int, line string")
    got = sorted((r.id, r.pos, r.token) for r in tokens(df).collect())
    assert got == [(1, 0, "a"), (1, 1, "b"), (1, 2, "c"), (2, 0, ""), (2, 1, "x"), (2, 2, ""), (2, 3, "y")]


def test_json_lines_nested_and_corrupt(spark, tmp_path):
    path = tmp_path / "users.json"
    # Made-up user records; the second line is cut off on purpose.
    path.write_text('{"id": 1, "name": "Renka Lonova", "regTime": "2024-03-01 08:05:17.250", '
                    '"friends": [{"name": "Lo", "info": {"addr": "1 Road", "gender": "f"}}]}\n'
                    '{"id": 2, "name": "tr\n', encoding="utf-8")
    schema = ("id bigint, name string, regTime timestamp_ntz, "
              "friends array<struct<name:string,info:struct<addr:string,gender:string>>>")
    rows = {r.id: r for r in read_json_lines(spark, str(path), schema).collect()}
    assert rows[1].friends[0].info.addr == "1 Road" and rows[1].regTime.microsecond == 250_000
    assert rows[1]._corrupt is None
    assert any(r._corrupt is not None for k, r in rows.items() if k != 1)


def test_csv_options(spark, tmp_path):
    path = tmp_path / "p.csv"
    # Made-up rows: a comment line, a quoted field holding the separator, a null marker that breaks a number.
    path.write_text("# comment\n1|'a|b'|30\n2|n/a|x\n3|c|40\n", encoding="utf-8")
    df = read_csv(spark, str(path), "id int, name string, age int", sep="|", quote="'", comment="#", null_value="n/a")
    assert sorted(tuple(r) for r in df.collect()) == [(1, "a|b", 30), (3, "c", 40)]


def test_kv_entries_and_writer(spark, tmp_path):
    from tidewater.sinks.kv import latest_entries, write_entries

    rows = [("h", "1", "5.0", 1), ("h", "1", "7.5", 3), ("c", None, "2", 1), ("c", None, "3", 2)]
    df = spark.createDataFrame(rows, "kv_key string, field string, value string, o long")
    latest = sorted(tuple(r) for r in latest_entries(df, df.o).select("kv_key", "field", "value").collect())
    assert latest == [("c", None, "3"), ("h", "1", "7.5")]
    log = str(tmp_path / "sent.txt")

    class Client:  # a made-up client that records its calls in a file
        def __init__(self):
            self.f = open(log, "a", encoding="utf-8")

        def set(self, k, v):
            self.f.write(f"set {k} {v}\n")

        def hset(self, k, f, v):
            self.f.write(f"hset {k} {f} {v}\n")

        def close(self):
            self.f.close()

    write_entries(latest_entries(df, df.o).coalesce(1), Client)
    with open(log, encoding="utf-8") as f:
        assert sorted(f.read().splitlines()) == ["hset h 1 7.5", "set c 3"]


def test_wide_column_cells_round_trip(spark, tmp_path):
    from tidewater.sinks.wide_column import cells_from_rows, rows_from_cells, write_cells

    rows = spark.createDataFrame([("7", "a", None, 1), ("7", None, "p2", 2), ("8", "b", "p", 1)],
                                 "rowkey string, brand_name string, telephone string, v long")
    cells = cells_from_rows(rows, "rowkey", "cf", ["brand_name", "telephone"], rows.v)
    back = sorted(tuple(r) for r in rows_from_cells(cells, "cf", ["brand_name", "telephone"]).collect())
    assert back == [("7", "a", "p2"), ("8", "b", "p")]
    log = str(tmp_path / "puts.txt")

    class Client:  # a made-up client that records its calls in a file
        def __init__(self):
            self.f = open(log, "a", encoding="utf-8")

        def create_table_if_absent(self):
            self.f.write("create\n")

        def put(self, rowkey, family, qualifier, value):
            self.f.write(f"{rowkey} {family}:{qualifier} {value.decode('utf-8')}\n")

        def close(self):
            self.f.close()

    write_cells(cells.coalesce(1), Client)
    with open(log, encoding="utf-8") as f:
        lines = f.read().splitlines()
    assert sorted(x for x in lines if x != "create") == ["7 cf:brand_name a", "7 cf:telephone p2",
                                                          "8 cf:brand_name b", "8 cf:telephone p"]


def test_utc_format_ignores_session_zone_and_daylight_saving(spark):
    import datetime

    from pyspark.sql import functions as F

    from tidewater.functions.timefmt import utc_date, utc_format, utc_hour

    # 02:37 UTC on 2024-03-10 and 09:30 / 08:30 UTC on 2024-11-03 fall in a gap and an overlap of US time.
    instants = [datetime.datetime(2024, 3, 10, 2, 37, 21, 731000, tzinfo=datetime.timezone.utc),
                datetime.datetime(2024, 11, 3, 8, 30, 0, tzinfo=datetime.timezone.utc),
                datetime.datetime(2024, 11, 3, 9, 30, 0, 5000, tzinfo=datetime.timezone.utc)]
    df = spark.createDataFrame([(t,) for t in instants], "t timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = [tuple(r) for r in df.select(utc_format(F.col("t"), "yyyy-MM-dd HH:mm:ss.SSS"),
                                           utc_format(F.col("t"), "yyyyMMddHHmmss"),
                                           utc_format(F.col("t"), "yyyy-MM-dd--HH"),
                                           utc_date(F.col("t")).cast("string"), utc_hour(F.col("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [("2024-03-10 02:37:21.731", "20240310023721", "2024-03-10--02", "2024-03-10", 2),
                   ("2024-11-03 08:30:00.000", "20241103083000", "2024-11-03--08", "2024-11-03", 8),
                   ("2024-11-03 09:30:00.005", "20241103093000", "2024-11-03--09", "2024-11-03", 9)]


def test_keyed_store_replay_and_delete(spark, tmp_path):
    from pyspark.sql import functions as F

    from tidewater.sinks.store import KeyedStore

    store = KeyedStore(spark, str(tmp_path / "store"), ["k"], ["v"])
    assert not store.exists()
    first = spark.createDataFrame([(1, "a", 1, False), (2, "b", 1, False), (1, "a2", 2, False)],
                                  "k long, v string, o long, gone boolean")
    store.write(first, 1, order=F.col("o"))
    second = spark.createDataFrame([(2, None, 1, True), (3, "c", 1, False)], "k long, v string, o long, gone boolean")
    store.write(second, 2, order=F.col("o"), deleted=F.col("gone"))
    store.write(second, 2, order=F.col("o"), deleted=F.col("gone"))  # a replayed batch changes nothing
    assert sorted(tuple(r) for r in store.read().select("k", "v").collect()) == [(1, "a2"), (3, "c")]
    store.write(spark.createDataFrame([(2, "b3", 1, False)], "k long, v string, o long, gone boolean"), 3)
    assert sorted(tuple(r) for r in store.read().select("k", "v").collect()) == [(1, "a2"), (2, "b3"), (3, "c")]
