"""Web archives: an exact round trip through ZIP packages, wide directories and foreign records."""

import gzip
import hashlib
import zipfile

import pytest
from pyarrow import fs

from tidewater.llm import archives

SCHEMA = "page_id long, url string, html string, digest string, path string"


def test_pages_survive_the_round_trip(spark):
    big, other = "<p>é\r\n\r\n</p>" * 200, "x" * 1000  # made-up pages
    rows = [(1, "http://a/ b\r\nX: y", big), (7, "http://b", big), (3, None, big), (None, "http://c", big), (4, "u", "small"), (5, "u", "small"),
            (6, "u", None), (8, "u", ""), (9, "u", other), (9, "u", other), (-2, "u", other), (None, None, None), (10, "u", "y" * 3_000_000)]
    pages = spark.createDataFrame([(*r, "clash", "clash") for r in rows], SCHEMA).repartition(3)
    packages = archives.write_archives(pages, archive_bytes=500)
    assert packages.agg({"n_records": "sum"}).first()[0] == len(rows) and packages.count() > 3
    found = archives.read_archives(packages, range_bytes=300).collect()
    top = {big: 7, other: 9}
    wanted = []
    for page, url, html in rows:
        data = (html or "").encode()
        refers = top.get(html) if page != top.get(html) else None
        wanted.append((page, "revisit" if refers else "response", refers, len(data), hashlib.sha1(data).hexdigest(), None if refers else data))
    got = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload) or r.payload) for r in found]
    assert sorted(map(str, got)) == sorted(map(str, wanted))
    assert {r.url for r in found if r.page_id == 1} == {"http://a/%20b%0D%0AX:%20y"}
    assert all(r.intact for r in found if r.record_type == "response")
    assert archives.read_archives(archives.write_archives(pages.limit(0))).count() == 0


def foreign_record(text):
    """A made-up record as another program would write it."""
    head = f"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Length: {len(text)}\r\n\r\n"
    return gzip.compress((head + text + "\r\n\r\n").encode())


@pytest.mark.parametrize("wide", [False, True])
def test_packages_of_other_writers(spark, tmp_path, monkeypatch, wide):
    if wide:  # makes the writer use 64-bit fields for small files as well
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = str(tmp_path / "made.wacz")
    texts = [f"record {i} " + "z" * i for i in range(50)]
    data = b"".join(map(foreign_record, texts))
    with zipfile.ZipFile(path, "w") as package:
        package.comment = b"PK\5\6 is no end record here, though it looks like one"
        package.writestr("datapackage.json", "{}")
        package.writestr("archive/one.warc.gz", data)
    with fs.LocalFileSystem().open_input_file(path) as file:
        start, length, method = archives.package_members(file)["archive/one.warc.gz"]
        assert (file.read_at(length, start), method) == (data, 0)
        assert len(list(archives.gzip_members(file, start, length, step=100))) == 50
        with pytest.raises(ValueError, match="cut off"):
            list(archives.gzip_members(file, start, length - 20))
    found = archives.read_archives(spark.createDataFrame([(path,)], "path string")).collect()
    assert sorted(bytes(r.payload).decode() for r in found) == sorted(texts)
    assert {(r.record_type, r.page_id, r.intact) for r in found} == {("resource", None, True)}


def test_damaged_payloads_are_named(tmp_path):
    record = archives._record(1, "u", hashlib.sha1(b"page").digest(), 4, None, b"page", "2024-03-01T00:00:00Z")
    assert archives._parse(record, True)["intact"]
    assert not archives._parse(record.replace(b"\r\n\r\npage", b"\r\n\r\npagf"), True)["intact"]
    (tmp_path / "x.wacz").write_bytes(b"PK\5\6 too short")
    with fs.LocalFileSystem().open_input_file(str(tmp_path / "x.wacz")) as file, pytest.raises(ValueError, match="ZIP"):
        archives.package_members(file)
