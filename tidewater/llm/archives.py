"""Web archives: WARC records in ZIP packages, written per task and read back by byte ranges.

A package holds two stored (uncompressed) members: ``archive/data.warc.gz``, where every record is a gzip
member of its own, and ``indexes/index.cdx``, one line per record with its place.  As nothing around the
records is compressed, a reader finds them from the ZIP's directory and fetches only the bytes it needs.
"""

from __future__ import annotations

import base64
import datetime
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import blocks
from tidewater.session import new_work_dir

ARCHIVES = "path string, bytes long, n_records long"
RANGES = "path string, start long, length long"
RECORDS = ("page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, "
           "intact boolean, payload binary")
_WARC, _INDEX = "archive/data.warc.gz", "indexes/index.cdx"
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_STEP = 1 << 16


def _locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path (local, HDFS or an object store) and the path in it."""
    if path.startswith("file:"):
        path = "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", path))


def _headers(first: str, fields: dict) -> bytes:
    lines = [first, *(f"{k}: {v}" for k, v in fields.items())]
    return "\r\n".join([*lines, "", ""]).encode()


def _record(page_id, url: str, digest: bytes, size: int, refers_to, payload: bytes, date: str) -> bytes:
    """One WARC record: the page as a response, or a revisit that names the page with the same payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    http = _headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": size})
    block = http if refers_to is not None else http + payload
    fields = {"WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": name(page_id),
              "WARC-Target-URI": url, "WARC-Date": date, "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode()}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": name(refers_to), "WARC-Profile": _PROFILE}
    fields |= {"Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    return _headers("WARC/1.1", fields) + block + b"\r\n\r\n"


def _write(folder: str, most: int, date: str):
    """Write the rows of a task as packages of about ``most`` bytes; a repeated task writes new files."""

    def packages(rows):
        system, root = _locate(folder)
        system.create_dir(root, recursive=True)
        row = next(rows, None)
        while row:
            name, index, size = f"{uuid.uuid4().hex}.wacz", [], 0
            with system.open_output_stream(f"{root}/{name}") as out, zipfile.ZipFile(out, "w") as package:
                with package.open(_WARC, "w", force_zip64=True) as member:
                    while row and size < most:
                        data = gzip.compress(_record(*row, date), 6, mtime=0)
                        member.write(data)
                        entry = {"offset": size, "length": len(data), "filename": _WARC.split("/")[1]}
                        index.append(f"{row[1] or '-'} {re.sub('[^0-9]', '', date)} {json.dumps(entry)}\n")
                        size += len(data)
                        row = next(rows, None)
                package.writestr(_INDEX, "".join(sorted(index)))
            yield f"{folder}/{name}", size, len(index)

    def run(batches):
        def rows():
            for batch in blocks(batches, "html"):
                for page_id, url, html, digest, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    payload = (html or "").encode()
                    url = re.sub(r"[\s\x00-\x20\x7f]", lambda m: "".join(f"%{b:02X}" for b in m[0].encode()), url or "")
                    yield page_id, url, bytes.fromhex(digest), len(payload), refers_to, payload

        for path, size, n in packages(rows()):
            yield pa.RecordBatch.from_pylist([{"path": path, "bytes": size, "n_records": n}])

    return run


def write_archives(pages: DataFrame, least_bytes: int = 1000, archive_bytes: int = 256 << 20, salts: int = 256) -> DataFrame:
    """Write pages (page_id, url, html) as WARC records into ZIP packages under the shared work folder.

    Of pages with the same payload of at least ``least_bytes``, the one with the largest page_id is kept
    as response; the others become revisits that refer to it.  A null html is an empty payload; a null url
    is empty; white space in a url is percent-encoded.  Pages without an id refer to others, never the
    reverse; rows that repeat the largest id are all responses.

    Returns the packages: path, bytes of records, n_records.  Each task writes its own files; only those
    of tasks that ended well are listed, so lost executors leave no half-written package in the list.
    """
    path = new_work_dir(pages.sparkSession, "archives")
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select(F.col("page_id").cast("long"), "url", "html", F.sha1(payload).alias("digest"), F.length(payload).alias("size"),
                        F.pmod(F.xxhash64("page_id", "url"), F.lit(salts)).alias("salt"))
    # A payload with very many pages is counted in parts, and its pages are told of the kept one in the same parts.
    copies = (rows.where(F.col("size") >= least_bytes).groupBy("digest", "salt").agg(F.max("page_id").alias("top"), F.count("*").alias("n"))
              .groupBy("digest").agg(F.max("top").alias("top"), F.sum("n").alias("n"), F.collect_list("salt").alias("salts"))
              .where("n > 1 and top is not null").select("digest", "top", F.explode("salts").alias("salt")))
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("top")), F.col("top"))
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    (rows.join(copies, ["digest", "salt"], "left").select("page_id", "url", "html", "digest", refers_to.alias("refers_to"))
     .mapInArrow(_write(f"{path}/packages", archive_bytes, date), ARCHIVES).write.parquet(f"{path}/list"))
    return pages.sparkSession.read.schema(ARCHIVES).parquet(f"{path}/list")


def package_members(file: pa.NativeFile) -> dict[str, tuple[int, int, int]]:
    """Members of a ZIP file, from its central directory: where the data starts, its length, its compression method."""
    size = file.size()
    tail_start = max(0, size - (1 << 16) - 42)
    tail = file.read_at(size - tail_start, tail_start)
    end = tail.rfind(b"PK\5\6")
    while end >= 0 and end + 22 + int.from_bytes(tail[end + 20 : end + 22], "little") != len(tail):
        end = tail.rfind(b"PK\5\6", 0, end)  # these bytes stood in the comment
    if end < 0:
        raise ValueError("not a whole ZIP file: it has no end record")
    length, start = struct.unpack_from("<2L", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\6\7":  # ZIP64: wider numbers in a record of their own
        place = struct.unpack_from("<Q", tail, end - 12)[0]
        length, start = struct.unpack_from("<2Q", file.read_at(56, place), 40)
    directory, at, members = file.read_at(length, start), 0, {}
    while directory[at : at + 4] == b"PK\1\2":
        method, = struct.unpack_from("<H", directory, at + 10)
        packed, plain, name_size, extra_size, comment_size = struct.unpack_from("<2L3H", directory, at + 20)
        offset, = struct.unpack_from("<L", directory, at + 42)
        name = directory[at + 46 : at + 46 + name_size].decode()
        extra = directory[at + 46 + name_size : at + 46 + name_size + extra_size]
        while len(extra) >= 4:
            kind, n = struct.unpack_from("<2H", extra)
            if kind == 1:  # holds, in this order, those numbers that did not fit
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, 4))
                plain, packed, offset = (next(wide) if v == 0xFFFFFFFF else v for v in (plain, packed, offset))
            extra = extra[4 + n :]
        local = struct.unpack("<2H", file.read_at(4, offset + 26))
        members[name] = offset + 30 + sum(local), packed, method
        at += 46 + name_size + extra_size + comment_size
    return members


def _ranges(most: int):
    """Byte ranges of about ``most`` bytes that hold whole records; an archive without an index is one range."""

    def run(batches):
        for path in (p for batch in batches for p in batch.column("path").to_pylist()):
            system, name = _locate(path)
            with system.open_input_file(name) as file:
                members = package_members(file)
                places = {}
                for member, (start, length, method) in members.items():
                    if member.startswith("indexes/") and length:
                        data = file.read_at(length, start)
                        data = zlib.decompress(data, -15) if method else data
                        for line in (gzip.decompress(data) if data[:2] == b"\x1f\x8b" else data).splitlines():
                            entry = json.loads(line[line.index(b"{") :])
                            places.setdefault("archive/" + entry["filename"], []).append((int(entry["offset"]), int(entry["length"])))
                rows = []
                for member, (start, length, method) in members.items():
                    if not member.startswith("archive/") or not length:
                        continue
                    if method:
                        raise ValueError(f"{path}: {member} is compressed as a whole, so no part of it can be read alone")
                    joined = []
                    for offset, n in sorted(places.get(member, [(0, length)])):
                        if joined and sum(joined[-1]) == offset and joined[-1][1] < most:
                            joined[-1] = joined[-1][0], joined[-1][1] + n
                        else:
                            joined.append((offset, n))
                    rows += [{"path": path, "start": start + offset, "length": n} for offset, n in joined]
            yield pa.RecordBatch.from_pylist(rows, pa.schema([("path", pa.string()), ("start", pa.int64()), ("length", pa.int64())]))

    return run


def gzip_members(file: pa.NativeFile, start: int, length: int, step: int = 8 << 20):
    """Each gzip member of a byte range, unpacked; at most ``step`` bytes are fetched at a time."""
    unpack, parts = zlib.decompressobj(31), []
    for a in range(start, start + length, step):
        fetched = memoryview(file.read_at(min(step, start + length - a), a))
        for b in range(0, len(fetched), _STEP):
            data = fetched[b : b + _STEP]
            while data:
                parts.append(unpack.decompress(data))
                data = unpack.unused_data
                if unpack.eof:
                    yield b"".join(parts)
                    unpack, parts = zlib.decompressobj(31), []
    if parts:
        raise ValueError("the last record is cut off")


def _parse(record: bytes, with_payload: bool) -> dict:
    head, _, block = record.partition(b"\r\n\r\n")
    fields = dict(re.findall(r"([^\s:]+):[ \t]*(.*)", head.decode()))
    fields = {name.lower(): value.strip() for name, value in fields.items()}
    block = block[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n") if block.startswith(b"HTTP/") else (b"", b"", block)
    page = lambda name: int(m[1]) if (m := re.match(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    stated = re.fullmatch("sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", ""))
    stated = stated and base64.b32decode(stated[1]).hex()
    length = re.search(rb"(?i)\ncontent-length:\s*(\d+)", http)
    length = length and int(length[1])
    found = {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
             "refers_to": page("warc-refers-to")}
    if fields["warc-type"] == "revisit":
        return found | {"payload_bytes": length, "payload_digest": stated}
    digest = hashlib.sha1(payload).hexdigest()
    return found | {"payload_bytes": len(payload), "payload_digest": digest, "payload": payload if with_payload else None,
                    "intact": length in (None, len(payload)) and stated in (None, digest)}


def _read(with_payload: bool, most: int = 8 << 20):
    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("intact", pa.bool_()), ("payload", pa.binary())])

    def run(batches):
        for path, start, length in (r for batch in batches for r in zip(*(c.to_pylist() for c in batch.columns))):
            system, name = _locate(path)
            rows, size = [], 0
            with system.open_input_file(name) as file:
                for record in gzip_members(file, start, length):
                    rows.append(_parse(record, with_payload))
                    size += len(record)
                    if size >= most:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            yield pa.RecordBatch.from_pylist(rows, schema)

    return run


def read_archives(archives: DataFrame, with_payload: bool = True, range_bytes: int = 8 << 20) -> DataFrame:
    """Read every record of the packages whose ``path`` is given, by byte ranges that spread over all tasks.

    Returns page_id, url, record_type (response or revisit), refers_to, payload_bytes, payload_digest
    (SHA-1 in hex), intact (whether a response's payload has the length and digest of its headers) and
    payload (null for revisits, or if not wanted).  A revisit carries length and digest of the payload
    that it refers to.  Packages may have wide (ZIP64) directories, may lack an index, and may hold records of
    other writers, whose page_id is null.
    """
    archives = archives.select("path")
    spread = lambda rows: rows.repartition(4 * rows.sparkSession.sparkContext.defaultParallelism)
    ranges = spread(archives).mapInArrow(_ranges(range_bytes), RANGES)
    return spread(ranges).mapInArrow(_read(with_payload), RECORDS)
