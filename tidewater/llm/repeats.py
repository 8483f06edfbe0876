"""Removal of passages that an earlier document of the corpus holds already."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import NOT_SPACE, Words, blocks, covered, owners, text_bytes, windows, words

PACKET = pa.schema([("bucket", pa.int64()), ("part", pa.int64()), ("hashes", pa.binary()), ("ids", pa.binary()), ("places", pa.binary())])
REPLY = pa.schema([("part", pa.int64()), ("places", pa.binary())])
_LAST = 2**63 - 1  # stands for a null doc_id: after all others
_PACKETS = 16  # that leave a task together


def _pack(numbers: np.ndarray) -> bytes:
    """Ascending numbers as the bytes of their differences, most significant bytes together.

    The first byte tells how many bytes each difference takes."""
    steps = np.diff(numbers.astype(np.int64), prepend=0).astype(">i8").view(np.uint8).reshape(-1, 8).T
    steps = steps[min(int(steps.any(axis=1).argmax()), 7) :]
    return bytes([len(steps)]) + steps.tobytes()


def _unpack(data: pa.BinaryScalar) -> np.ndarray:
    data = np.frombuffer(data.as_buffer(), np.uint8)
    first, *others = data[1:].reshape(data[0], -1)
    steps = first.astype(np.int64)
    for more in others:
        steps <<= 8
        steps |= more
    return np.cumsum(steps, out=steps)


def _ordered(rows: pa.Table) -> pa.Table:
    """Documents of a part in the order that numbers their words."""
    return rows.take(pc.sort_indices(rows, [("_tw_id", "ascending"), ("text", "ascending")]))


def _packets(width: int, buckets: int):
    """Windows of one part of the documents, dealt to buckets by hash.

    Where a window stands in several documents of the part, only the first document has to ask
    whether an earlier one holds it; the others' places are known to be repeats (no hashes).
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).select(["_tw_part", "_tw_id", "text"])
        part, rows = rows.column("_tw_part")[0].as_py(), _ordered(rows)
        ids, rank = np.unique(rows.column("_tw_id").to_numpy(), return_inverse=True)
        h, ranks, places = _windows(rows, rank.astype(np.int32), width)
        repeated = _repeated(h, ranks)
        if repeated.any():
            yield pa.RecordBatch.from_pylist([{"bucket": part, "part": part, "places": _pack(places[repeated])}], PACKET)
        asked = np.flatnonzero(~repeated)
        bucket = (h[asked] % np.uint64(buckets)).astype(np.min_scalar_type(buckets))
        order = np.argsort(bucket, kind="stable")
        edges = np.r_[0, np.flatnonzero(np.diff(bucket[order])) + 1, len(order)] if len(order) else [0]
        for i in range(0, len(edges) - 1, _PACKETS):
            packets = []
            for a, b in zip(edges[i : i + _PACKETS], edges[i + 1 :]):
                own = asked[order[a:b]]
                packets.append((int(bucket[order[a]]), part, h[own].tobytes(), _pack(ids[ranks[own]]), _pack(places[own])))
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*packets), PACKET.types)], schema=PACKET)

    return run


def _windows(rows: pa.Table, rank: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each window of a part, the rank of its document and its place among the part's words."""
    found, n_words, n_docs = [(np.zeros(0, np.uint64), rank[:0], np.zeros(0, np.int32))], 0, 0
    for batch in blocks(rows.to_batches(), "text"):
        w = words(batch.column("text"), NOT_SPACE, lower=False)
        h, owner = windows(w.hashes, width), owners(w.offsets)
        at = np.flatnonzero(owner[: len(h)] == owner[len(owner) - len(h) :])
        found.append((h[at], rank[owner[at] + n_docs], (at + n_words).astype(np.int32)))
        n_words, n_docs = n_words + len(owner), n_docs + batch.num_rows
    return tuple(np.concatenate(c) for c in zip(*found))


def _repeated(h: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Which windows stand in a document with a smaller id too."""
    repeated = np.zeros(len(h), bool)
    if len(h):
        order = np.argsort(h)
        h = h[order]
        new = np.r_[0, np.flatnonzero(h[1:] != h[:-1]) + 1]
        del h
        ids = ids[order]
        repeated[order] = ids > np.repeat(np.minimum.reduceat(ids, new), np.diff(new, append=len(ids)))
    return repeated


def _replies(packets: pa.Table) -> pa.Table:
    """Places of one bucket's windows that stand in a document with a smaller id too, by part."""
    known = packets.filter(pc.is_null(packets["hashes"])).select(REPLY.names)
    asked = packets.filter(pc.is_valid(packets["hashes"]))
    if not asked.num_rows:
        return known
    h = [np.frombuffer(x.as_buffer(), np.uint64) for x in asked["hashes"]]
    repeated = _repeated(np.concatenate(h), np.concatenate([_unpack(x) for x in asked["ids"]]))
    repeated = np.split(repeated, np.cumsum([len(x) for x in h])[:-1])
    replies = [(part.as_py(), _pack(_unpack(places)[r])) for part, places, r in zip(asked["part"], asked["places"], repeated) if r.any()]
    return pa.concat_tables([known, pa.Table.from_pylist([dict(zip(REPLY.names, r)) for r in replies], REPLY)])


def _cut(width: int):
    """Take the repeated windows out of the texts of one part."""

    def run(rows: pa.Table, replies: pa.Table) -> pa.Table:
        found = [_unpack(x) for x in replies["places"]] if replies.num_rows else []
        starts = np.sort(np.concatenate([np.zeros(0, np.int64), *found]))
        done, n_words = [], 0
        for batch in blocks(_ordered(rows).to_batches(), "text"):
            w = words(batch.column("text"), NOT_SPACE, lower=False)
            own = starts[slice(*np.searchsorted(starts, [n_words, n_words + len(w.starts)]))] - n_words
            done.append(cut(batch, w, covered(own, width, len(w.starts))))
            n_words += len(w.starts)
        return pa.Table.from_batches(done)

    def cut(batch: pa.RecordBatch, w: Words, repeated: np.ndarray) -> pa.RecordBatch:
        data, bounds = text_bytes(batch.column("text"))
        raw, rows = data.tobytes(), []
        for i, (a, b) in enumerate(zip(w.offsets, w.offsets[1:])):
            text, gone = raw[bounds[i] : bounds[i + 1]], repeated[a:b]
            kept, removed = text.split(), int(gone.sum())
            if removed:
                kept = list(compress(kept, ~gone))
                edges = np.flatnonzero(np.diff(gone.astype(np.int8), prepend=1, append=1))
                begin = np.r_[w.starts[a:b], bounds[i + 1]]
                text = b"".join(raw[begin[s] : begin[e]] for s, e in zip(edges[::2], edges[1::2]))
            rows.append((int(b - a), removed, hashlib.sha256(b" ".join(kept)).hexdigest(), text.decode()))
        n, gone, digest, text = zip(*rows)
        text = pc.if_else(batch.column("text").is_null(), pa.scalar(None, pa.string()), pa.array(text, pa.string()))
        keep = [c for c in batch.schema.names if c not in ("_tw_part", "_tw_id", "text")]
        return pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in keep), text, pa.array(n, pa.int64()), pa.array(gone, pa.int64()), pa.array(digest)],
            [*keep, "text", "n_words", "n_removed", "kept_sha256"])

    return run


def remove_repeats(docs: DataFrame, width: int = 13, bucket_bytes: int = 8 << 20) -> DataFrame:
    """Cut every word that stands in a window of ``width`` words which also starts in a document
    with a smaller doc_id.

    Windows are judged on the input.  Returns the columns of ``docs`` with the text cut, and
    n_words, n_removed and kept_sha256 (of the kept words, joined by single spaces).  Null texts stay
    null and have no words; rows that repeat a doc_id never cut each other; a null doc_id comes
    after all others.

    The documents are dealt to parts of about ``bucket_bytes`` of text, and their windows by hash to as
    many buckets: a larger corpus has more of both, not larger ones, so the memory of a task stays the same.
    Each window crosses the network once, packed by part and bucket.  The texts cross once too.
    """
    docs = docs.drop("n_words", "n_removed", "kept_sha256")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(1 + size // bucket_bytes)
    # Search and cutting take the same columns, so that Spark deals the texts to parts once for both.
    rows = docs.withColumns({"_tw_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(_LAST)),
                             "_tw_part": F.pmod(F.xxhash64("doc_id", "text"), F.lit(buckets).cast("long"))}).groupBy("_tw_part")
    packets = rows.applyInArrow(_packets(width, buckets), "bucket long, part long, hashes binary, ids binary, places binary")
    replies = packets.groupBy("bucket").applyInArrow(_replies, "part long, places binary")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"]
    schema = ", ".join([*fields, "text string", "n_words long", "n_removed long", "kept_sha256 string"])
    return rows.cogroup(replies.groupBy("part")).applyInArrow(_cut(width), schema)
