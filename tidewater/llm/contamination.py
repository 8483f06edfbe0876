"""Benchmark passages in training documents, found with suffix arrays of the training text."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import ALPHANUMERIC, blocks, covered, owners, words


def suffix_array(h: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes in the order of their first ``depth`` words, by doubling ranks."""
    rank, done = np.unique(h, return_inverse=True)[1].astype(np.int64), 1
    while done < depth:
        step = min(done, depth - done)
        later = np.zeros_like(rank)
        later[:-step] = rank[step:] + 1
        rank = np.unique(rank * (len(h) + 1) + later, return_inverse=True)[1].astype(np.int64)
        done += step
    return np.argsort(rank, kind="stable")


def search(h: np.ndarray, order: np.ndarray, wanted: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Range of the suffix array whose suffixes begin with each wanted word sequence."""
    low, high = np.zeros(len(wanted), np.int64), np.full(len(wanted), len(order))

    def bound(depth, low, high, word, right):
        low, high = low.copy(), high.copy()
        while (open_ := low < high).any():
            middle = (low + high) // 2
            value = h[np.minimum(order[np.minimum(middle, len(order) - 1)] + depth, len(h) - 1)]
            up = open_ & ((value <= word) if right else (value < word))
            low, high = np.where(up, middle + 1, low), np.where(open_ & ~up, middle, high)
        return low

    for depth in range(wanted.shape[1]):
        live = np.flatnonzero((lengths > depth) & (low < high))
        args = depth, low[live], high[live], wanted[live, depth]
        low[live], high[live] = bound(*args, False), bound(*args, True)
    return low, high


def test_windows(items: pa.Table, width: int):
    """Distinct windows of the benchmark: their words, lengths, and the item ids of each."""
    w = words(items.column("text"), ALPHANUMERIC, lower=True)
    found: dict[bytes, set] = {}
    for name, a, b in zip(items.column("item_id").to_pylist(), w.offsets, w.offsets[1:]):
        for i in range(a, max(b - width, a) + 1 if b > a else a):
            found.setdefault(w.hashes[i : min(i + width, b)].tobytes(), set()).add(name)
    lengths = np.array([len(k) // 8 for k in found], np.int64)
    wanted = np.zeros((len(found), width), np.uint64)
    for row, key in zip(wanted, found):
        row[: len(key) // 8] = np.frombuffer(key, np.uint64)
    return wanted, lengths, [sorted(str(x) for x in names if x is not None) for names in found.values()]


def _hits(tests):
    def run(batches):
        wanted, lengths, names = tests.value
        for batch in blocks(batches, "text", 4 << 20):
            w = words(batch.column("text"), ALPHANUMERIC, lower=True)
            # A zero behind each text keeps matches inside it.
            place = np.arange(len(w.hashes)) + owners(w.offsets)
            h = np.zeros(len(w.hashes) + batch.num_rows, np.uint64)
            h[place] = w.hashes
            edges = w.offsets + np.arange(len(w.offsets))
            order = suffix_array(h, wanted.shape[1])
            low, high = search(h, order, wanted, lengths)
            count = np.maximum(high - low, 0)
            test = np.repeat(np.arange(len(count)), count)
            at = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
            hit = covered(at, lengths[test], len(h))
            items: dict[int, set] = {}
            for doc, t in set(zip((np.searchsorted(edges, at, "right") - 1).tolist(), test.tolist())):
                items.setdefault(doc, set()).update(names[t])
            masks, totals, lists = [], [], []
            for i, (before, had) in enumerate(zip(batch.column("_tw_mask").to_pylist(), batch.column("_tw_items").to_pylist())):
                mask = hit[edges[i] : edges[i + 1] - 1]
                if before:
                    mask = mask | np.unpackbits(np.frombuffer(before, np.uint8), count=len(mask)).astype(bool)
                totals.append(int(mask.sum()))
                masks.append(np.packbits(mask).tobytes() if totals[-1] else None)
                lists.append(sorted(items.get(i, set()).union(had)))
            new = {"n_words": pa.array(np.diff(w.offsets), pa.int64()), "n_hit": pa.array(totals, pa.int64()),
                   "_tw_mask": pa.array(masks, pa.binary()), "_tw_items": pa.array(lists, pa.list_(pa.string()))}
            yield pa.RecordBatch.from_arrays([new.get(c, batch.column(c)) for c in batch.schema.names], batch.schema.names)

    return run


def find_contamination(docs: DataFrame, benchmark: DataFrame, width: int = 13, block_bytes: int = 16 << 20) -> DataFrame:
    """Mark documents that hold passages of a benchmark.

    Windows are ``width`` consecutive words of an item; a shorter item is one window.  Every block of
    documents gets a suffix array, in which all windows are searched.  Adds to the columns of ``docs``:
    n_words, n_hit (words in any occurrence), items (ids of the items that occur, as sorted strings)
    and contaminated (a twentieth of the words or more are hit).  Null and empty texts have no words;
    an item without an id hits words but isn't listed.

    The benchmark is sent to the tasks in blocks of about ``block_bytes``; the documents pass
    through one search for each block, without a shuffle.
    """
    made = ["n_words", "n_hit", "_tw_mask", "_tw_items"]
    rows = docs.drop("items", "contaminated", *made).withColumns({
        "n_words": F.lit(0).cast("long"), "n_hit": F.lit(0).cast("long"), "_tw_mask": F.lit(None).cast("binary"),
        "_tw_items": F.array().cast("array<string>")})
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    size = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = 1 + size // block_bytes
    for k in range(n):
        items = benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n)) == k).select("item_id", "text").toArrow()
        tests = docs.sparkSession.sparkContext.broadcast(test_windows(items, width))
        rows = rows.mapInArrow(_hits(tests), schema)
    return (rows.withColumn("contaminated", (F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words")))
            .withColumnRenamed("_tw_items", "items").drop("_tw_mask"))
