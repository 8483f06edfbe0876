"""Token sequences of a fixed length, packed with minimum bin slack."""

from __future__ import annotations

import json
import os
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.sharding import numbered
from tidewater.llm.words import blocks
from tidewater.session import new_work_dir

PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


# How byte-level BPE cuts texts into words before it merges: contractions, letters, numbers, other signs, white space.
WORDS = r"""'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"""


def _bytes_by_character() -> dict[str, int]:
    """Vocabulary files write printable bytes as themselves, and the others as the characters from 256 on."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or 174 <= b]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@lru_cache(1)
def text_encoder(path: str):
    """A function from a text to its token ids, as an array of unsigned 32-bit numbers.

    ``path`` is a vocabulary file of the tokenizers library.  Where its ids follow the order of the merges,
    as in plain byte-level BPE, tiktoken finds the same ids in a fifth of the time.
    """
    with open(path, encoding="utf-8") as file:
        kind = json.load(file)
    split, model = kind["pre_tokenizer"] or {}, kind["model"]
    plain = (split.get("type") == "ByteLevel" and split.get("use_regex", True) and not split.get("add_prefix_space")
             and model["type"] == "BPE" and not kind["normalizer"])
    if plain:
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        plain = all(model["vocab"][a + b] == 256 + i for i, (a, b) in enumerate(pairs))
    if plain:
        import tiktoken

        added = {t["content"]: t["id"] for t in kind["added_tokens"]}
        of = _bytes_by_character()
        ranks = {bytes(of[c] for c in token): i for token, i in model["vocab"].items() if token not in added}
        encoding = tiktoken.Encoding(path, pat_str=WORDS, mergeable_ranks=ranks, special_tokens=added)
        return lambda text: encoding.encode_to_numpy(text, allowed_special="all")
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    return lambda text: np.array(tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)


def _pieces(tokenizer: str, end_id: int, most: int):
    def run(batches):
        encode = text_encoder(tokenizer)
        for batch in blocks(batches, "text", 1 << 20):
            rows = []
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
                ids = np.append(encode(text or ""), end_id).astype("<u4")
                n = len(ids)
                cuts = [0, *range(n % most or most, n, most), n]
                rows += [(doc, i, a, b - a, zlib.crc32(ids[a:b].tobytes())) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
            types = pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def fullest(counts: list[int], room: int) -> list[int]:
    """The available lengths whose sum comes closest to ``room`` from below.

    Bit ``n`` of ``reach`` says whether a sum ``n`` is possible; the bitsets before each step lead
    back to the lengths of the best sum.
    """
    reach, within, steps = 1, (1 << room + 1) - 1, []
    for length in range(room, 0, -1):
        for _ in range(min(counts[length], room // length)):
            more = reach | reach << length & within
            if more == reach or reach >> room:
                break
            steps.append((length, reach))
            reach = more
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        if not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Bins as (number of equal bins, lengths in each).

    Each bin takes the longest piece left and the fullest combination beside it; the same
    combination is used as often as the counts allow, so the work depends on the number of
    different lengths only.
    """
    left = [counts.get(n, 0) for n in range(capacity + 1)]
    bins = []
    for longest in range(capacity, 0, -1):
        while left[longest]:
            left[longest] -= 1
            chosen = [longest, *fullest(left, capacity - longest)]
            left[longest] += 1
            times = min(left[n] // chosen.count(n) for n in set(chosen))
            for n in chosen:
                left[n] -= times
            bins.append((times, chosen))
    return bins


def _places(bins: list[tuple[int, list[int]]]):
    """Give the pieces of each length, by their number, to the bins' slots for that length."""
    used, slots, sequence = {}, [], 0
    for times, lengths in bins:
        offset = 0
        for n in lengths:
            slots.append((n << 44 | used.get(n, 0), sequence, offset))
            used[n] = used.get(n, 0) + times
            offset += n
        sequence += times
    keys, firsts, offsets = np.array(sorted(slots), np.int64).reshape(-1, 3).T

    def run(batches):
        for batch in batches:
            key = batch.column("length").to_numpy() << 44 | batch.column("rank").to_numpy()
            slot = np.searchsorted(keys, key, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(firsts[slot] + key - keys[slot]), pa.array(offsets[slot])],
                [*batch.schema.names[:-1], "sequence_id", "offset"])

    return run


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2, part_rows: int = 5_000) -> DataFrame:
    """Pack tokenized documents into as few sequences of at most ``capacity`` tokens as possible.

    A document is its token ids and ``end_id``; a null text is empty.  Only longer documents are
    cut, their first piece being the shorter one.  Returns doc_id, piece, start, length, ids_crc32,
    sequence_id and offset, one row per piece; repeated rows are packed each.

    The pieces are written once under the shared work folder.  Only the number of pieces of each
    length reaches the driver, at most ``capacity`` rows; ``tokenizer`` is a file that all nodes have.
    """
    path = new_work_dir(docs.sparkSession, "pieces") + "/table"
    docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_pieces(tokenizer, end_id, capacity), PIECE).write.parquet(path)
    pieces = docs.sparkSession.read.schema(PIECE).parquet(path)
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    parts = 1 + sum(counts.values()) // part_rows
    ranked = numbered(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "rank", parts)
    return ranked.select(*pieces.columns, "rank").mapInArrow(_places(plan_bins(counts, capacity)), PIECE + ", sequence_id long, offset long")
