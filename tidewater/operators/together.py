"""Items that the same members have in common, counted exactly in blocks of items."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _best(counts: np.ndarray, items: np.ndarray, others: np.ndarray, top: int) -> pa.Table:
    """Each item's ``top`` others by count, ties going to the smaller other; ``others`` are ascending."""
    top, width = min(top, len(others)), len(others)
    rank = counts * width + np.arange(width)[::-1]
    best = np.argpartition(-rank, top - 1, axis=1)[:, :top]
    row = np.repeat(np.arange(len(items)), top)
    n = counts[row, best.ravel()]
    found = {"item": items[row], "other": others[best.ravel()], "members": n}
    return pa.table({name: pa.array(values[n > 0], pa.int64()) for name, values in found.items()})


def _count(top: int):
    """Count the members that each item of one block shares with each item of another."""

    def run(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        a, b = (rows.column(c).combine_chunks() for c in ("items", "others"))
        (left, i), (right, j) = (np.unique(x.flatten().to_numpy(), return_inverse=True) for x in (a, b))
        counts, n = np.zeros((len(left), len(right)), np.int64), rows.column("n").to_numpy()
        ends = [np.r_[0, np.cumsum(x.value_lengths().to_numpy())] for x in (a, b)]
        one = (np.diff(ends[0]) == 1) & (np.diff(ends[1]) == 1)
        np.add.at(counts, (i[ends[0][:-1][one]], j[ends[1][:-1][one]]), n[one])
        for r in np.flatnonzero(~one):
            counts[np.ix_(i[ends[0][r] : ends[0][r + 1]], j[ends[1][r] : ends[1][r + 1]])] += n[r]
        counts[left[:, None] == right] = 0
        found = [_best(counts, left, right, top)]
        if key[0] != key[1]:
            found.append(_best(counts.T, right, left, top))
        return pa.concat_tables(found)

    return run


def top_companions(rows: DataFrame, member: str, item: str, top: int, block_items: int = 1024) -> DataFrame:
    """For every item, the ``top`` other items that most of its members also have.

    ``item`` is a number; a member who has an item several times counts once, and null members or items not
    at all.  Returns item, rank (from 1), other and members; ties go to the smaller other.

    Items are dealt to blocks.  A member sends one row for each pair of blocks, not for each pair of items,
    so one who has a hundred thousand items makes some thousand rows, spread over as many block pairs.
    Members with the same items in both blocks are added up before the shuffle, which keeps the pairs of
    popular items small.
    """
    rows = rows.select(F.col(member).alias("member"), F.col(item).cast("bigint").alias("item")).where("member is not null and item is not null")
    # Counted within the query, which then reads its input once for this and for the pairs.
    blocks = F.floor(rows.agg(F.approx_count_distinct("item")).scalar() / block_items) + 1
    block_of = lambda x: F.pmod(F.xxhash64(x), blocks).cast("int")
    held = rows.withColumn("block", block_of("item")).groupBy("member", "block").agg(F.array_sort(F.collect_set("item")).alias("items"))
    other = held.select("member", F.col("block").alias("other_block"), F.col("items").alias("others"))
    # The items tell their block, so it need not cross the network with them.
    shared = (held.join(other, "member").where("block < other_block or (block = other_block and size(items) > 1)")
              .groupBy("items", "others").agg(F.count("*").alias("n"))
              .withColumns({"block": block_of(F.col("items")[0]), "other_block": block_of(F.col("others")[0])}))
    found = shared.groupBy("block", "other_block").applyInArrow(_count(top), "item long, other long, members long")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("members"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= top).select("item", "rank", "other", "members")
