"""Exact Jaccard similarity join of documents by word n-grams, as groups of linked documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.words import NOT_SPACE, blocks, mix, windows, words
from tidewater.session import free_shuffle_files, new_work_dir

SET = "doc_id long, _tw_text long, n long, digest long, prefix array<long>, bins binary"
LEAST_BINS = 128
COUNT_BINS, COUNT_PARTS = 1 << 20, 64


def shingles(column: pa.Array | pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """(text, shingle hash) pairs without repeats, by text; a shorter text is one shingle."""
    w = words(column, NOT_SPACE, lower=True)
    h, count = windows(w.hashes, width), np.diff(w.offsets)
    starts = np.maximum(count - width + 1, 0)
    text = np.repeat(np.arange(len(count)), starts)
    at = np.arange(len(text)) - np.repeat(np.cumsum(starts) - starts, starts) + np.repeat(w.offsets[:-1], starts)
    short = np.flatnonzero((count > 0) & (count < width))
    whole = [windows(w.hashes[w.offsets[i] : w.offsets[i + 1]], int(count[i]))[0] for i in short]
    text, h = np.r_[text, short], np.r_[h[at], np.array(whole, np.uint64)]
    order = np.lexsort((h, text))
    text, h = text[order], h[order]
    new = np.ones(len(h), bool)
    new[1:] = (h[1:] != h[:-1]) | (text[1:] != text[:-1])
    return text[new], h[new]


def _sets(width: int, percent: int, common):
    """Size, digest and prefix of each document's set; similar sets share a shingle of their prefixes."""

    def run(batches):
        for batch in blocks(batches, "text"):
            text, h = shingles(batch.column("text"), width)
            rank = common.value[(h % np.uint64(COUNT_BINS)).astype(np.int64)]
            order = np.lexsort((h, rank, text))
            n = np.bincount(text, minlength=batch.num_rows)
            edges = np.r_[0, np.cumsum(n)]
            digest = np.diff(np.r_[np.uint64(0), np.cumsum(mix(h + np.uint64(1)), dtype=np.uint64)][edges])
            size = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            ordered = h[order].view(np.int64)
            prefix = [ordered[a : a + k] for a, k in zip(edges, size)]
            # Enough bins for about eight shingles in each, always the least number times a power of two.
            size = LEAST_BINS << np.ceil(np.log2(np.maximum(n / (8 * LEAST_BINS), 1))).astype(np.int64)
            ends = np.cumsum(size)
            bins = np.bincount((ends - size)[text] + (h % size.astype(np.uint64)[text]).astype(np.int64), minlength=size.sum()).astype(np.uint16)
            bins = [bins[a:b].tobytes() for a, b in zip(ends - size, ends)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("_tw_text"), pa.array(n, pa.int64()), pa.array(digest.view(np.int64)),
                 pa.array(prefix, pa.list_(pa.int64())), pa.array(bins, pa.binary())], ["doc_id", "_tw_text", "n", "digest", "prefix", "bins"])

    return run


def shingle_counts(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the shingles of each hash bin, over all documents.

    The rare shingles' counts stay exact too: against them, one that a few dozen documents share stands out."""

    def count(batches):
        counts = np.zeros(COUNT_BINS, np.int64)
        for batch in blocks(batches, "text"):
            h = shingles(batch.column("text"), width)[1]
            counts += np.bincount((h % np.uint64(COUNT_BINS)).astype(np.int64), minlength=COUNT_BINS)
        rows = [(i, part.tobytes()) for i, part in enumerate(np.split(counts, COUNT_PARTS)) if part.any()]
        yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.binary()))], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, part = np.zeros(COUNT_BINS // COUNT_PARTS, np.int64), None
        for batch in batches:
            part = batch.column("part")[:1]
            for counts in batch.column("counts"):
                total += np.frombuffer(counts.as_buffer(), np.int64)
        yield pa.RecordBatch.from_arrays([part, pa.array([total.tobytes()], pa.binary())], ["part", "counts"])

    schema = "part long, counts binary"
    found = docs.select("text").mapInArrow(count, schema).groupBy("part").applyInArrow(add, schema).toArrow()
    counts = np.zeros((COUNT_PARTS, COUNT_BINS // COUNT_PARTS), np.int64)
    for part, row in zip(found.column("part").to_pylist(), found.column("counts").to_pylist()):
        counts[part] = np.frombuffer(row, np.int64)
    return counts.ravel()


def most_shared(a: bytes, b: bytes) -> tuple[int, int]:
    """An upper bound of the shingles that two sets share, and the sum of their sizes.

    The sets are given as counts of shingles by hash, 16 bits each; they share no more than the smaller count
    of each bin.  The longer list of counts is first folded to the length of the shorter."""
    a, b = sorted((np.frombuffer(x, np.uint16) for x in (a, b)), key=len)
    b = b.reshape(-1, len(a)).sum(0)
    return int(np.minimum(a, b).sum()), int(a.sum() + b.sum())


def _may_be_similar(percent: int):
    """Drop pairs whose sets can't have enough shingles in common."""

    def run(batches):
        for batch in batches:
            bounds = (most_shared(a, b) for a, b in zip(*(batch.column(c).to_pylist() for c in ("bins_a", "bins_b"))))
            yield batch.select(["a", "b"]).filter(pa.array([(100 + percent) * most >= percent * both for most, both in bounds], pa.bool_()))

    return run


def _similar(width: int, percent: int):
    def run(batches):
        for whole in batches:
            for batch in blocks([whole], "text_a"):
                keys = []
                for side in ("text_a", "text_b"):
                    pair, h = shingles(batch.column(side), width)
                    keys.append((mix(h + pair.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)), pair))
                (a, pair_a), (b, pair_b) = keys
                _, both, _ = np.intersect1d(a, b, assume_unique=True, return_indices=True)
                n = batch.num_rows
                shared = np.bincount(pair_a[both], minlength=n)
                union = np.bincount(pair_a, minlength=n) + np.bincount(pair_b, minlength=n) - shared
                yield batch.select(["a", "b"]).filter(pa.array(100 * shared >= percent * union))

    return run


def components(spark: SparkSession, edges: DataFrame, path: str) -> DataFrame:
    """(node, root): the smallest node reachable from each node of ``edges`` (a, b).

    Alternates between tying each node's larger neighbours, and then its smaller ones, to its smallest
    neighbour, until every node is tied to one root alone.  Every step is a table under ``path``.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    step = 0
    while True:
        edges.write.parquet(f"{path}/{step}")
        edges = spark.read.schema("a long, b long").parquet(f"{path}/{step}")
        ends = edges.select(F.explode(F.array(F.struct(F.col("a").alias("node"), F.lit(1).alias("up")),
                                              F.struct(F.col("b").alias("node"), F.lit(0).alias("up")))).alias("end"))
        tied = ends.groupBy("end.node").agg(F.sum("end.up").alias("up"), F.min("end.up").alias("least"))
        if not tied.where("up > 1 or up > least").agg(F.count("*")).first()[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        step += 1
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).where("a > b").distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = (edges.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
                 .where("a > b").distinct())


def link_near_copies(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``width``-word shingles have a Jaccard similarity of ``percent``/100.

    Adds n_shingles and component_id (the smallest doc_id that links lead to) to ``docs``.  Null and
    empty texts have no shingles and stay alone; a text of fewer words is one shingle; rows that repeat
    a doc_id or a text are kept.

    Equal sets share one answer.  Each different set is listed under the shingles of its prefix, those that
    are rare in all documents first, and
    sizes, places in the lists and counts by hash rule pairs out before any text is compared.  First each set meets only
    one set of each list, its centre; sets tied together by this need no further comparison with each
    other, so only pairs across the groups found so far are left for the second pass.  The centre is the
    set with the fewest rarer shingles before the list's own: in a group of near copies, that is the one
    with the fewest changes, which most others resemble.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "near-copies")
    docs = docs.drop("n_shingles", "component_id")
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("_tw_text"), "text")
    common = spark.sparkContext.broadcast(shingle_counts(rows, width))
    rows.mapInArrow(_sets(width, percent, common), SET).write.parquet(f"{path}/sets")
    sets = spark.read.schema(SET).parquet(f"{path}/sets")
    sets.where("n > 0").groupBy("digest").agg(
        F.min(F.struct("doc_id", "_tw_text")).alias("first"), F.first("n").alias("n"), F.first("prefix").alias("prefix"), F.first("bins").alias("bins")).write.parquet(f"{path}/classes")
    classes = spark.read.parquet(f"{path}/classes")
    # Dealt out once: the lists' tops and their members are found in the same partitions.
    listed = classes.select("digest", "n", F.posexplode("prefix").alias("place", "shingle")).repartition("shingle")
    lists = listed.groupBy("shingle").agg(F.min(F.struct("place", F.xxhash64("digest", "shingle").alias("draw"), "digest", "n")).alias("top"), F.count("*").alias("size")).where("size > 1")
    listed.join(lists, "shingle").drop("size").write.parquet(f"{path}/lists")
    free_shuffle_files(spark)
    listed = spark.read.parquet(f"{path}/lists")

    def possible(n, place, other_n, other_place):
        """Whether two sets can be similar if this is the first shingle they share."""
        shared = F.least(n - place, other_n - other_place)
        return (100 * F.least(n, other_n) >= percent * F.greatest(n, other_n)) & ((100 + percent) * shared >= percent * (n + other_n))

    def similar(pairs: DataFrame, name: str) -> DataFrame:
        bins = lambda s: classes.select(F.col("digest").alias(s), F.col("bins").alias(f"bins_{s}"))
        (pairs.distinct().join(bins("a"), "a").join(bins("b"), "b").mapInArrow(_may_be_similar(percent), "a long, b long")
         .write.parquet(f"{path}/{name}-pairs"))
        free_shuffle_files(spark)
        pairs = spark.read.schema("a long, b long").parquet(f"{path}/{name}-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("digest")).distinct()
        first = classes.select("digest", "first.*").join(wanted, "digest")
        texts = (rows.join(first, rows["doc_id"].eqNullSafe(first["doc_id"]) & (rows["_tw_text"] == first["_tw_text"]))
                 .select("digest", "text").dropDuplicates(["digest"]))
        side = lambda s: texts.select(F.col("digest").alias(s), F.col("text").alias(f"text_{s}"))
        pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(_similar(width, percent), "a long, b long").write.parquet(f"{path}/{name}-links")
        free_shuffle_files(spark)
        return spark.read.schema("a long, b long").parquet(f"{path}/{name}-links")

    top = F.col("top")
    stars = listed.where((F.col("digest") != top["digest"]) & possible(F.col("n"), F.col("place"), top["n"], top["place"]))
    links = similar(stars.select(F.greatest("digest", top["digest"]).alias("a"), F.least("digest", top["digest"]).alias("b")), "star")
    roots = components(spark, links, f"{path}/star-groups")
    grouped = (listed.drop("top").join(roots, F.col("digest") == F.col("node"), "left")
               .select("shingle", "digest", "n", "place", F.coalesce("root", "digest").alias("root")))
    mixed = grouped.groupBy("shingle").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("shingle")
    grouped = grouped.join(mixed, "shingle")
    other = grouped.select("shingle", *(F.col(c).alias(f"other_{c}") for c in ("digest", "n", "place", "root")))
    across = grouped.join(other, "shingle").where(
        (F.col("root") < F.col("other_root")) & possible(F.col("n"), F.col("place"), F.col("other_n"), F.col("other_place")))
    more = similar(across.select(F.col("digest").alias("a"), F.col("other_digest").alias("b")), "rest")
    for name in "classes", "lists":  # written above, and large; nothing below reads them
        table = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{name}")
        table.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(table, True)
    roots = components(spark, links.unionByName(more), f"{path}/groups")

    named = sets.join(roots, F.col("digest") == F.col("node"), "left").withColumn("root", F.coalesce("root", "digest"))
    smallest = named.where("n > 0").groupBy("root").agg(F.min("doc_id").alias("component_id"))
    answers = (named.join(smallest, "root", "left").groupBy(F.col("doc_id").alias("_tw_id"), F.col("_tw_text").alias("_tw_key"))
               .agg(F.first("n").alias("n_shingles"), F.first(F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))).alias("component_id")))
    return (docs.withColumn("_tw_text", F.xxhash64("text"))
            .join(answers, F.col("doc_id").eqNullSafe(F.col("_tw_id")) & (F.col("_tw_text") == F.col("_tw_key"))).drop("_tw_id", "_tw_key", "_tw_text"))
