"""How the vocabulary of each source differs from the other sources of its language."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.words import blocks, text_bytes
from tidewater.session import new_work_dir

RUNS = "lang string, source string, term string, n long, n_docs long"
SCALE = 1_000_000_000
_LETTER = np.array([b >= 0x80 or chr(b).isalpha() for b in range(256)])
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_FIRST_BYTES = np.array([(1 << 64) - (1 << 8 * (8 - k)) for k in range(9)], np.uint64)  # masks for the first k of 8 bytes
_LONG = 64
_CELLS = 1 << 20  # shares held at once while terms are compared


def word_pointers(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and size of every run of letters; none crosses the bounds of its text."""
    inside = np.r_[False, _LETTER[data], False]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    starts = np.flatnonzero(inside[1:] & (~inside[:-1] | edge))
    return starts, np.flatnonzero(inside[:-1] & (~inside[1:] | edge)) - starts


def sort_words(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order pointers by the words they point at, and flag where each run of equal words begins.

    A multikey quicksort whose characters are eight bytes wide: each slice of words that are equal so far
    is sorted by its next eight bytes, until it is one word or all its words have ended.  Equal words
    keep their order.
    """
    eight = np.ndarray(len(data) + 1, ">u8", np.r_[data, np.zeros(8, np.uint8)], strides=(1,))
    order, new = np.arange(len(starts)), np.zeros(len(starts), bool)
    new[:1] = True
    at, depth = order.copy(), 0  # the places still to be sorted, in whole slices
    while len(at):
        word = order[at]
        if depth < _LONG:
            key = eight[np.minimum(starts[word] + depth, len(data))].astype(np.uint64) & _FIRST_BYTES[np.clip(sizes[word] - depth, 0, 8)]
        else:  # few words are longer: what is left of them is compared at once
            rest = [data[starts[w] + depth : starts[w] + sizes[w]].tobytes() for w in word]
            rank = {r: i for i, r in enumerate(sorted(set(rest)))}
            key = np.array([rank[r] for r in rest])
        by = np.lexsort((key, np.cumsum(new[at]))) if depth else np.argsort(key, kind="stable")
        order[at], key = word[by], key[by]
        new[at[1:]] |= key[1:] != key[:-1]
        if depth >= _LONG:
            break
        depth += 8
        firsts = np.flatnonzero(new[at])
        lengths = np.diff(np.r_[firsts, len(at)])
        longer = np.logical_or.reduceat(sizes[order[at]] > depth, firsts)
        at = at[np.repeat(longer & (lengths > 1), lengths)]
    return order, new


def _runs(batches):
    """Terms of each block of documents: uses, and documents, by language and source."""
    for batch in blocks(batches, "text"):
        batch = batch.take(pc.sort_indices(batch, [("lang", "ascending"), ("source", "ascending")]))
        text, bounds = text_bytes(batch.column("text"))
        data = _LOWER[text]
        starts, sizes = word_pointers(data, bounds)
        if not len(starts):
            continue
        order, new = sort_words(data, starts, sizes)
        doc = (np.searchsorted(bounds, starts, "right") - 1)[order]
        codes = np.stack([pc.dictionary_encode(batch.column(c)).indices.to_numpy() for c in ("lang", "source")])
        group = np.r_[0, np.cumsum((codes[:, 1:] != codes[:, :-1]).any(0))][doc]
        # Documents come in the order of their groups, and so do equal words.
        new[1:] |= group[1:] != group[:-1]
        first = np.flatnonzero(new)
        new[1:] |= doc[1:] != doc[:-1]
        word, owner = order[first], pa.array(doc[first])
        ends = np.cumsum(sizes[word])
        letters = data[np.repeat(starts[word] - ends + sizes[word], sizes[word]) + np.arange(ends[-1])]
        terms = pa.StringArray.from_buffers(len(word), pa.py_buffer(np.r_[0, ends].astype(np.int32)), pa.py_buffer(letters))
        yield pa.RecordBatch.from_arrays(
            [batch.column("lang").take(owner), batch.column("source").take(owner), terms,
             pa.array(np.diff(np.r_[first, len(order)])), pa.array(np.add.reduceat(new.astype(np.int64), first))],
            ["lang", "source", "term", "n", "n_docs"])


def _share(n: Column, total: Column, kept: Column) -> Column:
    """Smoothed share of ``n`` uses among ``total``, in billionths, rounded down, and one."""
    wide = lambda c: c.cast("decimal(19,0)")
    scaled = (F.lit(SCALE).cast("decimal(10,0)") * (wide(n) + 1)).alias("a")
    return F.lit(1) + F.call_function("div", scaled, wide(total) + wide(kept))


def _distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def _shares(n: np.ndarray, whole: np.ndarray) -> np.ndarray:
    """As ``_share``, by long division in steps of a thousand, which stays exact in 64 bits."""
    rest, found = n + 1, np.zeros(np.broadcast(n, whole).shape, np.int64)
    for _ in range(3):
        found, rest = found * 1000 + rest * 1000 // whole, rest * 1000 % whole
    return 1 + found


def _compare(terms: pa.Table, sources: pa.Table) -> pa.Table:
    """Distance of each source of a language from each other one over a block of terms."""
    names = sources.column("source").combine_chunks()
    whole = np.maximum(sources.column("total").to_numpy() + sources.column("kept").to_numpy(), 1)
    absent, value = _shares(np.zeros(1, np.int64), whole), np.zeros((len(names), len(names)), np.int64)
    for part in terms.select(["uses"]).to_batches(max(1, _CELLS // max(len(names), 1))):
        uses = part.column("uses")
        term, use = pc.list_parent_indices(uses).to_numpy(), pc.list_flatten(uses)
        source = pc.index_in(use.field("source"), names).to_numpy()
        shares = np.repeat(absent[:, None], len(uses), 1)
        shares[source, term] = _shares(use.field("n").to_numpy(), whole[source])
        for i, own in enumerate(shares):
            value[i] += ((own - shares) ** 2 // shares).sum(1)
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.repeat(sources.column("lang")[0], len(a)) if len(names) else pa.array([], pa.string())
    return pa.table({"lang": lang, "source": names.take(pa.array(a)), "item": names.take(pa.array(b)), "value": value[a, b]})


def source_divergence(docs: DataFrame, least_docs: int = 3, most_terms: int = 200) -> DataFrame:
    """Compare how often the sources of each language use its terms.

    Terms are runs of letters and non-ASCII characters, A-Z in lower case; a language keeps those in at
    least ``least_docs`` of its documents.  A term's share p of a source is in billionths, smoothed by one
    use; the distance of two shares is (p - q)**2 / q, rounded down.

    Returns lang, source, part, item, value and rank.  Part ``pair``: each other source of the language
    with the distance from it over all terms.  Part ``term``: up to ``most_terms`` terms that the source
    uses more than its language does, with their distance from the language's share.  Ranks start at 1,
    largest value first, ties by item.  Null texts, languages and sources count as empty ones; sources
    without terms are compared too; rows that repeat a doc_id are documents of their own.

    Each block of texts is sorted by its words, so only one row per different term, source and block is
    shuffled.  Terms are then compared in blocks of a bounded number of uses.
    """
    spark = docs.sparkSession
    path = new_work_dir(spark, "terms") + "/table"
    docs = docs.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    (docs.mapInArrow(_runs, RUNS).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("n_docs").alias("n_docs"))
     .groupBy("lang", "term").agg(F.sum("n_docs").alias("n_docs"), F.sum("n").alias("n"), F.collect_list(F.struct("source", "n")).alias("uses"))
     .where(F.col("n_docs") >= least_docs).write.parquet(path))
    terms = spark.read.schema("lang string, term string, n_docs long, n long, uses array<struct<source: string, n: long>>").parquet(path)
    uses = terms.select("lang", "term", F.col("n").alias("lang_n"), F.inline("uses"))
    langs = terms.groupBy("lang").agg(F.count("*").alias("kept"), F.sum("n").alias("lang_total"))
    sources = (docs.select("lang", "source").distinct()
               .join(uses.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
               .join(langs, "lang", "left").fillna(0, ["total", "kept", "lang_total"]))

    most_sources = sources.groupBy("lang").count().agg(F.max("count")).first()[0] or 0
    n_uses = terms.agg(F.sum(F.size("uses"))).first()[0] or 0
    # A block holds many more uses than it gives pairs, within bounds that suit one task.
    n_blocks = 1 + n_uses // min(max(64 * most_sources**2, 10_000), 4_000_000)
    of_block = sources.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
    dealt = terms.select("lang", F.pmod(F.xxhash64("term"), F.lit(n_blocks)).alias("block"), "uses")
    pairs = (dealt.groupBy("lang", "block").cogroup(of_block.select("lang", "block", "source", "total", "kept").groupBy("lang", "block"))
             .applyInArrow(_compare, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))

    p, q = _share(F.col("n"), F.col("total"), F.col("kept")), _share(F.col("lang_n"), F.col("lang_total"), F.col("kept"))
    above = (uses.join(sources, ["lang", "source"]).select("lang", "source", F.col("term").alias("item"), p.alias("p"), q.alias("q"))
             .where("p > q").select("lang", "source", "item", _distance(F.col("p"), F.col("q")).alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda rows, part: rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank.alias("rank"))
    return ranked(pairs, "pair").unionByName(ranked(above, "term").where(F.col("rank") <= most_terms))
