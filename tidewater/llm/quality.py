"""Quality rules: text statistics, and lines that a host repeats across its documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.words import NOT_SPACE, blocks, covered, mix, owners, text_bytes, windows, words

STATISTICS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
_STARTS_CHARACTER = np.arange(256) & 0xC0 != 0x80


def _statistics(width: int):
    def run(batches):
        for batch in blocks(batches, "text"):
            w = words(batch.column("text"), NOT_SPACE, lower=False)
            data, bounds = text_bytes(batch.column("text"))
            owner = owners(w.offsets)
            per_text = lambda flags: np.diff(np.r_[0, np.cumsum(flags)][bounds])
            h = windows(w.hashes, width)
            at = np.flatnonzero(owner[: len(h)] == owner[width - 1 :]) if len(h) else np.zeros(0, np.int64)
            own = mix(h[at] + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
            _, group, count = np.unique(own, return_inverse=True, return_counts=True)
            repeated = np.r_[0, np.cumsum(covered(at[count[group] > 1], width, len(owner)))]
            raw, repeats = data.tobytes(), []
            for a, b in zip(bounds, bounds[1:]):
                lines = [line for line in raw[a:b].split(b"\n") if line.strip()]
                repeats.append(len(lines) - len(set(lines)))
            new = [np.diff(w.offsets), per_text(_STARTS_CHARACTER[data] & NOT_SPACE[data]), per_text(_SYMBOL[data]),
                   repeats, np.diff(repeated[w.offsets])]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("source"), batch.column("_text"), batch.column("text"), *(pa.array(c, pa.int64()) for c in new)],
                ["doc_id", "source", "_text", "text", *STATISTICS])

    return run


def quality_rules(docs: DataFrame, width: int = 8, host_docs: int = 20, least_left: float = 0.3, salts: int = 16) -> DataFrame:
    """Judge every document by its own statistics and by what its host repeats.

    A line is boilerplate if it stands in more than ``host_docs`` documents of its host (``source``),
    however many the host has; a row that comes twice counts once.  Lines are compared in lower case,
    with digits alike.  A document is depleted if boilerplate leaves less than ``least_left`` of it.

    Returns doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words (words in windows of
    ``width`` words that recur in the text), base_failed (under 20 words, or over 30% repeated),
    line_share_left, kept and clean_text (the text without boilerplate lines).  Null and empty texts have no words and fail.  Documents without a
    source share one host.
    """
    rows = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), "text", F.xxhash64("text").alias("_text"))
    known = rows.select("doc_id", "source", "_text", "text").mapInArrow(
        _statistics(width), "doc_id long, source string, _text long, text string, " + ", ".join(f"{c} long" for c in STATISTICS))
    row = F.struct("doc_id", "_text")  # equal to itself even if the id is null
    line = lambda x: F.xxhash64(F.regexp_replace(F.lower(F.trim(x)), "[0-9]+", "0"))
    written = lambda x: F.trim(x) != ""
    rows = rows.select("doc_id", "source", "_text", F.array_distinct(F.transform(F.filter(F.split("text", "\n"), written), line)).alias("line"))
    common = (rows.distinct().select("source", F.explode("line").alias("line"))
              .groupBy("source", "line").agg(F.count("*").alias("n")).where(F.col("n") > host_docs)
              .select("source", "line", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))).alias("salt")))
    lost = (rows.select("doc_id", "source", "_text", F.explode("line").alias("line"))
            .withColumn("salt", F.pmod(F.xxhash64("doc_id"), F.lit(salts)).cast("int"))
            .join(common, ["source", "line", "salt"]).groupBy(row.alias("_row"), "source").agg(F.collect_set("line").alias("lost")))
    size = lambda lines: F.aggregate(F.filter(lines, written), F.lit(0).cast("long"), lambda n, x: n + F.length(x))
    clean = F.when(F.col("lost").isNull(), F.col("text")).otherwise(
        F.array_join(F.filter(F.split("text", "\n"), lambda x: ~written(x) | ~F.array_contains("lost", line(x))), "\n"))
    left = F.when(F.col("lost").isNotNull(), size(F.split("clean_text", "\n")) / size(F.split("text", "\n")))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    judged = (known.withColumn("_row", row).join(lost, ["_row", "source"], "left").withColumn("clean_text", clean)
              .select("doc_id", *STATISTICS, failed.alias("base_failed"), F.coalesce(left, F.lit(1.0)).alias("line_share_left"), "clean_text"))
    return judged.select("doc_id", *STATISTICS, "base_failed", "line_share_left",
                         (~F.col("base_failed") & (F.col("line_share_left") >= least_left)).alias("kept"), "clean_text")
