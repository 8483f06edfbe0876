"""Fill-in-the-middle texts: prefix, suffix and middle marked, so that a model learns to insert."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructType

from tidewater.llm.words import blocks

MARKS = ("<P>", "<S>", "<M>")


def _rearrange(marks: tuple[str, str, str]):
    """Cut texts into lines, deal the lines to prefix, middle and suffix, and join them in the drawn form."""
    before, after, between = marks

    def run(batches):
        for batch in blocks(batches, "text"):
            text = pc.fill_null(batch.column("text"), "")
            split = pc.split_pattern(text, "\n")
            line, parent = pc.list_flatten(split), pc.list_parent_indices(split).to_numpy()
            count = pc.list_value_length(split).to_numpy()
            ordinal = np.arange(len(parent)) - (np.cumsum(count) - count)[parent]
            last = ordinal == count[parent] - 1
            # What follows the last line break is a line only if it isn't empty.
            is_line = np.array(pc.not_equal(line, "")) | ~last
            line = pc.if_else(pa.array(last), line, pc.binary_join_element_wise(line, "\n", ""))
            line, parent, ordinal = line.filter(pa.array(is_line)), parent[is_line], ordinal[is_line]
            n = np.bincount(parent, minlength=len(text))
            cuts = np.stack([batch.column(c).to_numpy() % (n + 1) for c in ("cut_a", "cut_b")])
            role = (ordinal >= cuts.min(0)[parent]).astype(int) + (ordinal >= cuts.max(0)[parent])
            parts = []
            for r in range(3):
                ends = np.cumsum(np.bincount(parent[role == r], minlength=len(text)))
                lines = pa.ListArray.from_arrays(pa.array(np.r_[0, ends], pa.int32()), line.filter(pa.array(role == r)))
                parts.append(pc.binary_join(lines, ""))
            prefix, middle, suffix = parts
            plain = pc.or_(batch.column("plain"), pc.equal(text, ""))
            for mark in marks:
                plain = pc.or_(plain, pc.match_substring(text, mark))
            form = pc.if_else(plain, "plain", pc.if_else(batch.column("suffix_first"), "spm", "psm"))
            psm = pc.binary_join_element_wise(before, prefix, after, suffix, between, middle, "")
            spm = pc.binary_join_element_wise(after, suffix, before, prefix, between, middle, "")
            size = lambda part: pc.if_else(plain, None, pc.utf8_length(part).cast(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pc.if_else(plain, text, pc.if_else(batch.column("suffix_first"), spm, psm)), form,
                 pa.array(n, pa.int64()), size(prefix), size(middle)],
                ["row", "text", "form", "n_lines", "prefix_chars", "middle_chars"])

    return run


def fill_in_middle(docs: DataFrame, percent: int = 100, suffix_first: int = 50, seed: int = 7,
                   marks: tuple[str, str, str] = MARKS) -> DataFrame:
    """Rearrange ``percent`` of the texts at two line ends drawn from their doc_id.

    ``marks`` stand before the prefix, the suffix and the middle.  ``suffix_first`` percent of the
    texts get the form ``spm`` (suffix, prefix, middle), the others ``psm``.  Empty texts, texts that
    hold a mark and those not drawn stay as they are, in the form ``plain``.

    Returns the columns of ``docs`` with the new text, and form, n_lines, prefix_chars and
    middle_chars (characters; null if plain); columns of these names are replaced.  A null text is
    empty, and a null doc_id draws like an empty one.  Rows that repeat a doc_id draw the same
    numbers.  ``restore`` gives the texts back.
    """
    if any(a[i:] == b[: len(a) - i] for a in marks for b in marks for i in range(1, len(a))):
        raise ValueError("a mark ends as another begins, so texts next to marks could not be told apart")
    new = (StructType().add("text", StringType()).add("form", StringType()).add("n_lines", LongType())
           .add("prefix_chars", LongType()).add("middle_chars", LongType()))
    kept = docs.select([F.col(f"`{c}`") for c in docs.columns if c not in new.names])
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda i: F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long")
    rows = docs.select(F.struct([F.col(f"`{c}`") for c in kept.columns]).alias("row"), "text", draw(0).alias("cut_a"),
                       draw(1).alias("cut_b"), (draw(2) % 100 >= percent).alias("plain"), (draw(3) % 100 < suffix_first).alias("suffix_first"))
    schema = StructType([*StructType().add("row", kept.schema), *new])
    return rows.mapInArrow(_rearrange(marks), schema).select("row.*", *new.names)


def restore(text: Column, form: Column, marks: tuple[str, str, str] = MARKS) -> Column:
    """The original text of a rearranged one."""
    part = F.split(text, "|".join(re.escape(m) for m in marks))
    return (F.when(form == "psm", F.concat(part[1], part[3], part[2]))
            .when(form == "spm", F.concat(part[2], part[3], part[1])).otherwise(text))
