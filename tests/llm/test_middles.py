"""Fill-in-the-middle texts against a version in plain Python, and back."""

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tidewater.llm import middles

TEXTS = [None, "", "\n", "\n\n\n", "one line", "a\nb", "a\nb\n", "é\n\n漢字 😀\r\nx", "has <S> inside", "<", "P>\n<P\n<S\n>M>", *(["l\n" * k for k in range(40)]),
         "long line " * 50_000 + "\nend"]


def by_hand(doc_id, text, percent, suffix_first):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    a, b, c, d = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    low, high = sorted([a % (len(units) + 1), b % (len(units) + 1)])
    prefix, middle, suffix = ("".join(u) for u in (units[:low], units[low:high], units[high:]))
    if not text or any(m in text for m in middles.MARKS) or c % 100 >= percent:
        return text, "plain", len(units), None, None
    if d % 100 < suffix_first:
        return f"<S>{suffix}<P>{prefix}<M>{middle}", "spm", len(units), len(prefix), len(middle)
    return f"<P>{prefix}<S>{suffix}<M>{middle}", "psm", len(units), len(prefix), len(middle)


@pytest.mark.parametrize("percent, suffix_first", [(100, 50), (60, 100), (0, 0)])
def test_forms_match_plain_python(spark, percent, suffix_first):
    rows = [*enumerate(TEXTS), (3, TEXTS[3]), (None, "a\nb\nc")]
    docs = spark.createDataFrame([(i, t, "clash", "kept") for i, t in rows], "doc_id long, text string, form string, row string")
    found = middles.fill_in_middle(docs, percent, suffix_first)
    assert found.columns == ["doc_id", "row", "text", "form", "n_lines", "prefix_chars", "middle_chars"]
    back = found.select("*", middles.restore(F.col("text"), F.col("form")).alias("back")).collect()
    wanted = [(i, "kept", *by_hand(i, t, percent, suffix_first), t or "") for i, t in rows]
    assert sorted(map(str, map(tuple, back))) == sorted(map(str, wanted))
    assert middles.fill_in_middle(docs.limit(0)).count() == 0


def test_marks_that_could_run_together_are_refused(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    with pytest.raises(ValueError):
        middles.fill_in_middle(docs, marks=("ab", "bc", "x"))
