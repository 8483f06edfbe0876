"""The arrays that tasks make from texts stay small, however many texts come at once."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tidewater.llm import language, near_copies, repeats


class Shared:
    def __init__(self, value):
        self.value = value


def rows():
    texts = [" ".join(f"{chr(97 + (i + k) % 26)}{chr(97 + k % 26)}" for k in range(7000)) for i in range(400)]
    ids = pa.array(range(len(texts)), pa.int64())
    return pa.RecordBatch.from_arrays([ids, ids, pa.array(texts), pa.array([True] * len(texts))], ["doc_id", "_tw_text", "text", "_tw_letters"])


def identify():
    sample = pa.table({"text": ["ab cd", "ef gh"], "lang": ["a", "b"]})
    return language._identify(Shared(language.learn_pieces(sample, "lang", [bytes([b]) for b in range(256)])))


def sets():
    return near_copies._sets(5, 80, Shared(np.zeros(near_copies.COUNT_BINS, np.int64)))


@pytest.mark.parametrize("task", [identify, sets])
def test_arrays_take_a_few_times_the_text(task):
    run, batch = task(), rows()
    tracemalloc.start()
    try:
        assert sum(out.num_rows for out in run([batch])) == batch.num_rows
        assert tracemalloc.get_traced_memory()[1] < 8 * batch.nbytes
    finally:
        tracemalloc.stop()


def test_a_larger_corpus_has_more_parts_to_cut_not_larger_ones(spark, monkeypatch):
    def measured(width):
        return lambda rows, replies: pa.table({"doc_id": [0], "text": [""], "n_words": [rows.nbytes + replies.nbytes], "n_removed": [0], "kept_sha256": [""]})

    monkeypatch.setattr(repeats, "_cut", measured)
    docs = spark.range(2400).selectExpr("id doc_id", "repeat(concat(id + 10000, ' '), 3500) text")
    sizes = [r.n_words for r in repeats.remove_repeats(docs).collect()]
    assert sum(sizes) > 2400 * 21_000 and max(sizes) < 14 << 20
