"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import sample_per_label
from tidewater.llm.words import ALPHANUMERIC, blocks, owners, words

BITS = 20


@dataclass
class FactorizationMachine:
    """Bias, weight and interaction vector of each chosen term; ``column`` maps a hashed term to its
    place among the chosen ones (-1: not used)."""

    column: np.ndarray
    bias: float
    weights: np.ndarray
    vectors: np.ndarray

    def scores(self, docs: np.ndarray, terms: np.ndarray, n: int) -> np.ndarray:
        """Probabilities of ``n`` documents from (document, hashed term) pairs without repeats."""
        at = self.column[terms]
        docs, at = docs[at >= 0], at[at >= 0]
        total = self.bias + np.bincount(docs, self.weights[at], n)
        for v in self.vectors.T:
            total += 0.5 * (np.bincount(docs, v[at], n) ** 2 - np.bincount(docs, v[at] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(total, -500, 500)))


def terms(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (text, hashed term) pairs of a text column."""
    w = words(column, ALPHANUMERIC, lower=True)
    pairs = np.unique(owners(w.offsets) << BITS | (w.hashes >> np.uint64(64 - BITS)).astype(np.int64))
    return pairs >> BITS, pairs & (1 << BITS) - 1


def train(texts: pa.ChunkedArray, label: np.ndarray, used: int = 512, rank: int = 4, steps: int = 300, decay: float = 1e-3):
    """Fit by full-batch gradient steps (Adam) on the ``used`` terms that part the labels best."""
    docs, term = terms(texts)
    share = label.mean()
    count = np.bincount(term, minlength=1 << BITS)
    hits = np.bincount(term, label[docs], 1 << BITS)
    z = np.where(count >= 5, np.abs(hits - share * count) / np.sqrt(np.maximum(count, 1) * share * (1 - share) + 1e-9), 0)
    chosen = np.argsort(-z, kind="stable")[:used]
    chosen = chosen[z[chosen] > 3]
    column = np.full(1 << BITS, -1, np.int32)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(label), len(chosen)), np.float32)
    at = column[term]
    x[docs[at >= 0], at[at >= 0]] = 1
    theta = np.random.default_rng(7).normal(0, 0.01, (len(chosen) + 1, rank + 1)).astype(np.float32)
    theta[:, 0] = 0
    theta[-1, 0] = np.log((share + 1e-6) / (1 - share + 1e-6))
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        w, v = theta[:-1, 0], theta[:-1, 1:]
        s = x @ v
        y = theta[-1, 0] + x @ w + 0.5 * ((s**2).sum(1) - x @ (v**2).sum(1))
        error = ((1 / (1 + np.exp(-np.clip(y, -50, 50))) - label) / len(label)).astype(np.float32)
        slope = np.zeros_like(theta)
        slope[:-1, 0] = x.T @ error
        slope[:-1, 1:] = x.T @ (error[:, None] * s) - v * slope[:-1, :1]
        slope[-1, 0] = error.sum()
        slope[:-1] += decay * theta[:-1] / max(len(chosen), 1)
        mean += 0.1 * (slope - mean)
        square += 0.01 * (slope**2 - square)
        theta -= 0.05 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(column, float(theta[-1, 0]), theta[:-1, 0].astype(float), theta[:-1, 1:].astype(float))


def _score(model):
    def run(batches):
        for batch in blocks(batches, "text"):
            scores = model.value.scores(*terms(batch.column("text")), batch.num_rows)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(scores)], [*batch.schema.names, "score"])

    return run


def score_toxicity(docs: DataFrame, labelled: DataFrame, sample_docs: int = 8000) -> DataFrame:
    """Add score (0 to 1) and predicted (1 from 0.5 on) to documents.

    ``labelled`` (doc_id, text, toxic) gives about ``sample_docs`` rows to learn from.  Null and empty
    texts get the score of a text without known terms; without any labelled row all scores are 0.
    """
    rows = docs.drop("score", "predicted")
    labelled = labelled.where("toxic is not null and doc_id is not null").select("doc_id", "text", "toxic", F.lit(0).alias("_all"))
    sample = sample_per_label(labelled, "_all", sample_docs).toArrow()
    if not sample.num_rows:
        return rows.withColumns({"score": F.lit(0.0), "predicted": F.lit(0)})
    model = docs.sparkSession.sparkContext.broadcast(train(sample.column("text"), sample.column("toxic").to_numpy().astype(float)))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "score double"])
    return rows.mapInArrow(_score(model), schema).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
