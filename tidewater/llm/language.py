"""Language identification by the pieces of words, summed over all segmentations."""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.samples import sample_per_label
from tidewater.llm.words import ALPHANUMERIC, Words, blocks, owners, words

LONGEST_WORD = 32  # bytes; longer words are scored in parts of this size
_LETTER = ALPHANUMERIC & ~np.isin(np.arange(256), list(b"0123456789"))
_LOWER = np.frombuffer(bytes(range(256)).lower(), np.uint8)


def read_pieces(path: str, longest: int = 8) -> list[bytes]:
    """Letter pieces of a vocabulary file (a base64 piece and its rank per line), and all single bytes."""
    with open(path, "rb") as lines:
        pieces = {base64.b64decode(line.split()[0]) for line in lines if line.strip()}
    keep = {p.lower() for p in pieces if len(p) <= longest and all(_LETTER[b] for b in p)}
    return sorted(keep | {bytes([b]) for b in range(256)})


def piece_tree(pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Next node by node and byte (0: none; 1: the root), and the node of each piece."""
    nodes = {b"": 1}
    for piece in pieces:
        for n in range(1, len(piece) + 1):
            nodes.setdefault(piece[:n], len(nodes) + 1)
    child = np.zeros((len(nodes) + 1, 256), np.int32)
    for text, node in nodes.items():
        if text:
            child[nodes[text[:-1]], text[-1]] = node
    return child, np.array([nodes[p] for p in pieces])


def distinct_words(w: Words) -> tuple[np.ndarray, ...]:
    """Start, length and distinct word of each part of the distinct words; and the distinct word of each word."""
    _, first, row = np.unique(w.hashes, return_index=True, return_inverse=True)
    start, end = w.starts[first], w.ends[first]
    parts = -(-(end - start) // LONGEST_WORD)
    word = np.repeat(np.arange(len(first)), parts)
    start = start[word] + (np.arange(len(word)) - np.repeat(np.cumsum(parts) - parts, parts)) * LONGEST_WORD
    return start, np.minimum(end[word] - start, LONGEST_WORD), word, row


def forward(text: np.ndarray, lengths: np.ndarray, child: np.ndarray, chance: np.ndarray, expected=None) -> np.ndarray:
    """Probability of each word under each language: the sum over all its segmentations.

    With ``expected`` (weights of the words, and an array like ``chance``), the expected uses of
    each piece are added to that array.
    """
    n, most = text.shape
    ahead = np.zeros((most + 1, n, chance.shape[1]))
    ahead[0] = 1
    steps = []
    for start in range(most):
        live = np.flatnonzero(lengths > start)
        node = np.ones(len(live), np.int32)
        for end in range(start + 1, most + 1):
            node = child[node, text[live, end - 1]]
            go = (node > 0) & (lengths[live] >= end)
            live, node = live[go], node[go]
            if not len(live):
                break
            ahead[end, live] += ahead[start, live] * chance[node]
            if expected:
                steps.append((start, end, live, node))
    total = ahead[lengths, np.arange(n)]
    if expected:
        weights, uses = expected
        behind = np.zeros_like(ahead)
        behind[lengths, np.arange(n)] = weights / total
        for start, end, live, node in sorted(steps, key=lambda s: -s[0]):
            use = chance[node] * behind[end, live]
            behind[start, live] += use
            np.add.at(uses, node, use * ahead[start, live])
    return total


def _score(w: Words, child: np.ndarray, chance: np.ndarray, weights=None, uses=None, chunk: int = 20_000) -> np.ndarray:
    """Log probability of each distinct word; words of like length go together."""
    start, length, word, _ = parts = distinct_words(w)
    out = np.zeros((word[-1] + 1 if len(word) else 0, chance.shape[1]))
    order = np.argsort(length, kind="stable")
    for i in range(0, len(order), chunk):
        at = order[i : i + chunk]
        place = start[at, None] + np.arange(length[at[-1]])
        text = _LOWER[w.data[np.minimum(place, len(w.data) - 1)]]
        expected = None if weights is None else (weights[word[at]], uses)
        np.add.at(out, word[at], np.log(forward(text, length[at], child, chance, expected)))
    return out[parts[3]]


def learn_pieces(sample: pa.Table, label: str, pieces: list[bytes], rounds: int = 3):
    """Piece probabilities of each language by expectation maximisation, from an even start."""
    names = sorted(set(sample.column(label).to_pylist()))
    child, node = piece_tree(pieces)
    chance = np.zeros((len(child), len(names)))
    chance[node] = 1 / len(node)
    w = words(sample.column("text"), _LETTER, lower=True)
    language = np.searchsorted(names, sample.column(label).to_pylist())[owners(w.offsets)]
    _, row = np.unique(w.hashes, return_inverse=True)
    weights = np.zeros((row.max() + 1 if len(row) else 0, len(names)))
    np.add.at(weights, (row, language), 1)
    for _ in range(rounds):
        uses = np.zeros_like(chance)
        _score(w, child, chance, weights, uses)
        chance[node] = uses[node] + 0.1
        chance /= chance.sum(0)
    return names, child, chance


def _identify(model):
    def run(batches):
        names, child, chance = model.value
        for batch in blocks(batches, "text"):
            w = words(batch.column("text"), _LETTER, lower=True)
            sums = np.r_[np.zeros((1, len(names))), np.cumsum(_score(w, child, chance), 0)][w.offsets]
            scores = np.diff(sums, axis=0)
            best = scores.argmax(1)
            sure = 1 / np.exp(scores - scores.max(1, keepdims=True)).sum(1)
            known = batch.column("_tw_letters").to_pylist()
            new = {"lang_pred": pa.array([names[b] if k else "und" for b, k in zip(best, known)], pa.string()),
                   "score": pa.array(np.where(np.array(known, bool), sure, 0.0))}
            keep = [c for c in batch.schema.names if c != "_tw_letters"]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), *new.values()], [*keep, *new])

    return run


def identify_language(docs: DataFrame, labelled: DataFrame, vocabulary: str, sample_docs: int = 500) -> DataFrame:
    """Add lang_pred and score (the posterior probability) to documents.

    Each language has its own probabilities of the pieces of a fixed public ``vocabulary`` (a file on
    the driver), learnt from about ``sample_docs`` rows of each ``lang`` in ``labelled`` (text, lang,
    doc_id).  Texts are scored whole.  Null texts and texts without a letter are ``und`` with score 0,
    as is everything when no row is labelled.
    """
    rows = docs.drop("lang_pred", "score")
    labelled = labelled.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sample = sample_per_label(labelled, "lang", sample_docs).toArrow()
    if not sample.num_rows:
        return rows.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0)})
    model = docs.sparkSession.sparkContext.broadcast(learn_pieces(sample, "lang", read_pieces(vocabulary)))
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema), "lang_pred string", "score double"])
    letters = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    return rows.withColumn("_tw_letters", letters).mapInArrow(_identify(model), schema)
