"""Differences between the vocabularies of sources, against a version in plain Python."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from tidewater.llm import divergence


def by_hand(rows, least_docs, most_terms):
    in_docs, uses, sources = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for lang, source, text in ((r[2] or "", r[3] or "", r[1] or "") for r in rows):
        words = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        in_docs[lang].update(set(words))
        uses[lang, source].update(words)
        sources[lang].add(source)
    distance, found = lambda p, q: (p - q) ** 2 // q, []
    for lang, names in sources.items():
        terms = [t for t, n in in_docs[lang].items() if n >= least_docs]
        counts = {s: [uses[lang, s][t] for t in terms] for s in names}
        counts[None] = [sum(c) for c in zip(*counts.values())]
        p = {s: [1 + 10**9 * (n + 1) // (sum(c) + len(terms)) for n in c] for s, c in counts.items()}
        for s in names:
            others = [(-sum(map(distance, p[s], p[o])), o.encode()) for o in names - {s}]
            above = [(-distance(a, b), t.encode()) for a, b, t, n in zip(p[s], p[None], terms, counts[s]) if n and a > b]
            for part, items in ("pair", sorted(others)), ("term", sorted(above)[:most_terms]):
                found += [(lang, s, part, i.decode(), -v, k) for k, (v, i) in enumerate(items, 1)]
    return found


def test_distances_match_plain_python(spark, monkeypatch):
    rng = random.Random(5)
    stems = ["The", "the", "été", "漢字", "a", "ab", "abcdefgh", "abcdefghi", "abcdefghij", "l" * 63, "l" * 64, "l" * 65, "l" * 200, "l" * 201, "😀"]
    text = lambda: "".join(rng.choice(stems) + rng.choice([" ", "-", "1", "\n", "", "@"]) for _ in range(rng.randrange(80)))
    rows = [(i, text(), rng.choice(["en", "EN", None]), rng.choice(["x", "y", "é", None, ""])) for i in range(150)]
    rows += [(200, "only words here", "rare", "x"), (201, None, "rare", "y"), (202, "12", "en", "no terms"), rows[0], (None, "the the", "en", "x")]
    docs = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, lang string, source string, term string")
    for most in 200, 3:
        found = [tuple(r) for r in divergence.source_divergence(docs, most_terms=most).collect()]
        assert sorted(found) == sorted(by_hand(rows, 3, most))
    assert divergence.source_divergence(docs.limit(0)).count() == 0


def test_words_are_sorted_in_runs():
    rng = random.Random(2)
    words = [bytes(rng.choices(b"ab", k=rng.choice([1, 2, 7, 8, 9, 16, 17, 80, 90]))) for _ in range(3000)]
    words += [words[7][:1] * n for n in (8, 16, 64, 65, 72, 300, 300)]
    data = np.frombuffer(b"".join(words), np.uint8)
    sizes = np.array([len(w) for w in words])
    order, new = divergence.sort_words(data, np.cumsum(sizes) - sizes, sizes)
    wanted = sorted(range(len(words)), key=lambda i: words[i])  # a stable sort
    assert order.tolist() == wanted
    assert new.tolist() == [i == 0 or words[wanted[i]] != words[wanted[i - 1]] for i in range(len(words))]


def test_shares_are_exact_for_counts_beyond_64_bit_products():
    n, whole = np.array([0, 5, 10**15, 9 * 10**14]), np.array([1, 7, 10**15 + 1, 9 * 10**15])
    assert divergence._shares(n, whole).tolist() == [1 + 10**9 * (int(a) + 1) // int(b) for a, b in zip(n, whole)]
