"""Corpus operators against brute-force versions, on small rows made up here."""

import hashlib
import os
import random
import re
import zlib

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tidewater.llm import (chat, contamination, language, licenses, near_copies, packing, quality, repeats, sharding,
                           toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_words string, score string"
SPACES, ALNUM = r"[^\x20\x09-\x0D]+", r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def corpus(seed=1, n=60):
    """Made-up texts with exact and near copies, shared passages, odd characters, nulls and repeated rows."""
    rng = random.Random(seed)
    vocabulary = [a + b for a in ("ka", "Lo", "mé", "x1", "'t") for b in ("", "n", "ß-r", "tu", "…")]
    text = lambda k: " ".join(rng.choice(vocabulary) + rng.choice(["", "", ",", "\n", "\t\x0b"]) for _ in range(k))
    passage, texts = text(30), [None, "", " \n ", "one", "two words", "!!", "漢字     x"]
    for i in range(n):
        base = text(rng.choice([3, 12, 40, 90, 200]))
        texts.append(base)
        if i % 4 == 0:
            texts += [base, base + " tail", base.replace("ka", "qa", 1)]
        if i % 5 == 0:
            texts.append(f"{text(20)} {passage} {text(5)}")
    texts.append(text(20_000))
    rows = [(i * 3 + 5, t, "en", "a", 1, "clash", "clash") for i, t in enumerate(texts)]
    return [*rows, rows[8], (None, texts[9], None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_repeats_match_brute_force(docs, empty):
    rows = corpus()
    first = {}
    for doc, text, *_ in rows:
        w = re.findall(SPACES, text or "")
        for i in range(len(w) - 12):
            key, order = tuple(w[i : i + 13]), float("inf") if doc is None else doc
            first[key] = min(first.get(key, order), order)
    wanted = []
    for doc, text, *_ in rows:
        w = re.findall(SPACES, text or "")
        gone = set()
        for i in range(len(w) - 12):
            if first[tuple(w[i : i + 13])] < (float("inf") if doc is None else doc):
                gone.update(range(i, i + 13))
        kept = [x for i, x in enumerate(w) if i not in gone]
        wanted.append((doc, len(w), len(gone), hashlib.sha256(" ".join(kept).encode()).hexdigest(), kept))
    found = repeats.remove_repeats(docs, bucket_bytes=20_000).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(((r.doc_id, r.n_words, r.n_removed, r.kept_sha256, re.findall(SPACES, r.text or "")) for r in found), key=key) == sorted(wanted, key=key)
    assert repeats.remove_repeats(empty).count() == 0


def test_repeats_are_cut_from_each_of_several_equal_rows(spark):
    passage = " ".join(f"w{i}" for i in range(20))
    rows = [(1, passage), *[(2, f"own {passage} words {passage} end")] * 3, *[(None, f"{passage} last")] * 2]
    found = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)).collect()
    assert sorted((r.doc_id or 9, r.n_removed, r.text) for r in found) == [(1, 0, passage), *[(2, 40, "own words end")] * 3, *[(9, 20, "last")] * 2]


def test_near_copies_match_brute_force(docs, empty):
    sets = {}
    for doc, text, *_ in corpus():
        w = re.findall(SPACES, lower(text))
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    root = {d: d for d in sets if d is not None}
    changed = True
    while changed:
        changed = False
        for a in root:
            for b in root:
                if root[b] < root[a] and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a], changed = root[b], True
    found = near_copies.link_near_copies(docs).collect()
    assert len(found) == len(corpus())
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {d: (len(sets[d]), root[d]) for d in root}
    assert near_copies.link_near_copies(empty).count() == 0


def test_contamination_matches_brute_force(spark, docs, empty):
    texts = [r[1] for r in corpus()]
    items = [(1, texts[11]), (2, "TWO Words"), (3, None), (10, " ".join(texts[-4].split()[5:40])), (10, "one"), (None, "xx")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    tests = {}
    for item, text in items:
        w = re.findall(ALNUM, lower(text))
        for i in range(max(len(w) - 12, 1) if w else 0):
            tests.setdefault(tuple(w[i : i + 13]), set()).add(item)
    wanted = []
    for doc, text, *_ in corpus():
        w = re.findall(ALNUM, lower(text))
        hit, names = set(), set()
        for n in {len(t) for t in tests}:
            for i in range(len(w) - n + 1):
                if tuple(w[i : i + n]) in tests:
                    hit.update(range(i, i + n))
                    names |= tests[tuple(w[i : i + n])]
        wanted.append((doc, len(w), len(hit), sorted(str(x) for x in names if x), bool(hit) and 20 * len(hit) >= len(w)))
    for block_bytes in (1 << 20, 200):
        found = contamination.find_contamination(docs, benchmark, block_bytes=block_bytes).collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"], r.contaminated) for r in found), key=str) == sorted(wanted, key=str)
    assert contamination.find_contamination(empty, benchmark).count() == 0
    assert contamination.find_contamination(docs, benchmark.limit(0)).where("contaminated").count() == 0


def test_quality_statistics_match_brute_force(docs, empty):
    wanted = []
    for doc, text, *_ in corpus():
        text = text or ""
        w = re.findall(SPACES, text)
        lines = [x for x in text.split("\n") if re.search(SPACES, x)]
        seen = {}
        for i in range(len(w) - 7):
            seen.setdefault(tuple(w[i : i + 8]), []).append(i)
        again = {j for at in seen.values() if len(at) > 1 for i in at for j in range(i, i + 8)}
        wanted.append((doc, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(again),
                       len(w) < 20 or 100 * len(again) > 30 * len(w)))
    found = quality.quality_rules(docs).collect()
    assert sorted((tuple(r)[:7] for r in found), key=str) == sorted(wanted, key=str)
    assert quality.quality_rules(empty).count() == 0


def test_lines_of_a_host_deplete_documents(spark):
    own = lambda i: " ".join(chr(97 + i // 26) + chr(97 + i % 26) + chr(97 + k) for k in range(26))
    menu = " ".join(f"menu{k}" for k in range(200))
    rows = [(i, f"{menu}\n{own(i)}", "host") for i in range(40)] + [(100 + i, own(i + 100), "host") for i in range(5)]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where("kept").collect()} == set(range(100, 105))


def test_boilerplate_needs_the_same_documents_on_every_host(spark):
    own = lambda i: " ".join(f"{chr(97 + i // 676)}{chr(97 + i // 26 % 26)}{chr(97 + i % 26)}{chr(97 + k)}" for k in range(26))
    menu = lambda name: " ".join(f"{name}{chr(97 + k // 26)}{chr(97 + k % 26)}" for k in range(200))
    rows = []
    for host, size in (("small", 60), ("large", 3000)):
        for i in range(size):
            name = "often" if i < 21 else "seldom" if i < 41 else None
            rows.append((len(rows), f"{menu(name)}\n{own(i)}" if name else own(i), host))
    rows += [r for r in rows if "seldom" in r[1]]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert {r.doc_id for r in found.where("not kept").collect()} == {*range(21), *range(60, 81)}


def test_clean_text_lacks_the_lines_that_a_host_repeats(spark):
    own = lambda i: " ".join(chr(97 + i) + chr(97 + k) for k in range(26))
    rows = [(i, f"Page {i}\n\n{own(i)}\n  Imprint \n", "host") for i in range(21)] + [(50, "Page 1\nimprint", "other"), (51, None, "host"), (52, "", "host")]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert {r.doc_id: r.clean_text for r in found} == {**{i: f"\n{own(i)}\n" for i in range(21)}, 50: "Page 1\nimprint", 51: None, 52: ""}


def test_shingles_are_counted_in_all_documents(spark):
    counts = near_copies.shingle_counts(spark.range(6000).selectExpr("concat('one two three four five ', id) text"), 5)
    assert counts.max() == 6000 and counts.sum() == 12000


def test_rare_shingles_are_counted_too(spark):
    texts = spark.range(300).selectExpr("concat_ws(' ', transform(sequence(1, 5000), i -> id * 5000 + i)) text")
    assert near_copies.shingle_counts(texts, 5).sum() == 300 * 4996


def test_licenses_match_brute_force(spark, empty):
    texts = [None, "", "MIT License", "the mit-license, Apache   License and mit license", "GNU General Public License v3",
             "licensed under the Apache License, Version 2.0", "mit licenses", "SPDX-License-Identifier: MPL-2.0", "éapache license",
             "license " * 3000 + "mit license", "GNU Lesser General Public License 2.1"]
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for r in found:
        w = re.findall(ALNUM, lower(texts[r.doc_id]))
        at = [(i, label) for p, label in licenses.PHRASES.items() for i in range(len(w)) if w[i : i + len(p.split())] == p.split()]
        assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == (
            len(w), len(at), min(at)[0] if at else None, max(at)[0] if at else None, ",".join(sorted({x for _, x in at})))
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    labels = {r.doc_id: r.labels for r in found}
    assert (labels[5], labels[7], labels[10]) == ("apache", "mpl", "gpl,lgpl")
    assert licenses.scan_licenses(empty).count() == 0


def sample_match(rule, k):
    """A text that the rule matches: the k-th choice of each group, optional parts only for odd k."""
    rule = re.sub(r"\[(.)[^]]*\]", r"\1", rule)
    while "(?:" in rule:
        rule = re.sub(r"\(\?:([^()]*)\)(\??)", lambda m: "" if m[2] and k % 2 == 0 else re.sub(r"(.)\?", r"\1", (x := m[1].split("|"))[k // 2 % len(x)]), rule)
    return re.sub(r"(.)\?", r"\1", rule)


def test_license_keywords_stand_in_every_match(spark):
    for _, rule in licenses.signature_rules():
        for text in {sample_match(rule, k) for k in range(20)}:
            assert re.fullmatch(rule, text) and re.search(licenses.KEYWORDS, text), (rule, text)
    texts = ["Released under the GPL v3", "distributed under CC BY-SA 4.0", "available under the Apache 2.0"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [r.labels for r in licenses.scan_licenses(rows).orderBy("doc_id").collect()] == ["gpl", "cc-by-sa", "apache"]
    assert licenses.scan_licenses(rows, [("own", "gpl v3")]).where("labels = 'own'").count() == 1


def test_license_notices_get_their_label(spark):
    notices = {
        "Licensed under CC BY-NC 4.0.": "cc-by-nc",
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License.": "cc-by-nc-sa",
        "This work is licensed under the Creative Commons Attribution-Noncommercial-No Derivative Works 3.0 License.": "cc-by-nc-nd",
        "http://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd",
        "Creative Commons Attribution-ShareAlike 3.0 Unported": "cc-by-sa",
        "Licensed under CC BY 4.0.": "cc-by",
        "under the terms of the GNU Free Documentation License, Version 1.3": "gfdl",
        "This Font Software is licensed under the SIL Open Font License, Version 1.1.": "ofl",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl",
        "made available under the Open Database License: http://opendatacommons.org/licenses/odbl/1.0/": "odbl",
        "Contains public sector information licensed under the Open Government Licence v3.0.": "ogl",
        "SPDX-License-Identifier: AFL-3.0": "afl",
        "Released under the GPLv3": "gpl",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable": "zlib",
    }
    notices |= {f"SPDX-License-Identifier: {label.upper()}-1.0": label for label, _ in licenses.FAMILIES}
    notices |= {f"Licensed under the {sample_match(names.split('|')[0], 0)}": label for label, names in licenses.FAMILIES}
    rows = spark.createDataFrame(list(enumerate(notices)), "doc_id long, text string")
    found = {r.doc_id: set(r.labels.split(",")) - set(r.base_labels.split(",")) or {r.labels} for r in licenses.scan_licenses(rows).collect()}
    assert {t: found[i] for i, t in enumerate(notices)} == {t: {label} for t, label in notices.items()}


def test_first_phrase_is_counted_in_words(spark):
    rows = [(1, "😀 漢 😀a the MIT License and 😀 mit license"), (2, "mit license")]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.first_word, r.last_word) for r in found] == [(4, 8), (0, 0)]


def test_license_rules_of_higher_tiers_win(spark):
    rows = {
        "She took artistic licence with the plot.": "",
        "You may use it under the Artistic License 2.0.": "artistic",
        "Licensed under the Artistic License.": "artistic",
        # A name beside a sentence of another license: both count.
        "BSD license permission is hereby granted free of charge to any person obtaining a copy": "bsd,mit",
        "Apache license GPL license": "apache",
    }
    found = licenses.scan_licenses(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == list(rows.values())
    tiers = [("long", "x y z"), ("short", "w x")]
    one = spark.createDataFrame([(1, "w x y z")], "doc_id long, text string")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(licenses, "signature_tiers", lambda: [[tiers[0]], [tiers[1]]])
        patch.setattr(licenses, "KEYWORDS", "x")
        assert licenses.scan_licenses(one).first().labels == "long"


def test_columns_of_the_caller_stay(spark):
    """Columns named like what an operator might add for itself."""
    names = ["_id", "_text", "_part", "_key", "_mask", "_items", "_letters"]
    docs = spark.createDataFrame([(i, f"some words {i} of text", *names) for i in range(3)], ["doc_id", "text", *names])
    benchmark = spark.createDataFrame([("a", "other words")], "item_id string, text string")
    for found in (repeats.remove_repeats(docs), near_copies.link_near_copies(docs), contamination.find_contamination(docs, benchmark)):
        assert [tuple(r) for r in found.select(names).collect()] == [tuple(names)] * 3


def test_document_without_id_is_depleted_too(spark):
    line = "the same line of words stands in every document of the host and says nothing at all to anyone who reads it"
    rows = [(None if i == 0 else i, "host", f"{line}\n{i}") for i in range(30)]
    found = quality.quality_rules(spark.createDataFrame(rows, "doc_id long, source string, text string"))
    assert found.where("doc_id is null and not base_failed and not kept").count() == 1


def test_language_stage_keeps_unlabelled_texts(spark):
    texts = ["some words", "漢字", "12 !", "", None]
    rows = spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")
    assert {r.doc_id for r in corpus_pipeline.keep_known_languages(spark, rows, "").collect()} == {0, 1}


def test_packing_keeps_every_token(docs, empty):
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    from tokenizers import Tokenizer

    coded = Tokenizer.from_file(tokenizer)
    wanted = []
    for doc, text, *_ in corpus():
        ids = coded.encode(text or "", add_special_tokens=False).ids + [2]
        first = len(ids) % 64 or 64
        cuts = [0, *range(first, len(ids), 64), len(ids)]
        wanted += [(doc, i, a, b - a, zlib.crc32(b"".join(x.to_bytes(4, "little") for x in ids[a:b]))) for i, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    found = packing.pack_documents(docs, tokenizer, capacity=64, part_rows=50).collect()
    assert sorted((tuple(r)[:5] for r in found), key=str) == sorted(wanted, key=str)
    ends = {}
    for r in sorted(found, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == ends.get(r.sequence_id, 0)
        ends[r.sequence_id] = r.offset + r.length
    assert max(ends.values()) <= 64 and len(ends) <= 1.02 * sum(ends.values()) / 64 + 1
    assert packing.pack_documents(empty, tokenizer).count() == 0


def test_shards_move_rows_only_into_the_new_one(docs, empty):
    found = sharding.shard_documents(docs, 7, parts=3).collect()
    assert len(found) == len(corpus())
    for shard in range(7):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))
    assert all(r.grown_shard in (r.shard, 7) for r in found) and {r.shard for r in found} == set(range(7))
    assert sharding.shard_documents(empty, 7).count() == 0


def test_shards_are_even(spark):
    counts = spark.range(24_000).groupBy(sharding.jump_shard(F.col("id"), 24)).count().collect()
    assert len(counts) == 24 and all(850 < r["count"] < 1150 for r in counts)


def test_chat_folds_events_and_reads_back(spark):
    odd = r"\### Assistant: </turn> \s\l<text> ok"  # made up to look like the template's own marks
    events = [(1, 1, 1, "delta", "user", odd), (1, 2, 2, "delta", "assistant", "bad"), (1, 2, 3, "regenerate", None, "go"),
              (1, 2, 4, "delta", None, "od\n"), (1, 3, 5, "delta", "user", "x"), (1, 3, 6, "delete", None, None),
              (1, 1, 7, "delta", None, None), (2, 1, 1, "delta", None, None)]
    formatted = chat.format_conversations(spark.createDataFrame(events, "conv_id long, message_id long, seq long, kind string, role string, text string"))
    found = {r.conv_id: r for r in chat.format_digests(formatted).collect()}
    assert found[1].turns_sha256 == hashlib.sha256(f"user\n{odd}\nassistant\ngood\n\n".encode()).hexdigest()
    assert (found[1].n_turns, found[1].loss_chars, found[1].loss_sha256) == (2, 5, hashlib.sha256(b"good\n").hexdigest())
    assert (found[2].n_turns, found[2].turns_sha256) == (1, hashlib.sha256(b"\n\n").hexdigest())


def test_held_out_accuracy(spark):
    base = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    rows = spark.read.parquet(f"{base}/documents.parquet").select("doc_id", "text", "lang")
    held = F.col("doc_id") % 4 == 0
    found = language.identify_language(rows, rows.where(~held), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    known = found.where(held & F.col("lang").isNotNull() & (F.col("lang_pred") != "und"))
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97

    labelled = rows.join(spark.read.parquet(f"{base}/labels.parquet"), "doc_id").drop("lang")
    scored = toxicity.score_toxicity(labelled, labelled.where(~held)).where(held)
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.93


def test_classifiers_take_odd_rows(docs, empty):
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    for labelled in (docs, docs.limit(0)):
        found = language.identify_language(docs, labelled, vocabulary).collect()
        assert len(found) == len(corpus()) and all(r.lang_pred == "und" for r in found if not re.search(r"[^\W\d_]", r.text or ""))
        found = toxicity.score_toxicity(docs, labelled.withColumn("toxic", F.lit(1))).collect()
        assert len(found) == len(corpus()) and all(0 <= r.score <= 1 for r in found)
    assert language.identify_language(empty, docs, vocabulary).count() == 0
