"""License detection by ordered signature rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: What parts words once a text is in lower case: all but ASCII letters, digits and non-ASCII characters.
GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"

#: Plain phrases and their labels.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

def _creative_commons(code: str, *parts: str) -> str:
    return "|".join([*(f"creative commons attribution{part}" for part in parts), f"cc {code}", f"creativecommons org licen[sc]es {code}"])


_ND = ["no ?derivatives", "no ?derivs", "no derivative works"]
#: Label (its words are the license's SPDX identifier) and names as regular expressions over single-spaced
#: lower-case words.  A name that begins another one comes after it.
FAMILIES = [
    ("agpl", "(?:gnu )?affero general public licen[sc]e|(?:gnu )?agpl"),
    ("lgpl", "(?:gnu )?lesser general public licen[sc]e|(?:gnu )?library general public licen[sc]e|(?:gnu )?lgpl"),
    ("gpl", "(?:gnu )?general public licen[sc]e|gnu gpl|gpl"),
    ("gfdl", "(?:gnu )?free documentation licen[sc]e|(?:gnu )?gfdl|gnu fdl"),
    ("apache", "apache(?: software)? licen[sc]e|apache"),
    ("mpl", "mozilla public licen[sc]e|mpl"),
    ("epl", "eclipse public licen[sc]e|epl"),
    ("eupl", "european union public licen[sc]e|eupl"),
    ("cddl", "common development and distribution licen[sc]e|cddl"),
    ("artistic", "artistic licen[sc]e"),
    ("cc-by-nc-sa", _creative_commons("by nc sa", " non ?commercial share ?alike")),
    ("cc-by-nc-nd", _creative_commons("by nc nd", *(f" non ?commercial {nd}" for nd in _ND))),
    ("cc-by-nc", _creative_commons("by nc", " non ?commercial")),
    ("cc-by-nd", _creative_commons("by nd", *(f" {nd}" for nd in _ND))),
    ("cc-by-sa", _creative_commons("by sa", " share ?alike")),
    ("cc-by", _creative_commons("by", "")),
    ("cc0", "creative commons zero|cc0"),
    ("bsl", "boost software licen[sc]e|bsl"),
    ("0bsd", "bsd zero clause licen[sc]e|zero clause bsd licen[sc]e|0bsd"),
    ("bsd", "bsd(?: [0-9] clause)? licen[sc]e|[0-9] clause bsd licen[sc]e|bsd [0-9] clause|bsd"),
    ("mit", "mit(?: x11)? licen[sc]e|mit"),
    ("isc", "isc licen[sc]e|isc"),
    ("zlib", "zlib(?: libpng)? licen[sc]e|zlib"),
    ("unlicense", "the unlicense|unlicense"),
    ("sspl", "server side public licen[sc]e|sspl"),
    ("busl", "business source licen[sc]e|busl"),
    ("elastic", "elastic licen[sc]e"),
    ("polyform-noncommercial", "polyform noncommercial licen[sc]e"),
    ("odbl", "open database licen[sc]e|odbl"),
    ("odc-by", "open data commons attribution licen[sc]e|odc by"),
    ("pddl", "public domain dedication and licen[sc]e|pddl"),
    ("ogl", "open government licen[sc]e"),
    ("ofl", "(?:sil )?open font licen[sc]e|(?:sil )?ofl"),
    ("ms-pl", "microsoft public licen[sc]e|ms pl"),
    ("ms-rl", "microsoft reciprocal licen[sc]e|ms rl"),
    ("psf", "python software foundation licen[sc]e|psf licen[sc]e|psf"),
    ("php", "php licen[sc]e"),
    ("ruby", "ruby licen[sc]e"),
    ("wtfpl", "do what the fuck you want to public licen[sc]e|wtfpl"),
    ("openssl", "openssl licen[sc]e"),
    ("ncsa", "(?:university of illinois )?ncsa open source licen[sc]e"),
    ("afl", "academic free licen[sc]e"),
    ("osl", "open software licen[sc]e"),
    ("ecl", "educational community licen[sc]e"),
    ("apsl", "apple public source licen[sc]e|apsl"),
    ("cpal", "common public attribution licen[sc]e"),
    ("cpl", "common public licen[sc]e"),
    ("ipl", "ibm public licen[sc]e"),
    ("npl", "netscape public licen[sc]e"),
    ("qpl", "q public licen[sc]e"),
    ("rpl", "reciprocal public licen[sc]e"),
    ("zpl", "zope public licen[sc]e"),
    ("lppl", "latex project public licen[sc]e|lppl"),
    ("cecill", "cecill(?: free software)? licen[sc]e|cecill"),
    ("mulanpsl", "mulan permissive software licen[sc]e|mulan psl"),
    ("upl", "universal permissive licen[sc]e"),
    ("blueoak", "blue oak model licen[sc]e"),
    ("postgresql", "postgresql licen[sc]e"),
    ("ftl", "freetype(?: project)? licen[sc]e"),
    ("vim", "vim licen[sc]e"),
    ("json", "json licen[sc]e"),
    ("beerware", "beer ?ware licen[sc]e|beerware"),
]
#: A version behind a name.
VERSION = "(?:(?: version| ?v)? ?[0-9](?: [0-9])?)?(?: only| or later)?"
#: Characteristic sentences of license texts.
SENTENCES = [
    ("bsl", "permission is hereby granted free of charge to any person or organization obtaining a copy"),
    ("0bsd", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted the software is provided as is"),
    ("zlib", "this software is provided as is without any express or implied warranty in no event will the authors be held liable"),
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy"),
    ("isc", "permission to use copy modify and or distribute this software for any purpose"),
    ("bsd", "redistribution and use in source and binary forms with or without modification"),
    ("unlicense", "this is free and unencumbered software released into the public domain"),
]
#: Words that, followed by "under", introduce the name of a license.
VERBS = "released|distributed|available|published"
#: Every plain phrase and every match of the signature rules holds one of these.
KEYWORDS = "|".join(["licen[sc]", "creative commons", f"(?:{VERBS}) under", *(sentence for _, sentence in SENTENCES)])


#: Names that are ordinary phrases too; on their own they count only with a version behind them.
PHRASE_NAMES = {"artistic"}


def signature_tiers() -> list[list[tuple[str, str]]]:
    """(label, regular expression) in order of priority, by tier: whole sentences, then statements that name a
    license, then bare license names."""
    lead = f"(?:(?:re)?licen[sc]ed|{VERBS}) under(?: the| an?)?(?: terms of the)?"
    statements, bare = [], []
    for label, names in FAMILIES:
        statements += [(label, f"spdx license identifier (?:{names}|{label.replace('-', ' ')}){VERSION}"),
                  (label, f"{lead} (?:{names}){VERSION}")]
    for label, names in FAMILIES:
        full = "|".join(n for n in names.split("|") if "licen" in n or "creative commons" in n)
        version = " (?:version |v ?)?[0-9](?: [0-9])?" if label in PHRASE_NAMES else VERSION
        bare += [(label, f"(?:{full}){version}")] if full else []
    return [SENTENCES, statements, bare]


def signature_rules() -> list[tuple[str, str]]:
    """All rules of :func:`signature_tiers`, in order of priority."""
    return [rule for tier in signature_tiers() for rule in tier]


def spaced_words(text: Column) -> Column:
    """The lower-case words of a text, each with one space before it, and a space at the end."""
    text = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.regexp_replace(F.concat(F.lit(" "), text, F.lit(" ")), GAP, " ")


def scan_licenses(docs: DataFrame, rules: list[tuple[str, str]] | None = None) -> DataFrame:
    """Find license phrases and signatures in every whole text.

    A keyword test comes first; only texts that pass it meet the rules (all do, if the caller brings
    its own rules).  The tiers of rules take turns: each scans what the ones before it have left, from left to
    right, and tries its rules in order at each word.  So a detection gives way to any that overlaps it and
    comes from a higher tier, wherever that starts, and detections inside another one are dropped.

    Returns doc_id, n_words, n_base, first_word, last_word (places of the plain phrases),
    base_labels, labels (all, comma-joined), score (share of the text's words in signatures, raised
    to 0.5 at least by any detection).  Null and empty texts have no words and no labels.
    """
    words = F.col("_words")
    licensed = words.rlike(KEYWORDS) if rules is None else F.lit(True)
    tiers = signature_tiers() if rules is None else [rules]
    phrase = " (?:" + "|".join(PHRASES) + ")(?= )"
    spaces = lambda text: F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))
    rows = docs.select("doc_id", spaced_words(F.col("text")).alias("_words"))
    rows = rows.select(
        "doc_id", (spaces(words) - 1).cast("long").alias("n_words"),
        F.when(licensed, F.regexp_count(words, F.lit(phrase))).otherwise(0).cast("long").alias("n_base"),
        F.when(licensed, words).otherwise(" ").alias("_left"),
        F.when(licensed & words.rlike(phrase), F.struct(
            spaces(F.regexp_extract(words, "(?s)^(.*?)" + phrase, 1)).alias("first"),
            spaces(F.regexp_extract(words, "(?s)^(.*)" + phrase, 1)).alias("last"))).alias("_at"),
        F.array_compact(F.array(*[F.when(words.contains(f" {p} "), F.lit(label)) for p, label in PHRASES.items()])).alias("_base"))

    def named(found: str, tier: list[tuple[str, str]]) -> Column:
        def label(match: Column) -> Column:
            chosen = F
            for name, rule in tier:
                chosen = chosen.when(match.rlike(f"^(?:{rule})$"), F.lit(name))
            return chosen

        return F.transform(F.array_distinct(found), label)

    for i, tier in enumerate(tiers):
        rule = F.lit(" (" + "|".join(f"(?:{r})" for _, r in tier) + ")(?= )")
        rows = rows.withColumns({f"_found{i}": F.regexp_extract_all("_left", rule, F.lit(1)), "_left": F.regexp_replace("_left", rule, F.lit(" |"))})
    every = [f"_found{i}" for i in range(len(tiers))]
    rows = rows.withColumn("_found", F.concat(*every))
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    covered = F.aggregate("_found", F.lit(0), lambda n, m: n + spaces(m) + 1)
    return rows.select(
        "doc_id", "n_words", "n_base", F.col("_at.first").cast("long").alias("first_word"),
        F.col("_at.last").cast("long").alias("last_word"), joined(F.col("_base")).alias("base_labels"),
        joined(F.concat("_base", *map(named, every, tiers))).alias("labels"),
        F.when((F.size("_found") == 0) & (F.col("n_base") == 0), 0.0)
        .otherwise(F.least(F.lit(1.0), 0.5 + covered / (2.0 * F.greatest("n_words", F.lit(1))))).alias("score"))
