"""The audit of sources against a plain Python version over dense counts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from finmart.llm import divergence

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def plainly(rows, least, top):
    counts, docs, langs = defaultdict(Counter), defaultdict(Counter), defaultdict(set)
    for text, lang, source in rows:
        lang, source = lang or "", source or ""
        terms = [t.translate(ASCII_LOWER) for t in re.findall("[^\x00-\x40\x5b-\x60\x7b-\x7f]+", text or "")]
        langs[lang].add(source)
        docs[lang].update(set(terms))
        for group in ((lang, source), (lang, None)):
            counts[group].update(terms)
    out = []
    for lang, sources in langs.items():
        kept = [t for t, n in docs[lang].items() if n >= least]

        def shares(group, kept=kept):
            size = sum(counts[group][t] for t in kept)
            return {t: 1 + 10**9 * (counts[group][t] + 5) // (size + 5 * len(kept)) for t in kept}

        whole = shares((lang, None))
        for source in sources:
            own = shares((lang, source))
            pairs = [(sum(abs(own[t] - p) for t, p in shares((lang, other)).items()), other) for other in sources - {source}]
            terms = [(own[t] - whole[t], t) for t in kept if counts[lang, source][t] and own[t] > whole[t]]
            for part, found, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                found.sort(key=lambda x: (-x[0], x[1].encode()))
                out += [(lang, source, part, item, value, i) for i, (value, item) in enumerate(found[:most], 1)]
    return sorted(out)


@pytest.mark.parametrize(("least", "top", "held"), [(3, 50, 400_000), (8, 4, 10)])
def test_audit_equals_a_plain_version(spark, least, top, held, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_TERMS", held)
    rng = random.Random(least)
    vocabulary = [f"{a}{b}" for a in "aAbcéÉ中" for b in ("x", "Yz", "-k", "_q", "ß", "", "7")]
    rows = []
    for _ in range(400):
        lang, source = rng.choice([("en", "web"), ("en", "web"), ("en", "news"), ("en", "books"), ("de", "web"), ("de", "news"), (None, "x"), ("fr", None)])
        some = vocabulary[: 30 if source == "news" else 49]
        rows.append((" ".join(rng.choice(some) for _ in range(rng.randrange(12))), lang, source))
    rows += [(None, "en", "silent"), ("", "de", "silent"), ("only once", "it", "a"), ("other words", "it", "b"), ("ax " * 500_000, "en", "web"), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "text string, lang string, source string").repartition(6)
    got = divergence.audit_sources(docs, least_docs=least, top=top)
    assert sorted(map(tuple, got.collect())) == plainly(rows, least, top)


def test_no_rows(spark):
    assert divergence.audit_sources(spark.createDataFrame([], "text string, lang string, source string")).collect() == []


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(divergence, "PIECE_BYTES", 7)
    assert divergence.term_counts(b"One two, THREE-two one " * 50) == {b"one": 100, b"two": 100, b"three": 50}
