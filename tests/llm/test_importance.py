"""The draw of target-like documents against a plain Python version."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import pytest

from finmart.llm import importance

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text, words):
    found = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))
    return Counter(" ".join(found[i : i + n]) for n in range(1, words + 1) for i in range(len(found) - n + 1)), len(found)


def plainly(rows, target, words, buckets, percent, least):
    def hashed(text):
        out = Counter()
        for gram, n in features(text, words)[0].items():
            out[crc32(gram.encode()) % buckets] += n
        return out

    corpus, wanted = Counter(), Counter()
    for _, text in rows:
        corpus += hashed(text)
    for text in target:
        wanted += hashed(text)
    s_all, t_all = corpus.total(), wanted.total()
    gain = {b: math.floor(1000 * math.log((wanted[b] + 1) * (s_all + buckets) / ((corpus[b] + 1) * (t_all + buckets)))) for b in range(buckets)}
    out = []
    for key, text in rows:
        own = hashed(text)
        weight = sum(gain[b] * n for b, n in own.items())
        h = int(hashlib.sha256(f"2024:{'' if key is None else key}".encode()).hexdigest()[:8], 16)
        out.append([key, own.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), None])
    long_enough = sorted((r for r, (_, text) in zip(out, rows, strict=True) if features(text, 1)[1] >= least), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    for i, row in enumerate(long_enough[: len(long_enough) * percent // 100], 1):
        row[4] = i
    return sorted(map(repr, map(tuple, out)))


@pytest.mark.parametrize(("words", "buckets", "percent"), [(1, 10_000, 10), (3, 64, 55)])
def test_draw_equals_a_plain_version(spark, words, buckets, percent):
    rng = random.Random(words)
    vocabulary = ["The", "the", "cat", "É", "é", "Σας", "中文", "end.", "x-ray", "\n", "\x7f", "a_b", "42", "  "]
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.choice([3, 30, 80])))) for i in range(150)]
    rows += [(500, None), (501, ""), (502, " ,.\t"), (None, rows[2][1] * 3), (503, "cat mat " * 40_000), (7, rows[7][1])]
    target = ["the cat and the É", None, "x-ray 42"]
    docs = spark.createDataFrame([(k, t, "old", 5) for k, t in rows], "doc_id long, text string, weight string, pages int").repartition(7)
    found = importance.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), words=words, buckets=buckets, percent=percent)
    assert found.columns == ["doc_id", "pages", "n_features", "weight", "score", "rank"]
    got = sorted(repr(tuple(r)) for r in found.drop("pages").collect())
    assert got == plainly(rows, target, words, buckets, percent, 20)


def test_no_rows_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    docs = spark.createDataFrame([(1, "one two " * 20), (2, None)], "doc_id long, text string")
    assert importance.resample(none, docs).collect() == []
    assert {r["doc_id"]: r["n_features"] for r in importance.resample(docs, none, percent=100).collect()} == {1: 40, 2: 0}
