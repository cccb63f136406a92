"""Groups of similar documents against all pairs compared one by one."""

from __future__ import annotations

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from finmart.llm import jaccard


def brute_force(rows, words, percent):
    sets = []
    for _, text in rows:
        w = re.findall("[^\x20\x09-\x0d]+", "".join(c.lower() if c < "\x7f" else c for c in text or ""))
        sets.append({tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set())
    root = list(range(len(rows)))

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= percent * len(a | sets[j]):
                root[top(i)] = top(j)
    least = {}
    for i, (key, _) in enumerate(rows):
        least[top(i)] = min(least.get(top(i), key), key)
    return {key: (len(sets[i]), least[top(i)]) for i, (key, _) in enumerate(rows)}


def edited(rng, words, edits):
    out = list(words)
    for _ in range(edits):
        at = rng.randrange(len(out))
        out[at : at + rng.randint(0, 1)] = [f"n{rng.randrange(10**6)}"] * rng.randint(0, 1)
    return out


@pytest.mark.parametrize(("words", "percent", "frame"), [(4, 85, 2_000_000), (1, 75, 400)])
def test_components_equal_brute_force(spark, words, percent, frame):
    rng = random.Random(words)
    passage = [f"p{i}" for i in range(30)]
    rows, key = [], 1000
    for length in [1, 2, 3, 4, 5, 6, 7, 9, 12, 20, 33, 60, 100, 200]:
        for _ in range(3):
            base = [f"w{rng.randrange(10**6)}" for _ in range(length)]
            if rng.random() < 0.5:
                base += passage
            for copy in range(8):
                rows.append((key, " ".join(edited(rng, base, rng.randint(0, max(1, length // 25)) if copy else 0))))
                key -= 1
    rows += [(2001, None), (2002, ""), (2003, " \n\t "), (2004, "Same Words here NOW and then"), (2005, "same words HERE now\nand then"), (2006, "É a b c d e"), (2007, "é a b c d e")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in jaccard.similar_documents(docs, words=words, percent=percent, frame_shingles=frame).collect()}
    want = brute_force(rows, words, percent)
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {}
    assert len({v[1] for v in want.values()}) < len(rows) - 50


def test_repeated_rows_null_keys_and_no_rows(spark):
    schema = "doc_id long, text string"
    docs = spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f"), (1, "a b c d e f"), (2, None)], schema)
    got = sorted((r["doc_id"] or -1, r["component_id"]) for r in jaccard.similar_documents(docs).collect())
    assert got == [(-1, 1), (1, 1), (1, 1), (2, 2)]
    assert jaccard.similar_documents(spark.createDataFrame([], schema)).collect() == []


def test_alike_sets_share_a_signature():
    rng = np.random.default_rng(3)
    for percent in (75, 80, 85, 95):
        parts = jaccard.Parts(percent)
        for size in [*range(1, 60), *rng.integers(60, 3000, 60)]:
            for _ in range(20 if size < 60 else 2):
                whole = np.unique(rng.integers(0, 1 << 64, size, dtype=np.uint64))
                lost = rng.integers(0, len(whole) * (100 - percent) // 100 + 1)
                cut = rng.integers(0, lost + 1)
                whole = rng.permutation(whole)
                a, b = np.sort(whole[cut:]), np.sort(np.r_[whole[:cut], whole[lost:]])
                if np.array_equal(a, b) or 100 * len(np.intersect1d(a, b)) < percent * len(np.union1d(a, b)):
                    continue
                (left, left_kinds), (right, right_kinds) = parts.signatures(a), parts.signatures(b)
                common, i, j = np.intersect1d(left, right, return_indices=True)
                enough = [
                    (own := kinds[at] % 4 == kind).sum() > (kinds[at][own] // 4).max(initial=0)
                    for kind in range(4)
                    for kinds, at in ((left_kinds, i), (right_kinds, j))
                ]
                # Of one kind both have more signatures in common than either does without.
                assert any(x and y for x, y in zip(enough[::2], enough[1::2], strict=True)), (percent, size, lost, cut)
                assert max(len(left), len(right)) <= size + 40


def test_sets_with_a_passage_in_common_are_no_candidates(spark):
    rng = random.Random(9)
    passage = " ".join(f"p{i}" for i in range(80))
    rows = [(i, f"{passage} " + " ".join(f"w{rng.randrange(10**9)}" for _ in range(100))) for i in range(300)]
    rows += [(1000 + i, text + " more") for i, text in rows[:5]]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    found = jaccard.candidates(docs, 4, 85)
    assert found.select("node").distinct().count() < 100
    got = {r["doc_id"]: r["component_id"] for r in jaccard.similar_documents(docs, words=4, percent=85).collect()}
    assert got == {key: key % 1000 if key >= 1000 else key for key, _ in rows}


def test_common_signatures_across_batches():
    rng = np.random.default_rng(4)
    rows = sorted({(int(a), int(b)) for a, b in rng.integers(0, 12, (60, 2))} | {(20, 1)})
    rows = sorted(rows + rows[::3])
    owners = {a: {y for x, y in rows if x == a} for a, _ in rows}
    for size in (1, 2, 3, 7, 100):
        batches = [pa.RecordBatch.from_arrays([pa.array([r[0] for r in part]), pa.array([r[1] for r in part]), pa.array([0] * len(part), pa.int32())], names=["signature", "node", "kind"]) for part in (rows[i : i + size] for i in range(0, len(rows), size))]
        got = [(r["signature"], r["node"]) for b in jaccard._common(iter(batches)) for r in b.to_pylist()]
        assert got == sorted({r for r in rows if len(owners[r[0]]) > 1}), size


def test_low_similarity_is_refused():
    with pytest.raises(ValueError, match="from 75 to 100"):
        jaccard.Parts(60)
