"""Token counts, exact copies, benchmark passages, line dedup and mixing against plain Python versions."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from finmart.llm import exact, lines, mixing, phrases, tokens

ASCII_LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, n_tokens string"


def made_up(seed: int, rows: int = 120) -> list[tuple]:
    """Texts of few words, so that passages, lines and whole texts repeat; with empty, null and long ones."""
    rng = random.Random(seed)
    words = ["The", "the", "cat", "É", "é", "mat-3", "Σας", "  ", "\n", "x" * 50, "中文", "<s>", "end.", "🎉", "\t"]
    out = [(i, " ".join(rng.choice(words) for _ in range(rng.choice([1, 5, 12, 40]))), "old") for i in range(rows)]
    out += [(rows, None, None), (rows + 1, "", ""), (rows + 2, "a b " * 30_000, ""), (None, "no key", ""), (3, out[3][1], "old"), (rows + 3, out[5][1].translate(ASCII_LOWER), "")]
    return out


def test_token_counts_equal_the_models_library(spark):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, rows = sentencepiece.SentencePieceProcessor(model_file=path), made_up(1)
    got = tokens.count_tokens(spark.createDataFrame(rows, SCHEMA), path, limit=30)
    assert got.columns == ["doc_id", "n_bytes", "n_tokens", "over_limit"]
    want = [(d, len((t or "").encode()), n := len(model.encode(t or "")), n > 30) for d, t, _ in rows]
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, want))


@pytest.mark.parametrize("bits", [63, 3])
def test_exact_copies_with_and_without_clashing_fingerprints(spark, bits):
    rows, groups = made_up(2), defaultdict(list)
    rows += [(1000 + i, ("long text " * 400 + str(i % 3)).upper() if i % 2 else "long text " * 400 + str(i % 3), "") for i in range(12)]
    for d, t, _ in rows:
        groups[hashlib.sha256((t or "").translate(ASCII_LOWER).encode()).hexdigest()].append(d)
    got = exact.exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), bits=bits).collect()
    assert len(got) == len(rows)
    for r in got:
        own = groups[r["text_sha256"]]
        keep = max((d for d in own if d is not None), default=None)
        assert r["doc_id"] in own and (r["keep_id"], r["group_size"], r["kept"]) == (keep, len(own), r["doc_id"] == keep)


def test_benchmark_passages_equal_brute_force(spark):
    def words(text):
        return re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (text or "").translate(ASCII_LOWER))

    rng = random.Random(3)
    items = [(i, " ".join(rng.choice(["the", "É", f"w{rng.randrange(400)}"]) for _ in range(12))) for i in range(12)]
    rows = made_up(3, 20) + [(100 + i, f"Start {rng.choice(items)[1][rng.randrange(9) :].upper()}; {rng.choice(items)[1]}", "") for i in range(30)]
    items += [(3, "the cat"), (90, "cat É"), (91, "never seen words"), (92, None)]
    windows = defaultdict(set)
    for i, text in items:
        w = words(text)
        for k in range(max(0, len(w) - min(4, len(w)) + 1) if w else 0):
            windows[tuple(w[k : k + 4])].add(str(i))
    docs = spark.createDataFrame(rows, SCHEMA)
    found = phrases.find_passages(docs.withColumn("doc", F.lit("own")), spark.createDataFrame(items, "item_id long, text string"), window=4)
    assert found.columns == ["doc_id", "text", "n_tokens", "doc", "n_words", "n_hit", "items"]
    got = {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()}
    assert found.count() == len(rows)
    for d, text, _ in rows:
        w, hit, which = words(text), set(), set()
        for n in {len(x) for x in windows}:
            for k in range(len(w) - n + 1):
                if own := windows.get(tuple(w[k : k + n])):
                    hit.update(range(k, k + n))
                    which |= own
        assert got[d] == (len(w), len(hit), sorted(which)), (d, text)


def test_proximity_matches_hold_the_exact_ones(spark):
    docs = spark.createDataFrame([(1, "one two three four"), (2, "one x four three two"), (3, "one far far far far far four")], "doc_id long, text string")
    items = spark.createDataFrame([(7, "one two three four")], "item_id long, text string")
    got = {r["doc_id"]: (r["items"], r["near_items"]) for r in phrases.find_passages(docs, items, slop=3).collect()}
    assert got[1] == (["7"], ["7"]) and got[2] == ([], ["7"])


def test_shared_lines_stay_in_the_first_document(spark):
    common, other = "one two three four five six", "seven eight nine ten eleven"
    rows = [(5, f"{common}\nown line\n{other}"), (2, f"start\n{common}"), (7, f"{other}\n{common}"), (8, "start\nshort"), (9, None), (10, ""), (11, f"{common}\n{common}"), (None, "null key"), (2, f"start\n{common}")]
    got = lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r["doc_id"]: r["text"] for r in got}
    assert len(got) == len(rows)
    assert texts[2] == f"start\n{common}" and texts[5] == f"own line\n{other}"
    assert texts[7] == "" and texts[8] == "start\nshort" and texts[9] is None and texts[10] == ""
    assert {r["doc_id"]: r["removed_lines"] for r in got}[5] == [0]


def test_removed_lines_equal_brute_force(spark):
    rng = random.Random(12)
    kinds = ["a", "b b", "c\tc  c", "d", "e e e e e", "f é ü", "", "  \t", "g"]
    rows = [(rng.randrange(90), rng.choice(["\n", "\r\n"]).join(rng.choice(kinds) if rng.random() < 0.8 else f"own {i} {j}" for j in range(rng.randrange(12)))) for i in range(120)]
    rows = list({key: (key, text) for key, text in rows}.values()) + [(200, None), (201, "one\r\ntwo\r\nthree"), (202, "one\r\ntwo\r\nthree")]
    filled = {key: [(i, line.rstrip("\r"), len(re.findall("[^\x20\x09-\x0d]+", line))) for i, line in enumerate((text or "").split("\n")) if line.strip()] for key, text in rows}
    expected, seen = {}, set()
    for key in sorted(filled):
        own, runs, gone = filled[key], set(), set()
        for i in range(len(own)):
            for j in range(i + 1, len(own) + 1):
                if sum(n for _, _, n in own[i:j]) >= 5:
                    runs.add(run := tuple(line for _, line, _ in own[i:j]))
                    if run in seen:
                        gone.update(place for place, _, _ in own[i:j])
        seen |= runs
        expected[key] = sorted(gone)
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"doc": F.lit(1), "line": F.lit(2)}).repartition(4)
    found = lines.drop_shared_lines(docs)
    assert set(found.columns) == {*docs.columns, "n_lines", "removed_lines"}
    found = found.collect()
    assert {r["doc_id"]: r["removed_lines"] for r in found} == expected and sum(map(bool, expected.values())) > 20
    assert {r["doc_id"]: r["text"] for r in found}[202] == "one\r\ntwo\r\nthree"


def test_passage_of_short_lines_that_are_older_one_by_one(spark):
    menu = ["soup", "fish", "rice pudding", "tea", "cake"]
    rows = [(i, f"page {i}\n{line}") for i, line in enumerate(menu)] + [(10, "\n".join(menu)), (11, "today\n" + "\n".join(menu))]
    got = {r["doc_id"]: r["text"] for r in lines.drop_shared_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {11: "today"}


def test_patience_alignment_never_crosses():
    rng = random.Random(6)
    for _ in range(300):
        a, b = ([rng.randrange(12) for _ in range(rng.randrange(15))] for _ in range(2))
        found = lines.patience(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < n for (i, j), (k, n) in zip(found, found[1:], strict=False))


def test_blocks_are_found_in_any_order():
    assert lines.common_blocks([1, 2, 3, 4], [3, 4, 1, 2], [3] * 4, 5) == [0, 1, 2, 3]
    z, a, b = range(3)
    assert lines.common_blocks([z, a, b, a, b], [a, b, a, b, z, z], [2] * 6, 5) == [0, 1, 2, 3]
    rng = random.Random(8)
    for _ in range(500):
        size = [rng.randrange(1, 7) for _ in range(6)]
        first, then = ([rng.randrange(6) for _ in range(rng.randrange(15))] for _ in range(2))
        gone = set()
        for i in range(len(then)):
            for j in range(i + 1, len(then) + 1):
                if sum(size[x] for x in then[i:j]) >= 5 and any(first[k : k + j - i] == then[i:j] for k in range(len(first))):
                    gone.update(range(i, j))
        assert lines.common_blocks(first, then, [size[x] for x in then], 5) == sorted(gone)


def test_mix_comes_near_its_targets_and_repeats(spark):
    rng = random.Random(7)
    rows = [(i, rng.choice(["b", "a", None, "c"] if i % 3 else ["a"]), rng.randint(0, 300)) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mixed = mixing.mix(docs)
    got = mixed.collect()
    assert len(got) == len(rows) and {r["copies"] for r in got} <= {0, 1, 2}
    for source in {r["source"] for r in got}:
        own = [r for r in got if r["source"] == source]
        taken = sum(r["copies"] * r["size"] for r in own)
        assert abs(taken - own[0]["target"]) <= 0.02 * own[0]["target"] + 300
    again = {r["doc_id"]: r["copies"] for r in mixing.mix(docs.repartition(7)).collect()}
    assert again == {r["doc_id"]: r["copies"] for r in got}
    assert mixing.taken(mixed).count() == sum(r["copies"] for r in got)


def test_copies_come_from_whole_numbers_along_the_source(spark):
    # Documents of one size and key hash band are taken evenly: expected copies are 1.5 each, so 1 or 2 in turn.
    docs = spark.createDataFrame([(i, "a", 10) for i in range(400)], "doc_id long, source string, size long")
    copies = [r["copies"] for r in mixing.mix(docs).collect()]
    assert set(copies) == {1, 2} and abs(sum(copies) - 600) <= 1


def test_targets_stop_and_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000)], "origin string, size long")
    got = {r["origin"]: r["target"] for r in mixing.source_targets(sizes).collect()}
    # a stops at 20; b and c share the other 2995 as 1 to 2.
    assert got == pytest.approx({"a": 20.0, "b": 2995 / 3, "c": 2 * 2995 / 3})


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string, size long, item_id long")
    assert exact.exact_duplicates(none).count() == 0
    assert phrases.find_passages(none, none).count() == 0
    assert lines.drop_shared_lines(none).count() == 0
    assert mixing.mix(none).count() == 0
    assert tokens.count_tokens(none, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).count() == 0
