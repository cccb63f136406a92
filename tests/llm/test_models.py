"""Scores of toxicity, quality and language: accuracy on documents that the models haven't seen, and odd rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from finmart.llm import language, quality, queries, toxicity
from finmart.llm.blocks import text_blocks


@pytest.fixture(scope="module")
def corpus(data_root):
    return str(data_root / "sf0.1")


def held_out_share(found, truth, predicted, label):
    both = found.where("held_out").join(truth.where(F.col(label).isNotNull()), "doc_id")
    return both.agg(F.avg((F.col(predicted) == F.col(label)).cast("double"))).first()[0]


def test_held_out_accuracy(spark, corpus):
    labels, docs = queries.read(spark, corpus, "labels"), queries.read(spark, corpus, "documents").select("doc_id", "lang")
    assert held_out_share(queries.toxicity_scores(spark, corpus), labels, "predicted", "toxic") > 0.97
    assert held_out_share(queries.quality_scores(spark, corpus), labels, "predicted", "quality") > 0.97
    assert held_out_share(queries.languages(spark, corpus), docs, "lang_pred", "lang") > 0.97


def test_odd_texts_and_no_labels(spark):
    rows = [(1, None), (2, ""), (3, "12 34 !"), (4, "x" * 200_000), (None, "some words"), (4, "some words")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("score", F.lit("old"))
    none = docs.withColumns({"label": F.lit(None).cast("int"), "lang": F.lit(None).cast("string")})
    toxic = toxicity.score(docs, toxicity.train(docs, none, label="label"))
    good = quality.score(docs, quality.train(docs, none, label="label"))
    for found in (toxic, good):
        assert found.count() == len(rows) and found.where("score BETWEEN 0 AND 1").count() == len(rows)
    assert {r["lang_pred"] for r in language.identify(docs, language.train(none)).collect()} == {"und"}
    empty = none.where("false")
    assert toxicity.score(empty, toxicity.train(empty, empty, label="label")).count() == 0
    assert quality.score(empty, quality.train(empty, empty, label="label")).count() == 0
    assert language.identify(empty, language.train(empty)).count() == 0


def plain_chances(counts):
    """Interpolated Kneser-Ney over byte strings, one context at a time."""
    kinds = [counts]
    while any(len(g) > 1 for g in kinds[-1]):
        kinds.append({s: sum(1 for g in kinds[-1] if (g[1:] or g) == s) for s in {g[1:] or g for g in kinds[-1]}})

    def chance(gram, level):
        if level == len(kinds):
            return 1 / toxicity.ALPHABET
        same = {g: n for g, n in kinds[level].items() if g[:-1] == gram[:-1]}
        if not sum(same.values()):
            return chance(gram[1:] or gram, level + 1)
        own = max(same.get(gram, 0) - toxicity.DISCOUNT, 0)
        seen = sum(n > 0 for n in same.values())
        return (own + toxicity.DISCOUNT * seen * chance(gram[1:] or gram, level + 1)) / sum(same.values())

    return chance


def test_models_equal_plain_kneser_ney():
    toxic, plain = {b" a": 3, b" ab": 2, b"abc": 1, b" b": 1, b" \xc3": 1}, {b" a": 1, b" ac": 4, b" b": 2, b"abc": 2, b" ab": 1}
    grams = sorted({*toxic, *plain}, key=lambda g: int.from_bytes(g))
    model = toxicity.ToxicityModel.fit(np.array([int.from_bytes(g) for g in grams], np.uint64), *(np.array([c.get(g, 0) for g in grams]) for c in (toxic, plain)))
    classes = [plain_chances({g: c.get(g, 0) for g in grams}) for c in (toxic, plain)]
    assert model.seen[1] == pytest.approx([np.log(classes[0](g, 0) / classes[1](g, 0)) for g in grams])


def test_margin_is_the_mean_of_the_most_toxic_words(monkeypatch):
    rng = np.random.default_rng(2)
    words = ["bad", "awful", "nice", "tea", "é", "x" * 40]
    grams = np.unique(np.concatenate([toxicity.packed_grams(b, 8) for b in text_blocks(pa.array([" ".join(words)]))]).view(np.uint64))
    model = toxicity.ToxicityModel.fit(grams, rng.integers(0, 5, len(grams)), rng.integers(0, 5, len(grams)))
    texts = [" ".join(rng.choice(words, n)) for n in (0, 1, 2, 2, 9, 60, 300)] + [None, "bad bad"]
    one = {w: model.margins(pa.array([w]))[0] * toxicity.TOP_WORDS for w in words}
    best = [sorted((one[w] for w in (t or "").split()), reverse=True)[: toxicity.TOP_WORDS] for t in texts]
    for size in (1 << 20, 64):
        monkeypatch.setattr(toxicity, "BLOCK_BYTES", size)
        assert model.margins(pa.array(texts)) == pytest.approx([sum(b) / toxicity.TOP_WORDS for b in best])


def test_toxicity_learns_from_every_labelled_text(spark):
    # Each text is a made-up word of its own.
    docs = spark.range(5_000).selectExpr("id AS doc_id", "format_string('w%05d', id) AS text", "int(id % 2000 = 0) AS toxic")
    model = toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    words = np.array([int.from_bytes(f" w{i:05d}".encode()) for i in range(5_000)], np.uint64)
    assert np.isin(words, model.seen[0]).all()


def test_toxicity_training_leaves_no_model_in_memory(spark, monkeypatch):
    sent, send = [], type(spark.sparkContext).broadcast
    monkeypatch.setattr(type(spark.sparkContext), "broadcast", lambda self, value: sent.append(send(self, value)) or sent[-1])
    docs = spark.createDataFrame([(i, "nice tea" if i % 2 else "bad tea", i % 2) for i in range(20)], "doc_id long, text string, toxic int")
    toxicity.train(docs.select("doc_id", "text"), docs.select("doc_id", "toxic"))
    assert len(sent) == toxicity.PARTS
    for model in sent:
        with pytest.raises(Exception, match="destroyed"):
            model.unpersist()


def test_texts_without_label_are_left_out_early(spark):
    docs = spark.range(20_000).selectExpr("id AS doc_id", "'tea' AS text")
    known = docs.where("doc_id % 10 = 3").select("doc_id")
    likely = toxicity._likely_labelled(docs, known, "doc_id")
    assert likely.join(known, "doc_id", "left_semi").count() == 2_000 and likely.count() < 2_100
    assert toxicity._likely_labelled(docs, known.selectExpr("int(doc_id) AS doc_id"), "doc_id").count() == 20_000


def test_spans_of_mixed_languages(spark):
    english, greek = "the cat and the dog sat on the mat with the hat ", "και το σκυλί ήταν στο σπίτι με την γάτα "
    german = "der hund und die katze sind nicht auf dem tisch und das ist gut "
    model = language.train(spark.createDataFrame([(english * 5, "en"), (greek * 5, "el"), (german * 5, "de")], "text string, lang string"))
    texts = [(1, english * 3 + german * 2), (2, greek), (3, "123"), (4, german + greek * 3)]
    got = {r["doc_id"]: r for r in language.identify(spark.createDataFrame(texts, "doc_id long, text string"), model).collect()}
    assert [s["lang"] for s in got[1]["spans"]] == ["en", "de"] and abs(got[1]["spans"][1]["start"] - len(english) * 3) < 15
    assert (got[2]["lang_pred"], got[2]["score"], got[3]["lang_pred"]) == ("el", 1.0, "und")
    assert [s["lang"] for s in got[4]["spans"]] == ["de", "el"]


def test_long_texts_score_as_short_ones(spark, monkeypatch):
    english, german = "the cat and the dog sat on the mat ", "der hund und die katze sind auf dem tisch "
    model = language.train(spark.createDataFrame([(english, "en"), (german, "de")] * 3, "text string, lang string"))
    texts = pa.array([english * 30 + german * 50, german, "", english * 9 + "x" * 900])
    whole = model.label(texts)
    monkeypatch.setattr(language, "BLOCK_BYTES", 100)
    assert model.label(texts) == whole


def test_each_ngram_has_its_own_counts(spark):
    # The two words are made up; as numbers, their last n-grams differ by a multiple of 2**17 - 1.
    model = language.train(spark.createDataFrame([("abfh", "x"), ("cdeg", "y")], "text string, lang string"))
    block = next(text_blocks(pa.array(["abfh cdeg"])))
    scores = model.word_scores(block)[2]
    assert scores[:, 0] - scores[:, 1] == pytest.approx([4 * np.log(3), -4 * np.log(3)], rel=1e-5)


def test_best_path_equals_trying_all_paths():
    rng = np.random.default_rng(1)
    for _ in range(200):
        scores = rng.normal(0, 3, (5, 2))
        paths = [[(p >> i) & 1 for i in range(5)] for p in range(32)]

        def total(path, scores=scores):
            return sum(s[k] for s, k in zip(scores, path, strict=True)) - 4 * sum(a != b for a, b in zip(path, path[1:], strict=False))

        assert total(language.best_path(scores, 4).tolist()) == pytest.approx(max(map(total, paths)))
