"""Stages of the corpus pipeline on small made-up documents, each on its own and all in a row."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, size string, items string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(f"{rng.choice('bcdfg')}{rng.choice('aeiou')}{rng.randrange(900)}" for _ in range(words))


def rows_of(texts: dict) -> list[tuple]:
    return [(key, text, "en", "web" if key and key % 2 else None, len(text or ""), "own", "own") for key, text in texts.items()]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("q1", prose(900, 14)), ("q2", None)], "item_id string, text string").write.parquet(f"{root}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root


def test_one_row_of_each_group_stays(spark):
    text, other, third = (" ".join(f"{x}{i}" for i in range(30)) for x in "abc")
    rows = [(3, text), (3, text), (7, text), (None, text), (4, other), (None, third), (None, third), (None, "no copy of this one"), (5, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = corpus_pipeline.one_of_each_group(spark, docs, "")
    assert got.columns == docs.columns
    expected = [(3, text), (4, other), (None, third), (None, "no copy of this one"), (5, None)]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_quality_stage_drops_what_the_labels_call_bad(spark, folder, tmp_path):
    texts = {i: prose(i, 60) if i % 2 else "buy now !!! " * 30 + prose(i, 9) for i in range(60)} | {100: None}
    spark.createDataFrame([(i, i % 2, 0) for i in range(40)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    docs = spark.createDataFrame(rows_of(texts), SCHEMA)
    got = corpus_pipeline.good_quality(spark, docs, str(tmp_path))
    assert got.columns == docs.columns
    assert {r["doc_id"] for r in got.collect()} - {100} == {i for i in range(60) if i % 2}


def test_line_stage_keeps_the_first_and_counts_again(spark):
    shared = prose(1, 12)
    docs = spark.createDataFrame(rows_of({1: f"one\n{shared}", 2: f"{shared}\ntwo", 3: shared, 4: None, 5: ""}), SCHEMA)
    got = {r["doc_id"]: (r["text"], r["n_chars"]) for r in corpus_pipeline.without_shared_lines(spark, docs, "").collect()}
    assert got == {1: (f"one\n{shared}", len(shared) + 4), 2: ("two", 3), 4: (None, None), 5: ("", 0)}


def test_benchmark_stage(spark, folder):
    leak = " ".join(prose(900, 14).split()[2:13]).upper()
    docs = spark.createDataFrame(rows_of({1: f"see {leak}", 2: prose(2, 30), 3: None, 4: " ".join(leak.split()[:9])}), SCHEMA)
    got = corpus_pipeline.without_benchmark(spark, docs, folder)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, docs.where("doc_id <> 1").collect()))


def test_mixing_stage_repeats_whole_rows(spark):
    docs = spark.createDataFrame(rows_of({i: prose(i, 20) for i in range(200)}), SCHEMA)
    got = corpus_pipeline.mixed_sources(spark, docs, "")
    assert got.columns == [*docs.columns, "copy"]
    assert got.drop("copy").distinct().exceptAll(docs).count() == 0
    assert abs(got.count() - 300) <= 4 and got.agg(F.max("copy")).first()[0] == 2


def test_all_stages_in_a_row(spark, folder, tmp_path):
    long_text = prose(5, 80)
    texts = {i: prose(100 + i, 50) for i in range(10, 40)} | {1: long_text, 2: long_text + " end", 3: f"{prose(7, 30)}\n{prose(900, 14)}", 4: None}
    root = str(tmp_path)
    for table in ("benchmark", "labels"):
        spark.read.parquet(f"{folder}/{table}.parquet").write.parquet(f"{root}/{table}.parquet")
    spark.createDataFrame(rows_of(texts), SCHEMA).write.parquet(f"{root}/documents.parquet")
    got = {r["doc_id"] for r in corpus_pipeline.run(spark, root).collect()}
    assert got <= {*range(10, 40), 1, 4} and len(got) > 25
    spark.createDataFrame([], SCHEMA).write.mode("overwrite").parquet(f"{root}/documents.parquet")
    assert corpus_pipeline.run(spark, root).collect() == []
