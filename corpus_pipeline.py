"""From raw documents to a training mix: keep good texts, drop what repeats or leaks a benchmark, mix the sources.

Each stage takes the documents that the stage before it has kept. The stages run one after the other on
any folder with the tables ``documents``, ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import jaccard, lines, mixing, phrases, quality
from finmart.llm.queries import read
from finmart.session import stored


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality network, fitted on the labelled ones, doesn't reject. Null and empty texts are scored as no bytes."""
    network = quality.train(docs, read(spark, sf_dir, "labels"))
    scored = quality.score(docs.withColumn("_text", F.col("text")), network, text="_text", into="_quality")
    return scored.where("_quality >= 0.5").select(*docs.columns)


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of earlier ones; those that have nothing left go. Texts that were null or empty before stay."""
    cleaned = lines.drop_shared_lines(docs)
    emptied = (F.size("removed_lines") > 0) & ~F.col("text").rlike(lines.WORD)
    kept = cleaned.where(~F.coalesce(emptied, F.lit(False)))
    if "n_chars" in docs.columns:
        kept = kept.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return kept.select(*docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of similar documents the one with the smallest id. Documents without words all stay."""
    return jaccard.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a passage of a benchmark item. Those without words have none and stay."""
    # Columns with the names of new ones step aside.
    aside = {c: f"_{c}" for c in ("n_words", "n_hit", "items") if c in docs.columns}
    found = phrases.find_passages(docs.withColumnsRenamed(aside), read(spark, sf_dir, "benchmark"))
    return found.where("n_hit = 0").select(*[F.col(aside.get(c, c)).alias(c) for c in docs.columns])


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The training mix: each document as often as its source's target weight takes it.

    A null source is a source of its own. Documents without words add nothing to a target and are taken like others of their source.
    """
    whole = F.struct(*docs.columns).alias("document")
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"), whole)
    return mixing.taken(mixing.mix(sized)).select("document.*", "copy")


STAGES = [
    ("quality classifier", good_quality),
    ("line dedup", without_shared_lines),
    ("n-gram Jaccard join", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("source mixing", mixed_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, each stage's result written before the next one reads it."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
