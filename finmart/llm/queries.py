"""Jobs over a folder of corpus tables: each applies one operator to a whole table and returns a digest of its result."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from finmart.llm import divergence, exact, importance, jaccard, language, lines, mixing, phrases, quality, tokens, toxicity, urls, warc
from finmart.session import stored


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def held_out(folds: int, fold: int) -> Column:
    """Whether a document belongs to the fold that models never learn from; a null id does."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == fold, F.lit(True))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it has more than 4,096 tokens."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return tokens.count_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, by models of the labelled documents outside the held-out fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    fold = held_out(4, 2)
    model = toxicity.train(docs.where(~fold), read(spark, data_dir, "labels").where(~fold))
    found = toxicity.score(docs.withColumn("held_out", fold), model)
    return found.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is of good quality, by a network fitted on labelled documents outside the held-out fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    fold = held_out(3, 1)
    network = quality.train(docs.where(~fold), read(spark, data_dir, "labels").where(~fold))
    found = quality.score(docs.withColumn("held_out", fold), network)
    return found.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learnt from the documents outside the held-out fold."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text", "lang")
    fold = held_out(4, 2)
    model = language.train(docs.where(~fold))
    return language.identify(docs.select("doc_id", fold.alias("held_out"), "text"), model)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page written to a web archive and read back, with its payload's digest and the page it repeats."""
    found = warc.archive_pages(read(spark, data_dir, "pages").select("page_id", "url", "html"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the one that stays of all with the same text."""
    return exact.exact_duplicates(read(spark, data_dir, "documents").select("doc_id", "text"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 1.5 times the corpus takes, with sources at their target weights."""
    docs = read(spark, data_dir, "documents").select("doc_id", "source", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(stored(docs, "document-sizes"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "source")


def benchmark_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of every document lie in a passage of ten words that a benchmark item has too."""
    found = phrases.find_passages(read(spark, data_dir, "documents").select("doc_id", "text"), read(spark, data_dir, "benchmark"))
    items = F.sha2(F.concat_ws(",", "items").cast("binary"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), items.alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def similar_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group that it belongs to by links of 85 percent common four-word shingles."""
    return jaccard.similar_documents(read(spark, data_dir, "documents").select("doc_id", "text"), words=4, percent=85)


def unshared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the passages of lines that an earlier document has."""
    return lines.drop_shared_lines(read(spark, data_dir, "documents").select("doc_id", "text"))


def target_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A tenth of all documents, drawn with odds that follow how much their words are those of the benchmark."""
    docs = read(spark, data_dir, "documents").select("doc_id", "text")
    return importance.resample(docs, read(spark, data_dir, "benchmark").select("text"))


def source_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language are apart, and the terms that set each source apart from its language."""
    return divergence.audit_sources(read(spark, data_dir, "documents").select("text", "lang", "source"))


SITE_RULES = [
    urls.Rule("allow", "com"),
    urls.Rule("block", "example.com", "/en/"),
    urls.Rule("allow", "www.example.com", "/en/"),
    urls.Rule("block", "net", "/es/"),
    urls.Rule("block", "net", "/fr/"),
]


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether every page's address is allowed, by rules on sites and by the other addresses of the same page."""
    pages = read(spark, data_dir, "pages")
    judged = urls.judge_pages(pages.select("page_id", "url"), SITE_RULES, urls.declared_links(pages))
    return judged.select("page_id", "host", "path", "rule", "verdict")
