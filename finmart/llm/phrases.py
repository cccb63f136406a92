"""Benchmark passages in training documents, found with a positional inverted index. DataFrame functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.session import stored

# What stands between words: ASCII other than letters and digits.
BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
WINDOW = 10
RAREST = 2
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words(text: Column) -> Column:
    """The words of a text in order, in their own case; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BETWEEN), "")


def item_words(items: DataFrame, item: str = "item_id", text: str = "text") -> DataFrame:
    """``item, place, term, n_words``: the words of each item, A-Z lower-cased. Repeated items count once."""
    rows = items.select(F.col(item).cast("string").alias("item"), words(F.translate(text, _UPPER, _LOWER)).alias("words")).distinct()
    # Rows that share an id are told apart, so that no window runs from one text into another.
    rows = rows.withColumn("text_id", F.xxhash64("item", "words"))
    return rows.select("item", "text_id", F.size("words").alias("n_words"), F.posexplode("words").alias("place", "term"))


def positional_index(docs: DataFrame, terms: DataFrame, text: str = "text") -> DataFrame:
    """``doc, at, term_id``: where the documents have the words of ``terms`` (``term, term_id``).

    ``doc`` is a hash of the key and the text. Words of no item get no posting, and no text is shuffled.
    """
    found = docs.select("doc", F.posexplode(words(F.col(text))).alias("at", "word"))
    # lower() also changes letters beyond A-Z. It leads to every term that a word may equal; the second condition decides.
    near = terms.select("term_id", "term", F.lower("term").alias("lower"))
    joined = found.join(near, F.lower("word") == F.col("lower")).where((F.col("word") == F.col("term")) | (F.translate("word", _UPPER, _LOWER) == F.col("term")))
    return joined.select("doc", "at", "term_id")


def rarest_terms(places: DataFrame, counts: DataFrame, window: int = WINDOW) -> DataFrame:
    """``text_id, start, length, place, term_id, rank``: each window's ``RAREST`` rarest terms by their count in the documents.

    A window is ``window`` consecutive words of an item, or all words of a shorter one. One with a word
    that no document has can't occur and is left out.
    """
    starts = F.sequence(F.greatest(F.lit(0), F.col("place") - window + 1), F.least(F.col("place"), F.greatest(F.lit(0), F.col("n_words") - window)))
    spread = places.join(counts, "term_id", "left").select("text_id", "place", "term_id", "n", F.least(F.lit(window), "n_words").alias("length"), F.explode(starts).alias("start"))
    of = Window.partitionBy("text_id", "start")
    ranked = spread.withColumns({"known": F.count("n").over(of), "rank": F.row_number().over(of.orderBy("n", "place"))})
    return ranked.where((F.col("known") == F.col("length")) & (F.col("rank") <= RAREST)).select("text_id", "start", "length", "place", "term_id", "rank")


def aligned(postings: DataFrame, rare: DataFrame, slop: int = 0) -> DataFrame:
    """``doc, text_id, start, length, shift``: where the rarest terms of a window stand at their distance in a document.

    Every posting gives the place where its window would begin (``shift`` is that place in the document less
    its place in the item). The lists of a window's terms are intersected on it. With ``slop`` the terms may
    stand that many words nearer or farther from each other, in either order: a proximity match.
    """
    shifted = postings.join(rare, "term_id").select("doc", "text_id", "start", "length", "rank", (F.col("at") - F.col("place")).alias("shift"))
    key = ["doc", "text_id", "start", "length"]
    first = shifted.where("rank = 1").drop("rank").distinct()
    if slop == 0:
        lists = shifted.groupBy(*key, "shift").agg(F.countDistinct("rank").alias("lists"))
        return lists.where(F.col("lists") == F.least(F.lit(RAREST), "length")).drop("lists")
    other = shifted.where("rank > 1").select(*key, F.col("shift").alias("other"))
    band = F.floor(F.col("shift") / (slop + 1))
    near = first.withColumn("band", F.explode(F.array(band - 1, band, band + 1))).join(other.withColumn("band", F.floor(F.col("other") / (slop + 1))), [*key, "band"])
    return near.where(F.abs(F.col("other") - F.col("shift")) <= slop).select(*key, "shift").distinct()


def occurrences(candidates: DataFrame, postings: DataFrame, places: DataFrame) -> DataFrame:
    """``doc, text_id, at, length``: the candidates whose every word stands where the item has it."""
    item = places.select("text_id", "place", "term_id")
    wanted = candidates.withColumn("place", F.explode(F.sequence(F.col("start"), F.col("start") + F.col("length") - 1)))
    wanted = wanted.join(item, ["text_id", "place"]).withColumn("at", F.col("place") + F.col("shift"))
    # Windows overlap, and so do the places they need: each is looked up once.
    needed = wanted.select("doc", "at", "term_id").distinct()
    present = postings.join(needed, ["doc", "at", "term_id"], "left_semi").distinct()
    key = ["doc", "text_id", "start", "length", "shift"]
    whole = wanted.join(present, ["doc", "at", "term_id"]).groupBy(*key).agg(F.count("*").alias("n")).where("n = length")
    return whole.select("doc", "text_id", (F.col("start") + F.col("shift")).alias("at"), "length")


def find_passages(docs: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text", item: str = "item_id", item_text: str = "text", window: int = WINDOW, slop: int = 0) -> DataFrame:
    """Add ``n_words``, ``n_hit`` and ``items`` to the rows of ``docs``; with ``slop`` also ``near_items``.

    A document word is hit when it lies in an occurrence of ``window`` consecutive words of an item, or of
    all words of a shorter one. Words are compared after lower-casing A-Z. ``items`` has the ids, as
    sorted strings, of items with an occurrence; ``near_items`` of those whose rarest terms stand close
    together, exactly in place or not. Null and empty texts have no words; every row stays.
    """
    clash = [c for c in ("n_words", "n_hit", "items", "near_items") if c in docs.columns]
    docs = docs.drop(*clash)
    name = F.xxhash64(key, text)
    places = item_words(items, item, item_text)
    terms = places.select("term").distinct().withColumn("term_id", F.xxhash64("term"))
    terms = stored(terms, "benchmark-terms")
    places = stored(places.join(terms, "term"), "benchmark-words")
    index = stored(positional_index(docs.select(name.alias("doc"), F.col(text).alias("text")), terms, "text"), "positional-index")
    counts = index.groupBy("term_id").agg(F.count("*").alias("n"))
    rare = stored(rarest_terms(places, counts, window), "rarest-terms")
    candidates = stored(aligned(index, rare), "phrase-candidates")
    names = places.select("text_id", "item").distinct()
    found = stored(occurrences(candidates, index, places).join(names, "text_id"), "phrases")
    hit = found.select("doc", F.explode(F.sequence(F.col("at"), F.col("at") + F.col("length") - 1)).alias("at")).distinct().groupBy("doc").agg(F.count("*").alias("n_hit"))
    which = found.select("doc", "item").distinct().groupBy("doc").agg(F.array_sort(F.collect_list("item")).alias("items"))
    hits = hit.join(which, "doc")
    if slop:
        near = aligned(index, rare, slop).join(names, "text_id").select("doc", "item").distinct()
        hits = hits.join(near.groupBy("doc").agg(F.array_sort(F.collect_list("item")).alias("near_items")), "doc", "full")
    hits = stored(hits.withColumnRenamed("doc", "_doc"), "document-hits")
    out = docs.withColumns({"n_words": F.size(words(F.col(text))).cast("long"), "_doc": name}).join(hits, "_doc", "left").drop("_doc")
    none = F.expr("CAST(array() AS array<string>)")
    return out.withColumns({"n_hit": F.coalesce("n_hit", F.lit(0)).cast("long"), **{c: F.coalesce(c, none) for c in ("items", "near_items") if c in out.columns}})
