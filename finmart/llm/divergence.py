"""Audit how the vocabulary of each source of documents differs from its language's and from other sources'."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from finmart.session import stored

PIECE_BYTES = 1 << 20
HELD_TERMS = 400_000
# Bytes of a text as terms are read from it: A-Z lower-cased, what isn't a letter of ASCII or a longer character blank.
_READ = bytes(b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x61 <= b <= 0x7A else 0x20 for b in range(256))


def term_counts(text: bytes) -> Counter[bytes]:
    """How often each term stands in a text. Long texts are split a piece at a time."""
    found, read, at = Counter(), text.translate(_READ), 0
    while at < len(read):
        to = read.find(b" ", at + PIECE_BYTES)
        to = len(read) if to < 0 else to
        found.update(read[at:to].split())
        at = to
    return found


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sums of a task for each language, source and term; they are sent on whenever they reach a fixed number."""
    counts: dict[tuple[str, str], Counter] = defaultdict(Counter)
    docs: dict[tuple[str, str], Counter] = defaultdict(Counter)

    def sent() -> Iterator[pa.RecordBatch]:
        for (lang, source), own in counts.items():
            n = len(own)
            columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(list(own), pa.binary()), pa.array(list(own.values()), pa.int64()), pa.array([docs[lang, source][t] for t in own], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "docs"])
        counts.clear()
        docs.clear()

    for batch in batches:
        for lang, source, text in zip(*batch.columns, strict=True):
            group, own = (lang.as_py(), source.as_py()), term_counts(text.as_py())
            counts[group].update(own)
            docs[group].update(own.keys())
        if sum(map(len, counts.values())) > HELD_TERMS:
            yield from sent()
    yield from sent()


def _share(n: str, size: str) -> Column:
    """A term's smoothed share in thousand-millionths plus 1, in exact arithmetic; null where no terms are kept."""
    return F.expr(f"1 + (CAST({n} + 5 AS DECIMAL(20, 0)) * 1000000000) div NULLIF({size} + 5 * terms, 0)")


def audit_sources(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 30, top: int = 50) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Each language keeps the terms that ``least_docs`` of its documents have. Part ``pair`` compares a source with each
    other source of the language: ``value`` is the sum of the differences of all kept terms' shares. Part ``term`` lists
    the ``top`` terms that the source uses more than its language does, by the difference. Ranks go from
    the largest value down, ties in UTF-8 order of the item.

    Nulls count as empty strings. A source whose documents have no terms is compared like any other;
    it has no part ``term``. Repeated rows count as often as they stand there.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for c, name in ((lang, "lang"), (source, "source"))]
    rows = docs.select(*named, F.coalesce(F.col(text), F.lit("")).cast("binary").alias("text"))
    found = rows.mapInArrow(_counted, "lang string, source string, term binary, n long, docs long")
    found = stored(found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")), "term-counts")
    common = found.groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("docs").alias("lang_docs")).where(F.col("lang_docs") >= least_docs).drop("lang_docs")
    kept = stored(found.drop("docs").join(common, ["lang", "term"]), "kept-terms")

    langs = common.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("lang_n").alias("lang_size"))
    sizes = kept.groupBy("lang", "source").agg(F.sum("n").alias("size"), F.count("*").alias("own_terms"))
    groups = rows.select("lang", "source").distinct().join(langs, "lang", "left").join(sizes, ["lang", "source"], "left").na.fill(0)
    groups = stored(groups.withColumn("base", _share("0", "size")), "source-sizes")
    return _pairs(kept, groups).unionByName(_terms(kept, groups, top))


def _terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The terms that a source uses most beyond its language.

    Terms with the same two counts have the same value, so values are worked out and ranked for such cells
    of terms, and only the terms of the cells that reach the top are sorted.
    """
    cells = kept.groupBy("lang", "source", "n", "lang_n").agg(F.count("*").alias("many")).join(groups, ["lang", "source"])
    cells = cells.withColumn("value", _share("n", "size") - _share("lang_n", "lang_size")).where("value > 0").select("lang", "source", "n", "lang_n", "value", "many")
    down = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    # Each value has a term at least, so the first ``top`` values hold all that can be ranked.
    values = cells.groupBy("lang", "source", "value").agg(F.sum("many").alias("many")).withColumn("place", F.row_number().over(down)).where(F.col("place") <= top)
    values = values.withColumn("before", F.coalesce(F.sum("many").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))).where(F.col("before") < top)
    chosen = cells.join(values.select("lang", "source", "value", "before"), ["lang", "source", "value"]).drop("many")
    same = Window.partitionBy("lang", "source", "value").orderBy("term")
    ranked = kept.join(chosen, ["lang", "source", "n", "lang_n"]).withColumn("place", F.row_number().over(same)).where(F.col("place") <= top)
    ranked = ranked.withColumn("rank", (F.col("before") + F.col("place")).cast("int")).where(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"), "value", "rank")


def _pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """How far any two sources of a language are apart, over all of its kept terms.

    Most terms are absent from most sources and have the source's ``base`` share there. So the sum starts from the two
    bases for every term, is corrected for the terms of either source (by cells of terms with the same count), and
    then for the terms that both have.
    """
    one, other = (groups.select("lang", F.col("source").alias(s), F.col("base").alias(b), *more) for s, b, *more in (("source", "base", "terms"), ("item", "item_base")))
    pairs = one.join(other, "lang").where("source <> item")
    gap = F.abs(F.col("base") - F.col("item_base"))

    shares = kept.join(groups.select("lang", "source", "size", "terms"), ["lang", "source"]).withColumn("share", _share("n", "size"))
    cells = shares.groupBy("lang", "source", "share").agg(F.count("*").alias("many"))
    alone = cells.join(pairs, ["lang", "source"]).groupBy("lang", "source", "item").agg(F.sum(F.col("many") * (F.abs(F.col("share") - F.col("item_base")) - gap)).alias("change"))
    turned = alone.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "change")

    left, right = shares.select("lang", "term", "source", "share"), shares.select("lang", "term", F.col("source").alias("item"), F.col("share").alias("item_share"))
    bases = [groups.select("lang", F.col("source").alias(s), F.col("base").alias(b)) for s, b in (("source", "base"), ("item", "item_base"))]
    both = left.join(bases[0], ["lang", "source"]).join(right.join(bases[1], ["lang", "item"]), ["lang", "term"]).where("source <> item")
    change = F.expr("abs(share - item_share) - abs(share - item_base) - abs(base - item_share) + abs(base - item_base)")
    both = both.groupBy("lang", "source", "item").agg(F.sum(change).alias("change"))

    changes = alone.unionByName(turned).unionByName(both).groupBy("lang", "source", "item").agg(F.sum("change").alias("change"))
    found = pairs.join(changes, ["lang", "source", "item"], "left").withColumn("value", F.coalesce(F.col("terms") * gap, F.lit(0)) + F.coalesce("change", F.lit(0)))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item"))
    return found.select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank.alias("rank"))
