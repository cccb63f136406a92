"""Mix sources of documents to target weights by systematic sampling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Expected copies are whole multiples of one part in UNIT, so that sums don't depend on their order.
UNIT = 1_000_000_000
SPREAD = 16


def word_count(text: str = "text") -> Column:
    """Runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``origin, source_size, target`` from rows of ``origin, size``.

    Sources in order take the weights in turn and share ``share`` times all sizes. A target stops at ``most``
    times its source's size, and what that leaves is shared by weight among the others: with sources
    ordered by size for their weight, the stopped ones come first, and one level holds for the rest.
    One row a source is sorted in one task.
    """
    totals = sizes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy("origin")) - 1
    weight = F.element_at(F.array(*[F.lit(w) for w in weights]), (turn % len(weights) + 1).cast("int"))
    order = Window.orderBy(F.col("source_size") / F.col("weight"), "origin")
    from_here, so_far, all_rows = order.rowsBetween(0, Window.unboundedFollowing), order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    limit = F.col("source_size") * most
    ranked = totals.withColumn("weight", weight).withColumn("budget", F.sum("source_size").over(all_rows) * share)
    ranked = ranked.withColumn("level", (F.col("budget") - F.coalesce(F.sum(limit).over(so_far), F.lit(0.0))) / F.sum("weight").over(from_here))
    ranked = ranked.withColumn("stops", limit <= F.col("level") * F.col("weight"))
    level = F.first(F.when(~F.col("stops"), F.col("level")), ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return ranked.select("origin", "source_size", F.least(limit, F.coalesce(level * F.col("weight"), limit)).cast("double").alias("target"))


def mix(docs: DataFrame, source: str = "source", size: str = "size", key: str = "doc_id", seed: int = 1, **targets) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies``, how often the mix takes the document, to every row.

    A document's expected copies are its source's target over its source's size. They are summed along
    the source in order of size, a random offset is added, and a document is taken once for each whole
    number that its part of the sum crosses. In that order neighbours have like sizes, so the words taken
    come close to the target. Sums run over bands of sizes, cut further by a hash of the key, then within
    them, so a source with most of all rows is spread over many tasks. The same rows and seed give the
    same copies. A null source is a source of its own and comes last; columns of the input with the new
    names are replaced.
    """
    rows = docs.drop(*{"source_size", "target", "copies"} - {source, size, key})
    origin = F.struct(F.col(source).isNull().alias("missing"), F.coalesce(F.col(source).cast("string"), F.lit("")).alias("name"))
    rows = rows.withColumns({"_origin": origin, "_band": F.floor(F.log2(F.greatest(F.col(size), F.lit(0)) + 1) * 4).cast("int"), "_spread": F.pmod(F.xxhash64(key), F.lit(SPREAD)).cast("int")})
    chosen = source_targets(rows.select(F.col("_origin").alias("origin"), F.col(size).alias("size")), **targets)
    each = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") * UNIT)).otherwise(0).cast("long")
    parts = rows.groupBy("_origin", "_band", "_spread").agg(F.count("*").alias("_rows"))
    parts = parts.join(chosen.withColumnRenamed("origin", "_origin"), "_origin").withColumn("_each", each)
    along = Window.partitionBy("_origin").orderBy("_band", "_spread").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.pmod(F.xxhash64(F.lit(seed), "_origin"), F.lit(UNIT))
    # Only the part of a sum within its last whole number matters, so sums stay small however many documents there are.
    rest = F.pmod(F.col("_rows") * F.col("_each"), F.lit(UNIT))
    parts = parts.withColumn("_before", F.pmod(offset + F.coalesce(F.sum(rest).over(along), F.lit(0)), F.lit(UNIT))).drop("_rows")
    place = F.row_number().over(Window.partitionBy("_origin", "_band", "_spread").orderBy(size, key))
    found = rows.withColumn("_place", place).join(parts, ["_origin", "_band", "_spread"])
    found = found.withColumn("copies", F.expr(f"(_before + _each * _place) div {UNIT} - (_before + _each * (_place - 1)) div {UNIT}"))
    return found.drop("_origin", "_band", "_spread", "_before", "_each", "_place")


def taken(mixed: DataFrame) -> DataFrame:
    """The mix itself: every document once for each of its copies."""
    return mixed.where("copies > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
