"""Department dimension: alias resolution, alias conflicts and canonical names.

Cost centers appear in source files under many spellings. A name resolves when its lower-case
form equals the lower-case form of an alias that points to exactly one department id. Nothing is
trimmed, so a trailing space is part of a name. Alias spellings that point to several ids are
conflicts: they resolve nothing and are reported so they can be fixed at the source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F



def alias_index(aliases: DataFrame) -> DataFrame:
    """Per lower-case alias: the number of distinct ids and the sorted ids."""
    return aliases.groupBy(F.lower("alias").alias("alias_key")).agg(
        F.count_distinct("dept_id").alias("n_ids"),
        F.array_sort(F.collect_set("dept_id")).alias("dept_ids"),
    )


def alias_conflicts(aliases: DataFrame) -> DataFrame:
    """Lower-case aliases carrying two or more distinct department ids."""
    return alias_index(aliases).where(F.col("n_ids") >= 2)


def resolve_names(names: DataFrame, aliases: DataFrame, name_col: str = "name") -> DataFrame:
    """Rows of ``names`` whose name resolves, with ``dept_id`` added; other rows are dropped."""
    idx = alias_index(aliases).where(F.col("n_ids") == 1).select("alias_key", F.col("dept_ids")[0].alias("dept_id"))
    keyed = names.withColumn("_key", F.lower(F.col(name_col)))
    return keyed.join(idx, keyed["_key"] == idx["alias_key"]).drop("_key", "alias_key")


def name_status(names: DataFrame, aliases: DataFrame, name_col: str = "name") -> DataFrame:
    """Rows of ``names`` with ``resolved_id`` and ``reason`` (NULL, ``unknown`` or ``ambiguous``)."""
    idx = alias_index(aliases).select("alias_key", "n_ids", "dept_ids")
    keyed = names.withColumn("_key", F.lower(F.col(name_col)))
    j = keyed.join(idx, keyed["_key"] == idx["alias_key"], "left")
    reason = (
        F.when(F.col("n_ids").isNull(), F.lit("unknown"))
        .when(F.col("n_ids") >= 2, F.lit("ambiguous"))
    )
    return j.select(
        *names.columns,
        F.when(F.col("n_ids") == 1, F.col("dept_ids")[0]).alias("resolved_id"),
        reason.alias("reason"),
    )


def canonical_names(dept_ids: DataFrame, departments: DataFrame) -> DataFrame:
    """Canonical and display name of each distinct id in ``dept_ids``."""
    ids = dept_ids.select("dept_id").where(F.col("dept_id").isNotNull()).distinct()
    names = departments.select("dept_id", "dept_name").dropDuplicates(["dept_id"])
    out = ids.join(names, "dept_id", "left")
    return out.select(
        "dept_id",
        "dept_name",
        F.coalesce(F.col("dept_name"), F.concat(F.lit("Unknown Department "), F.col("dept_id"))).alias("display_name"),
    )


def attach_dept_names(rows: DataFrame, departments: DataFrame) -> DataFrame:
    """Set ``dept_name`` from the department table for each row's ``dept_id``."""
    names = departments.select("dept_id", F.col("dept_name").alias("_canon")).dropDuplicates(["dept_id"])
    out = rows.join(names, "dept_id", "left")
    cols = [F.col("_canon").alias("dept_name") if c == "dept_name" else F.col(c) for c in rows.columns]
    return out.select(*cols)
