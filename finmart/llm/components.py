"""Connected components of a table of links, by joins and grouped minima."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.session import stored


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links of one batch with each node tied to its component's smallest node: no more rows than nodes, and no chains."""
    nodes, at = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y, root = at[: len(a)], at[len(a) :], np.arange(len(nodes))
    while (apart := root[x] != root[y]).any():
        left, right = root[x[apart]], root[y[apart]]
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while (root != (further := root[root])).any():
            root = further
    tied = root != np.arange(len(nodes))
    return nodes[root[tied]], nodes[tied]


def _settled(edges: DataFrame) -> bool:
    """Whether every larger end has one link, to a node that is no larger end itself."""
    ends = edges.select(F.col("u").alias("node"), F.lit(1).alias("up")).unionByName(edges.select(F.col("v").alias("node"), F.lit(0).alias("up")))
    loose = ends.groupBy("node").agg(F.sum("up").alias("ups"), F.min("up").alias("least")).where("ups > 1 OR (ups = 1 AND least = 0)")
    return loose.agg(F.count("*")).first()[0] == 0


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node (a long) of ``a, b`` links that isn't its component's smallest node itself.

    Each round ties the larger neighbours of every node to its smallest neighbour, then the same for the
    smaller ones, until every node is tied to its root. The rounds grow with the
    logarithm of the longest chain, and no list of neighbours is ever gathered.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "links")
    while not _settled(edges):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.least("m", "u").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = stored(small.unionByName(least.select("u", F.col("m").alias("v"))).distinct(), "links")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
