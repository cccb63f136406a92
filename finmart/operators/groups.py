"""Report groups: flatten nested, overlapping groups and fan facts out to them.

A group is any value that appears as a parent in the edge table; a child that is never a parent is
a department. Groups nest to any depth and overlap, so a fact row belongs to several groups and
group results must never be added together.
"""

from __future__ import annotations

import dataclasses

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from finmart.session import stored


class GroupCycleError(ValueError):
    """The group edges contain a cycle."""


@dataclasses.dataclass
class GroupIndex:
    groups: DataFrame  # group_id: every group, members or not
    members: DataFrame  # group_id, dept_id, depth: one row per group and member department
    n_groups: int = 0

    def member_pairs(self) -> DataFrame:
        """``(group_id, dept_id)``. Spark chooses how to join them from their size."""
        return self.members.select("group_id", "dept_id")


def flatten_groups(edges: DataFrame, levels_per_round: int = 4) -> GroupIndex:
    """Transitive closure of the group edges.

    Level ``k`` holds the (group, node) pairs joined by a path of ``k`` edges; each level is the
    previous one joined to the edge table, so where that is small enough for Spark to broadcast, a round
    of ``levels_per_round`` levels runs without a shuffle. Each round ends with one aggregate that
    keeps every pair once at its shortest depth and checks for cycles and for pairs at the last
    level; an ordinary hierarchy takes one round. A group that reaches itself lies on a cycle and
    fails the job.
    """
    e = (
        edges.select("parent", "child")
        .where(F.col("parent").isNotNull() & F.col("child").isNotNull())
        .distinct()
    )
    parents = e.select(F.col("parent").alias("node")).distinct()

    frontier = e.select(F.col("parent").alias("group_id"), F.col("child").alias("node"), F.lit(1).alias("depth"))
    reached = None
    depth = 1
    while True:
        level = frontier
        round_rows = frontier
        for _ in range(levels_per_round - 1):
            depth += 1
            level = (
                level.alias("l")
                .join(e.alias("e"), F.col("l.node") == F.col("e.parent"))
                .select(F.col("l.group_id").alias("group_id"), F.col("e.child").alias("node"), F.lit(depth).alias("depth"))
            )
            round_rows = round_rows.unionByName(level)
        if reached is not None:
            round_rows = round_rows.unionByName(reached)
        # Written, not cached: a cached table would outlive a change of the edges.
        reached = stored(round_rows.groupBy("group_id", "node").agg(F.min("depth").alias("depth")), "group-closure")
        stats = reached.agg(
            F.min(F.when(F.col("group_id") == F.col("node"), F.col("group_id"))).alias("on_cycle"),
            F.count_if(F.col("depth") == depth).alias("n_last"),
            F.count_distinct("group_id").alias("n_groups"),
        ).first()
        if stats["on_cycle"] is not None:
            raise GroupCycleError(f"report groups contain a cycle through group {stats['on_cycle']!r}")
        if stats["n_last"] == 0:
            break
        frontier = reached.where(F.col("depth") == depth)

    members = reached.join(parents, "node", "left_anti")
    members = stored(members.select("group_id", F.col("node").alias("dept_id"), F.col("depth").cast("int").alias("depth")), "group-members")
    groups = e.select(F.col("parent").alias("group_id")).distinct()
    return GroupIndex(groups=groups, members=members, n_groups=int(stats["n_groups"]))


def only_group(index: GroupIndex, group: str) -> GroupIndex:
    """The index of one group; facts of departments outside it then drop out of every fan-out."""
    groups, members = (df.where(F.col("group_id") == group) for df in (index.groups, index.members))
    return GroupIndex(groups=groups, members=members, n_groups=1)


def fan_out(facts: DataFrame, index: GroupIndex) -> DataFrame:
    """Every fact row once per group that contains its department, with ``group_id`` first.

    The member table is a dimension (a few rows per department), so it is broadcast after a size
    check and the fan-out happens inside the scan stage; aggregations placed after it combine
    partial sums before any shuffle.
    """
    joined = facts.join(index.member_pairs(), "dept_id")
    return joined.select("group_id", *facts.columns)
