"""Group flattening: nesting, overlap, repeated edges, shortest depth and cycles."""

from __future__ import annotations

import pytest

from finmart.operators.groups import GroupCycleError, fan_out, flatten_groups


def edges(spark, pairs):
    return spark.createDataFrame(pairs, "parent string, child string")


def test_deep_overlapping_groups(spark):
    e = edges(
        spark,
        [
            ("all", "site"), ("site", "svc"), ("svc", "d1"), ("svc", "d2"), ("site", "d3"),
            ("clinics", "d2"), ("clinics", "d3"), ("all", "d3"), ("svc", "d1"),
            ("l1", "l2"), ("l2", "l3"), ("l3", "l4"), ("l4", "l5"), ("l5", "l6"), ("l6", "d9"),
            ("empty", "clinics"),
        ],
    )
    idx = flatten_groups(e, levels_per_round=2)
    got = {(r["group_id"], r["dept_id"]): r["depth"] for r in idx.members.collect()}
    assert got[("all", "d1")] == 3 and got[("all", "d3")] == 1
    assert got[("site", "d3")] == 1 and got[("svc", "d1")] == 1
    assert got[("l1", "d9")] == 6
    assert got[("empty", "d2")] == 2
    assert ("all", "svc") not in got and ("all", "site") not in got
    assert idx.n_groups == len({p for p, _ in e.collect()})
    members = {g for g, _ in got}
    assert members == {"all", "site", "svc", "clinics", "l1", "l2", "l3", "l4", "l5", "l6", "empty"}


def test_fan_out_keeps_repeated_rows(spark):
    idx = flatten_groups(edges(spark, [("g", "d1"), ("h", "d1"), ("h", "g")]))
    facts = spark.createDataFrame([("d1", 1), ("d1", 1), ("d2", 5)], "dept_id string, v int")
    got = sorted(tuple(r) for r in fan_out(facts, idx).collect())
    assert got == [("g", "d1", 1), ("g", "d1", 1), ("h", "d1", 1), ("h", "d1", 1)]


def test_cycle_fails_and_names_a_group(spark):
    e = edges(spark, [("a", "b"), ("b", "c"), ("c", "b"), ("a", "d1")])
    with pytest.raises(GroupCycleError, match="'b'|'c'"):
        flatten_groups(e)
    with pytest.raises(GroupCycleError, match="'x'"):
        flatten_groups(edges(spark, [("x", "x")]))
