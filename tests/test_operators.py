"""Generic operators: keep-first, first-seen keys, null-safe joins and top-k."""

from __future__ import annotations

from pyspark.sql import functions as F

from claimwise.operators import (
    connected_components, first_seen_keys, keep_first, keep_positions, null_safe_anti_join, null_safe_inner_join,
    number_by, top_k_per_group,
)
from claimwise.operators import keys as keys_module


def test_keep_first_keeps_smallest_order_and_groups_nulls(spark):
    rows = [(5, "a", "late"), (1, "a", "first"), (3, None, "n1"), (2, None, "n0"), (4, "b", "b")]
    df = spark.createDataFrame(rows, "seq long, k string, v string").repartition(3)
    got = sorted(tuple(r) for r in keep_first(df, ["k"], "seq").collect())
    assert got == [(1, "a", "first"), (2, None, "n0"), (4, "b", "b")]


def test_number_by_is_dense_across_ranges(spark, monkeypatch):
    monkeypatch.setattr(keys_module, "RANGE_WIDTH", 4)
    seqs = [3, 17, 2, 40, 41, 9, 100, 5]
    df = spark.createDataFrame([(s,) for s in seqs], "seq long").repartition(3)
    got = {r["seq"]: r["k"] for r in number_by(df, "seq", "k", start=10).collect()}
    assert got == {s: 10 + i for i, s in enumerate(sorted(seqs))}


def test_first_seen_keys_follow_first_appearance(spark):
    rows = [(10, "Zeta"), (11, "Alpha"), (12, "Zeta"), (13, "Mid"), (14, "Alpha")]
    df = spark.createDataFrame(rows, "seq long, payer string")
    got = sorted(tuple(r) for r in first_seen_keys(df, "payer", "seq", "payer_key").collect())
    assert got == [(1, "Zeta"), (2, "Alpha"), (3, "Mid")]


def test_null_safe_inner_join_matches_null_to_null(spark):
    left = spark.createDataFrame([("a", 1), (None, 2), (None, 3), ("z", 4)], "k string, l int")
    right = spark.createDataFrame([("a", 10), ("a", 11), (None, 20)], "k string, r int")
    got = sorted(
        (r["l"], r["r"], r["k"])
        for r in null_safe_inner_join(left, right, "k").select("k", "l", "r").collect()
    )
    assert got == [(1, 10, "a"), (1, 11, "a"), (2, 20, None), (3, 20, None)]
    assert sorted(r["l"] for r in null_safe_anti_join(left, right, "k").collect()) == [4]


def test_anti_join_keeps_nulls_when_right_has_none(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, l int")
    right = spark.createDataFrame([("a", 10)], "k string, r int")
    assert [r["l"] for r in null_safe_anti_join(left, right, "k").collect()] == [2]


def test_top_k_per_group(spark):
    rows = [("p", "x", 5), ("p", "y", 9), ("p", "z", 1), ("q", "x", 3)]
    df = spark.createDataFrame(rows, "g string, r string, v int")
    got = sorted(tuple(r) for r in top_k_per_group(df, ["g"], [F.desc("v"), F.asc("r")], 2)
                 .select("g", "rank", "r").collect())
    assert got == [("p", 1, "y"), ("p", 2, "x"), ("q", 1, "x")]


def _union_find_labels(edges):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        parent.setdefault(a, a)
        parent.setdefault(b, b)
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in parent}


def test_connected_components_agree_with_union_find(spark):
    import random

    rng = random.Random(7)
    edges = [(f"n{rng.randrange(300):03d}", f"n{rng.randrange(300):03d}") for _ in range(220)]
    edges += [(f"c{i:03d}", f"c{i + 1:03d}") for i in range(0, 120)]  # a long chain
    edges += [("hub", f"h{i:03d}") for i in range(200)] + [("h000", "hub")] * 5  # a hub, repeated
    edges += [("loop", "loop")]  # a self loop is a component of its own
    df = spark.createDataFrame(edges, "src string, dst string").repartition(4)
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find_labels(edges)


def test_connected_components_skip_null_ends(spark):
    df = spark.createDataFrame([("b", "a"), (None, "a"), ("c", None), ("d", "c")], "src string, dst string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == {"a": "a", "b": "a", "c": "c", "d": "c"}


def test_keep_positions_moves_no_whole_rows(spark):
    rows = [(p, f"v{p}") for p in [*range(-3, 3000), 1 << 40, None]]
    df = spark.createDataFrame(rows, "seq long, v string").repartition(3)
    kept = df.select("seq").where("seq % 50 != 7")
    got = keep_positions(df, kept, "seq")
    assert sorted(tuple(r) for r in got.collect()) == [r for r in rows if r[0] is not None and r[0] % 50 != 7]
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
