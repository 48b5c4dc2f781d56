"""Connected components against union-find."""

from __future__ import annotations

import random

from snapwright.operators.graph import connected_components, linked_components


def _union_find(pairs):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_value = {}
    for n, v in pairs:
        find(n)
        by_value.setdefault(v, []).append(n)
    for nodes in by_value.values():
        for other in nodes[1:]:
            a, b = find(nodes[0]), find(other)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for n in parent:
        comps.setdefault(find(n), []).append(n)
    return {n: min(members) for members in comps.values() for n in members}


def test_components_match_union_find(spark):
    rnd = random.Random(3)
    pairs = [(f"n{rnd.randrange(60):02d}", f"v{rnd.randrange(45)}") for _ in range(70)]
    pairs += [(f"n{i:02d}", "hub") for i in range(60, 75)]
    pairs += [(f"n{i:02d}", f"chain{i}") for i in range(75, 90)] + [(f"n{i + 1:02d}", f"chain{i}") for i in range(75, 89)]
    df = spark.createDataFrame(pairs, "node string, value string")
    got = {r["node"]: r["component"] for r in connected_components(df).collect()}
    assert got == _union_find(pairs)


def test_long_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(5).shuffle(order)
    links = [(order[i], order[i + 1]) for i in range(999)] + [(5000 + i, 5001 + i) for i in range(300)]
    df = spark.createDataFrame([*links, (7000, 7000), (None, 3)], "a int, b int")
    got = {r["node"]: r["component"] for r in linked_components(df).collect()}
    assert got == {i: 0 for i in range(1000)} | {5000 + i: 5000 for i in range(301)} | {7000: 7000}


def test_rounds_of_joins_give_the_same_components(spark):
    links = [(i * 7 % 40, (i + 1) * 7 % 40) for i in range(39)] + [(100, 100 + i) for i in range(1, 9)]
    df = spark.createDataFrame(links, "a int, b int")
    got = {r["node"]: r["component"] for r in linked_components(df, few_links=0).collect()}
    assert got == {i: 0 for i in range(40)} | {100 + i: 100 for i in range(9)}


def test_no_links_give_no_components(spark):
    assert linked_components(spark.createDataFrame([], "a int, b int")).count() == 0
