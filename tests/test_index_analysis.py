import pytest
from strainmap.operators.components import connected_components


def _union_find_components(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


def test_connected_components_match_union_find(spark):
    # a chain, a triangle with a repeated edge, a self loop and an isolated node
    edges = [("e", "d"), ("d", "c"), ("c", "b"), ("b", "a"), ("x", "y"), ("y", "z"), ("z", "x"),
             ("x", "y"), ("s", "s")]
    nodes = ["a", "b", "c", "d", "e", "x", "y", "z", "s", "lonely"]
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: r.component for r in got} == _union_find_components(nodes, edges)
