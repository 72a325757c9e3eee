"""Reach, triangles, cores and cycle groups against plain Python."""

import os
import random
from collections import defaultdict

import pytest
from tessera.plans import links as plans


def graphs():
    rng = random.Random(3)
    pick = lambda n, m: [(str(rng.randrange(n)), str(rng.randrange(n))) for _ in range(m)]
    cycle = [(f"c{i}", f"c{(i + 1) % 400}") for i in range(400)]
    tail = [(f"t{i}", f"t{i + 1}") for i in range(150)]
    hub = [("hub", str(i)) for i in range(60)] + [(str(i), "hub") for i in range(0, 60, 2)]
    clique = [(f"k{a}", f"k{b}") for a in range(5) for b in range(a)]
    small = [("a", "b"), ("b", "c"), ("c", "a"), ("c", "d"), ("d", "d"), ("e", "e"), ("x", "y"), ("y", "x"), ("a", "b")]
    return {"sparse": pick(60, 75), "dense": pick(40, 300), "hub": hub + pick(60, 40), "long": cycle + [("c7", "t0"), ("t150", "c3")] + tail,
            "tail": tail[:40] + cycle[:50] + small, "cores": clique + [("k0", "z")] + small + pick(30, 60), "loops": [("a", "a")]}


@pytest.fixture(params=["sparse", "dense", "hub", "tail", "cores", "loops"])
def graph(request):
    return graphs()[request.param]


def frame(spark, graph):
    return spark.createDataFrame(graph, "src string, dst string")


def closure(graph):
    ahead = defaultdict(set)
    for a, b in graph:
        ahead[a].add(b)
    out = {}
    for node in {n for e in graph for n in e}:
        seen, open_nodes = {node}, [node]
        while open_nodes:
            for n in ahead[open_nodes.pop()] - seen:
                seen.add(n)
                open_nodes.append(n)
        out[node] = seen
    return out


def neighbours(graph):
    out = {n: set() for e in graph for n in e}
    for a, b in graph:
        if a != b:
            out[a].add(b)
            out[b].add(a)
    return out


def test_reach_is_close(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    ahead = defaultdict(set)
    for r in plans.link_edges_parsed(spark, folder).collect():
        ahead[r.src].add(r.dst)
        ahead[r.dst]
    errors = [[], [], []]
    for r in plans.link_reach(spark, folder).collect():
        seen, edge = {r.node}, {r.node}
        assert r.within_1 <= r.within_2 <= r.within_3
        for k, value in enumerate(tuple(r)[1:]):
            edge = set().union(*(ahead[n] for n in edge)) - seen
            seen |= edge
            assert abs(value - len(seen)) <= max(1, 0.2 * len(seen))
            errors[k].append(abs(value - len(seen)) / len(seen))
    assert len(errors[0]) == len(ahead) and sum(errors[0]) == 0 and all(sum(e) / len(e) <= 0.05 for e in errors)
