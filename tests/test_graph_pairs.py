"""Identity components and co-viewed pairs against brute-force versions.

Visitor keys, accounts and products here are made up for the test.
"""

from __future__ import annotations

import itertools
import os
import random

import pyarrow as pa
import pytest

from trailfold.operators import graph
from trailfold.plans import jobs


def _union_find(edges, nodes):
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
    return {n: find(n) for n in nodes}


def _check_clusters(spark, rows):
    events = spark.createDataFrame(rows, "app_id string, user_id string")
    got = {r.app_id: (r.cluster_id, r.visitors, r.accounts) for r in graph.identity_clusters(events).collect()}
    nodes = {("a", a) for a, _ in rows} | {("u", u) for _, u in rows if u is not None}
    edges = [(("a", a), ("u", u)) for a, u in rows if u is not None]
    root = _union_find(edges, nodes)
    comps = {}
    for n, r in root.items():
        comps.setdefault(r, []).append(n)
    expected = {}
    for members in comps.values():
        apps = sorted(x for k, x in members if k == "a")
        users = [x for k, x in members if k == "u"]
        for a in apps:
            expected[a] = (apps[0], len(apps), len(users))
    assert got == expected


def test_chain_and_singletons(spark):
    # A long chain v0 - u0 - v1 - u1 - ... joins everything into one component.
    chain = [(f"v{i:03d}", f"u{i}") for i in range(40)] + [(f"v{i + 1:03d}", f"u{i}") for i in range(40)]
    rows = chain + [("alone", None), ("pair1", "shared"), ("pair2", "shared"), ("@", "@")]
    _check_clusters(spark, rows)


def test_random_graph(spark):
    rnd = random.Random(5)
    rows = [(f"v{rnd.randrange(60)}", rnd.choice([None, f"u{rnd.randrange(40)}"])) for _ in range(150)]
    _check_clusters(spark, rows)


def test_identity_clusters_on_tables(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    acts = jobs.actions(spark, root).select("app_id", "user_id").distinct().collect()
    _check_clusters(spark, [(r.app_id, r.user_id) for r in acts])


def _brute_pairs(rows, min_visitors):
    sets = {}
    for v, p in rows:
        sets.setdefault(v, set()).add(p)
    counts = {}
    for ps in sets.values():
        for a, b in itertools.combinations(sorted(ps), 2):
            counts[(a, b)] = counts.get((a, b), 0) + 1
    return {k: n for k, n in counts.items() if n >= min_visitors}


def _brute_recommendations(rows, min_visitors, top):
    pairs = _brute_pairs(rows, min_visitors)
    sets = {}
    for v, p in rows:
        sets.setdefault(v, set()).add(p)
    found = []
    for v, own in sets.items():
        scores = {}
        for (a, b), n in pairs.items():
            for mine, other in ((a, b), (b, a)):
                if mine in own and other not in own:
                    scores[other] = scores.get(other, 0) + n
        best = sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:top]
        found += [(v, rank, p, n) for rank, (p, n) in enumerate(best, 1)]
    return sorted(found)
