"""Connected components, hop distances and the one-pass sketches against exact answers."""

from __future__ import annotations

import collections
import random

import pytest

from pyspark.sql import functions as F
from lexigraph.operators import graph as G


def _components(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(5)
    # Made-up friend lines: chains, a cycle, self-links, one-way links and an isolated user.
    lines = [(u, ",".join(str(rng.randint(1, 80)) for _ in range(rng.randint(0, 2)))) for u in range(1, 60)]
    lines += [(200, "201"), (201, "202"), (202, "200"), (300, "300"), (400, None), (401, "n/a, 402,")]
    df = spark.createDataFrame(lines, "user_id bigint, friends string")
    e = G.edges(df)
    got = {r.node_id: r.component_id for r in G.connected_components(e, G.graph_nodes(df, e)).collect()}
    links = [(r.user_id, r.friend_id) for r in e.collect()]
    nodes = {u for u, _ in lines} | {f for _, f in links}
    assert got == _components(nodes, links)


def test_hop_distances_match_breadth_first_search(spark):
    rng = random.Random(9)
    adj = {u: [rng.randint(1, 50) for _ in range(rng.randint(0, 3))] for u in range(1, 51)}
    df = spark.createDataFrame([(u, ",".join(map(str, fs))) for u, fs in adj.items()],
                               "user_id bigint, friends string")
    got = {(r.source_id, r.node_id): r.hops for r in G.hop_distances(G.edges(df), [1, 2, 3]).collect()}
    want = {}
    for s in (1, 2, 3):
        seen, frontier = {s}, [s]
        for hop in (1, 2, 3):
            nxt = []
            for u in frontier:
                for v in adj.get(u, []):
                    if v not in seen:
                        seen.add(v)
                        nxt.append(v)
                        want[(s, v)] = hop
            frontier = nxt
    assert got == want


@pytest.mark.parametrize("paths_per_task", [1, 7, 10**9])
def test_salted_paths_equal_plain_join(spark, paths_per_task):
    rng = random.Random(2)
    # Made-up lists: two popular users (1 and 2) on most lists, with long lists of their own.
    lines = [(u, ",".join(str(x) for x in [1, 2] + [rng.randint(3, 40) for _ in range(3)])) for u in range(3, 41)]
    lines += [(1, ",".join(str(x) for x in range(3, 41))), (2, ",".join(str(x) for x in range(3, 30))),
              (1, "5,5")]
    e = G.edges(spark.createDataFrame(lines, "user_id bigint, friends string"))
    plain_first = e.select("user_id", F.col("friend_id").alias("via_id"))
    plain_second = e.select(F.col("user_id").alias("via_id"), F.col("friend_id").alias("candidate_id"))
    plain = sorted(tuple(r) for r in plain_first.join(plain_second, "via_id")
                   .select("user_id", "via_id", "candidate_id").collect())
    salted = sorted(tuple(r) for r in G.two_hop(e, paths_per_task=paths_per_task).collect())
    assert salted == plain
    counts = collections.Counter((u, c) for u, _, c in plain)
    got = {(r.user_id, r.candidate_id): r.mutual
           for r in G.mutual_counts(e, paths_per_task=paths_per_task).collect()}
    assert got == dict(counts)
