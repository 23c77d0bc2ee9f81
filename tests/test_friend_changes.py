"""Recommendations that are kept current, and circles of friends, against plain versions of the same."""

from __future__ import annotations

import itertools
import random
from lexigraph.operators.circles import circles, friendships

EDGES = "user_id bigint, friend_id bigint"


def test_circles_match_brute_force(spark):
    rng = random.Random(6)
    # One user is friends with nearly everyone; some links are listed on one side only, repeated or to oneself.
    links = {(0, b) for b in range(1, 80)} | {tuple(rng.sample(range(1, 90), 2)) for _ in range(400)}
    listed = [*links, *[(b, a) for a, b in links if rng.random() < 0.8], (5, 5), (0, 1), (1, 0), (95, 96), (96, 95)]
    mutual = {a: {b for b in range(100) if a != b and (a, b) in listed and (b, a) in listed} for a in range(100)}
    expected = {}
    for user, friends in mutual.items():
        if friends:
            closed = sum(b in mutual[a] for a, b in itertools.combinations(friends, 2))
            expected[user] = (len(friends), closed, closed / max(1, len(friends) * (len(friends) - 1) / 2))
    found = circles(friendships(spark.createDataFrame(listed, EDGES))).collect()
    assert {r.user_id: (r.friends, r.triangles, r.closeness) for r in found} == expected and expected[95] == (1, 0, 0)
    assert len(found) == len(expected) and sum(r.triangles for r in found) % 3 == 0
