"""Friend-of-friend counts by blocks of users, against plain counting."""

from __future__ import annotations

import collections
import random

import pytest

from lexigraph.operators import graph as G


def test_no_row_per_path_is_sent(spark):
    # Made-up lists: 300 fans of one user with 300 friends, thus 90,000 paths over 600 links.
    lines = [(u, "1") for u in range(1000, 1300)] + [(1, ",".join(str(f) for f in range(2000, 2300)))]
    found = G.mutual_counts(G.edges(spark.createDataFrame(lines, "user_id bigint, friends string")))
    assert found.count() == 90_000
    plan = found._jdf.queryExecution().executedPlan().toString()
    after = plan.split("FlatMapCoGroupsInArrow")[0]
    assert "FlatMapCoGroupsInArrow" in plan and "Exchange" not in after and "Join" not in after
    assert "Join" not in G.exclude_known(found)._jdf.queryExecution().executedPlan().toString().split("FlatMapCoGroups")[0]
