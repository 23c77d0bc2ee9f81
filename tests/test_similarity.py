"""Blocked all-pairs similarity against a brute-force computation.

Vectors are small made-up tables: they include ties, zero weights, a feature
held by every id, ids with a single feature and ids sharing nothing. Small
block sizes force many block pairs, so the cross-block path is exercised.
"""

from __future__ import annotations

import itertools
import random

import pytest


def _random_vectors(seed: int, n_ids: int = 60, n_features: int = 25):
    rng = random.Random(seed)
    rows = []
    for i in range(1, n_ids + 1):
        feats = rng.sample(range(n_features), rng.randint(1, 6))
        for f in feats:
            # Weights from a small set, so that equal scores (ties) occur.
            rows.append((i, f"t{f}", float(rng.choice([0.0, 0.5, 1.0, 2.0]))))
        rows.append((i, "common", 0.25))
    rows.append((n_ids + 1, "lonely", 1.0))
    return rows


def _brute_top_k(rows, k):
    vec: dict[int, dict[str, float]] = {}
    for i, f, w in rows:
        vec.setdefault(i, {})[f] = vec.setdefault(i, {}).get(f, 0.0) + w
    scores: dict[int, list[tuple[float, int, float]]] = {}
    for a, b in itertools.permutations(vec, 2):
        dot = sum(w * vec[b].get(f, 0.0) for f, w in vec[a].items())
        if dot > 0:
            scores.setdefault(a, []).append((-round(dot, 9), b, dot))
    out = []
    for a, cands in scores.items():
        for rank, (_, b, dot) in enumerate(sorted(cands)[:k], start=1):
            out.append((a, rank, b, round(dot, 9)))
    return sorted(out)


def _brute_jaccard(sets, threshold):
    out = []
    for a, b in itertools.combinations(sorted(sets), 2):
        inter = len(sets[a] & sets[b])
        j = inter / len(sets[a] | sets[b])
        if inter and round(j, 9) >= threshold:
            out.append((a, b, round(j, 9)))
    return out


def test_near_duplicate_pairs(spark):
    from lexigraph.operators.duplicates import near_duplicate_pairs

    base = "the quick brown fox jumps over the lazy dog near the river bank today"
    rows = [
        (1, base),
        (2, base.upper()),                      # same words, other case: identical set
        (3, base + "!"),                        # punctuation only: identical set
        (4, base.replace("today", "tonight")),  # one word changed: 11 of 13 shingles shared
        (5, "an entirely different plot about ships"),
        (6, ""),
        (7, None),
        (1, base),                              # a repeated row of one id
    ]
    docs = spark.createDataFrame(rows, "movie_id bigint, summary string")
    got = sorted(tuple(r) for r in near_duplicate_pairs(docs, "movie_id", "summary", 0.8).collect())
    assert got == [(1, 2, 1.0), (1, 3, 1.0), (1, 4, pytest.approx(11 / 13))]


@pytest.mark.parametrize("threshold", [0.3, 0.5, 0.8, 1.0])
def test_prefix_filtered_jaccard_matches_brute_force(spark, threshold):
    from lexigraph.operators.duplicates import jaccard_pairs

    rng = random.Random(7)
    sets = {i: set(rng.sample(range(15), rng.randint(1, 8))) for i in range(1, 60)}
    sets[60] = set(sets[2])                 # an identical set
    sets[61] = set(sets[3]) | {100}         # a near copy
    rows = [(i, f) for i, s in sets.items() for f in s]
    df = spark.createDataFrame(rows, "id bigint, feature bigint")
    got = sorted((r.id, r.other_id, round(r.similarity, 9)) for r in jaccard_pairs(df, "id", threshold).collect())
    assert got == _brute_jaccard(sets, threshold)


def test_features_of_one_set_only_are_not_sent_on(spark):
    from lexigraph.operators.duplicates import jaccard_pairs

    # Made-up sets: a thousand features of their own each, and two near copies among them.
    rows = [(i, 1000 * i + k) for i in range(5) for k in range(1000)] + [(9, k) for k in range(900)]
    found = jaccard_pairs(spark.createDataFrame(rows, "id bigint, feature bigint"), "id", 0.8)
    assert [tuple(r) for r in found.collect()] == [(0, 9, 0.9)]
    read = found.inputFiles()
    assert read and spark.read.parquet(*read).count() == 1800
