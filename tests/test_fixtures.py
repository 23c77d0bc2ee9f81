"""Small hand-checked inputs for the edge cases the tables rarely show.

All rows here are made up for the tests.
"""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lexigraph.operators import classify as C
from lexigraph.operators import graph as G
from lexigraph.operators import search as S


@pytest.fixture()
def plots(spark):
    rows = [(1, "The ship hunts a whale, a white whale."), (2, "A ship in space."),
            (3, "Space war: robots at war!"), (4, "The and of")]
    return spark.createDataFrame(rows, "movie_id bigint, summary string")


@pytest.fixture()
def titles(spark):
    return spark.createDataFrame([(1, "Sea Hunt"), (2, "Orbit")], "movie_id bigint, title string")


def test_search_weights(plots, stops):
    index = S.build_index(plots, "movie_id", "summary", stops)
    got = {(r.movie_id, r.term): round(r.weight, 6) for r in index["postings"].collect()}
    assert got == {(1, "ship"): 0.693147, (1, "hunts"): 1.386294, (1, "whale"): 2.772589,
                   (1, "white"): 1.386294, (2, "ship"): 0.693147, (2, "space"): 0.693147,
                   (3, "space"): 0.693147, (3, "war"): 2.772589, (3, "robots"): 1.386294}


@pytest.mark.parametrize("query, expected", [
    ("whale", [(1, 2.772589)]),
    ("Ship", [(1, 0.693147), (2, 0.693147)]),
    ("the", []),
    (" ship", []),
])
def test_single_term_search(spark, plots, stops, query, expected):
    index = S.build_index(plots, "movie_id", "summary", stops)
    q = spark.createDataFrame([(1, query)], "query_id bigint, query string")
    got = [(r.movie_id, round(r.score, 6)) for r in
           S.single_term_search(index["postings"], q, "movie_id").orderBy("rank").collect()]
    assert got == expected


@pytest.mark.parametrize("query, expected", [
    ("space war", [(3, 0.878310), (2, 0.316228), (1, 0.0)]),
    ("Space war", [(3, 0.872872), (1, 0.0), (2, 0.0)]),
    ("zzz qqq", []),
])
def test_cosine_search_pads_and_skips_zero_norm(spark, plots, titles, stops, query, expected):
    index = S.build_index(plots, "movie_id", "summary", stops)
    q = spark.createDataFrame([(6, query)], "query_id bigint, query string")
    qvec = S.query_vectors(q, index["idf"], stops)
    post = index["postings"]
    hits = S.cosine_search(qvec, post, S.document_norms(post, "movie_id"), "movie_id")
    titled = S.attach_titles(hits, titles).orderBy("rank").collect()
    assert [(r.movie_id, round(r.score, 6)) for r in titled] == expected
    if titled:
        assert {r.movie_id: r.title for r in titled}.get(3) == S.UNKNOWN_TITLE


FRIEND_LINES = [(1, "2,3"), (2, "1,3,4"), (3, "1,2,4,5"), (4, "2,3"), (5, "3"), (6, ""),
                (7, "8"), (8, "7"), (9, "1,99")]
EXPECTED = {1: [(4, 2), (5, 1)], 2: [(5, 1)], 4: [(1, 2), (5, 1)], 5: [(1, 1), (2, 1), (4, 1)],
            9: [(2, 1), (3, 1)]}


def test_friend_fixture(spark):
    lines = spark.createDataFrame(FRIEND_LINES, "user_id bigint, friends string")
    e = G.edges(lines)
    assert e.count() == 16
    assert G.two_hop(e).count() == 38
    counts = G.mutual_counts(e)
    assert counts.count() == 27
    excluded = G.exclude_known(counts, e)
    assert excluded.count() == 10
    recs = G.recommend(excluded, 10).orderBy("user_id", "rank").collect()
    got: dict[int, list] = {}
    for r in recs:
        got.setdefault(r.user_id, []).append((r.candidate_id, r.mutual))
    assert got == EXPECTED
    assert sorted(r.user_id for r in G.users_with_paths(e).collect()) == [1, 2, 3, 4, 5, 7, 8, 9]
    lists = {r.user_id: r.candidates for r in G.ranked_lists(counts, excluded).collect()}
    assert lists[3] == [] and 6 not in lists


def test_friend_parsing_keeps_the_line(spark):
    lines = spark.createDataFrame([(1, "2, 3,,n/a,2,"), (1, None), (2, "99999999999999999999999")],
                                  "user_id bigint, friends string")
    adj = {r.user_id: r.friends for r in G.adjacency(lines).collect()}
    assert adj == {1: [2, 2, 3], 2: []}
    reasons = sorted((r.token, r.reason) for r in G.rejected_tokens(lines).collect())
    assert reasons == [("99999999999999999999999", "out_of_range"), ("n/a", "not_a_number")]


MESSAGES = [
    (1, "train", "spam", "WIN cash, win prize!"), (2, "train", "spam", "Free prize"),
    (3, "train", "ham", "Lunch at noon?"), (4, "train", "ham", "free for lunch"),
    (5, "train", "ham", "Call mom"), (6, "test", "spam", "win prize"),
    (7, "test", "ham", "lunch, mom"), (8, "test", "ham", "free cash"),
    (9, "test", "spam", "!!!"), (10, "test", "ham", "zebra"),
]
SCORES = {6: (-48.399887, 0.336140, "spam"), 7: (-0.158989, -48.805352, "ham"),
          8: (-27.424544, -0.564454, "spam"), 9: (-0.510826, -0.916291, "ham"),
          10: (-35.838774, -36.244239, "ham")}


def _classifier(spark, stops):
    msgs = spark.createDataFrame(MESSAGES, "msg_id bigint, split string, label string, text string")
    feats = C.featurize(msgs, stops)
    train = msgs.where(F.col("split") == "train").select("msg_id", "label")
    test = msgs.where(F.col("split") == "test").select("msg_id", "label")
    model = C.train(train, feats["values"])
    scores = C.class_scores(test, feats["values"], model["priors"], model["likelihoods"])
    return msgs, feats, model, test, scores


def test_classifier_fixture(spark, stops):
    msgs, feats, model, test, scores = _classifier(spark, stops)
    priors = {r.label: r.prior for r in model["priors"].collect()}
    assert priors == pytest.approx({"ham": 0.6, "spam": 0.4})
    got = {r.msg_id: (round(r.ham_score, 6), round(r.spam_score, 6)) for r in C.predict_with_scores(scores).collect()}
    pred = {r.msg_id: r.prediction for r in C.predict(scores).collect()}
    for mid, (ham, spam_score, label) in SCORES.items():
        assert got[mid] == pytest.approx((ham, spam_score), abs=1e-6)
        assert pred[mid] == label
    weights = C.class_feature_weights(model["train_values"])
    totals = {r.label: round(r.total, 6) for r in C.class_total_weights(model["priors"], weights).collect()}
    assert totals == {"ham": 7.743582, "spam": 6.932652}


def test_hashing_buckets(spark):
    from lexigraph.functions.hashing import hashed_term_counts

    words = ["noon", "win", "free", "call", "mom", "prize", "lunch", "zebra", "cash"]
    df = spark.createDataFrame([(i, [w]) for i, w in enumerate(words)], "msg_id bigint, tokens array<string>")
    got = {words[r.msg_id]: r.feature for r in hashed_term_counts(df, "tokens", keep=["msg_id"]).collect()}
    assert got == {"noon": 1235, "win": 2398, "free": 11073, "call": 35146, "mom": 37333,
                   "prize": 42213, "lunch": 76801, "zebra": 82233, "cash": 96863}


def test_runs_of_very_many_parts_are_tokenized(spark, stops):
    from pyspark.sql import functions as F

    from lexigraph.functions import text as T

    joined, names = "-".join(["a"] * 30_000), " ".join(["Orla"] * 30_000)
    row = spark.createDataFrame([(joined, names)], "joined string, names string").select(
        F.regexp_extract_all("joined", F.lit(T.SEARCH_RUN), 0).alias("a"),
        F.regexp_extract_all("names", F.lit(T.CAPITALISED_RUN), 0).alias("b")).first()
    assert row.a == [joined] and row.b == [names]
