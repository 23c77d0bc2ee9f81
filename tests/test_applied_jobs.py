"""Jobs built on the search index, the classifier and the friend graph, against plain Python."""

from __future__ import annotations

import collections
import hashlib
import itertools
import json
import math
import random

import numpy as np
from pyspark.ml.feature import HashingTF

from lexigraph.operators import classify as C
from lexigraph.operators import graph as G
from lexigraph.plans import friends, search, spam
from lexigraph.sources.tables import read_table
from test_bursts import _odd_feed, _rounded


def _vectors(spark, base):
    vectors = collections.defaultdict(dict)
    for r in search.plot_index(spark, base)["postings"].collect():
        vectors[r.movie_id][r.term] = r.weight
    return vectors


def _norm(vector):
    return math.sqrt(math.fsum(w * w for w in vector.values()))


def _dot(a, b):
    return math.fsum(w * b[t] for t, w in a.items() if t in b)


def test_logged_searches_match_brute_force(spark, small, stops):
    vectors = {m: v for m, v in _vectors(spark, small).items() if _norm(v) > 0}
    idf = {r.term: r.idf for r in search.plot_idf(spark, small).collect()}
    log = read_table(spark, small, "query_log").selectExpr("log_id", "query")
    from lexigraph.functions.text import search_tokens
    expected = {}
    for log_id, tokens in log.select("log_id", search_tokens(log["query"], stops)).collect():
        query = {t: n * idf.get(t, 0.0) for t, n in collections.Counter(tokens or []).items()}
        if _norm(query) > 0:
            scores = sorted((-round(_dot(query, v) / _norm(query) / _norm(v), 9), m) for m, v in vectors.items())
            expected[log_id] = [(m, round(-s, 6)) for s, m in scores[:10]]
    got = collections.defaultdict(list)
    for r in search.plot_similar_by_query_log(spark, small).orderBy("log_id", "rank").collect():
        got[r.log_id].append((r.movie_id, round(r.score, 6)))
    assert expected and dict(got) == expected


def test_genres_match_brute_force(spark, small):
    unit = {m: {t: w / _norm(v) for t, w in v.items()} for m, v in _vectors(spark, small).items() if _norm(v) > 0}
    genres = {}
    for r in read_table(spark, small, "movie_meta").orderBy("line_no").collect():
        genres[r.movie_id] = {g for g in json.loads(r.genres).values() if g}
    profiles = collections.defaultdict(collections.Counter)
    for movie, vector in unit.items():
        for genre in genres.get(movie, ()):
            profiles[genre].update(vector)
    expected = {}
    for movie, vector in unit.items():
        if not genres.get(movie):
            score, genre = min((-round(_dot(vector, p) / _norm(p), 9), g) for g, p in profiles.items())
            expected[movie] = (genre if score else None, round(-score, 6))
    got = {r.movie_id: (r.genre, round(r.score, 6)) for r in search.plot_genre_predict(spark, small).collect()}
    assert expected and got == expected


def test_spam_reasons_match_brute_force(spark, small):
    run = spam.SpamRun(spark, small)
    likelihood = {(r.label, r.feature): r.likelihood for r in run.likelihoods.collect()}
    idf = {r.feature: r.idf for r in run.idf.collect()}
    unseen = math.log(run.messages.count() + 1)
    blocked = {r.msg_id for r in spam.sms_predict_all(spark, small).collect() if r.prediction == "spam"}
    bucket = HashingTF(numFeatures=100_000, inputCol="a", outputCol="b").indexOf
    expected = {}
    for r in C.tokens(C.scorable_messages(run.sms), run.stops).collect():
        if r.msg_id not in blocked:
            continue
        held, rows = collections.Counter(map(bucket, r.tokens)), []
        for token in set(r.tokens):
            f = bucket(token)
            lean = math.log(likelihood.get(("spam", f), 1e-9)) - math.log(likelihood.get(("ham", f), 1e-9))
            rows.append((-round(held[f] * idf.get(f, unseen) * lean, 9), token))
        expected.update({(r.msg_id, i): (t, round(-c, 6)) for i, (c, t) in enumerate(sorted(rows)[:5], 1) if c < 0})
    got = {(r.msg_id, r["rank"]): (r.token, round(r.contribution, 6)) for r in spam.spam_reasons(spark, small).collect()}
    assert expected and got == expected


def test_messages_are_scored_from_stored_tokens_and_odd_ones_as_before(spark, scratch_dir, monkeypatch):
    feed, files = _odd_feed(spark, f"{scratch_dir}/feed"), []
    run = spam.SpamRun(spark, feed)
    everyone = C.scorable_messages(run.sms)
    values = C.tfidf(C.hashed_tf(C.tokens(everyone, run.stops)), run.idf, run.n_messages)
    expected = _rounded(C.predict_with_scores(C.class_scores(everyone.select("msg_id"), values, run.priors, run.likelihoods)))

    scores = C.class_scores
    monkeypatch.setattr(C, "class_scores", lambda *tables: [files.extend(t.inputFiles()) for t in tables] and scores(*tables))
    found = spam.sms_predict_all(spark, feed)
    assert _rounded(found) == expected and found.count() == len(expected) == 67
    assert files and not [f for f in files if "sms_messages" in f]
    reasons = spam.spam_reasons(spark, feed).collect()
    assert {r.msg_id for r in reasons} <= {r[0] for r in expected if r[1] == "spam"} and len(reasons) == len({(r.msg_id, r["rank"]) for r in reasons}) > 0


def test_recall_matches_brute_force(spark, small):
    lists = {r.user_id: list(r.friends) for r in G.adjacency(read_table(spark, small, "friend_lists")).collect()}
    hidden = set()
    for a, friends_of_a in lists.items():
        for b in set(friends_of_a):
            if a != b and a in lists.get(b, ()):
                digest = hashlib.md5(f"567:{min(a, b)}:{max(a, b)}".encode()).hexdigest()
                if int(digest[:8], 16) % 100 >= 80:
                    hidden.add((a, b))
    rest = {a: [b for b in bs if (a, b) not in hidden] for a, bs in lists.items()}
    places = []
    for a, b in hidden:
        paths = collections.Counter(c for f in rest[a] for c in rest.get(f, ()))
        ranked = sorted((-n, c) for c, n in paths.items() if c != a and c not in rest[a])
        places.append([c for _, c in ranked].index(b) + 1 if b in paths else math.inf)
    got = [tuple(r) for r in friends.friend_recommendation_recall(spark, small).orderBy("k").collect()]
    hits = [sum(p <= k for p in places) for k in range(1, 11)]
    assert hidden and got == [(k, len(hidden), h, h / len(hidden)) for k, h in enumerate(hits, 1)]


def test_recall_without_friendships(spark, scratch_dir):
    spark.createDataFrame([(1, "2"), (2, None)], "user_id bigint, friends string").write.parquet(f"{scratch_dir}/friend_lists.parquet")
    got = friends.friend_recommendation_recall(spark, scratch_dir).orderBy("k").collect()
    assert [tuple(r) for r in got] == [(k, 0, 0, 0.0) for k in range(1, 11)]


def test_search_files_have_a_default_stop_list(spark, scratch_dir):
    # Made-up input files.
    for name, text in {"plots": "1\tthe heron\n2\tthe otter\n3", "meta": "1\tx\tBirds", "queries": "the\nheron"}.items():
        with open(f"{scratch_dir}/{name}", "w") as f:
            f.write(text)
    found = search.search_files(spark, *(f"{scratch_dir}/{n}" for n in ("plots", "meta", "queries")))
    assert {(r.query_id, r.movie_id, r.title) for r in found.where("kind = 'single'").collect()} == {(2, 1, "Birds")}


def _edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_spelling_suggestions_equal_a_full_comparison(spark):
    from lexigraph.operators.spelling import suggestions

    rng = random.Random(5)
    word = lambda: "".join(rng.choice("ab\u00e9\U00010400") for _ in range(rng.randint(1, 9)))
    words = {word(): rng.randint(1, 3) for _ in range(150)} | {"x" * 5000: 1}
    terms = {word() for _ in range(150)} - set(words) | {"x" * 4998, "y" * 12}
    found = suggestions(spark.createDataFrame([(t,) for t in terms], "term string"),
                        spark.createDataFrame(list(words.items()), "word string, df bigint"))
    want = set()
    for t in terms:
        near = [(_edits(t, w), -n, w) for w, n in words.items() if abs(len(t) - len(w)) <= 2]
        if near and min(near)[0] <= 2:
            want.add((t, min(near)[2], min(near)[0]))
    assert {tuple(r) for r in found.collect()} == want


def test_misspelt_searches(spark, small):
    found = {r.term: r for r in search.query_spelling_suggestions(spark, small).collect()}
    known = {r.term for r in search.plot_document_frequency(spark, small).collect()}
    assert found and not known & set(found)
    assert all(r.suggestion in known and _edits(t, r.suggestion) == r.distance <= 2
               for t, r in found.items() if r.suggestion is not None)


def test_influence_solves_its_equation(spark):
    # Made-up links: a star, repeated links, a link to oneself, users without a list and one whom nobody lists.
    rng = random.Random(3)
    links = [(i, 0) for i in range(1, 40)] + [(0, 1), (5, 5), (50, 51), (50, 51)]
    links += [(rng.randrange(40), rng.randrange(45)) for _ in range(120)]
    e = spark.createDataFrame(links, "user_id bigint, friend_id bigint")
    ids = sorted({x for link in links for x in link} | {99})
    got = {r.node_id: r.score for r in G.influence(e, spark.createDataFrame([(i,) for i in ids], "node_id bigint")).collect()}
    at, n = {x: k for k, x in enumerate(ids)}, len(ids)
    passes = np.zeros((n, n))
    for a, b in {link for link in links if link[0] != link[1]}:
        passes[at[b], at[a]] = 1
    out = passes.sum(axis=0)
    passes = np.where(out > 0, passes / np.maximum(out, 1), 1 / n)
    want = np.linalg.solve(np.eye(n) - 0.85 * passes, np.full(n, 0.15 / n))
    assert np.allclose([got[x] for x in ids], want, rtol=1e-4, atol=0)
