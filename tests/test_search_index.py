"""Phrase search and searches that skip postings, against plain Python and the full search."""

from __future__ import annotations

import collections
import random

from pyspark.sql import functions as F

from lexigraph.functions.text import search_tokens
from lexigraph.operators import search as S
from lexigraph.operators import skipping
from lexigraph.operators.phrases import phrase_hits
from lexigraph.plans import search
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import read_table
from test_plans import _plan


def _hits(texts, phrases):
    """Word by word: how often each text's words hold each phrase."""
    found = collections.Counter()
    for phrase_id, phrase in phrases:
        for text_id, words in texts:
            found[phrase_id, text_id] += sum(words[i : i + len(phrase)] == phrase for i in range(len(words) - len(phrase) + 1))
    return {k: n for k, n in found.items() if n}


def test_phrases_match_a_word_by_word_search(spark):
    # Made-up texts of few words, so that phrases repeat and overlap; some texts have several rows.
    rng = random.Random(8)
    texts = [(rng.randrange(60), rng.choices("abc", k=rng.choice([0, 1, 2, 30]))) for _ in range(90)] + [(99, ["a"] * 50)]
    phrases = [(i, rng.choices("abcd", k=rng.choice([2, 2, 3, 4, 9]))) for i in range(60)]
    phrases += [(100, ["a"] * 5), (101, ["a"]), (102, []), (103, texts[-1][1]),
                (104, next(words for _, words in texts if len(words) == 30))]
    found = phrase_hits(spark.createDataFrame(texts, "movie_id long, words array<string>"), "movie_id",
                        spark.createDataFrame(phrases, "phrase_id long, words array<string>"))
    expected = _hits(texts, [p for p in phrases if len(p[1]) > 1])
    assert {(r.phrase_id, r.movie_id): r.hits for r in found.collect()} == expected and expected[100, 99] == 46


def test_logged_phrases(spark, medium, stops):
    plots = [(r.movie_id, r.words) for r in read_table(spark, medium, "movie_plots").where("summary is not null").select(
        "movie_id", search_tokens(F.col("summary"), stops).alias("words")).collect()]
    log = read_table(spark, medium, "query_log").select("log_id", search_tokens(F.col("query"), stops).alias("words"))
    hits = collections.defaultdict(list)
    for (log_id, movie_id), n in _hits(plots, [(r.log_id, r.words) for r in log.collect() if len(r.words or []) > 1]).items():
        hits[log_id].append((-n, movie_id))
    titles = {r.movie_id: r.title for r in search.latest_movie_titles(spark, medium).collect()}
    expected = {(log_id, rank, m, titles.get(m, S.UNKNOWN_TITLE), -n) for log_id, found in hits.items()
                for rank, (n, m) in enumerate(sorted(found)[:10], 1)}
    assert {tuple(r) for r in search.plot_phrase_search(spark, medium).collect()} == expected and expected


def test_skipping_gives_the_same_documents_and_reads_less(spark, medium, stops):
    index = search.stored_index(read_table(spark, medium, "movie_plots"), stops)
    norms = write_table(S.document_norms(index["postings"], "movie_id"), "norms")
    log = read_table(spark, medium, "query_log").where("log_id % 5 = 0").select(F.col("log_id").alias("query_id"), "query")
    queries = write_table(S.query_vectors(log, index["idf"], stops), "vectors")
    blocks = skipping.store_blocks(index["postings"], norms, "movie_id", docs_per_block=4)
    scores = write_table(skipping.best_scores(queries, blocks, "movie_id"), "scores")
    full = S.cosine_scores(queries, index["postings"], norms, "movie_id")
    rows = lambda df: {(r.query_id, r["rank"], r.movie_id, round(r.score, 6)) for r in df.collect()}
    assert rows(S.best_documents(scores, queries, norms, "movie_id")) == rows(
        S.best_documents(full, queries, norms, "movie_id"))
    assert scores.count() < 0.6 * full.count()


def test_a_search_opens_only_the_buckets_of_its_terms(spark, small, stops):
    index = search.stored_index(read_table(spark, small, "movie_plots"), stops)
    blocks = skipping.store_blocks(index["postings"], S.document_norms(index["postings"], "movie_id"), "movie_id")
    term = index["idf"].orderBy("term").limit(1)
    found = skipping.of_terms(blocks, term)
    assert "PartitionFilters: [isnotnull(bucket" in _plan(found) and found.select("bucket").distinct().count() == 1
    assert found.join(term, "term").count() > 0
