"""Physical plans have the shape the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest
from pyspark.sql import functions as F
from lexigraph.operators import graph as G
from lexigraph.operators import search as S
from lexigraph.plans import friends
from lexigraph.sources.tables import read_table


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def index(spark, small, stops):
    plots = read_table(spark, small, "movie_plots")
    return S.build_index(plots, "movie_id", "summary", stops)


def test_per_group_top_k_limits_before_the_shuffle(spark, small):
    e = G.edges(read_table(spark, small, "friend_lists"))
    plan = _plan(G.recommend(G.exclude_known(G.mutual_counts(e), e), 10))
    assert "WindowGroupLimit" in plan
    assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan


def test_search_runs_in_the_jvm(spark, small, stops, index):
    queries = read_table(spark, small, "search_queries")
    qvec = S.query_vectors(queries, index["idf"], stops)
    post = index["postings"]
    plan = _plan(S.cosine_search(qvec, post, S.document_norms(post, "movie_id"), "movie_id"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan


def test_tokenizer_is_not_copied_into_an_inferred_filter(index):
    # A plain explode would make the optimizer add size(tokens) > 0 below the
    # projection, running the tokenizer regex a second time per row.
    plan = _plan(index["tf"])
    assert plan.count("regexp_extract_all") == 1


def test_scan_reads_only_the_needed_columns(spark, small):
    meta = read_table(spark, small, "movie_meta")
    plan = _plan(S.latest_titles(meta).where(F.col("movie_id") > 0))
    assert "ReadSchema: struct<movie_id:bigint,line_no:bigint,title:string>" in plan
    assert "PushedFilters: [IsNotNull(movie_id), GreaterThan(movie_id,0)]" in plan


def test_paths_are_listed_from_stored_links(spark, small):
    # Both hops read the links; reading the lists instead would parse their text each time.
    plan = _plan(friends.friend_two_hop_paths(spark, small))
    assert "friend_lists" not in plan and "split(" not in plan
