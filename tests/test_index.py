"""The incrementally maintained plot index."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from lexigraph.plans import index as IX
from lexigraph.plans import search, store
from lexigraph.sources.tables import read_table


def _rows(df):
    cols = ["movie_id", "term", "tf", "idf", "weight"]
    return sorted((a, b, c, round(d, 9), round(e, 9)) for a, b, c, d, e in df.select(*cols).collect())


def test_batches_make_new_versions_and_match_a_rebuild(spark, data_dir, stops, scratch_dir):
    base = os.path.join(data_dir, "odd")
    plots = read_table(spark, base, "movie_plots")
    home = os.path.join(scratch_dir, "index")
    first = plots.where(F.col("movie_id") < 15000)
    later = plots.where(F.col("movie_id") >= 15000)
    IX.apply_batch(spark, home, first, "first", stops)
    IX.apply_batch(spark, home, later, "later", stops)
    again = IX.apply_batch(spark, home, later, "later", stops)

    assert store.committed_versions(spark, home, IX.STATE_MARKER) == [1, 2]
    assert IX.load_state(spark, home)["batches"] == ["first", "later"]
    assert _rows(again) == _rows(search.plot_index(spark, base)["postings"])
