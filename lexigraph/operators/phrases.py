"""Phrase search: places in a corpus where given words follow one another.

Texts are indexed by pairs of neighbouring words and their positions. A phrase is looked up by its rarest pair, which
gives every place where it could begin, and its other pairs are then joined to these places at their distance from the
start. Only pairs that some phrase holds are kept, so neither common words nor texts without a match are joined.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.plans.store import write_table


def word_pairs(words: Column) -> Column:
    """The pairs of neighbouring words, in order, each as two words with a space between. Words hold no spaces."""
    count = F.greatest(F.size(words) - 1, F.lit(0))
    return F.zip_with(F.slice(words, 1, count), F.slice(words, 2, count), lambda a, b: F.concat_ws(" ", a, b))


def phrase_hits(texts: DataFrame, id_col: str, phrases: DataFrame) -> DataFrame:
    """``(phrase_id, id, hits)``: how often each document holds each phrase; pairs without a hit have no row.

    ``texts`` has ``(id, words)`` rows; the hits of rows with the same id are added up, and none runs from one row into
    the next. ``phrases`` has ``(phrase_id, words)`` rows of at least two words; shorter ones are never found.
    """
    asked = write_table(phrases.select("phrase_id", F.posexplode(word_pairs(F.col("words"))).alias("at", "pair")),
                        "phrase_pairs")
    rows = texts.select(F.monotonically_increasing_id().alias("row"), id_col, "words")
    found = rows.select("row", id_col, F.posexplode_outer(word_pairs(F.col("words"))).alias("place", "pair"))
    # Written, as its row numbers are only good for one run.
    places = write_table(found.join(asked.select("pair").distinct(), "pair", "left_semi"), "phrase_places")

    counts = places.groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    rarest = (asked.join(counts, "pair", "left").groupBy("phrase_id")
              .agg(F.min(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "at", "pair")).alias("rarest"),
                   F.count(F.lit(1)).alias("pairs"))
              .where("rarest.n > 0").select("phrase_id", "pairs", "rarest.at", "rarest.pair"))
    start = (F.col("place") - F.col("at")).alias("start")
    starts = write_table(rarest.join(places, "pair").select("phrase_id", "pairs", "row", id_col, start), "phrase_starts")
    expected = (starts.where("pairs > 1").join(asked, "phrase_id")
                .select("phrase_id", "pairs", "row", id_col, "start", (F.col("start") + F.col("at")).alias("place"), "pair"))
    whole = (expected.join(places.drop(id_col), ["row", "place", "pair"]).groupBy("phrase_id", "pairs", "row", id_col, "start")
             .agg(F.count(F.lit(1)).alias("held")).where("held = pairs"))
    hits = starts.where("pairs = 1").select("phrase_id", id_col).unionByName(whole.select("phrase_id", id_col))
    return hits.groupBy("phrase_id", id_col).agg(F.count(F.lit(1)).alias("hits"))
