"""Spelling suggestions: the known word nearest to an unknown one by edit distance.

Known words are cut into three pieces. Two edits leave one of them whole, moved by at most two places, so a word and its
suggestion share a piece. Joining on pieces finds all words in reach without comparing a word with the whole vocabulary,
and the number of pieces looked up per word doesn't depend on its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.ranking import rank_within

#: Most edits between a word and its suggestion; one less than the pieces of a word.
MOST_EDITS = 2

_OWN_PIECES = """transform(sequence(0, 2), piece -> struct(length(word) as size, piece,
    substring(word, int(piece * length(word) div 3) + 1,
              int((piece + 1) * length(word) div 3 - piece * length(word) div 3)) as part))"""
_WANTED_PIECES = """flatten(transform(sequence(greatest(length(term) - 2, 1), length(term) + 2), size ->
    flatten(transform(sequence(0, 2), piece -> transform(sequence(-2, 2), shift -> struct(size, piece,
        int(piece * size div 3) + shift as start, int((piece + 1) * size div 3 - piece * size div 3) as width))))))"""


def suggestions(terms: DataFrame, words: DataFrame) -> DataFrame:
    """``(term, suggestion, distance)`` for the terms within :data:`MOST_EDITS` edits of a word.

    ``words`` holds ``(word, df)``. The nearest word wins, then the one in more documents, then the first by code points.
    """
    own = words.select("word", "df", F.inline(F.expr(_OWN_PIECES)))
    wanted = (terms.select("term", F.inline(F.expr(_WANTED_PIECES)))
              .where("start >= 0 and start + width <= length(term)")
              .select("term", "size", "piece", F.expr("substring(term, start + 1, width)").alias("part")).distinct())
    near = (wanted.join(own, ["size", "piece", "part"]).select("term", "word", "df").distinct()
            .withColumn("distance", F.levenshtein("term", "word", MOST_EDITS)).where("distance >= 0"))
    best = rank_within(near, ["term"], [F.col("distance"), F.desc("df"), F.col("word")], 1)
    return best.select("term", F.col("word").alias("suggestion"), "distance")
