"""Exact duplicate detection over a text corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lexigraph.functions.arrays import unnest
from lexigraph.plans.store import write_table


def exact_duplicate_groups(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``(group_id, <id>s, n_<id>s)``: ids sharing byte-identical text.

    Texts are grouped by their SHA-256 digest and length, so the shuffle moves
    fixed-size keys rather than whole texts. Repeated rows of one id collapse
    before the shuffle (the id sets are merged map-side), so a text copied a
    great many times costs one small set per task. Groups need two distinct ids.
    """
    keyed = docs.where(F.col(text_col).isNotNull()).select(
        id_col,
        F.sha2(F.col(text_col), 256).alias("_digest"),
        F.length(F.col(text_col)).alias("_length"),
    )
    groups = keyed.groupBy("_digest", "_length").agg(F.array_sort(F.collect_set(id_col)).alias("_ids"))
    return (groups.where(F.size("_ids") >= 2)
            .select(F.get("_ids", 0).alias("group_id"), F.col("_ids"), F.size("_ids").cast("bigint").alias("_n")))


def shingle_sets(docs: DataFrame, id_col: str, text_col: str, shingle: int = 3) -> DataFrame:
    """``(id, features, _size, _s1, _s2)``: the distinct word shingles of each id, over all its rows, and a fingerprint of them.

    Sets stay arrays, as a row per shingle would repeat the id each time. Equal rows of one id collapse before the shuffle.
    The text is split into words in a projection of its own, so the shingle lambda reads the stored words and the tokenizer
    runs once per row. Ids without a shingle are left out.
    """
    from lexigraph.functions.text import shingle_words, word_shingles

    words = docs.select(id_col, shingle_words(F.col(text_col)).alias("_words"))
    rows = words.select(id_col, F.array_sort(F.array_distinct(word_shingles(F.col("_words"), shingle))).alias("_row"))
    sets = rows.groupBy(id_col).agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("_row")))).alias("features"))
    # Two hashes and the size: equal sets always agree, different sets collide with negligible probability.
    return sets.where(F.size("features") > 0).select(
        id_col, "features", F.size("features").cast("bigint").alias("_size"), F.xxhash64("features").alias("_s1"),
        F.xxhash64(F.lit(1), "features").alias("_s2"))


def jaccard_pairs(sets: DataFrame, id_col: str, threshold: float) -> DataFrame:
    """``(<id>, other_id, similarity)``, smaller id first: every pair of sets whose
    Jaccard similarity, rounded to nine decimals, is at least ``threshold``.

    ``sets`` holds a row ``(id, feature)`` for each member, and may hold the size of its set as ``_size``.

    Exact, by prefix filtering (Chaudhuri, Ganti and Kaushik, "A Primitive
    Operator for Similarity Joins in Data Cleaning", 2006). Features are put in
    one global order, rarest first. If ``J(A, B) >= t`` then ``|A & B| >= t |A|``,
    so A and B share a feature among the first ``|A| - ceil(t |A|) + 1`` of each
    set. Candidate pairs come from joining these short prefixes, which hold the
    rarest features, and are kept only when their sizes allow the threshold;
    each candidate is then verified with an exact intersection count. No pair
    is formed on a set's common features, so the work follows the candidates
    rather than the square of the number of sets.

    Most features of texts are in one set only. They take the first places of a prefix but can't be shared, so they are
    dropped once features are counted, and only their number is kept.
    """
    slack = threshold - 1e-9  # a slightly longer prefix; the final test is exact
    count = F.count(F.lit(1))
    if "_size" not in sets.columns:
        sets = sets.withColumn("_size", count.over(Window.partitionBy(id_col)))
    shared = write_table(sets.select(id_col, "_size", "feature", count.over(Window.partitionBy("feature")).alias("_df"))
                         .where(F.col("_df") > 1), "shared_features")
    alone = F.col("_size") - count.over(Window.partitionBy(id_col))
    prefix_len = F.col("_size") - F.ceil(F.col("_size") * F.lit(slack)) + 1
    prefixes = (shared.withColumn("_alone", alone)
                .withColumn("_r", F.row_number().over(Window.partitionBy(id_col).orderBy("_df", "feature")))
                .where(F.col("_alone") + F.col("_r") <= prefix_len)
                .select(id_col, "feature", "_size"))
    a = prefixes.select(F.col(id_col).alias("_a"), "feature", F.col("_size").alias("_sa"))
    b = prefixes.select(F.col(id_col).alias("_b"), "feature", F.col("_size").alias("_sb"))
    fits = ((F.col("_a") < F.col("_b"))
            & (F.col("_sb") >= F.col("_sa") * F.lit(slack))
            & (F.col("_sa") >= F.col("_sb") * F.lit(slack)))
    candidates = a.join(b, "feature").where(fits).select("_a", "_b", "_sa", "_sb").distinct()
    left = candidates.join(shared.select(F.col(id_col).alias("_a"), "feature"), "_a")
    both = left.join(shared.select(F.col(id_col).alias("_b"), "feature"), ["_b", "feature"])
    inter = both.groupBy("_a", "_b", "_sa", "_sb").agg(count.alias("_i"))
    similarity = F.col("_i") / (F.col("_sa") + F.col("_sb") - F.col("_i"))
    return (inter.select(F.col("_a").alias(id_col), F.col("_b").alias("other_id"), similarity.alias("similarity"))
            .where(F.round("similarity", 9) >= F.lit(threshold)))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         shingle: int = 3) -> DataFrame:
    """``(<id>, other_id, similarity)``: near copies by Jaccard similarity of word shingles.

    A document is the set of hashed ``shingle``-word runs over all rows of an
    id (lowercased words, punctuation ignored). Ids whose sets are identical
    form one class, reported as a star: each member paired with the class's
    smallest id at similarity 1. This keeps a class of very many copies linear
    in size rather than quadratic. Between the smallest ids of different
    classes, every pair with Jaccard similarity at least ``threshold`` is found
    exactly by :func:`jaccard_pairs`. Each pair appears once, with the smaller
    id first.
    """
    sets = write_table(shingle_sets(docs, id_col, text_col, shingle), "shingle_sets")
    same = ["_size", "_s1", "_s2"]
    members = sets.select(id_col, *same).join(sets.groupBy(*same).agg(F.min(id_col).alias("_rep")), same)
    stars = members.where(F.col(id_col) != F.col("_rep")).select(
        F.col("_rep").alias(id_col), F.col(id_col).alias("other_id"), F.lit(1.0).alias("similarity"))
    reps = members.where(F.col(id_col) == F.col("_rep")).select(id_col)
    found = jaccard_pairs(unnest(sets.join(reps, id_col, "left_semi"), [id_col, "_size"], F.col("features"), "feature"), id_col, threshold)
    return stars.unionByName(found)
