"""Friend recommendation jobs ("people you may know") and graph checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.hashing import seeded_bucket
from lexigraph.operators import graph as G
from lexigraph.operators.circles import circles, friendships
from lexigraph.plans.store import cut_lineage, read_changes, write_changes, write_table
from lexigraph.sources.tables import read_table
from lexigraph.sources.text_files import read_friend_lines


def _lines(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "friend_lists")


def _edges(spark: SparkSession, base_dir: str) -> DataFrame:
    return G.edges(_lines(spark, base_dir))


def friend_lists_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Adjacency table, one sorted list per user; dropped tokens are quarantined."""
    lines = _lines(spark, base_dir)
    write_table(G.rejected_tokens(lines), "friend_token_quarantine")
    return write_table(G.adjacency(lines), "friend_adjacency")


def friend_edges(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, friend_id)``: one directed edge per listed friend, repeats kept."""
    return _edges(spark, base_dir)


def friend_two_hop_paths(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, via_id, candidate_id)``: every friend-of-friend path."""
    # Both hops and the count of popular friends read the links, so the lists are parsed once and written.
    return G.two_hop(write_table(_edges(spark, base_dir), "friend_edges"))


def friend_mutual_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, candidate_id, mutual)``: paths per pair, before exclusions."""
    return G.mutual_counts(_edges(spark, base_dir)).select("user_id", "candidate_id", "mutual")


def friend_candidates_excluded(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, candidate_id, mutual)``: path counts without the user and known friends."""
    return G.exclude_known(G.mutual_counts(_edges(spark, base_dir)))


def friend_ranked_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, candidates)``: each user's remaining candidates, by mutual count then id."""
    e = _edges(spark, base_dir)
    return G.ranked_lists(G.users_with_paths(e), G.exclude_known(G.mutual_counts(e)))


def friend_recommendations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten candidates for every user, written as the recommendations table."""
    return recommendations(_lines(spark, base_dir))


def recommendations(lines: DataFrame) -> DataFrame:
    """Write the top ten candidates of every user in the friend lines ``(user_id, friends)``."""
    recs = G.recommend(G.exclude_known(G.mutual_counts(G.edges(lines), best=10)), 10)
    return write_table(recs, "friend_recommendations")


def recommendations_from_file(spark: SparkSession, path: str) -> DataFrame:
    """The same from text files of ``user<TAB>id,id,...`` lines."""
    return recommendations(read_friend_lines(spark, path))


def friend_recommendation_recall(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """``(k, targets, hits, recall)``: how many hidden friendships the recommender finds again.

    A fifth of the mutual friendships, drawn by a seeded hash, is taken off both lists. Each one gives two targets: the
    hidden friend should be among the first ``k`` people recommended to either user.
    """
    e = _edges(spark, base_dir)
    links = e.where(F.col("user_id") != F.col("friend_id")).distinct()
    back = links.select(F.col("user_id").alias("friend_id"), F.col("friend_id").alias("user_id"))
    pair = F.concat_ws(":", F.least("user_id", "friend_id"), F.greatest("user_id", "friend_id"))
    hidden = cut_lineage(links.join(back, ["user_id", "friend_id"], "left_semi")
                         .where(seeded_bucket(567, pair, 100) >= 80), "hidden_friendships")
    rest = cut_lineage(e.join(hidden, ["user_id", "friend_id"], "left_anti"), "remaining_friendships")
    recs = G.recommend(G.exclude_known(G.mutual_counts(rest, best=k)), k)
    found = hidden.join(recs.withColumnRenamed("candidate_id", "friend_id"), ["user_id", "friend_id"], "left")
    totals = found.agg(F.count(F.lit(1)).alias("targets"), F.array(*[
        F.struct(F.lit(i).alias("k"), F.count_if(F.col("rank") <= i).alias("hits")) for i in range(1, k + 1)]).alias("at"))
    return (totals.select("targets", F.inline("at"))
            .select("k", "targets", "hits", F.coalesce(F.try_divide("hits", "targets"), F.lit(0.0)).alias("recall")))


def friend_sample_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id)``: ten users with a friend-of-friend path, drawn by a seeded hash."""
    return G.sample_users(_edges(spark, base_dir), 10, seed=567)


def friend_recommendations_sampled(spark: SparkSession, base_dir: str) -> DataFrame:
    """Draw ten users first, then expand paths for those users only."""
    e = _edges(spark, base_dir)
    # The draw (ten rows) is written once: the path join reads it in several
    # branches, and a sort with a limit is not a shuffle Spark could reuse.
    drawn = cut_lineage(G.sample_users(e, 10, seed=567), "friend_sample")
    counts = G.mutual_counts(e, users=drawn)
    return G.recommend(G.exclude_known(counts), 10)


def friend_one_way_links(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, friend_id, has_line)``: listed links that the friend does not list back."""
    lines = _lines(spark, base_dir)
    return G.one_way_links(G.edges(lines), lines)


def friend_components(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(node_id, component_id)``: connected components, links taken as undirected."""
    lines = _lines(spark, base_dir)
    e = G.edges(lines)
    return G.connected_components(e, G.graph_nodes(lines, e))


def friend_hop_distance(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(source_id, node_id, hops)``: shortest hop counts, up to three, from the popular users."""
    return G.hop_distances(_edges(spark, base_dir), G.DEFAULT_SOURCES, max_hops=3)


def friend_influence(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(node_id, score)``: influence of everyone in the network; being listed by influential users counts more."""
    lines = _lines(spark, base_dir)
    e = cut_lineage(_edges(spark, base_dir), "friend_edges")
    return G.influence(e, G.graph_nodes(lines, e))


def friend_circles(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(user_id, friends, triangles, closeness)``: how many of a user's friends are friends with each other."""
    return circles(friendships(_edges(spark, base_dir)))


# -- incremental adjacency ----------------------------------------------------

ADJACENCY_SCHEMA = "user_id bigint, friends array<bigint>"


def apply_friend_batch(spark: SparkSession, home: str, batch_lines: DataFrame) -> DataFrame:
    """Upsert ``batch_lines`` into the adjacency table at ``home`` and return the whole table.

    The list of every user with lines in the batch is replaced by the combined batch lines; other users keep theirs.
    Only the users of the batch are written, and applying a batch twice gives the same table.
    """
    write_changes(G.adjacency(batch_lines), home, keys=["user_id"])
    return read_changes(spark, home, ["user_id"], ADJACENCY_SCHEMA)
