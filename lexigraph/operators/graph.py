"""Friend graph operators: parsing, friend-of-friend counting, ranking and
graph traversals.

The graph is a table of directed edges ``(user_id, friend_id)`` taken from
the users' friend lists exactly as given: a repeated friend is a repeated
edge and one-way links stay one-way. Counts are therefore counts of directed
paths ``user -> via -> candidate``, which equal mutual friends on a symmetric
graph without repeats.

Skew: a popular user sits on many lists and has a long list of their own, so
the paths through them (in-degree x out-degree) would all be produced under one
join key, in one task; adaptive execution cannot see this, as it splits join
partitions by input size, not output. The path joins therefore salt such
friends: the fan-in and fan-out of every friend are counted, and a friend
whose paths exceed ``paths_per_task`` is split over a grid of join tasks (see
:func:`salted_path_join`).
Counts of paths need no row per path (see :mod:`lexigraph.operators.mutual`). Nothing caps a user's degree.
"""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import unnest
from lexigraph.functions.ranking import rank_within
from lexigraph.operators.mutual import PATHS_PER_BLOCK, count_paths
from lexigraph.plans.store import cut_lineage, write_table

DIGITS = r"^[0-9]+$"
#: Users whose hop distances are reported by default: the popular accounts.
DEFAULT_SOURCES = list(range(1000, 1016))


def _tokens(friends: Column) -> Column:
    """The comma-separated tokens of a friends string, trimmed of spaces."""
    return F.transform(F.split(F.coalesce(friends, F.lit("")), ","), lambda t: F.trim(t))


def friend_array(friends: Column) -> Column:
    """``array<bigint>`` of the valid ids in one friends string, in line order.

    A valid token is made of decimal digits only and fits a bigint; empty
    tokens (an empty list, a trailing comma) and others such as ``n/a`` are
    dropped while the rest of the line is kept.
    """
    ids = F.transform(F.filter(_tokens(friends), lambda t: t.rlike(DIGITS)),
                      lambda t: t.try_cast("bigint"))
    return F.filter(ids, lambda i: i.isNotNull())


def rejected_tokens(lines: DataFrame) -> DataFrame:
    """``(user_id, token, reason)`` for every non-empty token that was dropped.

    Reasons: ``not_a_number`` for a token that is not all digits and
    ``out_of_range`` for digits that do not fit a bigint. Empty tokens (empty
    lists, trailing commas) are not reported.
    """
    tokens = unnest(lines, ["user_id"], _tokens(F.col("friends")), "token")
    reason = (F.when(~F.col("token").rlike(DIGITS), F.lit("not_a_number"))
              .when(F.col("token").try_cast("bigint").isNull(), F.lit("out_of_range")))
    return (tokens.where(F.col("token") != "")
            .select("user_id", "token", reason.alias("reason"))
            .where(F.col("reason").isNotNull()))


def adjacency(lines: DataFrame) -> DataFrame:
    """``(user_id, friends array<bigint>)``: one row per user with a line.

    All lines of a user are combined; the list is sorted ascending with repeats
    and self-references kept. Friends without a line of their own are not added
    as users and nothing is symmetrised.
    """
    per_line = lines.select("user_id", friend_array(F.col("friends")).alias("ids"))
    return per_line.groupBy("user_id").agg(F.array_sort(F.flatten(F.collect_list("ids"))).alias("friends"))


def edges(lines: DataFrame) -> DataFrame:
    """``(user_id, friend_id)``: one row per listed friend occurrence, direction as given.

    Computed line by line, with no shuffle: the lines of a user need not be
    brought together to list its edges.
    """
    return unnest(lines, ["user_id"], friend_array(F.col("friends")), "friend_id")


def edge_multiplicity(e: DataFrame) -> DataFrame:
    """``(user_id, friend_id, m)``: distinct edges with their repeat count."""
    return e.groupBy("user_id", "friend_id").agg(F.count(F.lit(1)).alias("m"))


#: Largest number of friend-of-friend paths one join task produces through a
#: single friend before that friend is split into salt buckets.
PATHS_PER_TASK = 20_000_000


def salted_path_join(first: DataFrame, second: DataFrame,
                     paths_per_task: int = PATHS_PER_TASK) -> DataFrame:
    """Join ``first`` (``user_id, via_id, ...``) with ``second`` (``via_id, ...``) on ``via_id``.

    A via with ``n_in`` rows in ``first`` and ``n_out`` in ``second`` yields
    ``n_in * n_out`` rows. A via yielding more than ``paths_per_task`` is split
    into a grid of ``g_in x g_out >= n_in * n_out / paths_per_task`` cells: each
    ``first`` row goes to one grid row by a hash of the row and is copied along
    it, each ``second`` row goes to one grid column and is copied down it, so
    every pair meets in exactly one cell and each cell yields about
    ``paths_per_task`` rows. The grid's shape minimises the copies
    (``n_in * g_out + n_out * g_in``), which stay far below the rows the via
    yields. Other vias join as usual. The table of split vias is written first:
    it is small (a via needs more than ``sqrt(paths_per_task)`` rows on one side
    to be split), and knowing that, Spark sends it to the rows. So no task has to
    hold all rows of a popular via before they are spread.
    """
    sides = (first.select("via_id", F.lit(1).alias("_i"), F.lit(0).alias("_o"))
             .unionByName(second.select("via_id", F.lit(0).alias("_i"), F.lit(1).alias("_o"))))
    fans = sides.groupBy("via_id").agg(F.sum("_i").alias("_in"), F.sum("_o").alias("_out"))
    cells = F.ceil(F.col("_in").cast("double") * F.col("_out") / F.lit(float(paths_per_task)))
    g_out = F.least(F.col("_cells"), F.greatest(F.lit(1), F.ceil(
        F.sqrt(F.col("_cells") * F.col("_out") / F.col("_in")))))
    splits = write_table(
        fans.select("via_id", "_in", "_out", cells.alias("_cells")).where(F.col("_cells") > 1)
        .withColumn("_go", g_out.cast("bigint"))
        .select("via_id", "_go", F.ceil(F.col("_cells") / F.col("_go")).cast("bigint").alias("_gi")), "split_vias")
    if splits.isEmpty():
        return first.join(second, "via_id")

    def cell_of(df: DataFrame, grid: str) -> Column:
        return F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.col(grid))

    def copies(grid: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.col(grid) - 1))

    tagged_first = first.join(splits, "via_id", "left")
    tagged_second = second.join(splits, "via_id", "left")
    plain = (tagged_first.where(F.col("_gi").isNull()).select(*first.columns)
             .join(tagged_second.where(F.col("_gi").isNull()).select(*second.columns), "via_id"))
    left = tagged_first.where(F.col("_gi").isNotNull()).select(
        *first.columns, cell_of(first, "_gi").alias("_ci"), copies("_go").alias("_co"))
    right = tagged_second.where(F.col("_gi").isNotNull()).select(
        *second.columns, copies("_gi").alias("_ci"), cell_of(second, "_go").alias("_co"))
    gridded = left.join(right, ["via_id", "_ci", "_co"]).drop("_ci", "_co")
    return plain.unionByName(gridded)


def two_hop(e: DataFrame, users: DataFrame | None = None,
            paths_per_task: int = PATHS_PER_TASK) -> DataFrame:
    """``(user_id, via_id, candidate_id)``: one row per path, multiplicities kept.

    ``users`` (a one-column ``user_id`` table) restricts the first hop, so that
    paths are produced only for the users asked about. A via without a line of
    its own adds nothing.
    """
    first = e.select("user_id", F.col("friend_id").alias("via_id"))
    if users is not None:
        first = first.join(users.select("user_id"), "user_id", "left_semi")
    second = e.select(F.col("user_id").alias("via_id"), F.col("friend_id").alias("candidate_id"))
    paths = salted_path_join(first, second, paths_per_task)
    return paths.select("user_id", "via_id", "candidate_id")


def mutual_counts(e: DataFrame, users: DataFrame | None = None,
                  paths_per_task: int = PATHS_PER_BLOCK, best: int | None = None) -> DataFrame:
    """``(user_id, candidate_id, mutual, known)``: number of paths per pair, before exclusions.

    ``known`` marks the user themself and everyone on the user's own list.
    Repeated edges are first collapsed into multiplicities, and a pair's count
    is the sum of ``m1 * m2`` over its paths (see :mod:`lexigraph.operators.mutual`).
    ``best`` is for those who go on with each user's best unknown candidates only.
    """
    links = write_table(edge_multiplicity(e), "friend_links")
    asked = links if users is None else links.join(users.select("user_id"), "user_id", "left_semi")
    return count_paths(links, asked, paths_per_task, best=best)


def exclude_known(counts: DataFrame, e: DataFrame | None = None) -> DataFrame:
    """``(user_id, candidate_id, mutual)`` without the user themself and everyone on the user's own list.

    Lists are those of ``e``; without it, the counts' own column ``known`` tells.
    """
    if e is None:
        return counts.where(~F.col("known")).drop("known")
    known = e.select("user_id", F.col("friend_id").alias("candidate_id")).distinct()
    return (counts.where(F.col("candidate_id") != F.col("user_id")).select("user_id", "candidate_id", "mutual")
            .join(known, ["user_id", "candidate_id"], "left_anti"))


def recommend(candidates: DataFrame, n: int | None = 10) -> DataFrame:
    """``(user_id, rank, candidate_id, mutual)``: the first ``n`` candidates per user,
    by mutual count descending, ties by candidate id ascending.
    """
    ranked = rank_within(candidates, ["user_id"],
                         [F.col("mutual").desc(), F.col("candidate_id")], n)
    return ranked.select("user_id", "rank", "candidate_id", "mutual")


def ranked_lists(counts: DataFrame, candidates: DataFrame) -> DataFrame:
    """``(user_id, candidates array<struct<candidate_id, mutual>>)``.

    One row per user with at least one path before exclusion; the list holds
    the remaining candidates by mutual descending then id, and is empty when
    all were excluded.
    """
    lists = candidates.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct((-F.col("mutual")).alias("neg"),
                                             "candidate_id", "mutual"))).alias("_sorted"))
    lists = lists.select("user_id", F.transform("_sorted", lambda s: F.struct(
        s["candidate_id"].alias("candidate_id"), s["mutual"].alias("mutual"))).alias("candidates"))
    users = counts.select("user_id").distinct()
    empty = F.array().cast("array<struct<candidate_id:bigint,mutual:bigint>>")
    return (users.join(lists, "user_id", "left")
            .select("user_id", F.coalesce(F.col("candidates"), empty).alias("candidates")))


def users_with_paths(e: DataFrame) -> DataFrame:
    """``(user_id)``: users with at least one friend-of-friend path.

    A user qualifies when some listed friend has a non-empty list of their own,
    counting paths back to the user or to friends; no path is enumerated.
    """
    sources = e.select(F.col("user_id").alias("friend_id")).distinct()
    return e.join(sources, "friend_id", "left_semi").select("user_id").distinct()


def sample_users(e: DataFrame, n: int = 10, seed: int = 567) -> DataFrame:
    """``(user_id)``: ``n`` distinct users with a path, or all of them if fewer.

    Users are ordered by ``md5('<seed>:<user_id>')``, which fixes the draw for a
    seed on every run and under any partitioning; the limit is planned as a
    bounded top-n per task.
    """
    key = F.md5(F.concat(F.lit(f"{seed}:"), F.col("user_id").cast("string")))
    return users_with_paths(e).orderBy(key, F.col("user_id")).limit(n)


def one_way_links(e: DataFrame, lines: DataFrame) -> DataFrame:
    """``(user_id, friend_id, has_line)``: listed links the friend does not list back."""
    links = e.where(F.col("user_id") != F.col("friend_id")).distinct()
    reverse = e.select(F.col("friend_id").alias("user_id"), F.col("user_id").alias("friend_id"))
    one_way = links.join(reverse, ["user_id", "friend_id"], "left_anti")
    with_line = lines.select(F.col("user_id").alias("friend_id")).distinct().withColumn("has_line", F.lit(True))
    return (one_way.join(with_line, "friend_id", "left")
            .select("user_id", "friend_id", F.coalesce(F.col("has_line"), F.lit(False)).alias("has_line")))


# -- connected components -----------------------------------------------------

def _checksum(df: DataFrame) -> tuple[int, int]:
    # Residues are summed as decimals: a bigint sum of many 40-bit values could
    # overflow, which raises an error under ANSI arithmetic.
    residue = F.pmod(F.xxhash64("src", "dst"), F.lit(1 << 40)).cast("decimal(20,0)")
    row = df.agg(F.count(F.lit(1)), F.coalesce(F.sum(residue), F.lit(0))).first()
    return int(row[0]), int(row[1])


# Both stars join every link with the one minimum of its node. The minima are written first: between two plain
# shuffles Spark splits an oversized partition, so the centre of a large component is spread over several tasks.

def _large_star(pairs: DataFrame) -> DataFrame:
    both = pairs.unionByName(pairs.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    mins = cut_lineage(both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m")), "components_minima")
    return (both.join(mins, "src").where(F.col("dst") > F.col("src"))
            .select(F.col("dst").alias("src"), F.col("m").alias("dst")).distinct())


def _small_star(pairs: DataFrame) -> DataFrame:
    oriented = pairs.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
    mins = cut_lineage(oriented.groupBy("src").agg(F.min("dst").alias("m")), "components_minima")
    moved = oriented.join(mins, "src").select(F.col("dst").alias("src"), F.col("m").alias("dst"))
    own = mins.select("src", F.col("m").alias("dst"))
    return moved.unionByName(own).where(F.col("src") != F.col("dst")).distinct()


def connected_components(e: DataFrame, nodes: DataFrame, max_rounds: int | None = None) -> DataFrame:
    """``(node_id, component_id)``: component = smallest node id reachable, links undirected.

    Alternating large-star and small-star rounds (Kiveris et al., "Connected
    Components in MapReduce and Beyond", 2014) shrink every component to a
    star around its smallest id in O(log^2 n) rounds. Each round is a few
    keyed aggregations and joins, and its result is materialized so lineage
    stays short. ``nodes`` lists every node, so isolated ones get their own id.
    The rounds go on until nothing changes; with ``max_rounds`` an unfinished
    search raises ``RuntimeError`` instead of returning partial components.
    """
    pairs = (e.where(F.col("user_id") != F.col("friend_id"))
             .select(F.least("user_id", "friend_id").alias("src"),
                     F.greatest("user_id", "friend_id").alias("dst")).distinct())
    pairs = cut_lineage(pairs, "components_round")
    previous = _checksum(pairs)
    for done in itertools.count(1):
        pairs = cut_lineage(_small_star(cut_lineage(_large_star(pairs), "components_round")), "components_round")
        current = _checksum(pairs)
        if current == previous:
            break
        if done == max_rounds:
            raise RuntimeError(f"connected components did not settle within {max_rounds} rounds")
        previous = current
    labels = (pairs.select(F.col("src").alias("node_id"), F.col("dst").alias("c"))
              .unionByName(pairs.select(F.col("dst").alias("node_id"), F.col("dst").alias("c")))
              .groupBy("node_id").agg(F.min("c").alias("component_id")))
    all_nodes = nodes.select(F.col("node_id")).distinct()
    return (all_nodes.join(labels, "node_id", "left")
            .select("node_id", F.coalesce(F.col("component_id"), F.col("node_id")).alias("component_id")))


def graph_nodes(lines: DataFrame, e: DataFrame) -> DataFrame:
    """``(node_id)``: every user with a line and every listed friend."""
    return (lines.select(F.col("user_id").alias("node_id"))
            .unionByName(e.select(F.col("friend_id").alias("node_id"))).distinct())


# -- influence ----------------------------------------------------------------

def influence(e: DataFrame, nodes: DataFrame, damping: float = 0.85, tolerance: float = 1e-5) -> DataFrame:
    """``(node_id, score)``: PageRank of every node, where a link passes influence on to the user listed.

    Repeated links count once and links to oneself not at all. What nodes without links hold is shared out among all.
    The rounds go on until no score changes by more than the share ``tolerance``. Each one is a join and a sum by node,
    and its result is materialized. Links are kept as a list per user, so that a round joins a row per user, not per link.
    """
    links = e.where(F.col("user_id") != F.col("friend_id")).groupBy(F.col("user_id").alias("node_id"))
    links = cut_lineage(links.agg(F.collect_set("friend_id").alias("friends")), "influence_links")
    nodes = cut_lineage(nodes.select("node_id").distinct()
                        .join(links.select("node_id", F.lit(True).alias("links")), "node_id", "left"), "influence_nodes")
    n, unlinked = nodes.agg(F.count(F.lit(1)), F.count_if(F.col("links").isNull())).first()
    scores = nodes.withColumn("score", F.lit(1 / max(n, 1)))
    held, change = unlinked / max(n, 1), 1.0
    while n and change > tolerance:
        shares = links.join(scores.select("node_id", "score"), "node_id").select(
            (F.col("score") / F.size("friends")).alias("share"), F.explode("friends").alias("node_id"))
        passed = shares.groupBy("node_id").agg(F.sum("share").alias("passed"))
        fresh = F.lit((1 - damping + damping * held) / n) + damping * F.coalesce("passed", F.lit(0.0))
        scores = cut_lineage(scores.withColumnRenamed("score", "old").join(passed, "node_id", "left")
                             .select("node_id", "links", "old", fresh.alias("score")), "influence_scores")
        change, held = scores.agg(F.max(F.abs(F.col("score") / F.col("old") - 1)),
                                  F.coalesce(F.sum(F.when(F.col("links").isNull(), F.col("score"))), F.lit(0.0))).first()
        scores = scores.drop("old")
    return scores.select("node_id", "score")


# -- hop distances ------------------------------------------------------------

def hop_distances(e: DataFrame, sources: list[int] | DataFrame | None = None,
                  max_hops: int = 3) -> DataFrame:
    """``(source_id, node_id, hops)``: shortest directed distance from each source
    to every node reachable in 1..``max_hops`` hops, the source itself excluded.

    Breadth-first: each level joins the frontier with the edges and keeps only
    nodes not reached before, so every (source, node) pair is expanded once.
    """
    if sources is None:
        sources = DEFAULT_SOURCES
    if isinstance(sources, list):
        spark = e.sparkSession
        src = spark.createDataFrame([(int(s),) for s in sources], "source_id bigint")
    else:
        src = sources.select(F.col("source_id").cast("bigint"))
    links = e.select(F.col("user_id").alias("from_id"), F.col("friend_id").alias("node_id")).distinct()
    frontier = src.select("source_id", F.col("source_id").alias("node_id"))
    reached = frontier.select("source_id", "node_id", F.lit(0).alias("hops"))
    for hop in range(1, max_hops + 1):
        step = (frontier.select("source_id", F.col("node_id").alias("from_id"))
                .join(links, "from_id").select("source_id", "node_id").distinct())
        fresh = step.join(reached.select("source_id", "node_id"), ["source_id", "node_id"], "left_anti")
        fresh = cut_lineage(fresh, "hop_frontier")
        reached = reached.unionByName(fresh.withColumn("hops", F.lit(hop)))
        frontier = fresh
    return reached.where(F.col("hops") > 0).select("source_id", "node_id", F.col("hops").cast("int"))
