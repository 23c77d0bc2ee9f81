"""Near-duplicate documents by an exact Jaccard join on word shingles.

Two documents link when their sets of shingles are similar enough. The join is a grouped prefix join:

1. Every document orders its shingles from the corpus's rarest to its commonest. Linked documents must share a shingle
   among the first few of them, the prefix. Shingles that no other document holds are dropped from it, so most documents
   have nothing left to join, and a passage that many documents quote stays out of their prefixes.
2. Documents with the same prefix and the same size form one group, and groups are joined on prefix shingles. A pair of
   groups stays if its sizes, and the shingles that its members hold alone, leave room for the similarity asked for.
3. Group pairs are expanded to members, and each pair of members is verified on the whole sets.

The result is the connected components of the links, so copies aren't expanded into all pairs: identical sets count as
one document, every document is first verified against the most central one that it shares a prefix shingle with, and
only pairs which that leaves in different components are verified after it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import corpus_counts as CC
from lexigraph.llm.words import WHITE_SPACE, distinct, mix, shingles, words
from lexigraph.operators.graph import connected_components
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import read_table


def _shingle_sets(texts: pa.Array, size: int) -> list[np.ndarray]:
    """The distinct shingles of every text, in the order of their hashes."""
    sets = []
    for _, found in words(texts, WHITE_SPACE):
        hashes, offsets = shingles(found, size)
        sets += [distinct(hashes[a:b]) for a, b in zip(offsets[:-1], offsets[1:])]
    return sets


def prefixes(docs: DataFrame, size: int, percent: int, block_bytes: int = CC.BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_shingles, own, set_hash, prefix, shared)`` of every document.

    ``own`` counts the shingles that no other document holds. ``prefix`` lists the rarest shingles that others hold too,
    as far as a link needs them. ``shared`` holds all shingles that others hold too; null where the prefix is empty.
    """
    docs, blocks = CC.in_blocks(docs.select("doc_id", "text"), block_bytes=block_bytes)

    def count(table: pa.Table) -> CC.Counted:
        return [np.unique(np.concatenate(_shingle_sets(table["text"], size)), return_counts=True)]

    def order(table: pa.Table, totals: pa.Table) -> pa.Table:
        if not len(table):
            return schema.empty_table()
        sets = _shingle_sets(table["text"], size)
        found = np.concatenate(sets)
        held = CC.Totals(totals).of(0)[np.unique(found, return_inverse=True)[1]]
        ends = np.cumsum([len(own) for own in sets])
        alone = np.concatenate([[0], np.cumsum(held == 1)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
        set_hashes = np.diff(sums[[0, *ends]]).view(np.int64)
        rows = []
        for own, b, set_hash in zip(sets, ends, set_hashes):
            a = b - len(own)
            lone, prefix, shared = int(alone[b] - alone[a]), own[:0], None
            reach = len(own) - -(-percent * len(own) // 100) + 1 if len(own) else 0
            if lone < reach:
                prefix = own[np.argsort(held[a:b], kind="stable")[lone:reach]]
                shared = own[held[a:b] > 1].tobytes() if len(prefix) else None
            rows.append((len(own), lone, set_hash, prefix.view(np.int64), shared))
        columns = [pa.array(x, t) for x, t in zip(zip(*rows), schema.types[1:])]
        return pa.table([table["doc_id"], *columns], schema=schema)

    schema = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("own", pa.int64()), ("set_hash", pa.int64()),
                        ("prefix", pa.list_(pa.int64())), ("shared", pa.binary())])
    return (docs.groupBy("block").cogroup(CC.corpus_totals(docs, blocks, count).groupBy("block"))
            .applyInArrow(order, "doc_id long, n_shingles long, own long, set_hash long, prefix array<long>, shared binary"))


def _room(percent: int, a: str, b: str, at_a: str | None = None, at_b: str | None = None) -> Column:
    """Whether sizes and own shingles of two sides allow a link: an upper bound of the intersection is large enough.

    ``at_a`` and ``at_b`` name the places, in the two prefixes, of the first shingle that both hold. What comes before it
    in either prefix isn't in the intersection, as own shingles aren't.
    """
    size_a, size_b = F.col(f"{a}.n_shingles"), F.col(f"{b}.n_shingles")
    lone_a = F.col(f"{a}.own") + (F.col(at_a) if at_a else 0)
    lone_b = F.col(f"{b}.own") + (F.col(at_b) if at_b else 0)
    most = F.least(size_a - lone_a, size_b - lone_b)
    return 100 * most >= percent * (size_a + size_b - most)


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The links ``(user_id, friend_id)`` among candidate pairs ``(a, b)``."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("n_shingles").alias("size_a"), F.col("shared").alias("set_a"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("n_shingles").alias("size_b"), F.col("shared").alias("set_b"))

    def verify(batches):
        for batch in batches:
            both = [len(np.intersect1d(np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64),
                                       assume_unique=True)) for x, y in zip(batch["set_a"], batch["set_b"])]
            both = np.array(both, np.int64)
            union = batch["size_a"].to_numpy() + batch["size_b"].to_numpy() - both
            links = pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["user_id", "friend_id"])
            yield links.filter(pa.array(100 * both >= percent * union))

    return (pairs.select("a", "b").distinct().join(left, "a").join(right, "b")
            .mapInArrow(verify, "user_id long, friend_id long"))


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80, block_bytes: int = CC.BLOCK_BYTES) -> DataFrame:
    """Classes of documents whose shingle sets have a Jaccard similarity of ``percent`` / 100 or more, also by way of others.

    Returns ``(doc_id, n_shingles, component_id)``, a row per document: its number of distinct ``size``-word shingles
    and the smallest id in its class. Words are split at white space, with A-Z lower-cased; a text of fewer words is one
    shingle. A null or wordless text has no shingles and is a class of its own. Repeated rows are in one class and each
    returned. Other columns are ignored.
    """
    found = write_table(prefixes(docs, size, percent, block_bytes), "near_duplicates/prefixes")
    joined = found.where(F.size("prefix") > 0)
    first = joined.groupBy("set_hash", "n_shingles").agg(F.min("doc_id").alias("doc_id"))
    sets = write_table(joined.join(first, ["doc_id", "set_hash", "n_shingles"], "left_semi").dropDuplicates(["doc_id"])
                       .withColumn("group", F.xxhash64("n_shingles", "prefix")), "near_duplicates/sets")

    # Each document against the most central one that shares a prefix shingle with its group.
    groups = sets.groupBy("group").agg(F.first("prefix").alias("prefix"), F.first("n_shingles").alias("n_shingles"),
                                       F.min("own").alias("own"), F.min(F.struct("own", "doc_id", "n_shingles")).alias("centre"))
    keyed = groups.select("group", "n_shingles", "own", "centre", F.explode("prefix").alias("key"))
    centres = keyed.groupBy("key").agg(F.min("centre").alias("centre")).select("key", "centre.*")
    near = (keyed.alias("g").join(centres.alias("c"), "key").where(_room(percent, "g", "c"))
            .select("g.group", F.col("c.doc_id").alias("b"), F.col("c.own").alias("own"), F.col("c.n_shingles").alias("n_shingles"))
            .distinct())
    pairs = (sets.alias("m").join(near.alias("c"), "group").where((F.col("m.doc_id") != F.col("c.b")) & _room(percent, "m", "c"))
             .select(F.col("m.doc_id").alias("a"), "c.b"))
    links = write_table(_verified(pairs, sets, percent), "near_duplicates/links")
    nodes = sets.select(F.col("doc_id").alias("node_id"))
    parts = connected_components(links, nodes).withColumnRenamed("node_id", "doc_id")

    # Then what this leaves apart: groups by component, joined where a shingle occurs in several components. The largest
    # component of a shingle needs no pairs within itself. Prefixes list shingles in one order for the whole corpus, so a
    # pair that also shares one of the few shingles before the key has been found there, and isn't made again.
    members = write_table(sets.select("doc_id", "group", "n_shingles", "own", "prefix").join(parts, "doc_id"),
                          "near_duplicates/members")
    cells = (members.groupBy("group", "component_id")
             .agg(F.first("prefix").alias("prefix"), F.first("n_shingles").alias("n_shingles"), F.min("own").alias("own"))
             .select("group", "component_id", "n_shingles", "own", "prefix", F.posexplode("prefix").alias("at", "key"))
             .withColumn("before", F.slice("prefix", F.greatest(F.col("at") - 5, F.lit(0)) + 1, F.least("at", F.lit(5))))
             .drop("prefix"))
    main = (cells.groupBy("key", "component_id").count().groupBy("key")
            .agg(F.max_by("component_id", F.struct("count", "component_id")).alias("main"), F.count(F.lit(1)).alias("parts"))
            .where("parts > 1"))
    cells = write_table(cells.join(main, "key"), "near_duplicates/cells")
    a, b = F.col("x.component_id"), F.col("y.component_id")
    apart = (cells.where("component_id <> main").alias("x").join(cells.alias("y"), "key")
             .where((a != b) & ((b == F.col("y.main")) | (a < b)) & ~F.arrays_overlap("x.before", "y.before")
                    & _room(percent, "x", "y", "x.at", "y.at"))
             .groupBy(F.col("x.group").alias("group_a"), a.alias("part_a"), F.col("y.group").alias("group_b"), b.alias("part_b"))
             .agg(F.min("x.at").alias("at_a"), F.min("y.at").alias("at_b")))
    pairs = (apart.join(members.alias("x"), (F.col("group_a") == F.col("x.group")) & (F.col("part_a") == a))
             .join(members.alias("y"), (F.col("group_b") == F.col("y.group")) & (F.col("part_b") == b))
             .where(_room(percent, "x", "y", "at_a", "at_b")).select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")))
    rest = write_table(_verified(pairs, sets, percent), "near_duplicates/links")
    parts = connected_components(links.unionByName(rest), nodes)

    classes = sets.join(parts, F.col("doc_id") == F.col("node_id")).select("set_hash", "n_shingles", "component_id")
    return (found.select("doc_id", "n_shingles", "set_hash").join(classes, ["set_hash", "n_shingles"], "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))


def near_duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that share at least 85% of their four-word shingles, with the smallest id of each class."""
    return near_duplicates(read_table(spark, base_dir, "documents"), size=4, percent=85)
