"""Nearest neighbours by inner product, with a hierarchical k-means tree searched best bin first.

A tree of cluster centres is fitted on a bounded sample, and every vector is stored in the leaf that it reaches from the
root. A query walks the tree through a priority queue: the branch whose ball can hold the largest inner product is opened
first, so leaves come out in the order of their promise. How many leaves a query visits is calibrated: for a sample of
queries the true neighbours are found by brute force, and the visits are widened until the sample finds enough of them. A
query whose leaves hold too few vectors for a full answer visits more.

Spark joins queries and vectors on the leaf. Leaves are stored in chunks of bounded size, so that a leaf of very many equal
vectors is spread over tasks. The queries of a leaf are dealt into blocks in the same way, and each chunk is copied to every
block of its leaf.
"""

from __future__ import annotations

import heapq
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lexigraph.plans.store import write_table
from lexigraph.sources.tables import read_table

#: Vectors that the tree is fitted on, at most on average, and queries that calibrate it.
SAMPLE, TRIALS = 20_000, 200
#: Branches of a node, and vectors in a leaf on average.
BRANCHES, LEAF = 16, 4000
#: Leaves of the largest tree. More vectors make larger leaves.
MOST_LEAVES = 4096
#: Vectors of a leaf, and queries, that one task compares at once, on average at most.
CHUNK = 4096
#: Share of the true neighbours that the calibrating queries must find.
RECALL = 0.95


class Tree(NamedTuple):
    """Nodes in the order in which they were made. ``children[i]`` is empty for a leaf, whose number is ``leaf[i]``."""

    centres: np.ndarray
    radii: np.ndarray
    children: list[np.ndarray]
    leaf: np.ndarray

    def leaf_of(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf that each vector reaches by the nearest centre at every node."""
        at = np.zeros(len(vectors), np.int64)
        open_ = np.arange(len(vectors))
        while len(open_):
            for node in np.unique(at[open_]):
                own = open_[at[open_] == node]
                if len(self.children[node]):
                    at[own] = self.children[node][_nearest(vectors[own], self.centres[self.children[node]])]
            open_ = open_[[len(self.children[node]) > 0 for node in at[open_]]]
        return self.leaf[at]

    def visits(self, query: np.ndarray, count: int, sizes: np.ndarray, least: int = 0) -> list[int]:
        """The first ``count`` leaves for a query, best bin first, and more until they hold ``least`` vectors.

        ``sizes`` holds the number of vectors in each leaf.
        """
        promise = self.centres @ query + self.radii * np.linalg.norm(query)
        queue, found, held = [(-promise[0], 0)], [], 0
        while queue and (len(found) < count or held < least):
            _, node = heapq.heappop(queue)
            if len(self.children[node]):
                for child in self.children[node].tolist():
                    heapq.heappush(queue, (-promise[child], child))
            else:
                found.append(int(self.leaf[node]))
                held += sizes[found[-1]]
        return found


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return (vectors @ centres.T - 0.5 * (centres**2).sum(1)).argmax(1)


def _cluster(vectors: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """Centres of a k-means clustering; fewer than ``count`` where vectors are equal."""
    centres = np.unique(vectors[rng.permutation(len(vectors))[:count]], axis=0)
    for _ in range(8):
        own = _nearest(vectors, centres)
        size = np.bincount(own, minlength=len(centres))
        sums = np.zeros_like(centres)
        np.add.at(sums, own, vectors)
        centres = np.unique(sums[size > 0] / size[size > 0, None], axis=0)
    return centres


def fit_tree(sample: np.ndarray, leaves: int, seed: int = 11) -> Tree:
    """A tree of about ``leaves`` leaves over the sample's vectors."""
    rng = np.random.default_rng(seed)
    share = max(len(sample) / leaves, 2.0)
    centres, radii, children, leaf = [], [], [], []
    rows, open_ = [np.arange(len(sample))], 0
    starts = [sample.mean(0) if len(sample) else np.zeros(sample.shape[1])]
    while open_ < len(rows):
        own, centre = rows[open_], starts[open_]
        centres.append(centre)
        # Most vectors of the ball, not its farthest one: an outlier would make every query open the branch.
        far = np.linalg.norm(sample[own] - centre, axis=1)
        radii.append(np.quantile(far, 0.75) if len(far) else 0.0)
        parts = _cluster(sample[own], min(BRANCHES, int(len(own) / share) + 1), rng) if len(own) > 1.5 * share else own[:0]
        if len(parts) > 1:
            nearest = _nearest(sample[own], parts)
            children.append(np.arange(len(rows), len(rows) + len(parts)))
            rows += [own[nearest == k] for k in range(len(parts))]
            starts += list(parts)
            leaf.append(-1)
        else:
            children.append(np.zeros(0, np.int64))
            leaf.append(sum(x >= 0 for x in leaf))
        open_ += 1
    return Tree(np.array(centres), np.array(radii), children, np.array(leaf))


def usable(embedding: str = "embedding"):
    """Whether a vector can be compared: not null, not zero, all components finite."""
    c = F.col(embedding)
    odd = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return c.isNotNull() & (F.size(c) > 0) & ~F.exists(c, odd) & F.exists(c, lambda x: x != 0)


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as a matrix in double precision."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)


def best_of(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    """The ``k`` best of these vectors for every query, ties to the smaller id: ``(query_id, vec_id, score)``."""
    if not len(queries) or not len(vectors):
        return _FOUND.empty_table()
    vectors = vectors.sort_by("vec_id")
    ids, against = vectors["vec_id"].to_numpy(), matrix(vectors["embedding"])
    asked, own = matrix(queries["embedding"]), queries["query_id"].to_numpy()
    found = []
    for first in range(0, len(own), 256):
        # Summed component by component, so that equal vectors have equal scores wherever they stand.
        block = asked[first : first + 256]
        scores = np.zeros((len(block), len(ids)))
        for d in range(block.shape[1]):
            scores += np.outer(block[:, d], against[:, d])
        scores[own[first : first + 256, None] == ids] = -np.inf
        order = np.argsort(-scores, axis=1, kind="stable")[:, :k]
        top = np.take_along_axis(scores, order, 1)
        row, place = np.nonzero(top > -np.inf)
        found.append((own[first + row], ids[order[row, place]], top[row, place]))
    return pa.table([np.concatenate(x) for x in zip(*found)], schema=_FOUND)


_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _ranked(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, recall: float = RECALL) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, leaving out the query's own row.

    ``vectors`` holds ``(vec_id, embedding)`` and ``queries`` some of its rows. Returns ``(query_id, rank, vec_id, score)``,
    nearest first from rank 1, ties to the smaller id; all candidates if there are fewer than ``k``. Null and zero vectors
    and those with a null or non-finite component take no part on either side. All others must be equally long. An id that
    occurs twice with the same vector counts once. Other columns are ignored.
    """
    keep = lambda df: df.where(usable()).select("vec_id", "embedding").dropDuplicates(["vec_id"])
    vectors, queries = keep(vectors), keep(queries).withColumnRenamed("vec_id", "query_id")
    count = vectors.count()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, SAMPLE / max(count, 1)) * (1 << 30)))
    sample = vectors.where(chosen).orderBy("vec_id").select("embedding").toArrow()
    if not len(sample):
        return vectors.where("false").selectExpr("vec_id query_id", "1 rank", "vec_id", "0d score")
    leaves = min(MOST_LEAVES, count // LEAF + 1)
    tree = fit_tree(matrix(sample["embedding"]), leaves)
    shared = vectors.sparkSession.sparkContext.broadcast(tree)

    def place(batches):
        for batch in batches:
            yield batch.append_column("leaf", pa.array(shared.value.leaf_of(matrix(batch["embedding"])), pa.int64()))

    stored = vectors.mapInArrow(place, "vec_id long, embedding array<float>, leaf long")
    sizes = stored.groupBy("leaf").count()
    stored = (stored.join(F.broadcast(sizes), "leaf")  # a row for each leaf: MOST_LEAVES rows and few more
              .withColumn("chunk", F.pmod(F.xxhash64("vec_id"), F.floor(F.col("count") / CHUNK) + 1).cast("int")).drop("count"))
    stored = write_table(stored, "vector_search/leaves")
    chunks = stored.select(F.col("leaf").alias("leaf"), F.col("chunk").alias("chunk")).distinct()
    held = np.zeros(len(tree.leaf), np.int64)
    for row in stored.groupBy("leaf").count().collect():
        held[row[0]] = row[1]

    # Brute force for the trials: each task compares its own vectors with all trial queries, which are few.
    asked = queries.count()
    tried = F.pmod(F.xxhash64("query_id", F.lit(1)), F.lit(1 << 30)) < F.lit(int(min(1.0, TRIALS / max(asked, 1)) * (1 << 30)))
    trials = vectors.sparkSession.sparkContext.broadcast(queries.where(tried).toArrow())

    def brute(batches):
        for batch in batches:
            leaf = dict(zip(batch["vec_id"].to_pylist(), batch["leaf"].to_pylist()))
            found = best_of(trials.value, pa.Table.from_batches([batch]), k)
            found = found.append_column("leaf", pa.array([leaf[i] for i in found["vec_id"].to_pylist()], pa.int64()))
            yield from found.to_batches()

    truth = _ranked(stored.mapInArrow(brute, "query_id long, vec_id long, score double, leaf long"), k).toPandas()
    visits = _widen(tree, trials.value, truth, recall)

    def walk(batches):
        for batch in batches:
            found = [shared.value.visits(q, visits, held, k + 1) for q in matrix(batch["embedding"])]
            rows = np.repeat(np.arange(len(found)), [len(x) for x in found])
            leaf = pa.array([leaf for x in found for leaf in x], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(rows)).columns, leaf], [*batch.schema.names, "leaf"])

    walks = queries.mapInArrow(walk, "query_id long, embedding array<float>, leaf long")
    blocks = F.broadcast(walks.groupBy("leaf").agg((F.floor(F.count("*") / CHUNK) + 1).cast("int").alias("blocks")))  # a row for each leaf
    walks = (walks.join(F.broadcast(chunks), "leaf").join(blocks, "leaf")
             .withColumn("block", F.pmod(F.xxhash64("query_id", F.lit(2)), "blocks").cast("int")).drop("blocks"))
    copies = stored.join(blocks, "leaf").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks")
    found = (walks.groupBy("leaf", "chunk", "block").cogroup(copies.groupBy("leaf", "chunk", "block"))
             .applyInArrow(lambda asked, held: best_of(asked, held, k), "query_id long, vec_id long, score double"))
    return _ranked(found, k).select("query_id", "rank", "vec_id", "score")


def _widen(tree: Tree, trials: pa.Table, truth, recall: float) -> int:
    """The leaves to visit so that the trial queries find the wanted share of their true neighbours."""
    if not len(truth):
        return len(tree.leaf)
    order = {q: {leaf: n for n, leaf in enumerate(tree.visits(v, len(tree.leaf), np.zeros(len(tree.leaf))), 1)}
             for q, v in zip(trials["query_id"].to_pylist(), matrix(trials["embedding"]))}
    needed = np.sort([order[q][leaf] for q, leaf in zip(truth["query_id"], truth["leaf"])])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))))])


def document_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = read_table(spark, base_dir, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)
