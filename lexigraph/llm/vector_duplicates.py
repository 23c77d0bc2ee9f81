"""Near-duplicate vectors by a forest of random-projection trees.

Every tree splits the vectors again and again at the middle of a random direction. Near vectors mostly fall on the same
side; those close to a split are kept on both sides, and several trees make up for pairs that one of them separates. Only
vectors in a common leaf are compared, by their exact cosine.

Equal vectors are one class with a count, so copies are never compared with each other. A leaf task returns no pairs: it
adds up each vector's links and returns a spanning forest of them, as many rows as it has vectors. A pair that meets in
several leaves is counted in the first of them only.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm.vector_search import matrix, usable
from lexigraph.operators.graph import connected_components
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import read_table

#: Trees of the forest; vectors that they are fitted on, at most on average.
TREES, SAMPLE = 5, 20_000
#: Vectors of one label in a leaf on average, and the depth that no tree exceeds.
LEAF, DEPTH = 300, 10
#: Half width of the overlap at a split, in standard deviations of the distance between linked vectors seen along it.
OVERLAP = 1.0
#: Vectors that a task compares with as many others; a larger leaf is dealt out over a grid of tasks.
BLOCK = 2048


class Forest(NamedTuple):
    """Complete binary trees: for each tree and inner node a direction and the middle along it. Node ``i`` has ``2i + 1, 2i + 2``."""

    directions: np.ndarray
    middles: np.ndarray
    overlap: float

    @classmethod
    def fit(cls, sample: np.ndarray, depth: int, overlap: float, seed: int = 5) -> Forest:
        rng = np.random.default_rng(seed)
        directions = rng.normal(size=(TREES, 2**depth - 1, sample.shape[1]))
        directions /= np.linalg.norm(directions, axis=2, keepdims=True)
        middles = np.zeros(directions.shape[:2])
        for tree in range(TREES):
            at = np.zeros(len(sample), np.int64)
            for node in range(2**depth - 1):
                own = np.flatnonzero(at == node)
                along = sample[own] @ directions[tree, node]
                middles[tree, node] = np.median(along) if len(own) else 0.0
                at[own] = 2 * node + 1 + (along > middles[tree, node])
        return cls(directions, middles, overlap)

    def leaves(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows and the leaves that they fall into, by row; leaves are numbered through all trees."""
        rows, found = [], []
        inner = self.middles.shape[1]
        for tree in range(TREES):
            row, at = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
            while inner and len(at) and at[0] < inner:
                along = np.einsum("nd,nd->n", vectors[row], self.directions[tree, at]) - self.middles[tree, at]
                left, right = along <= self.overlap, along > -self.overlap
                row, at = np.concatenate([row[left], row[right]]), np.concatenate([2 * at[left] + 1, 2 * at[right] + 2])
            rows.append(row)
            found.append(at - inner + tree * (inner + 1))
        row, leaf = np.concatenate(rows), np.concatenate(found)
        order = np.lexsort((leaf, row))
        return row[order], leaf[order]


def _unit(vectors: np.ndarray) -> np.ndarray:
    # Scaled first, so that squares of very large or small components stay finite.
    vectors = vectors / np.abs(vectors).max(1, keepdims=True, initial=1e-300)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _components(size: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest place in each place's component under the links ``a[i]`` to ``b[i]``."""
    label = np.arange(size)
    while True:
        before = label.copy()
        low = np.minimum(label[a], label[b])
        np.minimum.at(label, label[a], low)
        np.minimum.at(label, label[b], low)
        label = label[label]
        if (label == before).all():
            return label


def _links(table: pa.Table, least: float) -> pa.Table:
    """Link counts and a spanning forest of the vectors in a leaf, or in two blocks of a large leaf."""
    table = table.sort_by("vec_id")
    ids, copies, block = (table[c].to_numpy() for c in ("vec_id", "copies", "block"))
    vectors, leaf = _unit(matrix(table["embedding"])), table["leaf"][0].as_py()
    homes = table["homes"].combine_chunks() if isinstance(table["homes"], pa.ChunkedArray) else table["homes"]
    starts, sizes = np.asarray(homes.offsets)[:-1] - homes.offsets[0].as_py(), np.diff(np.asarray(homes.offsets))
    width = int(sizes.max())
    places = np.arange(width)
    flat = np.append(homes.flatten().to_numpy(), 0)
    first = np.where(places < sizes[:, None], flat[np.minimum(starts[:, None] + places, len(flat) - 1)], -1)
    first[first >= leaf] = -1  # leaves before this one
    within = table["other"][0].as_py() == table["own"][0].as_py()
    counts, found = np.zeros(len(ids), np.int64), []
    for at in range(0, len(ids), 512):
        a, b = np.nonzero(vectors[at : at + 512] @ vectors.T >= least)
        a += at
        keep = (a < b) & (within | (block[a] != block[b]))
        a, b = a[keep], b[keep]
        for part in range(0, len(a), 1 << 16):
            x, y = a[part : part + (1 << 16)], b[part : part + (1 << 16)]
            met = np.zeros(len(x), bool)
            for k in range(width):
                met |= ((first[x, k, None] == first[y]) & (first[x, k, None] >= 0)).any(1)
            np.add.at(counts, x[~met], copies[y[~met]])
            np.add.at(counts, y[~met], copies[x[~met]])
        forest = _components(len(ids), np.concatenate([a, *[f[0] for f in found]]), np.concatenate([b, *[f[1] for f in found]]))
        rest = np.flatnonzero(forest != np.arange(len(ids)))
        found = [(rest, forest[rest])]
    root = np.arange(len(ids))
    for a, b in found:
        root[a] = b
    some = (counts > 0) | (root != np.arange(len(ids)))
    return pa.table([ids[some], ids[root[some]], counts[some]], names=["user_id", "friend_id", "links"])


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.98) -> DataFrame:
    """Vectors of one label that are linked by a cosine of ``least`` or more, also by way of others.

    Returns ``(vec_id, n_links, component_id, kept)``, a row per vector: how many others it links with directly, the
    smallest id in its class, and whether that is its own. A null, zero or partly null or non-finite vector, and one with a
    null label, links with nothing. All others must be equally long. Other columns are ignored.
    """
    vectors = vectors.select("vec_id", "embedding", "label")
    classes = write_table(vectors.where(usable() & F.col("label").isNotNull()).groupBy("label", "embedding")
                          .agg(F.min("vec_id").alias("class_id"), F.count(F.lit(1)).alias("copies")), "vector_duplicates/classes")
    counts = classes.groupBy("label").count().agg(F.sum("count"), F.max("count")).first()
    alone = vectors.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"),
                           F.lit(True).alias("kept"))
    if not counts[0]:
        return alone
    chosen = F.pmod(F.xxhash64("class_id"), F.lit(1 << 30)) < F.lit(int(min(1.0, SAMPLE / counts[0]) * (1 << 30)))
    sample = classes.where(chosen).orderBy("class_id").select("embedding").toArrow()
    if not len(sample):
        sample = classes.limit(1).select("embedding").toArrow()
    sample = _unit(matrix(sample["embedding"]))
    depth = min(DEPTH, max(0, int(np.ceil(np.log2(counts[1] / LEAF)))))
    forest = Forest.fit(sample, depth, OVERLAP * np.sqrt((2 - 2 * least) / sample.shape[1]))
    shared = vectors.sparkSession.sparkContext.broadcast(forest)

    def place(batches):
        for batch in batches:
            rows, leaf = shared.value.leaves(_unit(matrix(batch["embedding"])))
            offsets = np.searchsorted(rows, np.arange(len(batch) + 1))
            homes = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(leaf, pa.int64()))
            yield pa.RecordBatch.from_arrays([*batch.columns, homes], [*batch.schema.names, "homes"])

    placed = (classes.select(F.col("class_id").alias("vec_id"), "label", "embedding", "copies")
              .mapInArrow(place, "vec_id long, label int, embedding array<float>, copies long, homes array<long>"))
    placed = write_table(placed.select("*", F.explode("homes").alias("leaf")), "vector_duplicates/leaves")
    # A leaf of several blocks is compared block by block: each vector goes to the tasks of its block and any other.
    blocks = placed.groupBy("label", "leaf").agg((F.floor((F.count(F.lit(1)) - 1) / BLOCK) + 1).cast("int").alias("blocks"))
    dealt = (placed.join(blocks, ["label", "leaf"])
             .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
             .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("own", F.least("block", "with")).withColumn("other", F.greatest("block", "with")))
    links = (dealt.drop("with", "blocks").groupBy("label", "leaf", "own", "other")
             .applyInArrow(lambda table: _links(table, least), "user_id long, friend_id long, links long"))
    links = write_table(links, "vector_duplicates/links")

    parts = connected_components(links, classes.select(F.col("class_id").alias("node_id")))
    direct = links.groupBy(F.col("user_id").alias("node_id")).agg(F.sum("links").alias("links"))
    found = write_table(classes.join(parts, F.col("class_id") == F.col("node_id")).join(direct, "node_id", "left")
                        .select("label", "embedding", "component_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1)
                                .alias("n_links")), "vector_duplicates/found")
    return (vectors.join(found, ["label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def document_vector_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Near-duplicate classes of all vectors, by a cosine of 0.98 or more within a label."""
    return near_duplicate_vectors(read_table(spark, base_dir, "embeddings"), 0.98)
