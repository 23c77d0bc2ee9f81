"""How five document filters interact: what each one removes, in whichever order they are applied.

Whether a text fails a filter doesn't depend on the other filters, so all orders follow from one small table: how many
documents fail each combination of filters. For every part of the corpus these counts form a tensor with an axis of
length two for each filter. One contraction then answers every step of every order: along each axis it takes the
documents that pass (filters already applied), those that fail (the filter of this step) or all (filters still to come).
"""

from __future__ import annotations

import itertools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.sources.tables import read_table

#: The filters: few words, repeated words, capitals, symbols, and copies of another document.
FILTERS = "ABCDE"
#: What is counted in every combination: all documents, and those labelled as good and as toxic.
MEASURES = ("n", "good", "toxic")
#: Fewest words of a text that passes.
LEAST_WORDS = 200
#: Smallest share of distinct words, and largest share of capitals among the characters, in percent.
LEAST_DISTINCT, MOST_CAPITALS = 50, 3

SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
          "good_lost long, toxic_lost long, shapley long")


def _fails(text: Column, words: Column) -> list[Column]:
    """Whether a text fails each filter that looks at the text alone."""
    count, distinct, capitals, characters = (c.cast("long") for c in (
        F.size(words), F.size(F.array_distinct(words)), F.length(F.regexp_replace(text, "[^A-Z]+", "")), F.length(text)))
    return [count < LEAST_WORDS,
            100 * distinct < LEAST_DISTINCT * count,
            100 * capitals > MOST_CAPITALS * characters,
            text.rlike("[#$%&*|]")]


def fail_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(part, fails, n, good, toxic)``: documents of each part that fail exactly the filters whose bits ``fails`` has.

    A copy is a document whose text a document with a smaller id has too, wherever that one is. The first document of each
    text is found by a plain aggregation, and the copies are all the others, so no join meets a text that is very common.
    """
    words = F.regexp_extract_all("text", F.lit(r"[^\x20\x09-\x0D]+"), 0)
    text = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    failed = _fails(F.col("text"), F.col("words"))
    bits = sum((F.when(f, 1 << i).otherwise(0) for i, f in enumerate(failed)), F.lit(0))
    found = text.withColumn("words", words).select("doc_id", "part", bits.alias("fails"),
                                                   F.unhex(F.sha2("text", 256)).alias("digest"))
    known = labels.groupBy("doc_id").agg(F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"),
                                         F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    found = found.join(known, "doc_id", "left").na.fill(0, ["good", "toxic"])
    copy = 1 << len(failed)
    groups = found.groupBy("digest", "part", "fails").agg(
        F.min(F.struct("doc_id", "good", "toxic")).alias("first"), F.count(F.lit(1)).alias("n"),
        F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    texts = groups.groupBy("digest").agg(F.min(F.struct("first", "part", "fails")).alias("one"))
    firsts = texts.select("one.part", "one.fails", F.lit(1).alias("n"), "one.first.good", "one.first.toxic")
    signed = groups.select("part", (F.col("fails") + copy).alias("fails"), *MEASURES).unionByName(
        firsts.select("part", "fails", *MEASURES)).unionByName(
        firsts.select("part", (F.col("fails") + copy).alias("fails"), *[(-F.col(m)).alias(m) for m in MEASURES]))
    return signed.groupBy("part", "fails").agg(*[F.sum(m).cast("long").alias(m) for m in MEASURES])


def _selectors() -> tuple[list[str], np.ndarray, np.ndarray]:
    """Every order; and for each of its steps, which side of each filter's axis is taken for the documents that stay and
    for those that are removed: ``[order, step, filter, side]``, where side 0 passes and side 1 fails."""
    orders = ["".join(o) for o in itertools.permutations(FILTERS)]
    stay = np.ones((len(orders), len(FILTERS), len(FILTERS), 2), np.int64)
    gone = stay.copy()
    for o, order in enumerate(orders):
        for step, name in enumerate(order):
            axis = FILTERS.index(name)
            stay[o, step:, axis] = (1, 0)
            gone[o, step + 1 :, axis] = (1, 0)
            gone[o, step, axis] = (0, 1)
    return orders, stay, gone


def contract(counts: np.ndarray, sides: np.ndarray) -> np.ndarray:
    """Sums of the tensor ``counts`` (measures, then an axis for each filter) over the sides taken along every axis."""
    axes = np.moveaxis(sides, -2, 0)
    return np.einsum("...a,...b,...c,...d,...e,mabcde->m...", *axes, counts, optimize=True)


def _audit(table: pa.Table) -> pa.Table:
    """All orders and steps of one part."""
    orders, stay, gone = _selectors()
    counts = np.zeros((len(MEASURES), 1 << len(FILTERS)), np.int64)
    for m, name in enumerate(MEASURES):
        np.add.at(counts[m], table["fails"].to_numpy(), table[name].to_numpy())
    # The first filter has the lowest bit, which is the last axis of the reshaped counts.
    counts = counts.reshape(-1, *[2] * len(FILTERS)).transpose(0, *range(len(FILTERS), 0, -1))
    kept, removed = contract(counts, stay)[0], contract(counts, gone)
    every, passes, fails = (1, 1), (1, 0), (0, 1)
    size = range(len(FILTERS))
    failing = contract(counts, np.array([[fails if a == f else every for a in size] for f in size]))[0]
    alone = contract(counts, np.array([[fails if a == f else passes for a in size] for f in size]))[0]
    axis = np.array([[FILTERS.index(name) for name in order] for order in orders])
    shapley = np.bincount(axis.ravel(), removed[0].ravel(), len(FILTERS)).astype(np.int64)
    steps = np.tile(np.arange(1, len(FILTERS) + 1, dtype=np.int32), len(orders))
    return pa.table({
        "part": pa.array([table["part"][0].as_py()] * axis.size), "filter_order": np.repeat(orders, len(FILTERS)), "step": steps,
        "kept": kept.ravel(), "removed": removed[0].ravel(), "redundant": (failing[axis] - removed[0]).ravel(),
        "unique_fails": alone[axis].ravel(), "good_lost": removed[1].ravel(), "toxic_lost": removed[2].ravel(),
        "shapley": shapley[axis].ravel()})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What every filter does at every place of every order, for each value of ``lang`` (null: the empty string).

    Returns ``(part, filter_order, step, kept, removed, redundant, unique_fails, good_lost, toxic_lost, shapley)``, zeros
    included. ``redundant`` counts documents that fail this step's filter but were removed before, ``unique_fails`` those
    that fail no other filter, and ``shapley`` adds up what the filter removes over all orders. A null text counts as
    empty, and equals an empty one. A row repeated with its id and text is a copy of itself. A document with several label
    rows is good or toxic if one of them says so. Without documents there are no rows; other columns are ignored.
    """
    return fail_counts(docs, labels).groupBy("part").applyInArrow(_audit, SCHEMA)


def document_filter_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """The filters' interactions over all documents."""
    return audit_filters(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
