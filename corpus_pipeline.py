"""From raw documents to packed training sequences.

Each stage works on all that the stage before it kept and returns the kept documents with their columns; the last one
returns where each piece of a document lies in the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.llm import jaccard_join, language_id, packing, toxicity
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import read_table

#: Share of typical n-grams below which a text is in none of the known languages.
LEAST_SUPPORT = 0.05


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a letter, null texts among them, and those in none of the languages that the corpus names.

    Very short texts are kept, as they can't tell. Repeated rows are judged alike and all stay or all go.
    """
    found = language_id.identify(docs.withColumnsRenamed({c: f"doc_{c}" for c in docs.columns if c != "text"}),
                                 language_id.learn_filters(docs))
    kept = (F.col("lang_pred") != language_id.UNDETERMINED) & (F.coalesce("support", F.lit(1.0)) >= LEAST_SUPPORT)
    return found.where(kept).select(*[F.col("text" if c == "text" else f"doc_{c}").alias(c) for c in docs.columns])


def not_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxic passage, as the labelled ones show it.

    Null and empty texts have none and stay. Repeated rows are judged alike. Without labels of both kinds all stay.
    """
    net = toxicity.learn(docs, read_table(spark, sf_dir, "labels"))
    found = toxicity.score_toxicity(docs.withColumnsRenamed({c: f"doc_{c}" for c in docs.columns if c != "text"}), net)
    return found.where("predicted = 0").select(*[F.col("text" if c == "text" else f"doc_{c}").alias(c) for c in docs.columns])


def one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies, and one of several equal rows with one id.

    Null and empty texts are no copies of each other, and rows without an id all stay.
    """
    classes = jaccard_join.near_duplicates(docs)
    ids = classes.groupBy("doc_id").agg(F.min("component_id").alias("kept"), F.count(F.lit(1)).alias("n"))
    special = write_table(ids.where("n > 1 or doc_id <> kept").select(
        F.col("doc_id").alias("_id"), (F.col("doc_id") == F.col("kept")).alias("_repeated")), "corpus/copies")
    rows = docs.join(special, F.col("doc_id") == F.col("_id"), "left")
    columns = [F.col(f"`{c}`") for c in docs.columns]
    repeated = rows.where("_repeated").select(*columns).dropDuplicates()
    return rows.where("_id is null").select(*columns).unionByName(repeated)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack them into sequences of equal length; repeated rows and null texts are packed too."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("toxicity", not_toxic),
    ("near duplicates", one_of_each),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, writing each one's result before the next begins."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"corpus/{name.replace(' ', '_')}")
    return docs
