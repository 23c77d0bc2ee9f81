"""Cosine search that leaves out postings which can't matter.

Documents are dealt into blocks, and the postings of a term are stored block by block with the largest weight in each.
Files are laid out by a hash of the term, so a search opens only those of its own terms. The largest weights bound the
score that any document of a block can reach. A query first scores its most promising blocks; of the others, only those
are read whose bound is not below the last score that would make the list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.ranking import rank_within
from lexigraph.plans.store import write_table

#: Documents in a block, on average.
DOCS_PER_BLOCK = 128
#: Parts that the terms are dealt into.
TERM_BUCKETS = 64
#: Bounds and scores are sums in different orders, so a block is left out only if it is below by more than this share.
SLACK = 1e-9


def posting_blocks(post: DataFrame, norms: DataFrame, id_col: str, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """``(term, block, most, held)``: the postings of a term in a block of documents, each with its share of the document's
    norm, and the largest of these shares. Zero weights are left out."""
    blocks = F.floor(norms.agg(F.count(F.lit(1))).scalar() / docs_per_block) + 1
    unit = (post.where("weight > 0").join(norms.where("norm > 0").select(id_col, "norm"), id_col)
            .select("term", F.pmod(F.xxhash64(id_col), blocks).cast("int").alias("block"),
                    F.struct(id_col, (F.col("weight") / F.col("norm")).alias("share")).alias("one")))
    return unit.groupBy("term", "block").agg(F.max("one.share").alias("most"), F.collect_list("one").alias("held"))


def _bucket(term: str) -> Column:
    return F.pmod(F.xxhash64(term), F.lit(TERM_BUCKETS)).cast("int")


def store_blocks(post: DataFrame, norms: DataFrame, id_col: str, docs_per_block: int = DOCS_PER_BLOCK) -> DataFrame:
    """Write the blocks of an index, with a folder for each bucket of terms. Spark splits the buckets that grow too large."""
    blocks = posting_blocks(post, norms, id_col, docs_per_block).withColumn("bucket", _bucket("term"))
    return write_table(blocks.hint("rebalance", F.col("bucket")), "posting_blocks", ["bucket"])


def of_terms(blocks: DataFrame, terms: DataFrame) -> DataFrame:
    """The stored blocks in the buckets of these ``term`` rows. At most ``TERM_BUCKETS`` numbers are gathered for that."""
    buckets = [r.bucket for r in terms.select(_bucket("term").alias("bucket")).distinct().collect()]
    return blocks.where(F.col("bucket").isin(buckets))


def _scores(chosen: DataFrame, weights: DataFrame, blocks: DataFrame, id_col: str) -> DataFrame:
    """Cosine of each query with the documents of its chosen blocks."""
    wanted = chosen.select("query_id", "block").join(weights, "query_id")
    return (wanted.join(blocks.select("term", "block", "held"), ["term", "block"])
            .select("query_id", F.col("share").alias("_asked"), F.inline("held"))
            .groupBy("query_id", id_col).agg(F.sum(F.col("_asked") * F.col("share")).alias("score")))


def best_scores(qvec: DataFrame, blocks: DataFrame, id_col: str, k: int = 10) -> DataFrame:
    """``(query_id, id, score)``: cosine scores that include the ``k`` best documents of every query, ties among them too.

    ``qvec`` is a table of query vectors and ``blocks`` one of :func:`posting_blocks`, both written beforehand.
    """
    norms = qvec.groupBy("query_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("qnorm"))
    weights = write_table(qvec.where("weight > 0").join(norms, "query_id")
                          .select("query_id", "term", (F.col("weight") / F.col("qnorm")).alias("share")), "search_weights")
    bounds = write_table(weights.join(blocks.select("term", "block", "most"), "term").groupBy("query_id", "block")
                         .agg(F.sum(F.col("share") * F.col("most")).alias("bound")), "search_bounds")
    first = write_table(rank_within(bounds, ["query_id"], [F.col("bound").desc(), F.col("block")], k), "search_first_blocks")
    sure = write_table(_scores(first, weights, blocks, id_col), "search_first_scores")
    last = (rank_within(sure, ["query_id"], [F.col("score").desc()], k).where(F.col("rank") == k)
            .select("query_id", F.col("score").alias("last")))
    rest = (bounds.join(last, "query_id", "left").where(F.col("last").isNull() | (F.col("bound") >= F.col("last") * (1 - SLACK)))
            .join(first.select("query_id", "block"), ["query_id", "block"], "left_anti"))
    return sure.unionByName(_scores(rest, weights, blocks, id_col))
