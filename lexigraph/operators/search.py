"""TF-IDF indexing and search over a document corpus.

The index is a table of postings ``(doc, term, tf, idf, weight)`` with raw
term counts and the unsmoothed ``idf = ln(N / df)``, where ``N`` counts the
input rows (copies, repeated ids and rows without any token included) and
``df`` the distinct documents holding the term. Queries are answered by
equi-joins through the postings, never by comparing a query with every
document.

Every function takes the id column name, so the same operators index movie
plots (``movie_id``) and messages (``msg_id``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexigraph.functions.arrays import unnest
from lexigraph.functions.ranking import rank_within, score_desc
from lexigraph.functions.text import StopWords, search_tokens

UNKNOWN_TITLE = "[unknown]"


def corpus_rows(docs: DataFrame, text_col: str) -> DataFrame:
    """Rows that carry text: the corpus the index is built on."""
    return docs.where(F.col(text_col).isNotNull())


def corpus_size(docs: DataFrame) -> DataFrame:
    """``n_docs``: the number of corpus rows."""
    return docs.agg(F.count(F.lit(1)).alias("n_docs"))


def tokenize(docs: DataFrame, id_col: str, text_col: str, stops: StopWords) -> DataFrame:
    """``(id, tokens)``: one row per corpus row, tokens in text order."""
    return docs.select(id_col, search_tokens(F.col(text_col), stops).alias("tokens"))


def term_frequency(tokens: DataFrame, id_col: str) -> DataFrame:
    """``(id, term, tf)``: raw count per document and term; rows sharing an id add up."""
    exploded = unnest(tokens, [id_col], F.col("tokens"), "term")
    return exploded.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))


def document_frequency(tf: DataFrame) -> DataFrame:
    """``(term, df)``: distinct documents per term (``tf`` has one row per pair)."""
    return tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"))


def inverse_document_frequency(df_table: DataFrame, n_docs: Column) -> DataFrame:
    """``(term, df, idf)`` with ``idf = ln(N / df)``.

    ``n_docs`` is a scalar column, typically a scalar subquery such as
    ``corpus_size(docs).scalar()``, which Spark evaluates once.
    """
    return df_table.select("term", "df", F.log(n_docs.cast("double") / F.col("df")).alias("idf"))


def postings(tf: DataFrame, idf: DataFrame) -> DataFrame:
    """``(id, term, tf, idf, weight)`` with ``weight = tf * idf``; zero weights kept."""
    joined = tf.join(idf.select("term", "idf"), "term", "inner")
    return joined.select(*[c for c in tf.columns if c not in ("term", "tf")], "term", "tf",
                         "idf", (F.col("tf") * F.col("idf")).alias("weight"))


def build_index(docs: DataFrame, id_col: str, text_col: str, stops: StopWords) -> dict[str, DataFrame]:
    """Tokens, term frequencies, idf and postings of a corpus in one bundle."""
    corpus = corpus_rows(docs, text_col)
    tokens = tokenize(corpus, id_col, text_col, stops)
    tf = term_frequency(tokens, id_col)
    idf = inverse_document_frequency(document_frequency(tf), corpus_size(corpus).scalar())
    return {"corpus": corpus, "tokens": tokens, "tf": tf, "idf": idf,
            "postings": postings(tf, idf)}


def postings_for_terms(tokens: DataFrame, id_col: str, terms: DataFrame, n_docs: Column) -> DataFrame:
    """``(id, term, tf, idf, weight)`` for the terms listed in ``terms`` only.

    The same values as the full postings of those terms: ``tf`` counts a term
    in a document, ``df`` counts the documents holding it and ``n_docs`` is the
    corpus size. The tokens are cut to the wanted terms right after unnesting
    (a semi-join the optimizer broadcasts when the term list is small), so only
    the rows of those terms are shuffled, not the whole vocabulary.
    """
    exploded = unnest(tokens, [id_col], F.col("tokens"), "term")
    wanted = exploded.join(terms.select("term").distinct(), "term", "left_semi")
    tf = wanted.groupBy(id_col, "term").agg(F.count(F.lit(1)).alias("tf"))
    idf = inverse_document_frequency(document_frequency(tf), n_docs)
    return postings(tf, idf)


def document_norms(post: DataFrame, id_col: str) -> DataFrame:
    """``(id, n_terms, norm)``: distinct terms and the L2 norm over all of them."""
    return post.groupBy(id_col).agg(
        F.count(F.lit(1)).alias("n_terms"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
    )


def document_vectors(post: DataFrame, id_col: str) -> DataFrame:
    """``(id, vector map<term, weight>, norm)`` for export; search uses the postings."""
    return post.groupBy(id_col).agg(
        F.map_from_entries(F.collect_list(F.struct("term", "weight"))).alias("vector"),
        F.sqrt(F.sum(F.col("weight") * F.col("weight"))).alias("norm"),
    )


def top_terms(post: DataFrame, id_col: str, k: int = 5) -> DataFrame:
    """``(id, rank, term, weight)``: the ``k`` heaviest terms per document, ties by term."""
    ranked = rank_within(post.select(id_col, "term", "weight"), [id_col],
                         [score_desc("weight"), F.col("term")], k)
    return ranked.select(id_col, "rank", "term", "weight")


# -- queries ------------------------------------------------------------------

def query_kinds(queries: DataFrame, head: int = 5, tail: int = 5) -> DataFrame:
    """``(query_id, kind, query)``: the first ``head`` lines are single-term queries
    and the last ``tail`` lines multi-term ones; a line in both ranges gives both rows.
    ``query_id`` is the line number, from 1.
    """
    n_lines = queries.agg(F.count(F.lit(1))).scalar()
    single = queries.where(F.col("query_id") <= head).select(
        "query_id", F.lit("single").alias("kind"), "query")
    multi = queries.where(F.col("query_id") > n_lines - tail).select(
        "query_id", F.lit("multi").alias("kind"), "query")
    return single.unionByName(multi)


def single_term_search(post: DataFrame, queries: DataFrame, id_col: str, k: int = 10) -> DataFrame:
    """``(query_id, rank, id, score)``: documents holding the lowercased query as a term.

    The query is lowercased only (not trimmed, tokenized or stop-filtered), so a
    stop word or a query with a leading space matches nothing. The query table
    is tiny and joins the postings by broadcast.
    """
    wanted = queries.select("query_id", F.lower("query").alias("term"))
    hits = post.select(id_col, "term", F.col("weight").alias("score")).join(wanted, "term")
    ranked = rank_within(hits, ["query_id"], [score_desc("score"), F.col(id_col)], k)
    return ranked.select("query_id", "rank", id_col, "score")


def query_vectors(queries: DataFrame, idf: DataFrame, stops: StopWords,
                  lowercase: bool = False) -> DataFrame:
    """``(query_id, term, count, weight)`` with ``weight = count * idf``.

    Tokens are search tokens, but by default **not lowercased**, so a
    capitalised query word never meets the lowercase index and weighs 0, as
    does any term the corpus lacks.
    """
    tokens = queries.select("query_id", F.explode(
        search_tokens(F.col("query"), stops, lowercase=lowercase)).alias("term"))
    counts = tokens.groupBy("query_id", "term").agg(F.count(F.lit(1)).alias("count"))
    with_idf = counts.join(idf.select("term", "idf"), "term", "left")
    return with_idf.select("query_id", "term", "count",
                           (F.col("count") * F.coalesce(F.col("idf"), F.lit(0.0))).alias("weight"))


def cosine_scores(qvec: DataFrame, post: DataFrame, norms: DataFrame, id_col: str) -> DataFrame:
    """``(query_id, id, score)`` for documents sharing a weighted term with the query.

    ``score = dot / (|q| |d|)``, with both norms over all terms of each vector.
    Pairs with a zero dot product, and zero-norm queries or documents, give no
    row. Work is proportional to the postings of the query terms only.
    """
    qnorm = qvec.groupBy("query_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("qnorm"))
    weighted = qvec.where(F.col("weight") > 0).select("query_id", "term", F.col("weight").alias("qw"))
    dots = (weighted.join(post.select(id_col, "term", F.col("weight").alias("dw")), "term")
            .groupBy("query_id", id_col).agg(F.sum(F.col("qw") * F.col("dw")).alias("dot"))
            .where(F.col("dot") > 0))
    scored = (dots.join(qnorm, "query_id")
              .join(norms.select(id_col, "norm"), id_col)
              .where((F.col("qnorm") > 0) & (F.col("norm") > 0)))
    return scored.select("query_id", id_col,
                         (F.col("dot") / (F.col("qnorm") * F.col("norm"))).alias("score"))


def cosine_search(qvec: DataFrame, post: DataFrame, norms: DataFrame, id_col: str,
                  k: int = 10, pad: bool = True) -> DataFrame:
    """``(query_id, rank, id, score)``: the ``k`` best documents per query.

    Every document of non-zero norm is a candidate; those sharing no weighted
    term score 0. Instead of scoring all of them, a short list is padded from
    the ``k`` lowest-id documents of non-zero norm: among them at most as many
    are already matched as the query has matches, so they always supply the
    lowest-id zero scorers needed. Zero-norm queries give no rows.
    """
    return best_documents(cosine_scores(qvec, post, norms, id_col), qvec, norms, id_col, k, pad)


def best_documents(scores: DataFrame, qvec: DataFrame, norms: DataFrame, id_col: str, k: int = 10, pad: bool = True) -> DataFrame:
    """``(query_id, rank, id, score)`` from scores that hold at least the ``k`` best of every query; see :func:`cosine_search`."""
    if pad:
        qnorm = qvec.groupBy("query_id").agg(F.sum(F.col("weight") ** 2).alias("q2"))
        live_queries = qnorm.where(F.col("q2") > 0).select("query_id")
        lowest = (norms.where(F.col("norm") > 0).select(id_col).orderBy(id_col).limit(k)
                  .agg(F.collect_list(id_col)).scalar())
        padding = live_queries.select("query_id", F.explode(lowest).alias(id_col),
                                      F.lit(0.0).alias("score"))
        scores = (scores.unionByName(padding)
                  .groupBy("query_id", id_col).agg(F.max("score").alias("score")))
    ranked = rank_within(scores, ["query_id"], [score_desc("score"), F.col(id_col)], k)
    return ranked.select("query_id", "rank", id_col, "score")


# -- titles -------------------------------------------------------------------

def latest_titles(meta: DataFrame, id_col: str = "movie_id", order_col: str = "line_no") -> DataFrame:
    """``(id, title)``: the title of each id's latest line, as stored."""
    return meta.groupBy(id_col).agg(F.max_by("title", order_col).alias("title"))


def attach_titles(results: DataFrame, titles: DataFrame, id_col: str = "movie_id") -> DataFrame:
    """Add ``title``, or ``[unknown]`` for an id without metadata."""
    joined = results.join(titles.select(id_col, "title"), id_col, "left")
    return joined.withColumn("title", F.coalesce(F.col("title"), F.lit(UNKNOWN_TITLE)))
