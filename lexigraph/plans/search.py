"""Movie-plot search jobs: build the TF-IDF index and answer the query file.

Each job takes ``(spark, base_dir)``, reads the input tables from
``base_dir`` and returns a DataFrame; jobs that produce a lasting table write
it with :mod:`lexigraph.plans.store` and return what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.arrays import unnest
from lexigraph.functions.ranking import rank_within, score_desc
from lexigraph.functions.text import StopWords, search_tokens
from lexigraph.operators import search as S
from lexigraph.operators.phrases import phrase_hits
from lexigraph.operators.similarity import query_candidates, top_k_similar
from lexigraph.operators.skipping import best_scores, of_terms, store_blocks
from lexigraph.operators.spelling import suggestions
from lexigraph.plans.store import write_table
from lexigraph.sources.tables import ensure_parallelism, read_table
from lexigraph.sources.text_files import read_documents, read_queries, read_titles


def _stops(spark: SparkSession, base_dir: str) -> StopWords:
    return StopWords.from_frame(read_table(spark, base_dir, "stop_words"))


def _plots(spark: SparkSession, base_dir: str) -> DataFrame:
    return ensure_parallelism(read_table(spark, base_dir, "movie_plots"))


def plot_index(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """Tokens, term counts, idf and postings of the plot corpus (rows with text)."""
    return S.build_index(_plots(spark, base_dir), "movie_id", "summary", _stops(spark, base_dir))


def _stored(spark: SparkSession, base_dir: str) -> dict[str, DataFrame]:
    """The stored index, for jobs that need postings: their join with the idf then meets written tables, so that Spark can
    send out the smaller one or split the most common terms."""
    return stored_index(read_table(spark, base_dir, "movie_plots"), _stops(spark, base_dir))


def plot_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Clean plot table: rows with text; rows without go to a quarantine."""
    plots = read_table(spark, base_dir, "movie_plots")
    quarantine = plots.where(F.col("summary").isNull()).select(
        "movie_id", F.lit("no_text").alias("reason"))
    write_table(quarantine, "plot_quarantine")
    return write_table(S.corpus_rows(plots, "summary").select("movie_id", "summary"), "plots_clean")


def plot_corpus_size(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(n_docs)``: plot rows with text, the ``N`` of the index."""
    return S.corpus_size(S.corpus_rows(read_table(spark, base_dir, "movie_plots"), "summary"))


def plot_search_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, tokens)``: search tokens of every plot row, in text order."""
    return plot_index(spark, base_dir)["tokens"]


def plot_term_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, term, tf)``: raw term counts, rows of one id added up."""
    return plot_index(spark, base_dir)["tf"].select("movie_id", "term", "tf")


def plot_document_frequency(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(term, df)``: distinct movies holding each term."""
    return plot_index(spark, base_dir)["idf"].select("term", "df")


def plot_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(term, df, idf)`` with ``idf = ln(N / df)``."""
    return plot_index(spark, base_dir)["idf"].select("term", "df", "idf")


def plot_tfidf_index(spark: SparkSession, base_dir: str) -> DataFrame:
    """Build the postings and store them for later searches."""
    return _stored(spark, base_dir)["postings"].select("movie_id", "term", "tf", "idf", "weight")


def plot_document_norms(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, n_terms, norm)``: distinct terms and L2 norm of each plot vector."""
    return S.document_norms(_stored(spark, base_dir)["postings"], "movie_id")


def plot_top_terms(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, rank, term, weight)``: the five heaviest terms of each plot (keywords)."""
    return S.top_terms(_stored(spark, base_dir)["postings"], "movie_id", k=5)


def latest_movie_titles(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, title)``: the title on the latest metadata line of each movie."""
    return S.latest_titles(read_table(spark, base_dir, "movie_meta"))


def query_list_kinds(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(query_id, kind, query)``: lines 1-5 are single-term and the last five multi-term queries."""
    return S.query_kinds(read_table(spark, base_dir, "search_queries"))


def _queries_of_kind(spark: SparkSession, base_dir: str, kind: str) -> DataFrame:
    return _of_kind(S.query_kinds(read_table(spark, base_dir, "search_queries")), kind)


def _of_kind(kinds: DataFrame, kind: str) -> DataFrame:
    return kinds.where(F.col("kind") == kind).select("query_id", "query")


def _single(post: DataFrame, queries: DataFrame, titles: DataFrame) -> DataFrame:
    hits = S.single_term_search(post, queries, "movie_id")
    return S.attach_titles(hits, titles).select("query_id", "rank", "movie_id", "title", "score")


def _multi(index: dict[str, DataFrame], queries: DataFrame, titles: DataFrame, stops: StopWords) -> DataFrame:
    post = index["postings"]
    qvec = S.query_vectors(queries, index["idf"], stops)
    hits = S.cosine_search(qvec, post, S.document_norms(post, "movie_id"), "movie_id")
    return S.attach_titles(hits, titles).select("query_id", "rank", "movie_id", "title", "score")


def single_term_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten plots by TF-IDF weight for each single-term query, with titles."""
    return write_table(_single(_stored(spark, base_dir)["postings"], _queries_of_kind(spark, base_dir, "single"),
                               latest_movie_titles(spark, base_dir)), "single_term_results")


def multi_term_query_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(query_id, term, count, weight)``: multi-term query vectors, case kept, weighted by corpus idf."""
    index = plot_index(spark, base_dir)
    return S.query_vectors(_queries_of_kind(spark, base_dir, "multi"), index["idf"],
                           _stops(spark, base_dir))


def multi_term_cosine_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(query_id, movie_id, score)``: cosine of each multi-term query with every plot sharing a weighted term."""
    index = _stored(spark, base_dir)
    qvec = S.query_vectors(_queries_of_kind(spark, base_dir, "multi"), index["idf"],
                           _stops(spark, base_dir))
    post = index["postings"]
    return S.cosine_scores(qvec, post, S.document_norms(post, "movie_id"), "movie_id")


def multi_term_search(spark: SparkSession, base_dir: str) -> DataFrame:
    """Top ten plots by cosine similarity per multi-term query, padded with zeros."""
    index = _stored(spark, base_dir)
    return write_table(_multi(index, _queries_of_kind(spark, base_dir, "multi"), latest_movie_titles(spark, base_dir),
                              _stops(spark, base_dir)), "multi_term_results")


def stored_index(plots: DataFrame, stops: StopWords) -> dict[str, DataFrame]:
    """Write the index of ``(movie_id, summary)`` rows: term counts, idf and postings.

    Term counts are written first, so the corpus is tokenized once; the idf and the postings are then derived from them.
    """
    index = S.build_index(ensure_parallelism(plots), "movie_id", "summary", stops)
    tf = write_table(index["tf"], "plot_term_counts")
    n_docs = S.corpus_size(index["corpus"]).scalar()
    idf = write_table(S.inverse_document_frequency(S.document_frequency(tf), n_docs), "plot_idf")
    return {"tf": tf, "idf": idf, "postings": write_table(S.postings(tf, idf), "plot_postings")}


def answer_queries(plots: DataFrame, titles: DataFrame, queries: DataFrame, stops: StopWords) -> DataFrame:
    """Build the index once, store it, answer every query line both ways it qualifies."""
    index, kinds = stored_index(plots, stops), S.query_kinds(queries)
    single = _single(index["postings"], _of_kind(kinds, "single"), titles).withColumn("kind", F.lit("single"))
    multi = _multi(index, _of_kind(kinds, "multi"), titles, stops).withColumn("kind", F.lit("multi"))
    results = single.unionByName(multi).select("kind", "query_id", "rank", "movie_id", "title", "score")
    return write_table(results, "search_results")


def search_run_all(spark: SparkSession, base_dir: str) -> DataFrame:
    """Answer the whole query file from the input tables."""
    return answer_queries(read_table(spark, base_dir, "movie_plots"), latest_movie_titles(spark, base_dir),
                          read_table(spark, base_dir, "search_queries"), _stops(spark, base_dir))


def multi_term_search_blocks(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """The results of :func:`multi_term_search`, from an index that a search reads in part.

    Postings are stored in blocks by term. A search opens the blocks of its own terms, and of these only the ones that hold
    enough weight to reach its top ten. Meant for large corpora that are indexed once and searched often.
    """
    stops = _stops(spark, base_dir)
    index = stored_index(read_table(spark, base_dir, "movie_plots"), stops)
    norms = write_table(S.document_norms(index["postings"], "movie_id"), "plot_norms")
    blocks = store_blocks(index["postings"], norms, "movie_id")
    vectors = write_table(S.query_vectors(_queries_of_kind(spark, base_dir, "multi"), index["idf"], stops), "query_vectors")
    hits = S.best_documents(best_scores(vectors, of_terms(blocks, vectors), "movie_id", k), vectors, norms, "movie_id", k)
    return (S.attach_titles(hits, latest_movie_titles(spark, base_dir))
            .select("query_id", "rank", "movie_id", "title", "score"))


def search_files(spark: SparkSession, plots: str, meta: str, queries: str, stops: StopWords | None = None) -> DataFrame:
    """Answer a query file from text files of plots and metadata; without a stop list, Spark's English one is used."""
    docs, dropped = read_documents(spark, plots)
    write_table(dropped, "plot_file_dropped_lines")
    return answer_queries(docs, read_titles(spark, meta), read_queries(spark, queries), stops or StopWords.english())


def plot_similar_by_query_log(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """``(log_id, rank, movie_id, title, score)``: the plots most similar to each logged free-text search.

    Searches made of the same words, whatever their case and order, are answered once.
    """
    stops = _stops(spark, base_dir)
    words = F.array_join(F.array_sort(search_tokens(F.col("query"), stops)), " ")
    log = write_table(ensure_parallelism(read_table(spark, base_dir, "query_log")).select("log_id", words.alias("words"))
                      .where("words <> ''"), "query_log_words")
    index = stored_index(read_table(spark, base_dir, "movie_plots"), stops)
    searches = write_table(log.select(F.col("words").alias("query")).distinct()
                           .select(F.monotonically_increasing_id().alias("query_id"), "query"), "query_log_searches")
    vectors = write_table(S.query_vectors(searches, index["idf"], stops), "query_log_vectors")
    lengths = vectors.groupBy("query_id").agg(F.sqrt(F.sum(F.col("weight") ** 2)).alias("length"))
    asked = (vectors.where("weight > 0").join(lengths, "query_id")
             .select(F.col("query_id").alias("id"), F.col("term").alias("feature"), (F.col("weight") / F.col("length")).alias("weight")))
    plots = write_table(plot_unit_vectors(index["postings"]).toDF("id", "feature", "weight"), "plot_unit_vectors")
    scores = write_table(query_candidates(asked, plots, k).toDF("query_id", "movie_id", "score"), "query_log_scores")
    norms = write_table(S.document_norms(index["postings"], "movie_id"), "plot_norms")
    hits = S.best_documents(scores, vectors, norms, "movie_id", k)
    titled = S.attach_titles(hits, latest_movie_titles(spark, base_dir)).join(searches, "query_id")
    return (log.join(titled, F.col("words") == F.col("query"))
            .select("log_id", "rank", "movie_id", "title", "score"))


def plot_phrase_search(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """``(log_id, rank, movie_id, title, hits)``: the plots that hold the words of a logged search as a phrase most often.

    Searches of one word are left out. Stop words neither count nor separate, in searches and plots alike.
    """
    stops = _stops(spark, base_dir)
    log = ensure_parallelism(read_table(spark, base_dir, "query_log"))
    log = write_table(log.select("log_id", search_tokens(F.col("query"), stops).alias("words")).where(F.size("words") > 1),
                      "query_log_phrases")
    phrases = write_table(log.select("words").distinct()
                          .select(F.monotonically_increasing_id().alias("phrase_id"), "words"), "phrases")
    plots = S.tokenize(S.corpus_rows(_plots(spark, base_dir), "summary"), "movie_id", "summary", stops)
    hits = phrase_hits(plots.withColumnRenamed("tokens", "words"), "movie_id", phrases)
    best = rank_within(hits, ["phrase_id"], [F.col("hits").desc(), F.col("movie_id")], k)
    titled = S.attach_titles(best, latest_movie_titles(spark, base_dir))
    return log.join(phrases, "words").join(titled, "phrase_id").select("log_id", "rank", "movie_id", "title", "hits")


def query_spelling_suggestions(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(term, searches, suggestion, distance)``: for each searched word that no plot holds, the plot word probably meant.

    ``searches`` counts the logged queries with the word. A word without a plot word near it keeps its row.
    """
    words = write_table(plot_index(spark, base_dir)["idf"].select(F.col("term").alias("word"), "df"), "plot_words")
    log = ensure_parallelism(read_table(spark, base_dir, "query_log"))
    searched = unnest(log, [], F.array_distinct(search_tokens(F.col("query"), _stops(spark, base_dir))), "term")
    unknown = write_table(searched.groupBy("term").agg(F.count(F.lit(1)).alias("searches"))
                          .join(words, F.col("term") == F.col("word"), "left_anti"), "unknown_query_words")
    return unknown.join(suggestions(unknown, words), "term", "left")


def plot_genre_predict(spark: SparkSession, base_dir: str) -> DataFrame:
    """``(movie_id, genre, score)``: for each movie without a genre, the one whose plots resemble its own most.

    A genre's profile is the sum of its movies' unit vectors, and the score the cosine of a movie with it.
    """
    index = stored_index(read_table(spark, base_dir, "movie_plots"), _stops(spark, base_dir))
    unit = write_table(plot_unit_vectors(index["postings"]), "plot_unit_vectors")
    latest = read_table(spark, base_dir, "movie_meta").groupBy("movie_id").agg(F.max_by("genres", "line_no").alias("genres"))
    names = F.array_distinct(F.map_values(F.from_json("genres", "map<string,string>")))
    tagged = write_table(latest.select("movie_id", F.explode(names).alias("genre")).where("genre <> ''"), "movie_genres")
    profile = write_table(unit.join(tagged, "movie_id").groupBy("genre", "term").agg(F.sum("w").alias("p")), "genre_profiles")
    lengths = profile.groupBy("genre").agg(F.sqrt(F.sum(F.col("p") * F.col("p"))).alias("length"))
    untagged = unit.join(tagged, "movie_id", "left_anti")
    scores = (untagged.join(profile, "term").groupBy("movie_id", "genre").agg(F.sum(F.col("w") * F.col("p")).alias("dot"))
              .join(lengths, "genre").select("movie_id", "genre", (F.col("dot") / F.col("length")).alias("score")))
    best = rank_within(scores.where("score > 0"), ["movie_id"], [score_desc("score"), F.col("genre")], 1)
    return (untagged.select("movie_id").distinct().join(best, "movie_id", "left")
            .select("movie_id", "genre", F.coalesce("score", F.lit(0.0)).alias("score")))


def duplicate_plots(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of movies whose plot summaries are exactly the same text."""
    from lexigraph.operators.duplicates import exact_duplicate_groups

    groups = exact_duplicate_groups(read_table(spark, base_dir, "movie_plots"), "movie_id", "summary")
    return groups.select("group_id", F.col("_ids").alias("movie_ids"), F.col("_n").alias("n_movies"))


def plot_unit_vectors(post: DataFrame) -> DataFrame:
    """``(movie_id, term, w)``: positive plot weights divided by the plot's norm.

    Dot products of these vectors are cosine similarities; zero weights add
    nothing to a dot product and are left out, and plots of zero norm have no
    positive weight, so they drop out as well.
    """
    norms = S.document_norms(post, "movie_id").where(F.col("norm") > 0)
    return (post.where(F.col("weight") > 0).join(norms.select("movie_id", "norm"), "movie_id")
            .select("movie_id", "term", (F.col("weight") / F.col("norm")).alias("w")))


def similar_plots(spark: SparkSession, base_dir: str, k: int = 10) -> DataFrame:
    """For every movie, the ``k`` other movies whose plot vectors are most cosine-similar."""
    unit = write_table(plot_unit_vectors(_stored(spark, base_dir)["postings"]), "plot_unit_vectors")
    top = top_k_similar(unit, "movie_id", "term", "w", k=k)
    return write_table(top.select(F.col("id").alias("movie_id"), "rank",
                                  F.col("other_id").alias("similar_id"), "score"), "similar_plots")


def near_duplicate_plots(spark: SparkSession, base_dir: str, threshold: float = 0.8,
                         shingle: int = 3) -> DataFrame:
    """Pairs of movies whose plots are near copies: word-shingle Jaccard >= ``threshold``.

    See :func:`lexigraph.operators.duplicates.near_duplicate_pairs`.
    """
    from lexigraph.operators.duplicates import near_duplicate_pairs

    plots = S.corpus_rows(_plots(spark, base_dir), "summary")
    pairs = near_duplicate_pairs(plots, "movie_id", "summary", threshold, shingle)
    return write_table(pairs, "near_duplicate_plots")
