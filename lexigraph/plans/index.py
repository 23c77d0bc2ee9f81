"""An incrementally maintained TF-IDF index of the plot corpus.

The stored state is what a rebuild would need and nothing more: raw term
counts per (movie, term), the document frequency per term, the number of
corpus rows ``N`` and the names of the batches already applied. Weights are
derived from it (``tf * ln(N / df)``), so after any sequence of batches the
postings equal those of a full rebuild over the union of the rows.

Applying a batch touches the stored counts only of the movies and terms in
the batch; document frequencies change only where
a movie gains a term it did not hold. Because ``N`` changes with every batch,
every idf changes, so the postings are re-derived from the updated state.
Each batch is a new committed version that holds only the counts it changed,
and the newest count of each key is the current one; old versions are merged
now and then. Re-applying a batch already listed in the state changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexigraph.functions.text import StopWords
from lexigraph.operators import search as S
from lexigraph.plans import store

STATE_MARKER = "meta/_SUCCESS"
TF_SCHEMA = "movie_id bigint, term string, tf bigint"
DF_SCHEMA = "term string, df bigint"
#: The tables of the state with their keys.
TABLES = {"tf": (["movie_id", "term"], TF_SCHEMA), "df": (["term"], DF_SCHEMA)}
META_SCHEMA = "n_docs bigint, batches array<string>"


def load_state(spark: SparkSession, home: str) -> dict | None:
    paths = store.change_paths(spark, home, STATE_MARKER)
    if not paths:
        return None
    meta = spark.read.schema(META_SCHEMA).parquet(f"{paths[-1]}/meta").first()
    return {
        **{name: store.newest_rows(spark, [f"{p}/{name}" for p in paths], *of) for name, of in TABLES.items()},
        "n_docs": int(meta["n_docs"]),
        "batches": list(meta["batches"]),
    }


def _save_state(spark: SparkSession, home: str, tf: DataFrame, df: DataFrame,
                n_docs: int, batches: list[str]) -> None:
    version, path = store.new_attempt(spark, home, marker=STATE_MARKER)
    tf.withColumn("version", F.lit(version).cast("bigint")).write.parquet(f"{path}/tf")
    df.withColumn("version", F.lit(version).cast("bigint")).write.parquet(f"{path}/df")
    meta = spark.createDataFrame([(n_docs, batches)], META_SCHEMA)
    meta.coalesce(1).write.parquet(f"{path}/meta")
    store.merge_changes(spark, home, TABLES, STATE_MARKER, meta)


def postings_of(state: dict) -> DataFrame:
    """``(movie_id, term, tf, idf, weight)`` from a stored state."""
    idf = S.inverse_document_frequency(state["df"], F.lit(state["n_docs"]))
    return S.postings(state["tf"], idf).select("movie_id", "term", "tf", "idf", "weight")


def apply_batch(spark: SparkSession, home: str, batch: DataFrame, batch_name: str,
                stops: StopWords) -> DataFrame:
    """Merge the plot rows of ``batch`` into the index at ``home``; return its postings."""
    state = load_state(spark, home)
    if state is not None and batch_name in state["batches"]:
        return postings_of(state)
    corpus = S.corpus_rows(batch, "summary")
    batch_tf = S.term_frequency(S.tokenize(corpus, "movie_id", "summary", stops), "movie_id")
    n_batch = corpus.count()
    if state is None:
        tf, df = batch_tf, S.document_frequency(batch_tf)
        n_docs, batches = n_batch, [batch_name]
    else:
        held = state["tf"].withColumnRenamed("tf", "held")
        merged = store.write_table(batch_tf.join(held, ["movie_id", "term"], "left"), "plot_index_batch")
        tf = merged.select("movie_id", "term", (F.col("tf") + F.coalesce("held", F.lit(0))).alias("tf"))
        gained = merged.where("held is null").groupBy("term").agg(F.count(F.lit(1)).alias("gain"))
        df = (gained.join(state["df"], "term", "left")
              .select("term", (F.col("gain") + F.coalesce("df", F.lit(0))).alias("df")))
        n_docs, batches = state["n_docs"] + n_batch, state["batches"] + [batch_name]
    _save_state(spark, home, tf, df, n_docs, batches)
    return postings_of(load_state(spark, home))
