"""Readers for the raw text formats the jobs accept.

All of them are plain lines with tab-separated fields and no quoting, so they
are read with ``spark.read.text`` and split by expressions; ``read.csv`` would
interpret quotes. Lines are split on ``\\n`` only, so a carriage return before
the newline stays part of the line.

Several formats depend on line order (the last metadata line of an id wins,
query kinds follow line numbers, messages need a stable id). Text sources
have no row index, so :func:`read_numbered_lines` numbers the lines the way
``zipWithIndex`` does, but on DataFrames: each file split is scanned in order,
the splits' line counts are summed in file order, and each line gets the
number of lines before it. The numbers do not depend on how files are split
into tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LINE_SEP = "\n"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(line)``: one row per physical line, blank lines included."""
    return spark.read.option("lineSep", LINE_SEP).text(path).withColumnRenamed("value", "line")


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_path, line_index, global_index, line)``.

    ``line_index`` is the 0-based position of the line in its file and
    ``global_index`` its 0-based position over all files in path order.
    The numbering runs in two passes over the scan: one counts the lines of
    each split (one small row per split), the other adds the counts of the
    splits before it. Both passes scan the same splits in the same order.
    """
    raw = spark.read.option("lineSep", LINE_SEP).text(path)
    scanned = raw.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("_row"),
        F.col("value").alias("line"),
    )
    splits = scanned.groupBy("file_path", "block_start").agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n"))
    in_file = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    overall = Window.orderBy("file_path", "block_start").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select(
        "file_path", "block_start", "_first",
        F.coalesce(F.sum("_n").over(in_file), F.lit(0)).alias("_file_offset"),
        F.coalesce(F.sum("_n").over(overall), F.lit(0)).alias("_global_offset"),
    )
    numbered = scanned.join(splits, ["file_path", "block_start"])
    within = F.col("_row") - F.col("_first")
    return numbered.select(
        "file_path",
        (F.col("_file_offset") + within).alias("line_index"),
        (F.col("_global_offset") + within).alias("global_index"),
        "line",
    )


def _fields(line: str = "line"):
    return F.split(F.col(line), "\t", -1)


def read_book_files(spark: SparkSession, path: str, id_pattern: str = r"book_id=(\d+)") -> DataFrame:
    """``(book_id, line_no, line)``: one row per line of each book file.

    The book id is the first group of ``id_pattern`` in the file path and the
    line number the 1-based position in the file.
    """
    lines = read_numbered_lines(spark, path)
    return lines.select(
        F.regexp_extract("file_path", id_pattern, 1).try_cast("bigint").alias("book_id"),
        (F.col("line_index") + 1).alias("line_no"),
        "line",
    )


def read_documents(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame]:
    """Plot summaries from ``id<TAB>text`` lines.

    Returns ``(docs, dropped)``: ``docs`` is ``(movie_id, summary)`` with field 0
    as the id and field 1 as the text (later fields ignored); ``dropped``
    counts the lines set aside per reason (``no_tab``, ``bad_id``).
    """
    f = read_lines(spark, path).select(_fields().alias("f"))
    reason = (F.when(F.size("f") < 2, F.lit("no_tab"))
              .when(F.get("f", 0).try_cast("bigint").isNull(), F.lit("bad_id")))
    tagged = f.withColumn("reason", reason)
    docs = tagged.where(F.col("reason").isNull()).select(
        F.get("f", 0).try_cast("bigint").alias("movie_id"), F.get("f", 1).alias("summary"))
    dropped = tagged.where(F.col("reason").isNotNull()).groupBy("reason").agg(
        F.count(F.lit(1)).alias("n"))
    return docs, dropped


def read_titles(spark: SparkSession, path: str) -> DataFrame:
    """``(movie_id, title)`` from tab-separated metadata lines.

    Field 0 is the id and field 2 the title; lines with fewer than three
    fields or a non-integer id are dropped; for a repeated id the last line
    in file order wins.
    """
    lines = read_numbered_lines(spark, path).select("global_index", _fields().alias("f"))
    valid = lines.where((F.size("f") >= 3) & F.get("f", 0).try_cast("bigint").isNotNull())
    return (valid.select(F.get("f", 0).try_cast("bigint").alias("movie_id"),
                         F.get("f", 2).alias("title"), "global_index")
            .groupBy("movie_id").agg(F.max_by("title", "global_index").alias("title")))


def read_labeled_text(spark: SparkSession, path: str) -> DataFrame:
    """``(id, label, text)`` from ``label<TAB>text`` lines.

    Only lines with exactly two fields are kept, as written (no trimming,
    quotes kept, empty text kept); others are dropped. ``id`` is the line's
    position over all input files, unique and the same on every run.
    """
    lines = read_numbered_lines(spark, path).select("global_index", _fields().alias("f"))
    return lines.where(F.size("f") == 2).select(
        F.col("global_index").alias("id"), F.get("f", 0).alias("label"), F.get("f", 1).alias("text"))


def read_friend_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(user_id, friends)`` from ``user<TAB>id,id,...`` lines.

    ``friends`` is the raw text after the tab, null for a line without one;
    lines whose user is not an integer are dropped. Parse the lists with
    :func:`lexigraph.operators.graph.friend_array`.
    """
    f = read_lines(spark, path).select(_fields().alias("f"))
    return (f.select(F.get("f", 0).try_cast("bigint").alias("user_id"), F.get("f", 1).alias("friends"))
            .where(F.col("user_id").isNotNull()))


def read_queries(spark: SparkSession, path: str) -> DataFrame:
    """``(query_id, query)``: one query per line, ``query_id`` the 1-based line number."""
    lines = read_numbered_lines(spark, path)
    return lines.select((F.col("global_index") + 1).alias("query_id"), F.col("line").alias("query"))
