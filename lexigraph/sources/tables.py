"""Readers for the Parquet input tables.

Every table lives in ``<base_dir>/<name>.parquet``. The schemas below are the
columns the jobs rely on; reading with them prunes everything else at the
scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "stop_words": "word string",
    "search_queries": "query_id bigint, query string",
    "movie_plots": "movie_id bigint, summary string",
    "movie_meta": (
        "movie_id bigint, line_no bigint, freebase_id string, title string, "
        "release_date string, box_office double, runtime double, languages string, "
        "countries string, genres string"
    ),
    "query_log": "log_id bigint, typed_at timestamp, query string",
    "book_lines": "book_id bigint, line_no bigint, line string",
    "friend_lists": "user_id bigint, friends string",
    "sms_messages": (
        "msg_id bigint, label string, text string, sender string, "
        "sent_at timestamp, received_at timestamp"
    ),
}


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read input table ``name`` from ``base_dir``."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(base_dir, name))


def ensure_parallelism(df: DataFrame, minimum: int | None = None) -> DataFrame:
    """Spread a scan that arrived in too few splits before heavy per-row work.

    A small file with one row group is read by one task; tokenizing it there
    would leave the other cores idle. Large inputs already come in many splits
    and pass through untouched, so this never adds a shuffle at scale.
    """
    spark = df.sparkSession
    wanted = minimum or spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < wanted:
        return df.repartition(wanted)
    return df
