"""Where jobs keep the tables they write.

Every job result, quarantine and model is written as Parquet under one root
folder, which must be visible to all executors:

1. the session setting ``spark.lexigraph.store`` when given;
2. else the checkpoint folder the cluster names (``spark.checkpoint.dir`` or
   the context's checkpoint directory);
3. else the SQL warehouse folder.

A plain write goes into a fresh folder per run, so that no job ever deletes
or overwrites data. Tables that are updated over time (upserts, incremental
indexes) are kept as numbered versions ``v00000001, v00000002, ...``; each
write attempt of a version goes into its own folder, and a version counts
once an attempt is committed (Spark's ``_SUCCESS`` marker exists), so a failed
write is ignored and simply retried. A version of a table updated by key holds
only the rows that changed, so what a batch writes follows its own size. Every
``MERGE_AFTER`` versions the current rows are written once more as a whole, so
that readers never have to put many versions together.
"""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

STORE_CONF = "spark.lexigraph.store"
#: Versions of changes after which the whole table is written again.
MERGE_AFTER = 10


def store_root(spark: SparkSession) -> str:
    """The root folder for tables written by jobs (see module docstring)."""
    for key in (STORE_CONF, "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    checkpoint_dir = spark.sparkContext.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def table_home(spark: SparkSession, name: str) -> str:
    """The folder holding all runs or versions of table ``name``."""
    return f"{store_root(spark)}/lexigraph/{name}"


def fresh_path(spark: SparkSession, name: str) -> str:
    """A folder under ``table_home(name)`` that no run has used before."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{table_home(spark, name)}/run-{stamp}-{uuid.uuid4().hex[:12]}"


def write_table(df: DataFrame, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as a new run of table ``name`` and return it read back.

    Reading the written files back cuts the lineage, so later steps and the
    caller's actions never recompute the job.
    """
    spark = df.sparkSession
    path = fresh_path(spark, name)
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame, name: str) -> DataFrame:
    """Materialize an intermediate result of an iterative job.

    Uses a reliable checkpoint when the session has a checkpoint folder and a
    written table otherwise; both survive the loss of executors.
    """
    spark = df.sparkSession
    if spark.sparkContext.getCheckpointDir():
        return df.checkpoint(eager=True)
    return write_table(df, name)


# -- versioned tables ---------------------------------------------------------

def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs(spark, path)
    return fs.exists(jpath)


def _attempts(spark: SparkSession, version_dir: str, marker: str, prefix: str = "a-") -> list[str]:
    """Committed attempt folders of one version, in name order; ``prefix`` ``m-`` gives those that hold all rows."""
    fs, jpath = _fs(spark, version_dir)
    if not fs.exists(jpath):
        return []
    jvm = spark.sparkContext._jvm
    done = []
    for status in fs.listStatus(jpath):
        if status.isDirectory() and status.getPath().getName().startswith(prefix):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), marker)):
                done.append(status.getPath().toString())
    return sorted(done)


def committed_versions(spark: SparkSession, home: str, marker: str = "_SUCCESS") -> list[int]:
    """Numbers of the committed versions under ``home``, ascending.

    Each version folder ``vNNNNNNNN`` holds one folder per write attempt
    (``a-<id>``); the version counts once an attempt has ``<marker>``.
    """
    fs, jpath = _fs(spark, home)
    if not fs.exists(jpath):
        return []
    found = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v") and name[1:].isdigit():
            if _attempts(spark, status.getPath().toString(), marker):
                found.append(int(name[1:]))
    return sorted(found)


def version_path(home: str, version: int) -> str:
    return f"{home}/v{version:08d}"


def committed_path(spark: SparkSession, home: str, version: int, marker: str = "_SUCCESS") -> str | None:
    """The folder holding committed version ``version``, or None."""
    attempts = _attempts(spark, version_path(home, version), marker)
    return attempts[0] if attempts else None


def new_attempt(spark: SparkSession, home: str, version: int | None = None,
                marker: str = "_SUCCESS") -> tuple[int, str]:
    """``(version, folder)`` for a new write attempt; without a number, the
    version after the newest one committed under ``marker``."""
    if version is None:
        versions = committed_versions(spark, home, marker)
        version = (versions[-1] if versions else 0) + 1
    return version, f"{version_path(home, version)}/a-{uuid.uuid4().hex[:12]}"


def write_changes(df: DataFrame, home: str, version: int | None = None, keys: list[str] | None = None) -> None:
    """Commit the new and changed rows of a table as version ``version`` (default: the next one).

    With ``keys``, the columns that tell rows apart, old versions are merged when there are many.
    """
    spark = df.sparkSession
    version, path = new_attempt(spark, home, version)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    df.withColumn("version", F.lit(version).cast("bigint")).write.mode("errorifexists").parquet(path)
    if keys:
        merge_changes(spark, home, {"": (keys, schema)})


def change_paths(spark: SparkSession, home: str, marker: str = "_SUCCESS") -> list[str]:
    """The folders that the current state is made of, oldest first: the last merged one and all later changes."""
    paths = []
    for version in reversed(committed_versions(spark, home, marker)):
        merged = _attempts(spark, version_path(home, version), marker, "m-")
        if merged:
            return [merged[0], *reversed(paths)]
        paths.append(committed_path(spark, home, version, marker))
    return paths[::-1]


def merge_changes(spark: SparkSession, home: str, tables: dict[str, tuple[list[str], str]], marker: str = "_SUCCESS",
                  meta: DataFrame | None = None) -> None:
    """Write the newest row of every key as a whole, where more than ``MERGE_AFTER`` folders hold them.

    ``tables`` names the subfolders with their keys and schemas. ``meta`` is written last where a state has one.
    """
    paths = change_paths(spark, home, marker)
    if len(paths) <= MERGE_AFTER:
        return
    target = f"{version_path(home, committed_versions(spark, home, marker)[-1])}/m-{uuid.uuid4().hex[:12]}"
    folder = lambda path, name: f"{path}/{name}" if name else path
    for name, (keys, schema) in tables.items():
        newest_rows(spark, [folder(p, name) for p in paths], keys, schema, True).write.parquet(folder(target, name))
    if meta is not None:
        meta.coalesce(1).write.parquet(f"{target}/meta")


def newest_rows(spark: SparkSession, paths: list[str], keys: list[str], schema: str, with_version: bool = False) -> DataFrame:
    """The table that the changes under ``paths`` add up to: of every key, the row with the highest version."""
    if not paths:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(f"{schema}, version bigint").parquet(*paths)
    columns = rows.columns if with_version else rows.drop("version").columns
    values = F.struct(*[c for c in columns if c not in keys])
    return rows.groupBy(*keys).agg(F.max_by(values, "version").alias("_row")).select(*keys, "_row.*").select(*columns)


def read_changes(spark: SparkSession, home: str, keys: list[str], schema: str) -> DataFrame:
    """The current state of a table written by :func:`write_changes`."""
    return newest_rows(spark, change_paths(spark, home), keys, schema)


def write_version(df: DataFrame, home: str, version: int | None = None) -> DataFrame:
    """Commit ``df`` as version ``version`` (default: the next one) of the table at ``home``.

    Each attempt writes into its own folder and Spark's ``_SUCCESS`` marker
    commits it; a failed attempt leaves an uncommitted folder that readers
    ignore, and nothing is ever deleted or overwritten.
    """
    spark = df.sparkSession
    _, path = new_attempt(spark, home, version)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def read_all_versions(spark: SparkSession, home: str, schema: str) -> DataFrame:
    """Union of every committed version of an append-only table."""
    paths = [committed_path(spark, home, v) for v in committed_versions(spark, home)]
    if not paths:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*paths)
