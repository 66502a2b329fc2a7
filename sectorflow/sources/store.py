"""Keyed Parquet tables written by the jobs.

Two ways of writing, matching how the stored tables are maintained:

* :func:`keyed_append` adds rows to a table keyed by some columns.  Stored
  rows are never changed: a key that is already stored is either an error,
  raised before anything is written, or skipped.  Rows are written grouped by
  a column (the sector), so a write that dies halfway leaves whole groups
  present or absent and a rerun with ``on_conflict="skip"`` completes it.
* :func:`replace_table` swaps in a whole new version.  Data goes to a fresh
  folder under ``_versions``, which readers of the table's own folder ignore,
  and only then is an empty commit marker created; readers take the newest
  committed version, so they see the old rows or the new rows, never a mix.

File-system calls go through Hadoop's FileSystem API, so paths may be local,
HDFS or object stores.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from sectorflow.functions.columns import clean_code

COMMITS = "_commits"
VERSIONS = "_versions"


class KeyConflict(RuntimeError):
    """Rows to append carry keys that the table already holds."""


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath))


def is_folder(spark: SparkSession, path: str) -> bool:
    fs, jpath, _ = _fs(spark, path)
    return bool(fs.exists(jpath)) and bool(fs.getFileStatus(jpath).isDirectory())


def current_location(spark: SparkSession, path: str) -> str | None:
    """Folder holding the rows of table ``path``: its newest committed version,
    the folder itself for a plain Parquet table, or None if there is no table.

    A version without a commit marker, left by a stopped replacement, doesn't count."""
    fs, jpath, jvm = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    commits = jvm.org.apache.hadoop.fs.Path(jpath, COMMITS)
    if fs.exists(commits):
        names = sorted(str(s.getPath().getName()) for s in fs.listStatus(commits))
        if names:
            return f"{path.rstrip('/')}/{VERSIONS}/{names[-1]}"
    if fs.getFileStatus(jpath).isDirectory():
        names = [str(s.getPath().getName()) for s in fs.listStatus(jpath)]
        if VERSIONS in names and all(n.startswith(("_", ".")) for n in names):
            return None
    return path


def read_table(spark: SparkSession, path: str) -> DataFrame | None:
    """The current rows of a stored table, or None if it does not exist yet."""
    location = current_location(spark, path)
    if location is None:
        return None
    return spark.read.parquet(location)


def _align(df: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Cast ``df`` to the stored table's column types so appended files agree."""
    if existing is None:
        return df
    types = {f.name: f.dataType for f in existing.schema.fields}
    return df.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c)
                       for c in existing.columns])


def _comparable(df: DataFrame, column: str) -> Column:
    """A key column in the form in which keys are compared: codes trimmed and upper-cased."""
    return clean_code(df[column]) if df.schema[column].dataType == StringType() else df[column]


def _matching(rows: DataFrame, stored: DataFrame, keys: list[str], how: str) -> DataFrame:
    """Rows whose keys are (left_semi) or aren't (left_anti) among the stored ones, by comparable form."""
    held = stored.select(*[_comparable(stored, k).alias(f"stored_{k}") for k in keys]).distinct()
    same = [_comparable(rows, k) == held[f"stored_{k}"] for k in keys]
    return rows.join(held, same, how)


def _append(rows: DataFrame, path: str, group_by: str | None) -> int:
    n = rows.count()
    if n == 0:
        return 0
    target = current_location(rows.sparkSession, path) or path
    writer = rows.repartition(group_by).write.option("maxRecordsPerFile", 0) if group_by else rows.write
    writer.mode("append").parquet(target)
    return n


def append_new_groups(df: DataFrame, path: str, group: str) -> int:
    """Append the rows of those groups (values of ``group``) that the table at ``path`` doesn't hold yet.

    A group's rows all go to one file, and a file appears whole or not at all.  So a stopped run leaves no group
    partly stored, and the next run adds the groups that are still missing.  Returns the number of rows written.
    """
    existing = read_table(df.sparkSession, path)
    rows = _align(df, existing)
    if existing is not None:
        rows = _matching(rows, existing, [group], "left_anti")
    return _append(rows.checkpoint(eager=True), path, group)


def keyed_append(df: DataFrame, path: str, keys: list[str], on_conflict: str = "error",
                 group_by: str | None = None) -> int:
    """Append ``df`` to the keyed table at ``path``; return the number of rows written.

    ``on_conflict="error"`` raises :class:`KeyConflict` before writing if any
    key is already stored; ``"skip"`` leaves stored keys as they are and writes
    the rest.  Codes compare trimmed and upper-cased.  ``df`` is checkpointed first so it is computed once even though
    it is both checked and written.
    """
    if on_conflict not in ("error", "skip"):
        raise ValueError("on_conflict must be 'error' or 'skip'")
    spark = df.sparkSession
    existing = read_table(spark, path)
    rows = _align(df, existing).checkpoint(eager=True)
    if existing is not None:
        if on_conflict == "error":
            clash = _matching(rows, existing, keys, "left_semi")
            if not clash.isEmpty():
                sample = [tuple(r) for r in clash.select(*keys).limit(5).collect()]
                raise KeyConflict(f"{path}: keys already stored, e.g. {sample}")
        else:
            rows = _matching(rows, existing, keys, "left_anti")
    return _append(rows, path, group_by)


def replace_table(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new version of the table at ``path`` and commit it.

    Returns the folder of the new version.  Earlier versions stay on disk for
    readers that already opened them.
    """
    spark = df.sparkSession
    version = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    folder = f"{path.rstrip('/')}/{VERSIONS}/{version}"
    df.write.mode("error").parquet(folder)
    fs, jpath, jvm = _fs(spark, path)
    marker = jvm.org.apache.hadoop.fs.Path(jvm.org.apache.hadoop.fs.Path(jpath, COMMITS), version)
    fs.create(marker, False).close()
    return folder
