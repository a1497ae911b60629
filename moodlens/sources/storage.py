"""Versioned result tables on shared storage.

A table is a folder of versions, ``<table>/v=<version>/``. Writing a table adds a new
version and never deletes older ones; the write becomes visible once Spark's committer has
written ``_SUCCESS``, so readers always see a whole version (the replace is atomic).
Readers take the newest complete version. Retention of old versions is left to the
operator of the storage.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from moodlens.session import fresh_work_path, work_path


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath, jvm


def complete_versions(spark: SparkSession, table_path: str) -> list[str]:
    """Names of the complete versions of a table, oldest first."""
    fs, jpath, jvm = _fs_and_path(spark, table_path)
    if not fs.exists(jpath):
        return []
    names = []
    for status in fs.listStatus(jpath):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v="):
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                names.append(name)
    return sorted(names)


def new_version() -> str:
    """A folder name that sorts after those of earlier versions."""
    return f"v={time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def mark_complete(spark: SparkSession, version_path: str) -> None:
    """Make a version that was not written by a DataFrame writer visible to readers."""
    fs, jpath, jvm = _fs_and_path(spark, version_path)
    fs.create(jvm.org.apache.hadoop.fs.Path(jpath, "_SUCCESS")).close()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller has made in this run."""
    fs, jpath, _ = _fs_and_path(spark, path)
    fs.delete(jpath, True)


def write_version(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> str:
    """Write ``df`` as a new version of the table and return the version's path."""
    target = f"{table_path.rstrip('/')}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return target


def read_latest(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The newest complete version of a table, or None if it has none."""
    versions = complete_versions(spark, table_path)
    if not versions:
        return None
    return spark.read.parquet(f"{table_path.rstrip('/')}/{versions[-1]}")


def replace_table(df: DataFrame, table_path: str, partition_by: list[str] | None = None) -> DataFrame:
    """Make ``df`` the table's current content and return it as read back from storage."""
    target = write_version(df, table_path, partition_by)
    return df.sparkSession.read.parquet(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on the shared checkpoint storage and read it back.

    The rows are then fixed, are computed once, and outlive lost executors.
    """
    path = fresh_work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def files_key(spark: SparkSession, *paths: str) -> str:
    """Changes whenever a file below ``paths`` is added, removed or rewritten."""
    found = []
    for path in paths:
        fs, jpath, _ = _fs_and_path(spark, path)
        files = fs.listFiles(jpath, True)
        while files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()} {file.getLen()} {file.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()[:16]


def stored_once(spark: SparkSession, name: str, source: str, build: Callable[[], DataFrame]) -> DataFrame:
    """The table that ``build`` makes from the files of ``source``: written the first time, then read."""
    table = work_path(spark, "stores", name, files_key(spark, source))
    found = read_latest(spark, table)
    return found if found is not None else replace_table(build(), table)


def append_rows(df: DataFrame, table_path: str) -> None:
    """Append rows to a plain Parquet table (an export target, not a versioned one)."""
    df.write.mode("append").parquet(table_path)


def read_results(spark: SparkSession, source: str, table: str | None = None,
                 properties: dict | None = None) -> DataFrame | None:
    """A result table for the report queries: the newest version below a storage path, or,
    for a ``jdbc:`` URL, the named relational table."""
    if source.startswith("jdbc:"):
        from moodlens.sources.jdbc import read_jdbc
        return read_jdbc(spark, source, table, properties)
    return read_latest(spark, source if table is None else f"{source.rstrip('/')}/{table}")
