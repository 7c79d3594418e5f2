"""A table stored as numbered, immutable versions under one root folder.

Parquet has no merge, so each change to a table is published as a complete
new version folder ``<root>/version=<n>.<attempt>``; readers take the newest
version that finished (its ``_SUCCESS`` marker is present).  Nothing is ever
overwritten or deleted: a job never touches the version it reads, a failed
attempt leaves an unfinished folder that readers skip, and repeating version
``n`` from the same input adds an identical attempt, so reruns are
idempotent.  Folder listing goes through Hadoop's FileSystem API, so the root
may be on any file system the cluster mounts.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_VERSION = re.compile(r"^version=(\d+)\.([0-9a-f]+)$")


def _fs_and_path(spark: SparkSession, root: str):
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return jvm, fs, path


def versions(spark: SparkSession, root: str) -> dict[int, str]:
    """Finished versions under ``root``: number to folder (first finished attempt)."""
    jvm, fs, path = _fs_and_path(spark, root)
    if not fs.exists(path):
        return {}
    found: dict[int, str] = {}
    for status in sorted(fs.listStatus(path), key=lambda s: s.getPath().getName()):
        m = _VERSION.match(status.getPath().getName())
        if not (m and status.isDirectory()):
            continue
        if not fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            continue
        found.setdefault(int(m.group(1)), status.getPath().toString())
    return found


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> tuple[int, str] | None:
    """Newest finished (version, folder), optionally only among versions below ``before``."""
    found = {v: p for v, p in versions(spark, root).items() if before is None or v < before}
    if not found:
        return None
    v = max(found)
    return v, found[v]


def read_latest(spark: SparkSession, root: str, schema: StructType | None = None,
                before: int | None = None) -> DataFrame | None:
    """The newest finished version as a DataFrame, or None when there is none."""
    found = latest_version(spark, root, before)
    if found is None:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(found[1])


def publish(df: DataFrame, root: str, version: int) -> str:
    """Write ``df`` as a new attempt of version ``version`` and return its folder."""
    target = f"{root.rstrip('/')}/version={version:012d}.{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(target)
    return target


def finish(spark: SparkSession, folder: str) -> None:
    """Mark a version made of several tables as finished."""
    jvm, fs, path = _fs_and_path(spark, folder)
    fs.create(jvm.org.apache.hadoop.fs.Path(path, "_SUCCESS")).close()


def read_all(spark: SparkSession, root: str, schema: StructType | None = None,
             before: int | None = None) -> DataFrame | None:
    """Every finished version under ``root`` as one table (an append-only log).

    Each version counts once however many attempts finished, so a repeated
    micro-batch never doubles its rows.
    """
    found = [p for v, p in sorted(versions(spark, root).items()) if before is None or v < before]
    if not found:
        return None
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(*found)
