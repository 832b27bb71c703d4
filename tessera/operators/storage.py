"""Stored tables: a shared root folder and versioned, replace-on-write tables.

Jobs that "replace the stored copy" of a table never delete anything. Each
run writes a new version folder below the table's root and readers pick the
newest complete version, so a reader never sees a half-written table and a
failed run leaves the previous version current. Old versions are left for the
operator's retention policy.
"""

from __future__ import annotations

import re
import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

VERSION_PREFIX = "version="


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for stored tables and checkpoints.

    It is the ``spark.checkpoint.dir`` setting of the session (or the folder
    already given to ``SparkContext.setCheckpointDir``). Only a session that
    runs on one machine may do without; it gets a temporary folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tessera-"))
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; stored tables need a shared folder")
    return root.rstrip("/")


def table_root(spark: SparkSession, name: str) -> str:
    """Root folder of stored table ``name`` in the shared folder."""
    return f"{shared_root(spark)}/tables/{name}"


def new_version() -> str:
    """A version name that sorts after every version made before it."""
    return f"{VERSION_PREFIX}{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def complete_versions(spark: SparkSession, root: str) -> list[str]:
    """Complete version folders of a stored table, oldest first."""
    fs, jroot = _fs(spark, root)
    if not fs.exists(jroot):
        return []
    names = []
    for status in fs.listStatus(jroot):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(VERSION_PREFIX):
            if fs.exists(status.getPath().suffix("/_SUCCESS")):
                names.append(name)
    return sorted(names)


def replace_table(df: DataFrame, root: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as the new current version of the table at ``root``; return it read back.

    ``partition_by`` names columns to lay the table out by (such as a year or
    month), so later filters on them skip whole folders. The result keeps
    ``df``'s column order and types.
    """
    path = f"{root.rstrip('/')}/{new_version()}"
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


def read_current(spark: SparkSession, root: str) -> DataFrame:
    """Read the newest complete version of the table at ``root``."""
    versions = complete_versions(spark, root)
    if not versions:
        raise FileNotFoundError(f"no complete version of a table under {root}")
    return spark.read.parquet(f"{root.rstrip('/')}/{versions[-1]}")
