"""Shared-storage helpers: output roots, commit markers and written intermediate tables.

Jobs write under a root folder that callers pass in, or under the session's
``spark.checkpoint.dir``, which names the cluster's shared storage. Where that setting is
absent they use the session's warehouse folder, which every executor can reach too.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``, else the warehouse folder."""
    return spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")


def new_folder(spark: SparkSession, job: str, root: str | None = None) -> str:
    """A new, unused folder for one run of ``job`` under ``root`` or the checkpoint folder."""
    base = root or checkpoint_root(spark)
    return f"{base.rstrip('/')}/scoutline-{job}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, job: str, root: str | None = None) -> DataFrame:
    """``df`` written once as Parquet to a new shared folder and read back.

    Later steps read the files, so a lost executor never sends them back to the inputs.
    The folder stays for as long as results may read it; the shared folder's own clean-up
    removes it.
    """
    spark = df.sparkSession
    folder = new_folder(spark, job, root)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def exists(spark: SparkSession, path: str) -> bool:
    p, fs = _fs_path(spark, path)
    return bool(fs.exists(p))


def committed(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the direct children of ``path``; empty when it does not exist."""
    p, fs = _fs_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (a staging folder), once nothing reads it."""
    p, fs = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def read_if_present(spark: SparkSession, path: str, schema) -> DataFrame:
    """The Parquet table at ``path``, or an empty frame with ``schema`` when nothing was written."""
    if committed(spark, path) or list_children(spark, path):
        return spark.read.schema(schema).parquet(path)
    return spark.createDataFrame([], schema)
