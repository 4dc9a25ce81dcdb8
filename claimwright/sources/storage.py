"""Committed outputs on a shared file system.

Every job writes to a directory of its own and is visible once its commit
marker exists, so a reader never sees half a batch and a failure leaves earlier
commits intact.  Paths go through the Hadoop file system of the session, so the
same code works on local disk, HDFS or an object store.
"""

from __future__ import annotations

import tempfile
import time
import uuid

from pyspark.sql import DataFrame, SparkSession

COMMIT_MARKER = "_COMMITTED"


def _jvm_path(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _jvm_path(spark, path)
    return bool(fs.exists(p))


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, p = _jvm_path(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def touch(spark: SparkSession, path: str, text: str = "") -> None:
    """Create a small ASCII file (a marker or a JSON summary)."""
    fs, p = _jvm_path(spark, path)
    out = fs.create(p, True)
    out.writeBytes(text)
    out.close()


def read_small(spark: SparkSession, path: str) -> str:
    """The text of a small ASCII file written by :func:`touch`."""
    fs, p = _jvm_path(spark, path)
    stream = fs.open(p)
    try:
        return bytes(stream.readAllBytes()).decode("ascii")
    finally:
        stream.close()


def is_committed(spark: SparkSession, directory: str) -> bool:
    return exists(spark, f"{directory}/{COMMIT_MARKER}")


def commit(spark: SparkSession, directory: str) -> None:
    """Mark a directory whose outputs are all written as committed."""
    touch(spark, f"{directory}/{COMMIT_MARKER}", str(int(time.time() * 1000)))


def committed_children(spark: SparkSession, parent: str) -> list[str]:
    """Full paths of the committed sub-directories of ``parent``, in name order."""
    return [
        f"{parent}/{name}"
        for name in list_children(spark, parent)
        if not name.startswith(("_", ".")) and is_committed(spark, f"{parent}/{name}")
    ]


def work_root(spark: SparkSession) -> str:
    """The shared folder jobs write their outputs under.

    It is the session's ``spark.checkpoint.dir``.  A local session without one
    (a laptop or a test) gets a fresh temporary folder, which is then also set
    as its checkpoint directory; a cluster session must configure it.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="claimwright-"))
    return sc.getCheckpointDir().rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh directory for one run of ``job`` under the work root."""
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return f"{work_root(spark)}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a new folder under the shared work root and read it back.

    Costly rows that several steps read are computed once, and a lost executor
    re-reads them instead of computing them again.
    """
    spark = df.sparkSession
    path = f"{new_run_dir(spark, job)}/data"
    df.write.option("compression", "zstd").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def write_parquet(df: DataFrame, path: str, folders: str | None = None) -> None:
    """Write a frame to a new directory (fails rather than overwrite).

    With ``folders``, each value of that column gets a folder of few files, so
    a filter on it opens only those.
    """
    if folders:
        df.repartition(folders).write.mode("errorifexists").partitionBy(folders).parquet(path)
    else:
        df.write.mode("errorifexists").parquet(path)
