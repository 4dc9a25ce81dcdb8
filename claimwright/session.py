"""Session settings and code shipping for claimwright jobs."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import SparkSession

# Settings the jobs are designed around: adaptive execution re-plans joins and
# splits skewed partitions at run time, timestamps are UTC wall-clock, and
# streaming state (what counts so far for each claim) lives in RocksDB, off the
# JVM heap, so it can outgrow memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}

_SHIPPED: set[str] = set()

# Set to "false" where the package is already installed on every executor.
SHIP_SETTING = "spark.claimwright.shipPackage"


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime SQL settings to a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by Python workers (once per Spark context).

    Python UDFs that reference package code are unpickled on the executors, so
    the package is zipped on the driver and distributed with ``addPyFile``,
    the programmatic form of ``--py-files``.  Where the package is installed
    on the executors already, set ``spark.claimwright.shipPackage`` to false.
    """
    sc = spark.sparkContext
    key = sc.applicationId
    if key in _SHIPPED or spark.conf.get(SHIP_SETTING, "true").lower() == "false":
        return
    root = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(root)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for dirpath, _, files in os.walk(root):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(dirpath, name)
                    zf.write(full, os.path.relpath(full, parent))
    handle, path = tempfile.mkstemp(prefix="claimwright-", suffix=".zip")
    with os.fdopen(handle, "wb") as out:
        out.write(buf.getvalue())
    sc.addPyFile(path)
    _SHIPPED.add(key)
