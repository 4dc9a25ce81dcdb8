"""Writing results as new table versions.

Inputs are never overwritten: each write goes to a fresh directory under the
work root, and a named table is re-pointed at the newest version, so readers of
an older version keep working and a failed write leaves the previous one intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwright.sources import storage


def write_version(df: DataFrame, job: str) -> str:
    """Write ``df`` as a new committed version for ``job``; return its directory."""
    spark = df.sparkSession
    run = storage.new_run_dir(spark, job)
    storage.write_parquet(df, f"{run}/data")
    storage.commit(spark, run)
    return run


def read_version(spark: SparkSession, run: str) -> DataFrame:
    return spark.read.parquet(f"{run}/data")


def save_table(df: DataFrame, name: str) -> DataFrame:
    """Save ``df`` as the named table, replacing any previous version of it.

    The data goes to a new directory and the catalog entry is re-created as an
    external table over it; dropping an external table removes only its
    metadata, so no earlier data is deleted.
    """
    spark = df.sparkSession
    run = write_version(df, f"tables/{name}")
    spark.sql(f"DROP TABLE IF EXISTS `{name}`")
    spark.catalog.createTable(name, path=f"{run}/data", source="parquet")
    return spark.table(name)
