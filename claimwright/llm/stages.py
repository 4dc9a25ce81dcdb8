"""Helpers shared by the text operators: small tables and code shipping."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.session import ship_package


def small_or_shuffled(ids: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A stored frame of one number per row, broadcast in joins if it is counted to be small enough."""
    return F.broadcast(ids) if ids.count() <= most else ids


def small_table(spark: SparkSession, rows: list[dict], schema: str) -> DataFrame:
    """A frame of a few thousand rows at most, carried in the plan as one JSON literal."""
    values = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")
    return spark.range(1).select(F.inline(values))


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus, with its code ready on the executors for Arrow functions."""
    ship_package(spark)
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")
