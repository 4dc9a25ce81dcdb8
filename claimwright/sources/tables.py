"""Reading the claims data model with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwright.schema import TABLE_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of a data folder, typed by its declared schema when known."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def scan_claims(spark: SparkSession, path: str) -> DataFrame:
    """Read a claims table (46 input columns) stored as Parquet at ``path``."""
    return spark.read.schema(TABLE_SCHEMAS["claims"]).parquet(path)
