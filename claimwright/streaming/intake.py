"""Streaming intake monitor: landed lines per day, accepted and rejected.

The stream converts each landed line and appends a record of it to an intake log
(Spark's file sink, exactly once).  Daily counts are an aggregation over that
log, in which a line that landed again counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions.conversion import converted_columns
from claimwright.schema import UPLOAD_SCHEMA
from claimwright.streaming import common as C


def intake_log(lines: DataFrame) -> DataFrame:
    """One record per landed line: day, outcome and converted amount."""
    values, reason = converted_columns()
    return lines.select(
        "upload_file", "line_number", "landed_at",
        C.landing_day().alias("landing_day"),
        reason.isNull().alias("accepted"),
        reason.alias("reason"),
        values["total_claim_amount_usd"].alias("total_claim_amount_usd"),
    )


def run_intake_stream(spark: SparkSession, source: str, log_dir: str, checkpoint: str,
                      file_glob: str | None = None, max_files_per_trigger: int | None = None,
                      available_now: bool = True):
    lines = C.read_stream(spark, source, UPLOAD_SCHEMA, file_glob, max_files_per_trigger)
    return C.run_to_file_sink(intake_log(lines), log_dir, checkpoint, available_now=available_now)


def daily_counts(log: DataFrame) -> DataFrame:
    """Distinct landed lines, accepted, rejected and accepted amount per landing day."""
    return C.distinct_lines(log).groupBy("landing_day").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        F.count_if(F.col("accepted")).cast("bigint").alias("accepted"),
        F.count_if(~F.col("accepted")).cast("bigint").alias("rejected"),
        F.sum(F.when(F.col("accepted"), F.col("total_claim_amount_usd"))).alias("accepted_amount_usd"),
    )
