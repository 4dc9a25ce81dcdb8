"""Streaming queries, each a function of (spark, data_dir).

The landing table itself is the stream source, stored as a file or a folder, so
every file that lands there later is picked up by the
next run from the same checkpoint.  Each call runs the stream to the end of
the available data under a fresh run folder and returns the final result read
from the committed sink.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimwright.operators import inference as I
from claimwright.sources import storage
from claimwright.sources.tables import read_table, table_path
from claimwright.streaming import decisions as SD
from claimwright.streaming import intake as SI
from claimwright.streaming import progress as SP
from claimwright.streaming import scoring as SS


def stream_source(data_dir: str, table: str) -> str:
    """A path that a stream can watch, whether the table is one file or a folder of files.

    A stream source must be a folder or a pattern; this pattern matches the table only.
    """
    return f"{table_path(data_dir, table)[:-1]}[t]"


def intake_daily_counts_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or storage.new_run_dir(spark, "intake_stream")
    SI.run_intake_stream(spark, stream_source(data_dir, "claim_uploads"), f"{run}/log", f"{run}/checkpoint")
    return SI.daily_counts(spark.read.parquet(f"{run}/log"))


def score_claims_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or storage.new_run_dir(spark, "score_stream")
    # Parsed once per start, so replies recorded since the last one count; every micro-batch joins the stored attempts.
    attempts = I.first_replies(read_table(spark, data_dir, "model_replies"))
    attempts_dir = storage.new_run_dir(spark, "first_attempts")
    storage.write_parquet(attempts, attempts_dir)
    SS.run_scoring_stream(spark, stream_source(data_dir, "claim_uploads"), spark.read.parquet(attempts_dir), f"{run}/out",
                          f"{run}/checkpoint")
    return SS.scored_lines(spark, f"{run}/out")


def stream_adjuster_decisions(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    run = run_dir or storage.new_run_dir(spark, "decision_stream")
    SD.run_decision_stream(spark, stream_source(data_dir, "adjuster_decisions"), f"{run}/winners", f"{run}/checkpoint")
    return SD.applied_decisions(spark, f"{run}/winners", read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "score_log"))


def stream_claims_to_decision(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Landed claims with score and decision, from three streams that may run ahead of each other."""
    run = run_dir or storage.new_run_dir(spark, "claim_progress")
    sources = [stream_source(data_dir, table) for table in ("claim_uploads", "model_replies", "adjuster_decisions")]
    SP.run_progress_stream(spark, *sources, run)
    return SP.claim_outcomes(SP.read_progress(spark, run))
