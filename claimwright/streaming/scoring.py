"""Scoring newly landed claim lines as a stream.

Each micro-batch converts landed lines, quarantines the failing ones and scores
the accepted ones from each claim's first recorded reply, joined from a static
attempt table.  Lines without a usable reply are written unscored; to have
claims wait for their reply instead, see :mod:`claimwright.streaming.progress`.
Each micro-batch writes both outputs (scored lines and quarantine) into one
committed folder, and the query resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.functions import scoring as S
from claimwright.functions.conversion import converted_columns
from claimwright.schema import CLAIM_INPUT_COLUMNS, UPLOAD_SCHEMA
from claimwright.streaming import common as C


def converted_stream(lines: DataFrame) -> DataFrame:
    values, reason = converted_columns()
    return lines.select(
        "upload_file", "line_number", "landed_at", F.col("claim_id").alias("raw_claim_id"),
        reason.alias("reason"), *[values[c].alias(c) for c in CLAIM_INPUT_COLUMNS],
    )


def score_lines(converted: DataFrame, attempts: DataFrame) -> DataFrame:
    """Score accepted lines with a claim id; ``attempts`` has one row per claim."""
    accepted = converted.where(F.col("reason").isNull() & F.col("claim_id").isNotNull())
    reply = attempts.select("claim_id", "reject_reason", "narrative_inconsistent").withColumn("_has", F.lit(True))
    if not converted.isStreaming:
        # Per micro-batch, only the batch's claims are looked up in the attempt
        # table; adaptive execution broadcasts the batch's ids when small.
        reply = reply.join(accepted.select("claim_id").distinct(), "claim_id", "left_semi")
    joined = accepted.join(reply, "claim_id", "left")
    usable = F.coalesce(F.col("_has"), F.lit(False)) & F.col("reject_reason").isNull()
    flagged = S.with_rule_flags(joined).withColumn("r6", F.coalesce(F.col("narrative_inconsistent"), F.lit(False)))
    scored = flagged.withColumn("_score", S.final_score("r6")).withColumn(
        "_tier", S.triage_tier(F.col("_score"), F.col("total_claim_amount_usd"))
    ).withColumn("scored", usable)
    return scored.select(
        "upload_file", "line_number", "claim_id", "scored",
        F.when(F.col("scored"), F.col("_score").cast("double")).alias("ai_fraud_score"),
        F.when(F.col("scored"), F.col("_tier")).alias("ai_triage_category"),
        F.when(F.col("scored"), S.routed_status(F.col("_tier"))).alias("processing_status"),
    )


def quarantine(converted: DataFrame) -> DataFrame:
    return converted.where(F.col("reason").isNotNull()).select(
        "upload_file", "line_number", "landed_at", "raw_claim_id", "reason"
    )


SCORED_SCHEMA = ("upload_file string, line_number int, claim_id string, scored boolean, ai_fraud_score double, "
                 "ai_triage_category string, processing_status string")
QUARANTINE_SCHEMA = "upload_file string, line_number int, landed_at timestamp_ntz, raw_claim_id string, reason string"


def run_scoring_stream(spark: SparkSession, source: str, attempts: DataFrame, out_dir: str,
                       checkpoint: str, file_glob: str | None = None,
                       max_files_per_trigger: int | None = None, available_now: bool = True):
    """One streaming query: each micro-batch writes its scored lines and quarantine."""
    converted = converted_stream(C.read_stream(spark, source, UPLOAD_SCHEMA, file_glob, max_files_per_trigger))
    outputs = {"scored": lambda b: score_lines(b, attempts), "quarantine": quarantine}
    return C.run_to_directories(converted, out_dir, checkpoint, outputs=outputs, available_now=available_now)


def scored_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return C.distinct_lines(C.read_batch_directories(spark, out_dir, SCORED_SCHEMA, "scored"))


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return C.distinct_lines(C.read_batch_directories(spark, out_dir, QUARANTINE_SCHEMA, "quarantine"))
