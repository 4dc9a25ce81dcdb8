"""Applying adjusters' decisions continuously as they arrive.

Submissions stream in, and a streaming aggregation keeps, per claim, the
well-formed one with the greatest (submitted_at, decision_id).  That maximum is
order-independent, so out-of-order arrivals give the same winner.  Whether the
claim is known, and what its recommended action is, are looked up when the
decisions are read.  So a decision that arrives before its claim is held back
until the claim is there, and no lookup can be out of date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators import review
from claimwright.schema import DECISIONS_SCHEMA
from claimwright.streaming import common as C

SUBMISSION = "submitted_at", "decision_id", "adjuster_id", "decision", "remarks", "override_requested", "override_reason"
WINNER_SCHEMA = (
    "claim_id string, winner struct<submitted_at: timestamp_ntz, decision_id: bigint, adjuster_id: string, decision: string, "
    "remarks: string, override_requested: boolean, override_reason: string>"
)


def well_formed(decisions: DataFrame) -> DataFrame:
    """(claim_id, winner): submissions that name a claim and have nothing wrong with them."""
    rows = review.with_trimmed_ids(decisions).where(F.col("claim_id").isNotNull() & review.form_issue().isNull())
    return rows.select("claim_id", F.struct(*SUBMISSION).alias("winner"))


def winners(rows: DataFrame) -> DataFrame:
    """The winning submission so far of each claim, known or not."""
    return rows.groupBy("claim_id").agg(F.max("winner").alias("winner"))


def run_decision_stream(spark: SparkSession, source: str, out_dir: str, checkpoint: str, file_glob: str | None = None,
                        max_files_per_trigger: int | None = None, available_now: bool = True):
    stream = C.read_stream(spark, source, DECISIONS_SCHEMA, file_glob, max_files_per_trigger)
    return C.run_to_directories(winners(well_formed(stream)), out_dir, checkpoint, "update", available_now=available_now)


def applied_decisions(spark: SparkSession, out_dir: str, claims: DataFrame, score_log: DataFrame) -> DataFrame:
    """The applied decision of each known claim, from the committed micro-batches."""
    best = winners(C.read_batch_directories(spark, out_dir, WINNER_SCHEMA)).select("claim_id", "winner.*")
    return review.apply_adjuster_decisions(review.reviewed_decisions(best, claims, score_log))
