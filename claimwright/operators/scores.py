"""Committed scores: the current score per claim and claims with scores applied.

A claim's current score is its score-log row with the latest ``ai_processed_at``,
ties to the larger ``batch_id``.  It is picked with ``max_by`` in a grouped
aggregation rather than a window, so each task keeps one candidate per claim
and a claim scored many times never gathers all its rows in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.schema import AI_COLUMNS, CLAIM_INPUT_COLUMNS

_SCORE_FIELDS = [
    "batch_id",
    "ai_fraud_score",
    "ai_triage_category",
    "ai_initial_notes",
    "ai_recommended_action",
    "ai_decision_path",
    "ai_model_used",
    "ai_prompt_version",
    "ai_processed_at",
    "processing_status",
]


def current_scores(score_log: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """One row per scored claim_id: the fields of its current score-log row."""
    fields = fields or _SCORE_FIELDS
    order = F.struct("ai_processed_at", "batch_id")
    picked = score_log.groupBy("claim_id").agg(F.max_by(F.struct(*fields), order).alias("_s"))
    return picked.select("claim_id", *[F.col(f"_s.{f}").alias(f) for f in fields])


def latest_scores(score_log: DataFrame) -> DataFrame:
    """Current scoring state per claim, how often it was scored and when first."""
    fields = [
        "batch_id", "ai_fraud_score", "ai_triage_category", "processing_status",
        "ai_model_used", "ai_prompt_version", "ai_processed_at",
    ]
    picked = score_log.groupBy("claim_id").agg(
        F.max_by(F.struct(*fields), F.struct("ai_processed_at", "batch_id")).alias("_s"),
        F.count(F.lit(1)).alias("times_scored"),
        F.min("ai_processed_at").alias("first_processed_at"),
    )
    return picked.select(
        "claim_id", *[F.col(f"_s.{f}").alias(f) for f in fields], "times_scored", "first_processed_at"
    )


def left_join_on_claim(left: DataFrame, right: DataFrame, key: str = "claim_id") -> DataFrame:
    """Left join on a claim id; left rows with a NULL id never match.

    NULL ids all hash to one reducer of the sort-merge join.  That partition is
    split at run time by adaptive execution's skew-join handling, which
    divides an oversized left-side partition of a left outer join across
    tasks.  A salt column would spread them too, but hashing enough columns
    to spread NULL-id rows would defeat column pruning and predicate pushdown
    into the claims scan.
    """
    return left.join(right, key, "left")


def merge_scores(claims: DataFrame, scores: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Set the AI columns and routed status of scored claims; others untouched.

    ``scores`` has one row per claim_id with the AI columns and
    ``processing_status``.  A matched row takes every AI column from it (a NULL
    overwrites); unmatched rows keep their status and get NULL AI columns.
    ``carry`` names further columns of ``claims`` to keep.
    """
    right = scores.select(
        "claim_id", F.lit(True).alias("_matched"),
        *[F.col(c) for c in AI_COLUMNS],
        F.col("processing_status").alias("_new_status"),
    )
    joined = left_join_on_claim(claims.select(*CLAIM_INPUT_COLUMNS, *(carry or [])), right)
    status = F.when(F.col("_matched"), F.col("_new_status")).otherwise(F.col("processing_status"))
    return joined.select(
        *[status.alias(c) if c == "processing_status" else F.col(c) for c in CLAIM_INPUT_COLUMNS],
        *AI_COLUMNS, *(carry or []),
    )


def merge_score_results(claims: DataFrame, score_log: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Claims with each scored claim's current score applied (row count kept)."""
    return merge_scores(claims, current_scores(score_log), carry)
