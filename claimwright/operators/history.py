"""What was on record about a claim at any moment, and what follows when a score is taken back.

Uploads, scores and decisions each replace the one before them, in the order of
their times.  So a claim's state at a moment is the last event of each kind up
to then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwright.functions.ranking import carried_forward, number_within
from claimwright.operators.scores import current_scores
from claimwright.sources.storage import stored

UPLOAD, SCORE, DECISION = ["upload_file", "line_number"], ["ai_fraud_score", "ai_triage_category"], ["decision_id", "adjuster_final_decision"]


def claim_state_history(claims: DataFrame, accepted: DataFrame, score_log: DataFrame, reviewed: DataFrame) -> DataFrame:
    """One row per claim and period in which its upload, score and decision didn't change.

    ``accepted`` are the accepted uploads and ``reviewed`` the validated
    decisions.  A claim of the base table starts with an open ``valid_from``,
    any other when it first landed; what was recorded before that belongs to
    its first period.  The last period has an open ``valid_to``.
    """
    base = claims.where("claim_id IS NOT NULL").select("claim_id", F.lit(True).alias("base")).distinct()
    uploads = accepted.where("claim_id IS NOT NULL").groupBy("claim_id", F.col("landed_at").alias("at")).agg(
        F.max(F.struct(*UPLOAD)).alias("upload"))
    known = base.select("claim_id").unionByName(uploads.select("claim_id")).distinct()
    scores = score_log.groupBy("claim_id", F.col("ai_processed_at").alias("at")).agg(F.max_by(F.struct(*SCORE), "batch_id").alias("score"))
    made = F.struct("decision_id", F.col("decision").alias("adjuster_final_decision"))
    decisions = reviewed.where("reject_reason IS NULL").groupBy("claim_id", F.col("submitted_at").alias("at")).agg(F.max(made).alias("decision"))
    events = base
    for kind in (uploads, scores.join(known, "claim_id", "left_semi"), decisions):
        events = events.unionByName(kind, allowMissingColumns=True)
    # One row per claim and moment.  The base row has no time and comes first.
    moments = events.groupBy("claim_id", "at").agg(*[F.max(c).alias(c) for c in ("base", "upload", "score", "decision")])
    states = carried_forward(moments, "claim_id", ["at"], ["base", "upload", "score", "decision"])
    now, before = (F.struct(*[f"{c}_{when}" for c in ("upload", "score", "decision")]) for when in ("now", "before"))
    exists = F.col("base_now").isNotNull() | F.col("upload_now").isNotNull()
    changes = states.where(exists & (F.col("at").isNull() | (now != before)))
    periods = stored(number_within(changes, "claim_id", ["at"], "period"), "periods")
    ends = periods.select("claim_id", (F.col("period") - 1).alias("period"), F.col("at").alias("valid_to"))
    return periods.join(ends, ["claim_id", "period"], "left").select(
        "claim_id", "period", F.col("at").alias("valid_from"), "valid_to",
        *[F.col(f"{kind}_now.{c}").alias(c) for kind, columns in (("upload", UPLOAD), ("score", SCORE), ("decision", DECISION)) for c in columns])


def relying_decisions(reviewed: DataFrame, score_log: DataFrame, prompt_version: str) -> DataFrame:
    """Valid decisions made while their claim's current score came from ``prompt_version``."""
    at, faulty = F.col("ai_processed_at").alias("at"), (F.col("ai_prompt_version") == prompt_version).alias("faulty")
    scores = score_log.select("claim_id", at, F.lit(0).alias("kind"), F.col("batch_id").alias("number"), faulty)
    valid = reviewed.where("reject_reason IS NULL").select(
        "claim_id", F.col("submitted_at").alias("at"), F.lit(1).alias("kind"), F.col("decision_id").alias("number"),
        "adjuster_id", "decision")
    # Only claims with a faulty score matter.  At the same moment, scores come before decisions.
    events = scores.unionByName(valid, allowMissingColumns=True).join(scores.where("faulty").select("claim_id").distinct(), "claim_id", "left_semi")
    timed = carried_forward(events, "claim_id", ["at", "kind", "number"], ["faulty"])
    return timed.where("kind = 1 AND faulty_now").select(
        "claim_id", F.col("number").alias("decision_id"), "adjuster_id", "decision", F.col("at").alias("submitted_at"))


def withdrawn_scores(score_log: DataFrame, relying: DataFrame, prompt_version: str) -> DataFrame:
    """Per claim with a score from ``prompt_version``: its current score with and without those, and decisions to review."""
    faulty = F.coalesce(F.col("ai_prompt_version") == prompt_version, F.lit(False))
    touched = score_log.where(faulty).select("claim_id").distinct()
    own = score_log.join(touched, "claim_id", "left_semi")
    old, new = (current_scores(rows, SCORE).toDF("claim_id", f"{name}_score", f"{name}_tier") for name, rows in (("old", own), ("new", own.where(~faulty))))
    to_review = relying.groupBy("claim_id").agg(F.count(F.lit(1)).alias("n"))
    return old.join(new, "claim_id", "left").join(to_review, "claim_id", "left").select(
        "claim_id", "old_score", "old_tier", "new_score", "new_tier", F.coalesce("n", F.lit(0)).cast("bigint").alias("decisions_to_review"))
