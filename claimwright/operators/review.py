"""Adjusters' decisions: validation, agreement with the AI, and the final decision.

Decisions arrive as form submissions.  Each is validated against the claims,
compared with the claim's current recommended action and, when valid, competes
to be the claim's final decision: the greatest ``submitted_at``, ties to the
greater ``decision_id``, whatever order the rows arrive in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.functions.ranking import has_descent
from claimwright.functions.text import decision_words, is_blank, strip_ws
from claimwright.operators.scores import current_scores, left_join_on_claim

UNKNOWN_CLAIM = "unknown_claim"
INVALID_DECISION = "invalid_decision"
BLANK_ADJUSTER = "blank_adjuster"
BLANK_REMARKS = "blank_remarks"


def with_trimmed_ids(decisions: DataFrame) -> DataFrame:
    """Submissions with white space around claim and adjuster ids removed."""
    return decisions.withColumn("claim_id", strip_ws(F.col("claim_id"))).withColumn("adjuster_id", strip_ws(F.col("adjuster_id")))


def form_issue() -> Column:
    """What is wrong with a submission by itself, whatever is known of its claim; NULL if nothing is."""
    return (
        F.when(~F.coalesce(F.col("decision").isin(*R.DECISIONS), F.lit(False)), F.lit(INVALID_DECISION))
        .when(is_blank(F.col("adjuster_id")), F.lit(BLANK_ADJUSTER))
        .when(is_blank(F.col("remarks")), F.lit(BLANK_REMARKS))
    )


def agrees(action: Column, decision: Column) -> Column:
    """Whether ``decision`` is part of the recommended ``action``, both lower-cased with '_' as a space."""
    return F.contains(decision_words(F.coalesce(action, F.lit(""))), decision_words(decision))


def overrode(agrees_with_ai: Column, requested: Column) -> Column:
    return F.when(~agrees_with_ai & F.coalesce(requested, F.lit(False)), F.lit("Yes")).otherwise(F.lit("No"))


def _decided_ids(trimmed: DataFrame) -> DataFrame:
    return trimmed.select("claim_id").where(F.col("claim_id").isNotNull()).distinct()


def current_actions(score_log: DataFrame) -> DataFrame:
    """Per scored claim: its current recommended action and tier."""
    return current_scores(
        score_log, ["batch_id", "ai_processed_at", "ai_recommended_action", "ai_triage_category"]
    ).select("claim_id", "ai_recommended_action", "ai_triage_category")


def validate_decisions(decisions: DataFrame, claims: DataFrame) -> DataFrame:
    """All submissions with trimmed ids and their first reject reason (or NULL).

    Only claim ids that some submission names are looked up: the claims' id
    column is semi-joined with the decided ids (broadcast by adaptive execution
    when they turn out small), so the ids of all other claims are never
    shuffled.
    """
    trimmed = with_trimmed_ids(decisions)
    ids = claims.select("claim_id").join(_decided_ids(trimmed), "claim_id", "left_semi").distinct()
    joined = left_join_on_claim(trimmed, ids.withColumn("_known", F.lit(True)))
    reason = F.when(F.col("_known").isNull(), F.lit(UNKNOWN_CLAIM)).otherwise(form_issue())
    return joined.withColumn("reject_reason", reason).drop("_known")


def with_agreement(validated: DataFrame, score_log: DataFrame) -> DataFrame:
    """Add the claim's current tier and action, agreement and override outcome.

    A decision agrees with the AI when, lower-cased with '_' read as a space, it
    is a substring of the current recommended action read the same way (an
    unscored claim's action counts as '').  Against the standard action
    templates only an escalation on a High claim agrees: 'approve' is not part
    of 'approval', and the Critical template says 'Flag for', not 'Refer to'.
    The override is recorded as 'Yes' only when the decision disagrees and an
    override was requested; its reason is kept only then.
    """
    # Only decided claims need their current score.
    current = current_actions(score_log.join(_decided_ids(validated), "claim_id", "left_semi"))
    joined = left_join_on_claim(validated, current)
    valid = F.col("reject_reason").isNull()
    out = joined.withColumn("agrees_with_ai", F.when(valid, agrees(F.col("ai_recommended_action"), F.col("decision")))).withColumn(
        "overrode_ai", F.when(valid, overrode(F.col("agrees_with_ai"), F.col("override_requested")))
    )
    return out.withColumn(
        "resolved_override_reason",
        F.when(F.col("overrode_ai") == "Yes", F.coalesce(F.col("override_reason"), F.lit("")))
        .when(valid, F.lit("")),
    )


def reviewed_decisions(decisions: DataFrame, claims: DataFrame, score_log: DataFrame) -> DataFrame:
    """Every submission, validated and compared with the AI (one row each)."""
    return with_agreement(validate_decisions(decisions, claims), score_log)


def decision_agreement(reviewed: DataFrame) -> DataFrame:
    return reviewed.where(F.col("reject_reason").isNull()).select(
        "decision_id", "claim_id", "decision", "agrees_with_ai", "overrode_ai",
        F.col("resolved_override_reason").alias("override_reason"),
    )


APPLIED_COLUMNS = [
    "claim_id", "adjuster_id", "adjuster_final_decision", "adjuster_remarks", "adjuster_overrode_ai",
    "adjuster_override_reason", "adjuster_reviewed_at", "decision_id",
]


def final_decision_payload(valid: DataFrame) -> DataFrame:
    """Project valid reviewed decisions onto the adjuster columns of a claim."""
    return valid.select(
        "claim_id",
        "submitted_at",
        "decision_id",
        F.struct(
            F.col("adjuster_id").alias("adjuster_id"),
            F.col("decision").alias("adjuster_final_decision"),
            F.col("remarks").alias("adjuster_remarks"),
            F.col("overrode_ai").alias("adjuster_overrode_ai"),
            F.col("resolved_override_reason").alias("adjuster_override_reason"),
            F.col("submitted_at").alias("adjuster_reviewed_at"),
            F.col("decision_id").alias("decision_id"),
        ).alias("_d"),
    )


def apply_adjuster_decisions(reviewed: DataFrame) -> DataFrame:
    """One row per decided claim: the winning valid decision's adjuster columns."""
    payload = final_decision_payload(reviewed.where(F.col("reject_reason").isNull()))
    won = payload.groupBy("claim_id").agg(F.max_by("_d", F.struct("submitted_at", "decision_id")).alias("_d"))
    return won.select("claim_id", *[F.col(f"_d.{c}").alias(c) for c in APPLIED_COLUMNS[1:]])


def override_audit(reviewed: DataFrame) -> DataFrame:
    """Valid decisions that disagree with the AI, with the override they record."""
    rows = reviewed.where(F.col("reject_reason").isNull() & ~F.col("agrees_with_ai"))
    return rows.select(
        "decision_id", "claim_id", "adjuster_id", "decision", "ai_recommended_action", "overrode_ai",
        F.col("resolved_override_reason").alias("override_reason"),
        ((F.col("overrode_ai") == "Yes") & (strip_ws(F.col("resolved_override_reason")) == "")).alias(
            "reason_missing"
        ),
    )


def decision_revisions(reviewed: DataFrame) -> DataFrame:
    """Claims decided more than once: first and final decision, change, order.

    ``out_of_order`` holds when a later submission (larger id) carries a
    strictly earlier time (:func:`has_descent`).  First and final decisions
    are grouped ``min_by`` / ``max_by`` picks, so no claim's decisions are ever
    gathered in one task.
    """
    valid = reviewed.where(F.col("reject_reason").isNull())
    order = F.struct("submitted_at", "decision_id")
    agg = valid.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.min_by("decision", order).alias("first_decision"),
        F.max_by("decision", order).alias("final_decision"),
    ).where(F.col("decisions") >= 2)
    back = has_descent(valid, "claim_id", "decision_id", "submitted_at")
    return agg.join(back, "claim_id").select(
        "claim_id", F.col("decisions").cast("bigint"), "first_decision", "final_decision",
        (F.col("first_decision") != F.col("final_decision")).alias("changed"),
        F.col("descends").alias("out_of_order"),
    )


def adjuster_agreement_by_tier(reviewed: DataFrame) -> DataFrame:
    """Valid decisions per current AI tier and decision: agreement and overrides."""
    valid = reviewed.where(F.col("reject_reason").isNull())
    return valid.groupBy("ai_triage_category", "decision").agg(
        F.count(F.lit(1)).alias("decisions"),
        F.count_if(F.col("agrees_with_ai")).alias("agreeing"),
        F.count_if(F.col("overrode_ai") == "Yes").alias("overrides"),
        F.count_distinct("claim_id").alias("claims"),
    ).select(
        "ai_triage_category", "decision", *[F.col(c).cast("bigint") for c in ["decisions", "agreeing", "overrides", "claims"]]
    )


def adjuster_workload(reviewed: DataFrame) -> DataFrame:
    """Submissions per adjuster and day: valid ones, distinct claims, overrides."""
    rows = reviewed.where(F.col("adjuster_id").isNotNull() & (F.col("adjuster_id") != ""))
    valid = F.col("reject_reason").isNull()
    return rows.groupBy("adjuster_id", F.to_date("submitted_at").alias("day")).agg(
        F.count(F.lit(1)).alias("submissions"),
        F.count_if(valid).alias("valid"),
        F.count_distinct("claim_id").alias("claims"),
        F.count_if(valid & (F.col("overrode_ai") == "Yes")).alias("overrides"),
    ).select("adjuster_id", "day", *[F.col(c).cast("bigint") for c in ["submissions", "valid", "claims", "overrides"]])


def review_turnaround(applied: DataFrame, score_log: DataFrame) -> DataFrame:
    """Hours from the current score to the applied decision, per current tier."""
    decided_log = score_log.join(applied.select("claim_id"), "claim_id", "left_semi")
    current = current_scores(decided_log, ["batch_id", "ai_processed_at", "ai_triage_category"])
    both = applied.select("claim_id", "adjuster_reviewed_at").join(current, "claim_id")
    hours = F.expr("timestampdiff(MICROSECOND, ai_processed_at, adjuster_reviewed_at)") / F.lit(3_600_000_000)
    return both.withColumn("_h", hours).groupBy("ai_triage_category").agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.avg("_h").alias("avg_hours"),
        F.max("_h").alias("max_hours"),
        F.count_if(F.col("_h") < 0).cast("bigint").alias("reviewed_before_scoring"),
    )
