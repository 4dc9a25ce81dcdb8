"""Adjuster-decision queries, each a function of (spark, data_dir)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators import review
from claimwright.plans.current import review_columns_applied
from claimwright.operators.scores import merge_score_results
from claimwright.sources import storage
from claimwright.sources.tables import read_table


def _reviewed(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.reviewed_decisions(
        read_table(spark, data_dir, "adjuster_decisions"),
        read_table(spark, data_dir, "claims"),
        read_table(spark, data_dir, "score_log"),
    )


def validate_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    validated = review.validate_decisions(
        read_table(spark, data_dir, "adjuster_decisions"), read_table(spark, data_dir, "claims")
    )
    return validated.select("decision_id", "claim_id", "adjuster_id", "reject_reason")


def decision_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.decision_agreement(_reviewed(spark, data_dir))


def apply_adjuster_decisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the final valid decision per claim.

    Writes, as one committed run: the claims table with the six adjuster
    columns set on every row of each decided claim (row count, status and
    other columns kept), the rejected submissions with their reason, and the
    applied decisions, which are returned.
    """
    claims = read_table(spark, data_dir, "claims")
    score_log = read_table(spark, data_dir, "score_log")
    run = storage.new_run_dir(spark, "apply_adjuster_decisions")
    # Validation and agreement are computed once; every output reads them back.
    storage.write_parquet(_reviewed(spark, data_dir), f"{run}/reviewed")
    reviewed = spark.read.parquet(f"{run}/reviewed")
    storage.write_parquet(review.apply_adjuster_decisions(reviewed), f"{run}/applied")
    applied_back = spark.read.parquet(f"{run}/applied")
    storage.write_parquet(
        review_columns_applied(merge_score_results(claims, score_log), applied_back), f"{run}/claims"
    )
    storage.write_parquet(
        reviewed.where(F.col("reject_reason").isNotNull()).select(
            "decision_id", "claim_id", "adjuster_id", "decision", "submitted_at", "reject_reason"
        ),
        f"{run}/rejected",
    )
    storage.commit(spark, run)
    return applied_back


def override_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.override_audit(_reviewed(spark, data_dir))


def decision_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.decision_revisions(_reviewed(spark, data_dir))


def adjuster_agreement_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.adjuster_agreement_by_tier(_reviewed(spark, data_dir))


def adjuster_workload(spark: SparkSession, data_dir: str) -> DataFrame:
    return review.adjuster_workload(_reviewed(spark, data_dir))


def review_turnaround(spark: SparkSession, data_dir: str) -> DataFrame:
    applied = review.apply_adjuster_decisions(_reviewed(spark, data_dir))
    return review.review_turnaround(applied, read_table(spark, data_dir, "score_log"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

VALIDATE_DECISIONS_SQL = """
WITH d AS (
  SELECT decision_id, trim(claim_id, ' \t\n\r') AS claim_id, trim(adjuster_id, ' \t\n\r') AS adjuster_id,
    decision, remarks FROM adjuster_decisions)
SELECT decision_id, claim_id, adjuster_id,
  CASE WHEN claim_id IS NULL OR claim_id NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL)
         THEN 'unknown_claim'
       WHEN decision IS NULL OR decision NOT IN ('Approve', 'Reject', 'Escalate_To_Senior_Adjuster',
                                                 'Refer_To_Special_Investigations_Unit') THEN 'invalid_decision'
       WHEN adjuster_id IS NULL OR adjuster_id = '' THEN 'blank_adjuster'
       WHEN remarks IS NULL OR trim(remarks, ' \t\n\r') = '' THEN 'blank_remarks'
  END AS reject_reason
FROM d
"""

REVIEWED_DECISIONS_CTE = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY ai_processed_at DESC, batch_id DESC) AS rn
    FROM score_log) WHERE rn = 1
), d AS (
  SELECT *, trim(claim_id, ' \t\n\r') AS cid, trim(adjuster_id, ' \t\n\r') AS aid FROM adjuster_decisions
), v AS (
  SELECT d.*,
    CASE WHEN cid IS NULL OR cid NOT IN (SELECT claim_id FROM claims WHERE claim_id IS NOT NULL) THEN 'unknown_claim'
         WHEN decision IS NULL OR decision NOT IN ('Approve', 'Reject', 'Escalate_To_Senior_Adjuster',
                                                   'Refer_To_Special_Investigations_Unit') THEN 'invalid_decision'
         WHEN aid IS NULL OR aid = '' THEN 'blank_adjuster'
         WHEN remarks IS NULL OR trim(remarks, ' \t\n\r') = '' THEN 'blank_remarks' END AS reject_reason
  FROM d
), a AS (
  SELECT v.*, cur.ai_recommended_action AS action, cur.ai_triage_category AS tier,
    contains(lower(replace(coalesce(cur.ai_recommended_action, ''), '_', ' ')),
             lower(replace(v.decision, '_', ' '))) AS agrees
  FROM v LEFT JOIN cur ON v.cid = cur.claim_id WHERE v.reject_reason IS NULL
), b AS (
  SELECT *,
    CASE WHEN NOT agrees AND coalesce(override_requested, false) THEN 'Yes' ELSE 'No' END AS overrode,
    CASE WHEN NOT agrees AND coalesce(override_requested, false) THEN coalesce(override_reason, '') ELSE '' END
      AS oreason
  FROM a
), w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY cid ORDER BY submitted_at DESC, decision_id DESC) AS wn FROM b)
  WHERE wn = 1
)
"""

DECISION_AGREEMENT_SQL = REVIEWED_DECISIONS_CTE + """
SELECT decision_id, cid AS claim_id, decision, agrees AS agrees_with_ai, overrode AS overrode_ai,
  oreason AS override_reason
FROM b
"""

OVERRIDE_AUDIT_SQL = REVIEWED_DECISIONS_CTE + """
SELECT decision_id, cid AS claim_id, aid AS adjuster_id, decision, action AS ai_recommended_action,
  overrode AS overrode_ai, oreason AS override_reason,
  overrode = 'Yes' AND trim(oreason, ' \t\n\r') = '' AS reason_missing
FROM b WHERE NOT agrees
"""

APPLY_ADJUSTER_DECISIONS_SQL = REVIEWED_DECISIONS_CTE + """
SELECT cid AS claim_id, aid AS adjuster_id, decision AS adjuster_final_decision, remarks AS adjuster_remarks,
  overrode AS adjuster_overrode_ai, oreason AS adjuster_override_reason, submitted_at AS adjuster_reviewed_at,
  decision_id
FROM w
"""

ADJUSTER_AGREEMENT_BY_TIER_SQL = REVIEWED_DECISIONS_CTE + """
SELECT tier AS ai_triage_category, decision, CAST(count(*) AS BIGINT) AS decisions,
  CAST(count(*) FILTER (WHERE agrees) AS BIGINT) AS agreeing,
  CAST(count(*) FILTER (WHERE overrode = 'Yes') AS BIGINT) AS overrides,
  CAST(count(DISTINCT cid) AS BIGINT) AS claims
FROM b GROUP BY 1, 2
"""

DECISION_REVISIONS_SQL = REVIEWED_DECISIONS_CTE + """
, o AS (
  SELECT cid, decision, submitted_at, decision_id,
    row_number() OVER (PARTITION BY cid ORDER BY submitted_at, decision_id) AS up,
    row_number() OVER (PARTITION BY cid ORDER BY submitted_at DESC, decision_id DESC) AS down,
    count(*) OVER (PARTITION BY cid) AS n
  FROM b)
SELECT f.cid AS claim_id, CAST(f.n AS BIGINT) AS decisions, f.decision AS first_decision,
  l.decision AS final_decision, f.decision <> l.decision AS changed,
  EXISTS (SELECT 1 FROM b x JOIN b y ON x.cid = y.cid
          WHERE x.cid = f.cid AND y.decision_id > x.decision_id AND y.submitted_at < x.submitted_at) AS out_of_order
FROM o f JOIN o l ON f.cid = l.cid AND l.down = 1
WHERE f.up = 1 AND f.n >= 2
"""

REVIEW_TURNAROUND_SQL = REVIEWED_DECISIONS_CTE + """
, h AS (
  SELECT cur.ai_triage_category AS tier,
    date_diff('microsecond', cur.ai_processed_at, w.submitted_at) / 3600000000.0 AS hours
  FROM w JOIN cur ON w.cid = cur.claim_id)
SELECT tier AS ai_triage_category, CAST(count(*) AS BIGINT) AS claims, avg(hours) AS avg_hours,
  max(hours) AS max_hours, CAST(count(*) FILTER (WHERE hours < 0) AS BIGINT) AS reviewed_before_scoring
FROM h GROUP BY 1
"""
