"""Queries over claims with their committed scores, each a function of (spark, data_dir).

The current claims table is the base claims with each claim's current score
applied; it is recomputed from the immutable base and score log rather than
updated in place.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimwright.operators import audit, queue, reports, review, scores
from claimwright.schema import ADJUSTER_COLUMNS, SCORED_CLAIM_COLUMNS
from claimwright.sources import sinks
from claimwright.sources.tables import read_table

AS_OF = dt.date(2024, 2, 1)
CHECK_TRIAGE = "High_Escalate"
CHECK_INCIDENT_TYPE = "Multi-vehicle Collision"


def current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    claims = read_table(spark, data_dir, "claims")
    score_log = read_table(spark, data_dir, "score_log")
    return scores.merge_score_results(claims, score_log)


def latest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores.latest_scores(read_table(spark, data_dir, "score_log"))


def merge_score_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write claims with committed scores applied as a new version and read it back."""
    run = sinks.write_version(current_claims(spark, data_dir), "merged_claims")
    return sinks.read_version(spark, run)


def assemble_current_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 60-column claims table: committed scores and final adjuster decisions."""
    claims = read_table(spark, data_dir, "claims")
    score_log = read_table(spark, data_dir, "score_log")
    decisions = read_table(spark, data_dir, "adjuster_decisions")
    merged = scores.merge_score_results(claims, score_log)
    applied = review.apply_adjuster_decisions(review.reviewed_decisions(decisions, claims, score_log))
    return review_columns_applied(merged, applied)


def review_columns_applied(merged: DataFrame, applied: DataFrame) -> DataFrame:
    """Set the six adjuster columns on every row of each decided claim."""
    right = applied.drop("decision_id")
    joined = scores.left_join_on_claim(merged, right)
    return joined.select(*SCORED_CLAIM_COLUMNS, *ADJUSTER_COLUMNS)


def current_claims_table(spark: SparkSession, data_dir: str) -> DataFrame:
    run = sinks.write_version(assemble_current_claims(spark, data_dir), "current_claims")
    return sinks.read_version(spark, run)


def claims_dashboard_current(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claims_dashboard(current_claims(spark, data_dir))


def triage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.triage_distribution(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "score_log"))


def review_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue.review_queue(current_claims(spark, data_dir))


def filter_queue(spark: SparkSession, data_dir: str, triage: str = CHECK_TRIAGE,
                 incident_type: str = CHECK_INCIDENT_TYPE) -> DataFrame:
    return queue.filter_queue(review_queue(spark, data_dir), triage, incident_type)


def queue_kpis(spark: SparkSession, data_dir: str, triage: str = CHECK_TRIAGE,
               incident_type: str = CHECK_INCIDENT_TYPE) -> DataFrame:
    rows = queue.scored_rows(current_claims(spark, data_dir))
    return queue.queue_kpis(rows, triage, incident_type)


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue.filter_options(queue.scored_rows(current_claims(spark, data_dir)))


def lookup_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current claim rows for every claim id an adjuster decided on.

    The id set is applied to the claims and the score log before they are
    merged, so only the looked-up claims are joined and scored.
    """
    ids = read_table(spark, data_dir, "adjuster_decisions").select("claim_id").where(
        F.col("claim_id").isNotNull()
    ).distinct()
    claims = read_table(spark, data_dir, "claims").join(ids, "claim_id", "left_semi")
    score_log = read_table(spark, data_dir, "score_log").join(ids, "claim_id", "left_semi")
    return queue.lookup_claims(scores.merge_score_results(claims, score_log), ids)


def claim_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue.claim_detail(current_claims(spark, data_dir))


def decision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return queue.decision_summary(current_claims(spark, data_dir))


def recently_processed(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    return queue.recently_processed(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "score_log"), n)


def build_review_sample(spark: SparkSession, data_dir: str, table: str = "review_sample") -> DataFrame:
    """Build the portal's review sample and save it as a table, replacing the last one."""
    sample = queue.review_sample(read_table(spark, data_dir, "claims"), read_table(spark, data_dir, "score_log"))
    return sinks.save_table(sample, table)


def sample_triage_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tier distribution of the saved review sample (built first if need be)."""
    sample = build_review_sample(spark, data_dir)
    return reports.tier_distribution(sample)


def publish_report_views(spark: SparkSession, data_dir: str) -> DataFrame:
    names = reports.register_views(spark, current_claims(spark, data_dir), AS_OF, 50000)
    return reports.view_sizes(spark, names)


def explain_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.explain_rules(read_table(spark, data_dir, "score_log"))


def audit_path_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    return audit.audit_path_consistency(read_table(spark, data_dir, "score_log"))


def rescoring_tier_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """How re-scored claims moved between tiers from their first to their last score."""
    log = read_table(spark, data_dir, "score_log")
    order = F.struct("ai_processed_at", "batch_id")
    payload = F.struct("ai_prompt_version", "ai_triage_category", "ai_fraud_score")
    ends = log.groupBy("claim_id").agg(
        F.count(F.lit(1)).alias("_n"), F.min_by(payload, order).alias("_f"), F.max_by(payload, order).alias("_l")
    ).where(F.col("_n") >= 2)
    change = F.col("_l.ai_fraud_score") - F.col("_f.ai_fraud_score")
    return ends.groupBy(
        F.col("_f.ai_prompt_version").alias("from_version"), F.col("_l.ai_prompt_version").alias("to_version"),
        F.col("_f.ai_triage_category").alias("from_tier"), F.col("_l.ai_triage_category").alias("to_tier"),
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("claims"),
        F.avg(change).alias("avg_score_change"),
        F.count_if(change > 0).cast("bigint").alias("moved_up"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

CURRENT_SCORE_CTE = """
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY ai_processed_at DESC, batch_id DESC) AS rn
    FROM score_log) WHERE rn = 1
), merged AS (
  SELECT c.* EXCLUDE (processing_status),
    CASE WHEN s.claim_id IS NOT NULL THEN s.processing_status ELSE c.processing_status END AS processing_status,
    s.ai_initial_notes, s.ai_triage_category, s.ai_fraud_score, s.ai_recommended_action, s.ai_decision_path,
    s.ai_model_used, s.ai_prompt_version, s.ai_processed_at
  FROM claims c LEFT JOIN cur s ON c.claim_id = s.claim_id
)
"""

LATEST_SCORES_SQL = """
WITH ranked AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY ai_processed_at DESC, batch_id DESC) AS rn,
    count(*) OVER (PARTITION BY claim_id) AS times_scored,
    min(ai_processed_at) OVER (PARTITION BY claim_id) AS first_processed_at
  FROM score_log)
SELECT claim_id, batch_id, ai_fraud_score, ai_triage_category, processing_status, ai_model_used,
  ai_prompt_version, ai_processed_at, CAST(times_scored AS BIGINT) AS times_scored, first_processed_at
FROM ranked WHERE rn = 1
"""

REVIEW_QUEUE_SQL = CURRENT_SCORE_CTE + """
SELECT claim_id, claimant_name, incident_type, incident_severity, total_claim_amount_usd, ai_fraud_score,
  ai_triage_category, processing_status,
  CAST(rank() OVER (ORDER BY ai_fraud_score DESC, claim_id ASC) AS INTEGER) AS rank
FROM merged WHERE ai_fraud_score IS NOT NULL
"""

FILTER_QUEUE_SQL = "SELECT * FROM (" + REVIEW_QUEUE_SQL + """) q
WHERE ai_triage_category = 'High_Escalate' AND incident_type = 'Multi-vehicle Collision'
"""

QUEUE_KPIS_SQL = CURRENT_SCORE_CTE + """
SELECT CAST(count(*) AS BIGINT) AS total,
  CAST(count(*) FILTER (WHERE ai_triage_category = 'Critical_Fraud_Suspected') AS BIGINT) AS critical,
  CAST(count(*) FILTER (WHERE ai_triage_category = 'High_Escalate') AS BIGINT) AS high,
  CAST(count(*) FILTER (WHERE processing_status = 'Pending_Approval') AS BIGINT) AS pending_approval,
  CAST(count(*) FILTER (WHERE ai_triage_category = 'High_Escalate'
                        AND incident_type = 'Multi-vehicle Collision') AS BIGINT) AS showing
FROM merged WHERE ai_fraud_score IS NOT NULL
"""

CLAIMS_DASHBOARD_CURRENT_SQL = CURRENT_SCORE_CTE + """
, agg AS (
  SELECT incident_type, incident_severity, count(*) AS total_claims,
    sum(total_claim_amount_usd) AS total_value_usd, avg(total_claim_amount_usd) AS avg_value_usd,
    count(*) FILTER (WHERE fraud_reported = 'Y') AS fraud_count,
    count(*) FILTER (WHERE processing_status = 'Pending') AS pending_count
  FROM merged GROUP BY incident_type, incident_severity
)
SELECT incident_type, incident_severity, CAST(total_claims AS BIGINT) AS total_claims, total_value_usd,
  avg_value_usd, CAST(fraud_count AS BIGINT) AS fraud_count,
  CAST(floor((2000 * fraud_count + total_claims) / (2.0 * total_claims)) AS DOUBLE) / 10 AS fraud_pct,
  CAST(pending_count AS BIGINT) AS pending_count,
  CAST(rank() OVER (ORDER BY total_value_usd DESC NULLS LAST) AS INTEGER) AS rank
FROM agg
"""

TRIAGE_DISTRIBUTION_SQL = CURRENT_SCORE_CTE + """
, agg AS (
  SELECT ai_triage_category AS triage_category, count(*) AS claim_count,
    CAST(round(avg(CAST(ai_fraud_score AS DECIMAL(24,10))), 2) AS DOUBLE) AS avg_fraud_score,
    min(total_claim_amount_usd) AS min_amount, max(total_claim_amount_usd) AS max_amount
  FROM merged WHERE ai_fraud_score IS NOT NULL GROUP BY ai_triage_category
)
SELECT triage_category, CAST(claim_count AS BIGINT) AS claim_count, avg_fraud_score, min_amount, max_amount,
  CAST(row_number() OVER (ORDER BY avg_fraud_score DESC, triage_category) AS INTEGER) AS rank
FROM agg
"""

DECISION_SUMMARY_SQL = CURRENT_SCORE_CTE + """
SELECT claim_id, claimant_name, printf('%.2f', ai_fraud_score) AS score_text, ai_triage_category,
  coalesce(substr(nullif(ai_recommended_action, ''), 1, 40), 'N/A') AS action_preview
FROM merged WHERE ai_fraud_score IS NOT NULL
"""

RESCORING_TIER_TRANSITIONS_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY claim_id ORDER BY ai_processed_at, batch_id) AS a,
    row_number() OVER (PARTITION BY claim_id ORDER BY ai_processed_at DESC, batch_id DESC) AS d,
    count(*) OVER (PARTITION BY claim_id) AS n
  FROM score_log),
f AS (SELECT * FROM r WHERE a = 1 AND n >= 2), l AS (SELECT * FROM r WHERE d = 1 AND n >= 2)
SELECT f.ai_prompt_version AS from_version, l.ai_prompt_version AS to_version,
  f.ai_triage_category AS from_tier, l.ai_triage_category AS to_tier, CAST(count(*) AS BIGINT) AS claims,
  avg(l.ai_fraud_score - f.ai_fraud_score) AS avg_score_change,
  CAST(count(*) FILTER (WHERE l.ai_fraud_score > f.ai_fraud_score) AS BIGINT) AS moved_up
FROM f JOIN l USING (claim_id) GROUP BY ALL
"""

MERGE_SCORE_RESULTS_SQL = CURRENT_SCORE_CTE + "SELECT * FROM merged"

LOOKUP_CLAIMS_SQL = CURRENT_SCORE_CTE + """
SELECT * FROM merged
WHERE claim_id IN (SELECT claim_id FROM adjuster_decisions WHERE claim_id IS NOT NULL)
"""

FILTER_OPTIONS_SQL = CURRENT_SCORE_CTE + """
, q AS (SELECT * FROM merged WHERE ai_fraud_score IS NOT NULL),
v AS (
  SELECT DISTINCT 'triage' AS kind, ai_triage_category AS value FROM q WHERE ai_triage_category IS NOT NULL
  UNION ALL
  SELECT DISTINCT 'incident_type', incident_type FROM q WHERE incident_type IS NOT NULL)
SELECT kind, CAST(row_number() OVER (PARTITION BY kind ORDER BY value) + 1 AS INTEGER) AS position, value FROM v
UNION ALL SELECT 'triage', 1, 'All' UNION ALL SELECT 'incident_type', 1, 'All'
"""

CLAIM_DETAIL_SQL = CURRENT_SCORE_CTE + """
SELECT claim_id, claimant_name, incident_type, collision_type, incident_severity, incident_date, incident_state,
  incident_city, auto_make, auto_model, auto_year,
  CASE WHEN total_claim_amount_usd IS NOT NULL THEN format('${:,.2f}', total_claim_amount_usd) END AS amount_display,
  police_report_available, witnesses, bodily_injuries, ai_fraud_score AS fraud_score, ai_triage_category,
  coalesce(ai_initial_notes, '') AS notes,
  coalesce(nullif(ai_recommended_action, ''), 'N/A') AS action,
  coalesce(nullif(claim_narrative, ''), 'No narrative available.') AS narrative,
  coalesce(nullif(police_report_text, ''), 'No police report available.') AS police_report
FROM merged WHERE ai_fraud_score IS NOT NULL
"""
