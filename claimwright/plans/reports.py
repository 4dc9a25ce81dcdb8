"""Claims-table reports, each a function of (spark, data_dir).

``data_dir`` is a folder holding the tables as ``<name>.parquet``.  The SQL
constants state what a report returns in plain SQL over the same tables
(DuckDB dialect) and serve as independent reference answers in tests.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimwright.operators import monitoring, profiling, reports, scoring
from claimwright.sources.tables import read_table

AS_OF = dt.date(2024, 2, 1)


def _claims(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "claims")


def triage_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Claims per rules-only triage tier with mean score and amount range."""
    return scoring.triage_summary(_claims(spark, data_dir))


def rule_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five structured rules and the partial score of every claims row."""
    return scoring.rule_flags(_claims(spark, data_dir))


def rules_only_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rules-only score, tier and routed status of every claims row."""
    return scoring.rules_only_score(_claims(spark, data_dir))


def score_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.score_histogram(_claims(spark, data_dir))


def tier_fraud_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.tier_fraud_crosstab(_claims(spark, data_dir))


def missing_documents_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.missing_documents_by_tier(_claims(spark, data_dir))


def document_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.document_check(_claims(spark, data_dir))


def recommended_action(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.recommended_action(_claims(spark, data_dir))


def rule_fraud_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    return scoring.rule_fraud_lift(_claims(spark, data_dir))


def claims_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.claims_dashboard(_claims(spark, data_dir))


def high_value_pending(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.high_value_pending(_claims(spark, data_dir), AS_OF, 50000)


def fraud_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.fraud_risk(_claims(spark, data_dir))


def policy_claim_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.policy_claim_totals(_claims(spark, data_dir))


def duplicate_claim_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_claim_ids(_claims(spark, data_dir))


def approx_amount_quantiles_by_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_amount_quantiles_by_tier(_claims(spark, data_dir))


def approx_distinct_claimants_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_claimants_by_state(_claims(spark, data_dir))


def approx_top_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.top_policies(_claims(spark, data_dir), 20)


def scoring_drift_by_prompt_version(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.scoring_drift_by_prompt_version(read_table(spark, data_dir, "score_log"))


def document_completeness_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return monitoring.document_completeness_trend(_claims(spark, data_dir))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB) over views named after the tables.

RULE_FLAGS_CTE = """
WITH flagged AS (
  SELECT *,
    coalesce(police_report_available IN ('NO', '?'), false) AS r1,
    coalesce(witnesses = 0, false) AS r2,
    coalesce(total_claim_amount_usd > 70000, false) AS r3,
    coalesce(bodily_injuries = 0 AND authorities_contacted = 'Ambulance', false) AS r4,
    coalesce(incident_hour_of_the_day BETWEEN 0 AND 5, false) AS r5
  FROM claims
), scored AS (
  SELECT *,
    CAST((CASE WHEN r1 THEN 25 ELSE 0 END + CASE WHEN r2 THEN 15 ELSE 0 END
        + CASE WHEN r3 THEN 20 ELSE 0 END + CASE WHEN r4 THEN 15 ELSE 0 END
        + CASE WHEN r5 THEN 10 ELSE 0 END) AS BIGINT) AS cents
  FROM flagged
), tiered AS (
  SELECT *,
    CASE WHEN cents >= 80 THEN 'Critical_Fraud_Suspected'
         WHEN cents >= 60 OR total_claim_amount_usd > 70000 THEN 'High_Escalate'
         WHEN cents >= 30 OR total_claim_amount_usd BETWEEN 25000 AND 70000 THEN 'Medium_Needs_Review'
         ELSE 'Low_Standard_Review' END AS triage_category
  FROM scored
)
"""

RULE_FLAGS_SQL = RULE_FLAGS_CTE + """
SELECT claim_id, r1, r2, r3, r4, r5, CAST(cents / 100.0 AS DECIMAL(3,2)) AS partial_score FROM tiered
"""

RULES_ONLY_SCORE_SQL = RULE_FLAGS_CTE + """
SELECT claim_id, CAST(cents AS DOUBLE) / 100 AS fraud_score, triage_category,
  CASE triage_category WHEN 'Low_Standard_Review' THEN 'Pending_Approval'
    WHEN 'Medium_Needs_Review' THEN 'Under_Review' WHEN 'High_Escalate' THEN 'Escalated'
    ELSE 'Fraud_Investigation' END AS processing_status
FROM tiered
"""

TRIAGE_SUMMARY_SQL = RULE_FLAGS_CTE + """
, agg AS (
  SELECT triage_category, count(*) AS claim_count,
    CAST(floor((2 * sum(cents) + count(*)) / (2.0 * count(*))) AS DOUBLE) / 100 AS avg_fraud_score,
    min(total_claim_amount_usd) AS min_amount, max(total_claim_amount_usd) AS max_amount
  FROM tiered GROUP BY triage_category
)
SELECT triage_category, CAST(claim_count AS BIGINT) AS claim_count, avg_fraud_score, min_amount, max_amount,
  CAST(row_number() OVER (ORDER BY avg_fraud_score DESC, triage_category) AS INTEGER) AS rank
FROM agg
"""

SCORE_HISTOGRAM_SQL = RULE_FLAGS_CTE + """
SELECT CAST(cents AS DOUBLE) / 100 AS fraud_score, triage_category, CAST(count(*) AS BIGINT) AS claims
FROM tiered GROUP BY ALL
"""

TIER_FRAUD_CROSSTAB_SQL = RULE_FLAGS_CTE + """
SELECT triage_category, fraud_reported, CAST(count(*) AS BIGINT) AS claims,
  count(*) / sum(count(*)) OVER (PARTITION BY triage_category) AS share
FROM tiered GROUP BY triage_category, fraud_reported
"""

RULE_FRAUD_LIFT_SQL = RULE_FLAGS_CTE + """
, labelled AS (SELECT * FROM flagged WHERE fraud_reported IN ('Y', 'N')),
long AS (
  SELECT 'r1' AS rule, r1 AS f, fraud_reported = 'Y' AS y FROM labelled UNION ALL
  SELECT 'r2', r2, fraud_reported = 'Y' FROM labelled UNION ALL
  SELECT 'r3', r3, fraud_reported = 'Y' FROM labelled UNION ALL
  SELECT 'r4', r4, fraud_reported = 'Y' FROM labelled UNION ALL
  SELECT 'r5', r5, fraud_reported = 'Y' FROM labelled
), c AS (
  SELECT rule, CAST(count(*) FILTER (WHERE f) AS BIGINT) AS fired,
    CAST(count(*) FILTER (WHERE f AND y) AS BIGINT) AS fired_fraud,
    CAST(count(*) FILTER (WHERE NOT f) AS BIGINT) AS not_fired,
    CAST(count(*) FILTER (WHERE NOT f AND y) AS BIGINT) AS not_fired_fraud
  FROM long GROUP BY rule
)
SELECT *, CASE WHEN fired > 0 THEN fired_fraud / fired END AS fraud_rate_fired,
  CASE WHEN not_fired > 0 THEN not_fired_fraud / not_fired END AS fraud_rate_not_fired,
  CASE WHEN fired > 0 AND not_fired > 0 AND not_fired_fraud > 0
       THEN (fired_fraud / fired) / (not_fired_fraud / not_fired) END AS lift
FROM c
"""

CLAIMS_DASHBOARD_SQL = """
WITH agg AS (
  SELECT incident_type, incident_severity, count(*) AS total_claims,
    sum(total_claim_amount_usd) AS total_value_usd, avg(total_claim_amount_usd) AS avg_value_usd,
    count(*) FILTER (WHERE fraud_reported = 'Y') AS fraud_count,
    count(*) FILTER (WHERE processing_status = 'Pending') AS pending_count
  FROM claims GROUP BY incident_type, incident_severity
)
SELECT incident_type, incident_severity, CAST(total_claims AS BIGINT) AS total_claims, total_value_usd,
  avg_value_usd, CAST(fraud_count AS BIGINT) AS fraud_count,
  CAST(floor((2000 * fraud_count + total_claims) / (2.0 * total_claims)) AS DOUBLE) / 10 AS fraud_pct,
  CAST(pending_count AS BIGINT) AS pending_count,
  CAST(rank() OVER (ORDER BY total_value_usd DESC NULLS LAST) AS INTEGER) AS rank
FROM agg
"""

HIGH_VALUE_PENDING_SQL = """
SELECT claim_id, claimant_name, incident_type, incident_severity, total_claim_amount_usd, incident_state,
  incident_city, fraud_reported, CAST(DATE '2024-02-01' - incident_date AS INTEGER) AS days_since_incident,
  CAST(rank() OVER (ORDER BY total_claim_amount_usd DESC NULLS LAST, claim_id ASC NULLS LAST) AS INTEGER) AS rank
FROM claims WHERE processing_status = 'Pending' AND total_claim_amount_usd > 50000
"""

FRAUD_RISK_SQL = """
SELECT claim_id, claimant_name, incident_type, total_claim_amount_usd, incident_state, months_as_customer,
  witnesses, police_report_available, bodily_injuries,
  CAST(rank() OVER (ORDER BY total_claim_amount_usd DESC NULLS LAST, claim_id ASC NULLS LAST) AS INTEGER) AS rank
FROM claims WHERE fraud_reported = 'Y'
"""

POLICY_CLAIM_TOTALS_SQL = """
SELECT policy_number, CAST(count(*) AS BIGINT) AS claim_rows, CAST(count(DISTINCT claim_id) AS BIGINT) AS distinct_claims,
  sum(total_claim_amount_usd) AS total_claim_amount_usd,
  CAST(count(*) FILTER (WHERE fraud_reported = 'Y') AS BIGINT) AS fraud_rows,
  min(incident_date) AS first_incident, max(incident_date) AS last_incident
FROM claims GROUP BY policy_number
"""

DUPLICATE_CLAIM_IDS_SQL = """
WITH whole AS (SELECT DISTINCT * FROM claims),
n AS (SELECT claim_id, count(*) AS row_count FROM claims GROUP BY claim_id),
d AS (SELECT claim_id, count(*) AS distinct_rows FROM whole GROUP BY claim_id)
SELECT n.claim_id, CAST(row_count AS BIGINT) AS row_count, CAST(distinct_rows AS BIGINT) AS distinct_rows,
  CASE WHEN n.claim_id IS NOT NULL THEN distinct_rows > 1 END AS conflicting
FROM n JOIN d ON n.claim_id IS NOT DISTINCT FROM d.claim_id
WHERE n.claim_id IS NULL OR row_count >= 2
"""

CHECKLIST_SQL = ("['Police_Report.pdf', 'Repair_Estimate.pdf', 'Medical_Bills.pdf', 'Witness_Statement.pdf', "
                 "'Damage_Photos.jpg', 'Vehicle_Registration.pdf', 'Drivers_License.pdf', 'Third_Party_Statement.pdf']")

DOCUMENTS_CTE = RULE_FLAGS_CTE + f"""
, docs AS (
  SELECT *, coalesce(nullif(array_to_string(submitted_docs, ', '), ''), 'None') AS docs_list,
    list_filter({CHECKLIST_SQL}, lambda x: NOT coalesce(list_contains(coalesce(submitted_docs, []), x), false))
      AS missing_documents
  FROM tiered
)
"""

DOCUMENT_CHECK_SQL = DOCUMENTS_CTE + """
SELECT claim_id, docs_list, missing_documents, CAST(len(missing_documents) AS INTEGER) AS missing_count FROM docs
"""

RECOMMENDED_ACTION_SQL = DOCUMENTS_CTE + """
, m AS (SELECT *, array_to_string(missing_documents, ', ') AS mt, len(missing_documents) > 0 AS has_m FROM docs)
SELECT claim_id, triage_category,
  CASE triage_category
    WHEN 'Low_Standard_Review' THEN 'Claim looks good for processing. Documents submitted: ' || docs_list || '. '
      || CASE WHEN has_m THEN 'However the following documents are missing: ' || mt
              || '. Request from claimant before approving.'
         ELSE 'All key documents are present. Recommend approval subject to adjuster review.' END
    ELSE CASE triage_category WHEN 'Medium_Needs_Review' THEN 'Additional review needed.'
           WHEN 'High_Escalate' THEN 'Escalation required.' ELSE 'Fraud suspected.' END
      || ' Documents submitted: ' || docs_list || '.'
      || CASE WHEN has_m THEN ' Missing documents: ' || mt || '.' ELSE '' END || ' '
      || CASE triage_category WHEN 'Medium_Needs_Review' THEN 'Schedule adjuster review call with claimant.'
           WHEN 'High_Escalate' THEN 'Escalate to senior adjuster. Do not process until fully reviewed.'
           ELSE 'Flag for Special Investigations Unit immediately. Suspend all claim processing.' END
  END AS recommended_action
FROM m
"""

MISSING_DOCUMENTS_BY_TIER_SQL = DOCUMENTS_CTE + f"""
, tiers AS (SELECT triage_category, count(*) AS tier_claims FROM docs GROUP BY triage_category),
pairs AS (SELECT triage_category, tier_claims, unnest({CHECKLIST_SQL}) AS document FROM tiers)
SELECT p.triage_category, p.document,
  CAST((SELECT count(*) FROM docs d WHERE d.triage_category = p.triage_category
        AND list_contains(d.missing_documents, p.document)) AS BIGINT) AS missing,
  CAST(p.tier_claims AS BIGINT) AS tier_claims,
  (SELECT count(*) FROM docs d WHERE d.triage_category = p.triage_category
        AND list_contains(d.missing_documents, p.document)) / p.tier_claims AS share
FROM pairs p
"""

SCORING_DRIFT_BY_PROMPT_VERSION_SQL = """
SELECT ai_prompt_version, CAST(date_trunc('month', ai_processed_at) AS DATE) AS scored_month,
  CAST(count(*) AS BIGINT) AS scores,
  CAST(round(avg(CAST(ai_fraud_score AS DECIMAL(24,10))), 2) AS DOUBLE) AS avg_fraud_score,
  count(*) FILTER (WHERE ai_triage_category = 'Critical_Fraud_Suspected') / count(*) AS critical_share,
  count(*) FILTER (WHERE ai_triage_category = 'High_Escalate') / count(*) AS high_share,
  count(*) FILTER (WHERE ai_triage_category = 'Medium_Needs_Review') / count(*) AS medium_share,
  count(*) FILTER (WHERE ai_triage_category = 'Low_Standard_Review') / count(*) AS low_share
FROM score_log GROUP BY 1, 2
"""

DOCUMENT_COMPLETENESS_TREND_SQL = DOCUMENTS_CTE + """
SELECT CAST(date_trunc('month', incident_date) AS DATE) AS incident_month, triage_category,
  CAST(count(*) AS BIGINT) AS claims, CAST(count(*) FILTER (WHERE len(missing_documents) = 0) AS BIGINT) AS complete,
  avg(len(missing_documents)) AS avg_missing_documents,
  count(*) FILTER (WHERE len(missing_documents) = 0) / count(*) AS complete_share
FROM docs GROUP BY 1, 2
"""
