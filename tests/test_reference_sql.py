"""Each query against independent reference SQL over the same tables (DuckDB)."""

from __future__ import annotations

import pytest

from claimwright.plans import backlog, current, decisions, investigation, reports
from tests.compare import assert_same_rows
from tests.conftest import data_dir

CASES = {
    "triage_summary": (reports.triage_summary, reports.TRIAGE_SUMMARY_SQL),
    "rule_flags": (reports.rule_flags, reports.RULE_FLAGS_SQL),
    "rules_only_score": (reports.rules_only_score, reports.RULES_ONLY_SCORE_SQL),
    "score_histogram": (reports.score_histogram, reports.SCORE_HISTOGRAM_SQL),
    "tier_fraud_crosstab": (reports.tier_fraud_crosstab, reports.TIER_FRAUD_CROSSTAB_SQL),
    "rule_fraud_lift": (reports.rule_fraud_lift, reports.RULE_FRAUD_LIFT_SQL),
    "claims_dashboard": (reports.claims_dashboard, reports.CLAIMS_DASHBOARD_SQL),
    "high_value_pending": (reports.high_value_pending, reports.HIGH_VALUE_PENDING_SQL),
    "fraud_risk": (reports.fraud_risk, reports.FRAUD_RISK_SQL),
    "policy_claim_totals": (reports.policy_claim_totals, reports.POLICY_CLAIM_TOTALS_SQL),
    "duplicate_claim_ids": (reports.duplicate_claim_ids, reports.DUPLICATE_CLAIM_IDS_SQL),
    "latest_scores": (current.latest_scores, current.LATEST_SCORES_SQL),
    "review_queue": (current.review_queue, current.REVIEW_QUEUE_SQL),
    "filter_queue": (current.filter_queue, current.FILTER_QUEUE_SQL),
    "queue_kpis": (current.queue_kpis, current.QUEUE_KPIS_SQL),
    "claims_dashboard_current": (current.claims_dashboard_current, current.CLAIMS_DASHBOARD_CURRENT_SQL),
    "triage_distribution": (current.triage_distribution, current.TRIAGE_DISTRIBUTION_SQL),
    "decision_summary": (current.decision_summary, current.DECISION_SUMMARY_SQL),
    "rescoring_tier_transitions": (current.rescoring_tier_transitions, current.RESCORING_TIER_TRANSITIONS_SQL),
    "unscored_batch": (backlog.unscored_batch, backlog.UNSCORED_BATCH_SQL),
    "backlog_count": (backlog.backlog_count, backlog.BACKLOG_COUNT_SQL),
    "backlog_by_incident_month": (backlog.backlog_by_incident_month, backlog.BACKLOG_BY_INCIDENT_MONTH_SQL),
    "validate_decisions": (decisions.validate_decisions, decisions.VALIDATE_DECISIONS_SQL),
    "merge_score_results": (current.current_claims, current.MERGE_SCORE_RESULTS_SQL),
    "lookup_claims": (current.lookup_claims, current.LOOKUP_CLAIMS_SQL),
    "filter_options": (current.filter_options, current.FILTER_OPTIONS_SQL),
    "claim_detail": (current.claim_detail, current.CLAIM_DETAIL_SQL),
    "document_check": (reports.document_check, reports.DOCUMENT_CHECK_SQL),
    "recommended_action": (reports.recommended_action, reports.RECOMMENDED_ACTION_SQL),
    "missing_documents_by_tier": (reports.missing_documents_by_tier, reports.MISSING_DOCUMENTS_BY_TIER_SQL),
    "scoring_drift_by_prompt_version": (reports.scoring_drift_by_prompt_version,
                                        reports.SCORING_DRIFT_BY_PROMPT_VERSION_SQL),
    "document_completeness_trend": (reports.document_completeness_trend, reports.DOCUMENT_COMPLETENESS_TREND_SQL),
    "decision_agreement": (decisions.decision_agreement, decisions.DECISION_AGREEMENT_SQL),
    "override_audit": (decisions.override_audit, decisions.OVERRIDE_AUDIT_SQL),
    "apply_adjuster_decisions": (decisions.apply_adjuster_decisions, decisions.APPLY_ADJUSTER_DECISIONS_SQL),
    "adjuster_agreement_by_tier": (decisions.adjuster_agreement_by_tier, decisions.ADJUSTER_AGREEMENT_BY_TIER_SQL),
    "decision_revisions": (decisions.decision_revisions, decisions.DECISION_REVISIONS_SQL),
    "claim_history_by_claimant": (investigation.claim_history_by_claimant,
                                  investigation.CLAIM_HISTORY_BY_CLAIMANT_SQL),
    "claimant_networks": (investigation.claimant_networks, investigation.CLAIMANT_NETWORKS_SQL),
    "review_turnaround": (decisions.review_turnaround, decisions.REVIEW_TURNAROUND_SQL),
}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, folder):
    query, sql = CASES[name]
    path = data_dir(folder)
    assert_same_rows(query(spark, path), sql, path)
