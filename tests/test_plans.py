"""Plan checks: no Python in report plans, one JSON parse per row, pushdown reaches the scan."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from claimwright.functions.filters import where_once
from claimwright.operators import audit, queue
from claimwright.operators import reports as report_operators
from claimwright.plans import backlog, current, decisions, reports
from claimwright.sources.tables import read_table
from tests.conftest import data_dir

LAZY_QUERIES = [
    reports.rules_only_score, reports.claims_dashboard, reports.missing_documents_by_tier,
    reports.duplicate_claim_ids, reports.policy_claim_totals, current.claims_dashboard_current,
    current.claim_detail, current.filter_options, current.explain_rules, backlog.unscored_batch,
    backlog.parse_model_replies, decisions.adjuster_workload, decisions.override_audit,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda q: q.__name__)
def test_no_python_in_report_plans(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_decision_path_parsed_once(spark):
    log = read_table(spark, data_dir("sf0.001"), "score_log")
    plan = _plan(audit.audit_path_consistency(log))
    assert plan.count("parseJson") == 1


def test_filters_and_pruning_reach_the_scan(spark):
    cur = current.current_claims(spark, data_dir("sf0.001"))
    plan = _plan(cur.where(F.col("fraud_reported") == "Y").select("claim_id", "total_claim_amount_usd"))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line and "claims.parquet" in line]
    assert scans and all("EqualTo(fraud_reported,Y)" in s for s in scans)
    assert all("policy_bind_date" not in s for s in scans)


def test_where_once_keeps_the_same_rows(spark):
    df = spark.range(100).withColumn("x", F.col("id") % 7)
    assert sorted(where_once(df, F.col("x") > 3).collect()) == sorted(df.where("x > 3").collect())


def test_top_claims_are_chosen_without_their_texts(spark):
    claims, log = (read_table(spark, data_dir("sf0.001"), t) for t in ("claims", "score_log"))
    latest, slots = _plan(queue.latest_processed(claims, log)), _plan(queue.sample_slots(claims, log, queue.SAMPLE_QUOTAS))
    for plan in (latest, slots):
        assert not any(text in plan for text in ("claim_narrative", "police_report_text", "ai_decision_path"))
        # Notes are read only to see whether there are any.
        assert not any("ai_initial_notes" in line for line in plan.splitlines() if "Exchange" in line or "Aggregate" in line)
    assert "ai_initial_notes" not in latest


def test_report_views_rank_no_listing_in_one_task(spark):
    names = report_operators.register_views(spark, current.current_claims(spark, data_dir("sf0.001")))
    for name in names[1:]:
        ranks = [line for line in _plan(spark.table(name)).splitlines() if "Window [rank(" in line]
        assert ranks and all("windowspecdefinition(_range_part" in line for line in ranks)
