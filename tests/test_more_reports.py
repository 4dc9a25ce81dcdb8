"""Further queries against plain-pandas versions of their definitions."""

from __future__ import annotations

import json
import math
from decimal import Decimal

import pandas as pd
import pytest
from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.operators import profiling, queue, review, scores
from claimwright.plans import backlog as PB
from claimwright.plans import current as PC
from claimwright.sources.tables import read_table
from tests.conftest import data_dir

FOLDER = "sf0.01"


@pytest.fixture(scope="module")
def tables(spark):
    d = data_dir(FOLDER)
    return {t: read_table(spark, d, t) for t in
            ["claims", "score_log", "model_replies", "adjuster_decisions", "claim_uploads"]}


def _current_frame(tables):
    return scores.merge_score_results(tables["claims"], tables["score_log"])


def test_review_sample_per_tier(spark, tables):
    current = _current_frame(tables).toPandas()
    cand = current[current.ai_fraud_score.notna() & current.ai_initial_notes.notna()
                   & current.ai_recommended_action.notna()]
    got = queue.review_sample(tables["claims"], tables["score_log"]).toPandas()
    for tier, k in queue.SAMPLE_QUOTAS.items():
        rows = cand[cand.ai_triage_category == tier].copy()
        if tier == R.HIGH:
            rows["_null"] = rows.total_claim_amount_usd.isna()
            rows = rows.sort_values(["_null", "total_claim_amount_usd", "claim_id"], ascending=[True, False, True])
            key = "total_claim_amount_usd"
        elif tier == R.LOW:
            rows = rows.sort_values(["ai_fraud_score", "claim_id"])
            key = "ai_fraud_score"
        else:
            rows = rows.sort_values(["ai_fraud_score", "claim_id"], ascending=[False, True])
            key = "ai_fraud_score"
        want = rows.head(k)
        mine = got[got.ai_triage_category == tier].sort_values("slot")
        assert list(mine.slot) == list(range(1, len(want) + 1))
        assert list(mine.claim_id) == list(want.claim_id), tier
        assert [None if pd.isna(v) else v for v in mine[key]] == [None if pd.isna(v) else v for v in want[key]]
    assert len(got) <= 50


def test_sample_of_repeated_claims_has_all_their_rows(spark, tables):
    one = tables["claims"].join(tables["score_log"].where("ai_triage_category = 'Low_Standard_Review'"), "claim_id", "left_semi").limit(1)
    claims = one.unionByName(one).unionByName(one.withColumn("insured_zip", F.lit("another"))).unionByName(
        one.withColumn("total_claim_amount_usd", F.lit(None).cast("double")))
    log = tables["score_log"].join(one, "claim_id", "left_semi").withColumns({"ai_initial_notes": F.lit("n"), "ai_recommended_action": F.lit("a")})
    rows = queue.review_sample(claims, log).collect()
    assert sorted(r["slot"] for r in rows) == [1, 2, 3, 4]
    assert sum(r["insured_zip"] == "another" for r in rows) == sum(r["total_claim_amount_usd"] is None for r in rows) == 1
    latest = queue.recently_processed(claims, log, 3).collect()
    assert sorted(r["rank"] for r in latest) == [1, 2, 3] and {r["notes_preview"] for r in latest} == {"n"}


def test_approximate_sketches_within_bounds(spark, tables):
    claims = tables["claims"]
    from claimwright.operators.scoring import rules_only_score

    tiers = rules_only_score(claims).toPandas()
    amounts = claims.select("claim_id", "total_claim_amount_usd").toPandas()
    frame = pd.concat([tiers.reset_index(drop=True), amounts[["total_claim_amount_usd"]]], axis=1)
    quant = {r["triage_category"]: r for r in profiling.approx_amount_quantiles_by_tier(claims).collect()}
    for tier, grp in frame[frame.total_claim_amount_usd.notna()].groupby("triage_category"):
        values = sorted(grp.total_claim_amount_usd)
        n = len(values)
        row = quant[tier]
        assert row["rows"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == row[col]]
            assert ranks and min(abs(r - target) for r in ranks) <= 0.01 * n + 1, (tier, col)
    pdf = claims.toPandas()
    est = {r["policy_state"]: r for r in profiling.approx_distinct_claimants_by_state(claims).collect()}
    for state, grp in pdf.groupby("policy_state", dropna=False):
        key = None if (isinstance(state, float) and math.isnan(state)) else state
        exact = grp.claimant_name.dropna().nunique()
        assert est[key]["claim_rows"] == len(grp)
        assert abs(est[key]["distinct_claimants"] - exact) <= 0.05 * exact + 1e-9
    top = profiling.top_policies(claims, 20).collect()
    counts = pdf.policy_number.dropna().value_counts()
    kth = sorted(counts, reverse=True)[min(19, len(counts) - 1)]
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    for r in top:
        assert r["approx_claims"] == counts[r["policy_number"]]
        assert counts[r["policy_number"]] >= kth


def test_score_backlog_is_rules_plus_first_reply(spark, tables):
    scored = PB.score_backlog(spark, data_dir(FOLDER)).collect()
    parsed = PB.parse_model_replies(spark, data_dir(FOLDER)).toPandas().sort_values("attempt_id")
    first = parsed.groupby("claim_id").head(1).set_index("claim_id")
    rules = PB.score_backlog_rules_only(spark, data_dir(FOLDER)).toPandas().set_index("claim_id")
    assert len(scored) > 0
    for r in scored:
        attempt = first.loc[r["claim_id"]]
        assert attempt.reject_reason is None
        flag = bool(attempt.narrative_inconsistent)
        base = Decimal(str(rules.loc[r["claim_id"]].ai_fraud_score))
        assert Decimal(str(r["ai_fraud_score"])) == base + (Decimal("0.15") if flag else 0)
        path = json.loads(r["ai_decision_path"])
        assert path["rules_fired"][5]["fired"] is flag
        assert r["ai_initial_notes"] == attempt.initial_notes


def test_current_claims_table_keeps_rows(spark, tables):
    table = PC.assemble_current_claims(spark, data_dir(FOLDER))
    assert table.count() == tables["claims"].count()
    assert len(table.columns) == 60
    reviewed = review.reviewed_decisions(tables["adjuster_decisions"], tables["claims"], tables["score_log"])
    applied = review.apply_adjuster_decisions(reviewed).count()
    decided_ids = table.where("adjuster_final_decision IS NOT NULL").select("claim_id").distinct().count()
    assert decided_ids == applied


def test_adjuster_workload(spark, tables):
    reviewed = review.reviewed_decisions(tables["adjuster_decisions"], tables["claims"], tables["score_log"])
    got = {(r["adjuster_id"], r["day"]): r for r in review.adjuster_workload(reviewed).collect()}
    rows = reviewed.toPandas()
    rows = rows[rows.adjuster_id.notna() & (rows.adjuster_id != "")]
    rows["day"] = rows.submitted_at.dt.date
    for (adj, day), grp in rows.groupby(["adjuster_id", "day"]):
        r = got[(adj, day)]
        valid = grp.reject_reason.isna()
        assert r["submissions"] == len(grp) and r["valid"] == int(valid.sum())
        assert r["claims"] == grp.claim_id.dropna().nunique()
        assert r["overrides"] == int((valid & (grp.overrode_ai == "Yes")).sum())
    assert len(got) == rows.groupby(["adjuster_id", "day"]).ngroups
