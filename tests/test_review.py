"""Adjuster decisions against a plain-pandas model of the same rules."""

from __future__ import annotations

import datetime as dt


from claimwright import rules as R
from claimwright.operators import review
from claimwright.operators.scores import current_scores
from claimwright.sources.tables import read_table
from tests.conftest import data_dir


def _strip(s):
    return None if s is None else s.strip()


def test_applied_decision_is_last_valid(spark):
    folder = data_dir("odd")
    decisions = read_table(spark, folder, "adjuster_decisions")
    claims = read_table(spark, folder, "claims")
    score_log = read_table(spark, folder, "score_log")
    reviewed = review.reviewed_decisions(decisions, claims, score_log)
    applied = {r["claim_id"]: r for r in review.apply_adjuster_decisions(reviewed).collect()}

    d = decisions.toPandas()
    ids = set(claims.toPandas().claim_id.dropna())
    actions = {r["claim_id"]: r["ai_recommended_action"] for r in current_scores(score_log).collect()}
    d["cid"] = d.claim_id.map(_strip)
    d["aid"] = d.adjuster_id.map(_strip)
    valid = d[d.cid.isin(ids) & d.decision.isin(R.DECISIONS) & d.aid.fillna("").ne("")
              & d.remarks.map(lambda s: s is not None and s.strip() != "")]
    expected = {}
    for cid, grp in valid.groupby("cid"):
        win = grp.sort_values(["submitted_at", "decision_id"]).iloc[-1]
        action = (actions.get(cid) or "").lower().replace("_", " ")
        agrees = win.decision.lower().replace("_", " ") in action
        overrode = "Yes" if (not agrees and win.override_requested is True) else "No"
        expected[cid] = (win.decision_id, win.decision, win.aid, overrode)
    assert set(applied) == set(expected)
    for cid, (did, dec, aid, overrode) in expected.items():
        row = applied[cid]
        assert (row["decision_id"], row["adjuster_final_decision"], row["adjuster_id"],
                row["adjuster_overrode_ai"]) == (did, dec, aid, overrode), cid


def test_out_of_order_and_revisions(spark):
    # Made-up submissions: claim A revised with an earlier timestamp.
    rows = [
        (1, "A", "ADJ1", "Approve", "ok", False, None, dt.datetime(2024, 1, 2)),
        (2, "A", "ADJ1", "Reject", "ok", False, None, dt.datetime(2024, 1, 1)),
        (3, "B", "ADJ2", "Approve", "ok", True, None, dt.datetime(2024, 1, 1)),
        (4, "B", "ADJ2", "Escalate_To_Senior_Adjuster", "ok", True, "why", dt.datetime(2024, 1, 1)),
    ]
    decisions = spark.createDataFrame(rows, "decision_id bigint, claim_id string, adjuster_id string, decision "
                                      "string, remarks string, override_requested boolean, override_reason string, "
                                      "submitted_at timestamp_ntz")
    claims = spark.createDataFrame([("A",), ("B",)], "claim_id string")
    score_log = spark.createDataFrame(
        [(1, "B", 0.7, R.HIGH, "Escalation required. Escalate to senior adjuster.", dt.datetime(2023, 12, 1))],
        "batch_id bigint, claim_id string, ai_fraud_score double, ai_triage_category string, "
        "ai_recommended_action string, ai_processed_at timestamp_ntz",
    )
    reviewed = review.reviewed_decisions(decisions, claims, score_log)
    applied = {r["claim_id"]: r for r in review.apply_adjuster_decisions(reviewed).collect()}
    assert applied["A"]["adjuster_final_decision"] == "Approve"
    assert applied["B"]["decision_id"] == 4
    assert applied["B"]["adjuster_overrode_ai"] == "No"  # escalation agrees with a High action
    revisions = {r["claim_id"]: r for r in review.decision_revisions(reviewed).collect()}
    assert revisions["A"]["out_of_order"] is True and revisions["A"]["first_decision"] == "Reject"
    assert revisions["B"]["out_of_order"] is False and revisions["B"]["changed"] is True
