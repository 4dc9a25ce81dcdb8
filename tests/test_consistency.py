"""Rule 6 and notes without a language model."""

from __future__ import annotations

import re
from claimwright.operators import learning
from claimwright.sources.storage import stored

COLUMNS = ("claim_id string, incident_type string, incident_severity string, total_claim_amount_usd double, "
           "claim_narrative string, police_report_text string")


def test_own_verdict_does_not_count(spark):
    rows = [(f"c{i}", i % 3 == 0, 0.9 if i % 3 else 0.1, 0.1 if i % 3 else 0.9) for i in range(300)] + [("x", None, None, None)]
    described = spark.createDataFrame([(r[0], r[2], r[3]) for r in rows], "claim_id string, own double, other double")
    def scores(changed):
        verdicts = spark.createDataFrame([(r[0], r[1] != (r[0] == changed)) for r in rows if r[1] is not None], "claim_id string, verdict boolean")
        features = learning.narrative_features(described, verdicts)
        return {r["claim_id"]: r["p"] for r in learning.held_out_probabilities(features, learning.LEANS, "p").collect()}
    before, after = scores(None), scores("c7")
    assert len(before) == 301 and abs(before["c7"] - after["c7"]) < 1e-6 and before["c3"] > 0.5 > before["c7"]
    assert any(abs(before[c] - after[c]) > 1e-6 for c in before)
