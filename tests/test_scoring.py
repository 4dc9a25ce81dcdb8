"""Rule flags, exact scores, tiers and routing against a brute-force model."""

from __future__ import annotations

import itertools
from decimal import Decimal

from pyspark.sql import functions as F

from claimwright import rules as R
from claimwright.operators import inference as I
from claimwright.operators import scoring as SC
from claimwright.schema import CLAIMS_SCHEMA

WEIGHTS = [Decimal("0.25"), Decimal("0.15"), Decimal("0.20"), Decimal("0.15"), Decimal("0.10")]


def _tier(score: Decimal, amount):
    if score >= Decimal("0.80"):
        return R.CRITICAL
    if score >= Decimal("0.60") or (amount is not None and amount > 70000):
        return R.HIGH
    if score >= Decimal("0.30") or (amount is not None and 25000 <= amount <= 70000):
        return R.MEDIUM
    return R.LOW


def _claim(claim_id, police="YES", witnesses=1, amount=1000.0, injuries=1, authorities="Police", hour=12):
    row = {f.name: None for f in CLAIMS_SCHEMA.fields}
    row.update(claim_id=claim_id, police_report_available=police, witnesses=witnesses,
               total_claim_amount_usd=amount, bodily_injuries=injuries, authorities_contacted=authorities,
               incident_hour_of_the_day=hour)
    return row


def _combo_rows():
    rows, expected = [], {}
    for n, bits in enumerate(itertools.product([False, True], repeat=5)):
        for amount_kind, base_amount in [("small", 1000.0), ("band", 25000.0), ("edge", 70000.0)]:
            r1, r2, r3, r4, r5 = bits
            amount = 70000.01 if r3 else base_amount
            cid = f"C{n:02d}-{amount_kind}"
            rows.append(_claim(cid, police="?" if r1 else "YES", witnesses=0 if r2 else 1, amount=amount,
                               injuries=0 if r4 else 1, authorities="Ambulance" if r4 else "Police",
                               hour=5 if r5 else 6))
            score = sum((w for w, b in zip(WEIGHTS, bits) if b), Decimal("0.00"))
            expected[cid] = (score, _tier(score, amount))
    return rows, expected


def test_all_rule_combinations(spark):
    rows, expected = _combo_rows()
    df = spark.createDataFrame(rows, CLAIMS_SCHEMA)
    got = {r["claim_id"]: r for r in SC.rules_only_score(df).collect()}
    assert len(got) == len(expected)
    for cid, (score, tier) in expected.items():
        assert got[cid]["fraud_score"] == float(score), cid
        assert got[cid]["triage_category"] == tier, cid
        assert got[cid]["processing_status"] == R.TIER_STATUS[tier], cid


def test_score_only_tiers_count(spark):
    # Among the 32 structured combinations plus the narrative rule, by score alone.
    counts = {t: 0 for t in R.TIERS}
    for bits in itertools.product([False, True], repeat=6):
        weights = WEIGHTS + [Decimal("0.15")]
        score = min(sum((w for w, b in zip(weights, bits) if b), Decimal("0")), Decimal("1.00"))
        counts[_tier(score, None)] += 1
    assert counts == {R.LOW: 10, R.MEDIUM: 30, R.HIGH: 18, R.CRITICAL: 6}


def test_hand_made_cases(spark):
    cases = {
        "none": (_claim("none"), 0.0, R.LOW),
        "nulls": ({**_claim("nulls", police=None, witnesses=None, amount=None, injuries=None, authorities=None,
                            hour=None)}, 0.0, R.LOW),
        "just_below_band": (_claim("just_below_band", amount=24999.99), 0.0, R.LOW),
        "band_low": (_claim("band_low", amount=25000.0), 0.0, R.MEDIUM),
        "band_high": (_claim("band_high", amount=70000.0), 0.0, R.MEDIUM),
        "above": (_claim("above", amount=70000.01), 0.2, R.HIGH),
        "police_q": (_claim("police_q", police="?"), 0.25, R.LOW),
        "police_lower": (_claim("police_lower", police="no"), 0.0, R.LOW),
        "police_pad": (_claim("police_pad", police="NO "), 0.0, R.LOW),
        "hour0": (_claim("hour0", hour=0), 0.1, R.LOW),
        "hour5": (_claim("hour5", hour=5), 0.1, R.LOW),
        "hour6": (_claim("hour6", hour=6), 0.0, R.LOW),
    }
    df = spark.createDataFrame([c[0] for c in cases.values()], CLAIMS_SCHEMA)
    got = {r["claim_id"]: r for r in SC.rules_only_score(df).collect()}
    for cid, (_, score, tier) in cases.items():
        assert (got[cid]["fraud_score"], got[cid]["triage_category"]) == (score, tier), cid


def test_all_six_rules_reach_one(spark):
    row = _claim("all", police="NO", witnesses=0, amount=80000.0, injuries=0, authorities="Ambulance", hour=3)
    df = spark.createDataFrame([row], CLAIMS_SCHEMA)
    import datetime as dt

    scored = I.score_rows(df, F.lit(True), F.lit(None).cast("string"), F.lit("m"), F.lit("v"),
                          dt.datetime(2024, 2, 1)).first()
    assert scored["ai_fraud_score"] == 1.0
    assert scored["ai_triage_category"] == R.CRITICAL
    import json

    path = json.loads(scored["ai_decision_path"])
    assert [e["rule"] for e in path["rules_fired"]] == [label for _, label, _ in R.RULES]
    assert all(e["fired"] for e in path["rules_fired"])
    assert sum(Decimal(str(e["weight"])) for e in path["rules_fired"]) == Decimal("1.00")


def test_documents_and_action(spark):
    # Names outside the checklist, repeats, NULL elements and NULL lists.
    rows = [("a", ["Police_Report.pdf", "Police_Report.pdf", "Unknown.pdf", None]), ("b", None), ("c", []),
            ("d", list(R.DOCUMENT_CHECKLIST))]
    df = spark.createDataFrame(rows, "claim_id string, submitted_docs array<string>")
    got = {r["claim_id"]: r for r in SC.document_check(df).collect()}
    assert got["a"]["docs_list"] == "Police_Report.pdf, Police_Report.pdf, Unknown.pdf"
    assert got["a"]["missing_documents"] == R.DOCUMENT_CHECKLIST[1:]
    assert got["b"]["docs_list"] == "None" and got["b"]["missing_count"] == 8
    assert got["c"]["docs_list"] == "None" and got["c"]["missing_count"] == 8
    assert got["d"]["missing_documents"] == [] and got["d"]["missing_count"] == 0
