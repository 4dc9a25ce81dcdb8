"""Decision-path unpacking and audit checks against plain-Python JSON reading."""

from __future__ import annotations

import json
from decimal import ROUND_HALF_UP, Decimal

import pytest

from claimwright.operators import audit
from claimwright.sources.tables import read_table
from tests.conftest import data_dir


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _load(text):
    """One JSON value at the start of the text; later text ignored; no repeated keys."""
    if text is None:
        return None, False
    try:
        value, _ = json.JSONDecoder(object_pairs_hook=_no_dupes).raw_decode(text.lstrip(" \t\n\r"))
        return value, True
    except ValueError:
        return None, False


def _entries(v):
    if isinstance(v, list):
        return v
    if isinstance(v, dict) and isinstance(v.get("rules_fired"), list):
        return v["rules_fired"]
    return None


def _get(e, *keys):
    if not isinstance(e, dict):
        return None
    for k in keys:
        if e.get(k) is not None:
            return e[k]
    return None


def _two(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def log(spark, request):
    return read_table(spark, data_dir(request.param), "score_log")


def test_explain_rules(spark, log):
    expected = set()
    for r in log.collect():
        v, ok = _load(r["ai_decision_path"])
        entries = _entries(v) if ok else None
        for i, e in enumerate(entries or []):
            w = _get(e, "weight", "score")
            fired = _get(e, "fired", "triggered")
            path_score = v.get("fraud_score") if isinstance(v, dict) else None
            expected.add((r["batch_id"], r["claim_id"], i + 1, _get(e, "rule", "rule_name") or "Unknown",
                          None if w is None else round(float(w), 9), bool(fired) if fired is not None else False,
                          None if path_score is None else round(float(path_score), 9),
                          v.get("triage_category") if isinstance(v, dict) else None))
    got = {(r[0], r[1], r[2], r[3], None if r[4] is None else round(r[4], 9), r[5],
            None if r[6] is None else round(r[6], 9), r[7]) for r in audit.explain_rules(log).collect()}
    assert got == expected


def test_audit_path_consistency(spark, log):
    expected = {}
    for r in log.collect():
        text = r["ai_decision_path"]
        v, ok = _load(text)
        stored = _two(r["ai_fraud_score"])
        if text is None:
            issue = "missing"
        elif not ok:
            issue = "invalid"
        elif isinstance(v, list):
            issue = "legacy_list"
        elif _entries(v) is None or len(_entries(v)) != 6:
            issue = "entry_count"
        elif _two(v.get("fraud_score")) != stored:
            issue = "score_mismatch"
        elif sum((_two(_get(e, "weight", "score") or 0) if _get(e, "fired", "triggered") else Decimal("0")
                  for e in _entries(v)), Decimal("0")).quantize(Decimal("0.01")) != stored:
            issue = "weight_sum_mismatch"
        elif v.get("triage_category") != r["ai_triage_category"]:
            issue = "tier_mismatch"
        else:
            issue = None
        if issue:
            expected[(r["batch_id"], r["claim_id"])] = issue
    got = {(r["batch_id"], r["claim_id"]): r["issue"] for r in audit.audit_path_consistency(log).collect()}
    assert got == expected
