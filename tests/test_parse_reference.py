"""Reply parsing over whole reply tables against a plain-Python reading of the rules."""

from __future__ import annotations

import json
import re

import pytest

from claimwright.operators import inference as I
from claimwright.sources.tables import read_table
from tests.conftest import data_dir

TRUE = {"true", "t", "yes", "y", "1"}
FALSE = {"false", "f", "no", "n", "0"}


def _no_dupes(pairs):
    keys = [k for k, _ in pairs]
    if len(keys) != len(set(keys)):
        raise ValueError("duplicate key")
    return dict(pairs)


def _reject_constant(name):
    raise ValueError(name)


DECODER = json.JSONDecoder(object_pairs_hook=_no_dupes, parse_constant=_reject_constant)


def _first_value(text):
    try:
        value, _ = DECODER.raw_decode(text.lstrip(" \t\n\r"))
        return True, value
    except ValueError:
        return False, None


def reference_parse(reply):
    if reply is None:
        return False, False, None, None, None, "unparsed"
    ok, value = _first_value(reply.strip(" "))
    recovered = False
    if not ok:
        m = re.search(r"\{.*\}", reply, re.S)
        if m:
            ok, value = _first_value(m.group(0))
            recovered = ok
    if not ok:
        return False, False, None, None, None, "unparsed"
    obj = value if isinstance(value, dict) else {}
    flag, bad = False, False
    raw = obj.get("narrative_inconsistent")
    if isinstance(raw, bool):
        flag = raw
    elif isinstance(raw, (int, float)):
        flag = raw != 0
    elif isinstance(raw, str):
        s = raw.strip().lower()
        if s in TRUE:
            flag = True
        elif s in FALSE:
            flag = False
        else:
            bad = True
    elif raw is not None:
        bad = True

    def text(key):
        v = obj.get(key)
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"))

    notes, action = text("ai_initial_notes"), text("ai_recommended_action")
    reason = None
    if bad:
        reason = "flag_not_boolean"
    elif notes is not None and len(notes) > 4000:
        reason = "notes_too_long"
    elif action is not None and len(action) > 1000:
        reason = "action_too_long"
    return True, recovered, (flag if reason is None else None), notes, action, reason


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_parse_matches_reference(spark, folder):
    replies = read_table(spark, data_dir(folder), "model_replies")
    texts = {r["attempt_id"]: r["reply"] for r in replies.collect()}
    got = {r["attempt_id"]: r for r in I.parse_model_replies(replies).collect()}
    assert set(got) == set(texts)
    for attempt, reply in texts.items():
        ok, recovered, flag, notes, action, reason = reference_parse(reply)
        row = got[attempt]
        assert (row["parsed"], row["recovered"], row["reject_reason"]) == (ok, recovered, reason), reply
        assert row["narrative_inconsistent"] == flag, reply
        if ok:
            assert row["initial_notes"] == notes and row["model_action"] == action, reply
