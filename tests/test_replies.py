"""Reply parsing: direct JSON, recovery from prose or fences, flags and reasons."""

from __future__ import annotations

import pytest

from claimwright.functions.replies import with_parsed_reply

# Each case: reply text -> (parsed, recovered, flag, reject_reason).  The
# replies are made up for the test.
CASES = [
    (None, (False, False, None, "unparsed")),
    ("", (False, False, None, "unparsed")),
    ("   ", (False, False, None, "unparsed")),
    ('{"narrative_inconsistent":tr', (False, False, None, "unparsed")),
    ("{'narrative_inconsistent':true}", (False, False, None, "unparsed")),
    ('{"narrative_inconsistent":true,}', (False, False, None, "unparsed")),
    ('{"narrative_inconsistent":true,"narrative_inconsistent":false}', (False, False, None, "unparsed")),
    ("{}", (True, False, False, None)),
    ('{"narrative_inconsistent":null}', (True, False, False, None)),
    ("null", (True, False, False, None)),
    ("42", (True, False, False, None)),
    ('"hi"', (True, False, False, None)),
    ('[{"narrative_inconsistent":true}]', (True, False, False, None)),
    ('{"narrative_inconsistent":"yes"}', (True, False, True, None)),
    ('{"narrative_inconsistent":" No "}', (True, False, False, None)),
    ('{"narrative_inconsistent":1}', (True, False, True, None)),
    ('{"narrative_inconsistent":0}', (True, False, False, None)),
    ('{"narrative_inconsistent":"maybe"}', (True, False, None, "flag_not_boolean")),
    ('{"narrative_inconsistent":"on"}', (True, False, None, "flag_not_boolean")),
    ('{"narrative_inconsistent":[true]}', (True, False, None, "flag_not_boolean")),
    ('{"narrative_inconsistent":true} trailing', (True, False, True, None)),
    ('{"narrative_inconsistent":true} {"narrative_inconsistent":false}', (True, False, True, None)),
    ('true {"narrative_inconsistent":true}', (True, False, False, None)),
    ('Here is my answer.\n{"narrative_inconsistent": true}', (True, True, True, None)),
    ('```json\n{\n  "narrative_inconsistent": false\n}\n```', (True, True, False, None)),
    ('  \n{"narrative_inconsistent": true}  ', (True, False, True, None)),
    ('{"narrative_inconsistent": true, "ai_initial_notes": "' + "x" * 4001 + '"}',
     (True, False, None, "notes_too_long")),
    ('{"narrative_inconsistent": true, "ai_recommended_action": "' + "x" * 1001 + '"}',
     (True, False, None, "action_too_long")),
]


@pytest.fixture(scope="module")
def parsed(spark):
    df = spark.createDataFrame([(i, r) for i, (r, _) in enumerate(CASES)], "i int, reply string")
    rows = with_parsed_reply(df, "reply").collect()
    return {r["i"]: r for r in rows}


@pytest.mark.parametrize("i", range(len(CASES)))
def test_reply_case(parsed, i):
    reply, (ok, recovered, flag, reason) = CASES[i]
    row = parsed[i]
    assert row["parsed"] is ok, reply
    assert row["recovered"] is recovered, reply
    assert row["reject_reason"] == reason, reply
    assert row["narrative_inconsistent"] == flag, reply


def test_notes_and_action_values(spark):
    df = spark.createDataFrame(
        [('{"ai_initial_notes": "Short note.", "ai_recommended_action": {"b": 1, "a": [1, 2]}}',),
         ('{"ai_initial_notes": null}',), ('{"ai_initial_notes": 12}',)],
        "reply string",
    )
    rows = with_parsed_reply(df, "reply").collect()
    assert rows[0]["initial_notes"] == "Short note."
    assert rows[0]["model_action"] is not None and '"a":[1,2]' in rows[0]["model_action"]
    assert rows[1]["initial_notes"] is None
    assert rows[2]["initial_notes"] == "12"
