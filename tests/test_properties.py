"""Property tests: generated replies and landed fields against the plain-Python references."""

from __future__ import annotations

import datetime as dt
import json

import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from claimwright.functions.replies import with_parsed_reply
from tests.test_parse_reference import reference_parse

FLAG_VALUES = st.one_of(
    st.booleans(), st.none(), st.integers(-3, 3), st.floats(-2, 2, allow_nan=False),
    st.sampled_from(["yes", "No", " TRUE ", "f", "1", "0", "maybe", "on", "", "y"]),
    st.lists(st.booleans(), max_size=2), st.dictionaries(st.sampled_from(["a"]), st.booleans(), max_size=1),
)
NOTES = st.one_of(st.none(), st.text(max_size=30), st.integers(0, 99), st.just("x" * 4001))


@st.composite
def replies(draw):
    obj = {}
    if draw(st.booleans()):
        obj["narrative_inconsistent"] = draw(FLAG_VALUES)
    if draw(st.booleans()):
        obj["ai_initial_notes"] = draw(NOTES)
    if draw(st.booleans()):
        obj["ai_recommended_action"] = draw(st.one_of(st.none(), st.text(max_size=20), st.just("a" * 1001)))
    body = json.dumps(obj, indent=draw(st.sampled_from([None, 2])))
    shape = draw(st.sampled_from(["bare", "fence", "prose", "trailing", "cut", "dupe", "spaces", "scalar", "empty"]))
    if shape == "fence":
        return "```json\n" + body + "\n```"
    if shape == "prose":
        return "Here is my assessment.\n" + body
    if shape == "trailing":
        return body + " Thanks!"
    if shape == "cut":
        return body[: max(1, len(body) // 2)]
    if shape == "dupe" and obj:
        key = next(iter(obj))
        return body[:-1] + f', "{key}": null}}'
    if shape == "spaces":
        return "   " + body + "   "
    if shape == "scalar":
        return draw(st.sampled_from(["42", "null", '"text"', "[1, 2]", "true {\"narrative_inconsistent\": true}"]))
    if shape == "empty":
        return draw(st.sampled_from(["", "   ", None]))
    return body


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(replies(), min_size=20, max_size=60))
def test_generated_replies(spark, texts):
    # Made-up model replies for the test.
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, reply string")
    got = {r["i"]: r for r in with_parsed_reply(df, "reply").collect()}
    for i, text in enumerate(texts):
        ok, recovered, flag, notes, action, reason = reference_parse(text)
        row = got[i]
        assert (row["parsed"], row["recovered"], row["reject_reason"]) == (ok, recovered, reason), text
        assert row["narrative_inconsistent"] == flag, text
        if ok and isinstance(notes, str) and not notes.startswith(("{", "[")):
            assert row["initial_notes"] == notes, text


INT_TEXT = st.one_of(
    st.integers(-3_000_000_000, 3_000_000_000).map(str),
    st.sampled_from([" 42 ", "+7", "-0", "007", "1,000", "n/a", "4.0", "", "NULL", "None", "\t12\n", "1e3"]),
)
NUMBER_TEXT = st.one_of(
    st.floats(-1e7, 1e7, allow_nan=False).map(lambda f: f"{f:.2f}"),
    st.sampled_from(["12.", ".5", "+.5", "1,234.00", "n/a", " 3.50 ", "1e5", "-", "null", "?"]),
)
DATE_TEXT = st.one_of(
    st.dates(dt.date(1900, 1, 1), dt.date(2030, 12, 31)).map(lambda d: d.isoformat()),
    st.sampled_from(["2023-02-29", "2024-02-29", "2023/12/01", "01/17/2024", " 2024-01-05 ", "2024-1-5", "None"]),
)
DOCS_TEXT = st.one_of(
    st.lists(st.sampled_from(["Police_Report.pdf", "Other.pdf", "é.jpg"]), max_size=4).map(json.dumps),
    st.sampled_from(['["a", 1]', '["a"] x', '["a"', "[]", "{}", "[null]", "null", "", '"a"']),
)
TEXT = st.one_of(st.text(max_size=8), st.sampled_from(["?", "NULL", "null", "None", "", " Yes ", "x" * 120]))
