"""Reused narratives against a comparison of all pairs."""

from __future__ import annotations

import re
from itertools import combinations

from claimwright.llm.narratives import narrative_groups

STORY = " ".join(f"word{i}" for i in range(40))


def phrases(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_groups_equal_all_pairs(spark):
    # Narratives made up for the test: copies, near copies, a chain, short and missing ones.
    near = STORY + " then more"
    rows = [("C1", STORY), ("C2", STORY.upper().replace(" ", ", ")), ("C3", near), ("C3", near), ("C4", near + " and more still"),
            ("C5", "too short a story"), ("C6", "too short a story"), ("C7", None), (None, STORY),
            ("C8", "Ärger über fünf nasse Straßen im Ort"), ("C9", "ärger ÜBER fünf: nasse Straßen im Ort!"),
            ("D1", STORY), ("D1", "a second story of six words"), ("D2", "A second story of six words."), ("D3", "")]
    root = {c: c for c, _ in rows if c}

    def find(c):
        return c if root[c] == c else find(root[c])

    for (a, x), (b, y) in combinations([r for r in rows if r[0]], 2):
        p, q = phrases(x), phrases(y)
        if p and q and 5 * len(p & q) >= 4 * len(p | q):
            low, high = sorted([find(a), find(b)])
            root[high] = low
    groups = {c: find(c) for c in root}
    sizes = {g: list(groups.values()).count(g) for g in groups.values()}
    claims = spark.createDataFrame(rows, "claim_id string, claim_narrative string")
    got = {r.claim_id: (r.group_id, r.group_claims) for r in narrative_groups(claims).collect()}
    assert got == {c: (g, sizes[g]) for c, g in groups.items() if sizes[g] > 1}
    assert narrative_groups(claims.limit(0)).count() == 0
