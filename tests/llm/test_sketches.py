"""Near copies among short texts: sketches may rule out pairs, but never a link."""

from __future__ import annotations

import random
from itertools import combinations

import numpy as np

from claimwright.llm import similar, sketches
from claimwright.llm.narratives import narrative_groups
from claimwright.llm.similar import similar_documents
from tests.llm.test_similar import _expected


def test_only_likely_copies_are_compared(spark, monkeypatch):
    # Narratives made up for the test: each shares its rare sentences with others, but only the last two are near copies.
    rng = random.Random(3)
    sentences = [" ".join(f"s{i}w{k}" for k in range(9)) for i in range(40)]
    rows = [(f"C{i:03}", ". ".join(rng.sample(sentences, 6))) for i in range(120)]
    rows += [("D1", "a story of its own " + rows[0][1]), ("D2", "a story of its own " + rows[0][1] + " indeed")]
    fetched, compare = [], similar.linked_pairs

    def spy(docs, key, text, width, groups, percent):
        fetched.append(groups.select("id").distinct().count())
        return compare(docs, key, text, width, groups, percent)

    monkeypatch.setattr(similar, "linked_pairs", spy)
    got = {r.claim_id: r.group_id for r in narrative_groups(spark.createDataFrame(rows, "claim_id string, claim_narrative string")).collect()}
    assert got == {"C000": "C000", "D1": "C000", "D2": "C000"}
    assert fetched[0] <= 6


def test_short_texts_link_as_others_do(spark, monkeypatch):
    monkeypatch.setattr(sketches, "ROWS_AT_ONCE", 50)
    rng = random.Random(6)
    base = [[f"w{rng.randrange(80)}" for _ in range(rng.randrange(3, 120))] for _ in range(15)]
    rows = [(200, None), (201, " "), (202, "lorem " * 900), (203, "lorem " * 800)]
    rows += [(300 + i, " ".join(f"v{k}" for k in range(i * 9, 700))) for i in range(4)]
    for i in range(120):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r["id"]: (r["n"], r["component"]) for r in similar_documents(docs, short=True).collect()}
    assert got == _expected(rows, 5, 80)


def test_sets_with_a_common_shingle_meet_in_parts():
    shingles = np.array([7, 8], np.uint64)
    for count in (sketches.PART_SETS, sketches.PART_SETS + 1, 4 * sketches.PART_SETS):
        blocks = [set(sketches.meeting_blocks(shingles[:1], np.array([count]), own).tolist()) for own in range(12)]
        assert all(a & b for a, b in combinations(blocks, 2))
        assert len(set().union(*blocks)) == {1: 1, 2: 1, 4: 6}[-(-count // sketches.PART_SETS)]
    rare = sketches.meeting_blocks(shingles, np.array([1, 4 * sketches.PART_SETS]), 5).tolist()
    assert rare[0] == 7 and len(rare) == 4
