"""The shingle join against a comparison of all pairs."""

from __future__ import annotations

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from claimwright.functions.components import components
from claimwright.llm import similar
from claimwright.llm.similar import hashed_sets, similar_documents
from claimwright.llm.words import shingle_sets


def _words(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "").split()


def _expected(rows, width, percent):
    sets = {}
    for i, text in rows:
        w = _words(text)
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= percent * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_components_match_all_pairs(spark, width, percent):
    rng = random.Random(5)
    base = [[f"w{rng.randrange(60)}" for _ in range(rng.randrange(5, 90))] for _ in range(12)]
    rows = []
    for i in range(90):
        words = list(rng.choice(base))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = f"x{rng.randrange(1000)}"
        rows.append((i, " ".join(words)))
    rows += [(100, None), (101, ""), (102, "one two"), (103, "One TWO"), (104, " \n\t "), (105, "one"), (106, "ÉÉ a b c d e f"),
             (107, "éé a b c d e f"), (108, "lorem " * 5000), (109, "lorem " * 4000)]
    # Columns named like the operator's own must not matter.
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in rows], "doc_id long, text string, n int, id int")
    got = {r["id"]: (r["n"], r["component"]) for r in similar_documents(docs, width=width, percent=percent).collect()}
    assert got == _expected(rows, width, percent)


def test_large_groups_link_as_small_ones_do(spark, monkeypatch):
    """Groups cut into blocks: most documents are like the hub, some only like each other."""
    monkeypatch.setattr(similar, "BLOCK_DOCUMENTS", 6)
    rng = random.Random(8)
    template = [f"t{i}" for i in range(60)]
    rows = []
    for i in range(70):
        words = template.copy()
        # A third of the documents are further away from the template, in a few steps that link to one another.
        for at in range(3 * (i % 9) if i % 3 == 0 else i % 2):
            words[at * 2] = f"x{at}"
        words[rng.randrange(40, 60)] = f"y{rng.randrange(4)}"
        rows.append((i, " ".join(words)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for width, percent in [(1, 80), (2, 85)]:
        got = {r["id"]: (r["n"], r["component"]) for r in similar_documents(docs, width=width, percent=percent).collect()}
        assert got == _expected(rows, width, percent)
        assert 1 < len({c for _, c in got.values()}) < 70


def test_no_documents_and_documents_without_ids(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similar_documents(empty).collect() == []
    rows = similar_documents(spark.createDataFrame([(None, "a b c d e f"), (1, "a b c d e f")], "doc_id long, text string"))
    assert {r["id"]: r["n"] for r in rows.collect()} == {None: 2, 1: 2}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(1, 40)] + [(100, i) for i in range(101, 140)] + [(7, 7)]
    got = {r["id"]: r["component"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 1 for i in range(1, 41)} | {i: 100 for i in range(100, 140)}


def test_sets_of_a_large_batch_take_little_memory():
    """Texts of about 10 MB together: what a task holds at once doesn't grow with the batch."""
    rng = np.random.default_rng(3)
    texts = pa.array([" ".join(f"w{i}" for i in rng.integers(0, 10**6, 700)) for _ in range(1900)] + [None, ""])
    batch = pa.RecordBatch.from_arrays([pa.array(range(len(texts)), pa.int64()), texts], ["id", "text"])
    tracemalloc.start()
    try:
        parts = [(len(part), sum(map(len, part["shingles"]))) for part in hashed_sets(iter([batch]), 4)]
        assert tracemalloc.get_traced_memory()[1] < 40e6
    finally:
        tracemalloc.stop()
    assert len(parts) > 3 and max(n for _, n in parts) < similar.SENT_SHINGLES + 700
    got = pa.Table.from_batches(hashed_sets(iter([batch]), 4))
    assert got["id"].to_pylist() == list(range(len(texts)))
    for found, wanted in zip(got["shingles"], shingle_sets(texts, 4), strict=True):
        assert np.array_equal(found.values.to_numpy(), wanted.view(np.int64))
