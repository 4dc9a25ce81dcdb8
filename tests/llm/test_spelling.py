"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import collections
import random
import re

import pytest

from claimwright.llm import spelling
from claimwright.llm.spelling import document_words, near_words, roots, spelling_forms


def _one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def _expected(occurrences):
    n = {w: c for w, c in collections.Counter(occurrences).items() if w and len(w) >= 5 and c >= 3}
    near = {w: sorted((x for x in n if _one_edit(w, x)), key=lambda x: (-n[x], x)) for w in n}
    form = {w: near[w][0] if near[w] and n[near[w][0]] >= 2 * n[w] else None for w in n}

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def _words(rng, letters, count):
    return sorted({"".join(rng.choice(letters) for _ in range(rng.randrange(5, 9))) for _ in range(count)})


@pytest.mark.parametrize("largest", [50_000, 7])
def test_forms_match_all_pairs(spark, monkeypatch, largest):
    monkeypatch.setattr(spelling, "LARGEST_GROUP", largest)
    rng = random.Random(3)
    words = _words(rng, "abé", 500) + ["aaaaa", "aaaaaa", "aaaaaaa", "baaaaa", "four", "counted", "countedd", "ounted"]
    occurrences = [w for w in words for _ in range(2 ** rng.randrange(7))] + [None]
    rng.shuffle(occurrences)
    df = spark.createDataFrame([(w, 1, "x") for w in occurrences], "word string, n int, root string")
    got = [tuple(r) for r in spelling_forms(df).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(got) == len(set(got)) and set(got) == _expected(occurrences)
    assert sum(r[1] is not None and r[2] != r[1] for r in got) > 5


def test_near_words_of_a_large_sorted_list(spark):
    rng = random.Random(4)
    words = _words(rng, "etaoin", 3000)
    got = {(r["word"], r["near"]) for r in near_words(spark.createDataFrame([(w, 1) for w in words], "word string, n long")).collect()}
    by_gap = collections.defaultdict(set)
    for w in words:
        for i in range(len(w)):
            by_gap[w[:i], w[i + 1 :]].add(w)
    expected = {(a, b) for group in by_gap.values() for a in group for b in group if a != b}
    known = set(words)
    for w in words:
        expected |= {pair for i in range(len(w)) if (s := w[:i] + w[i + 1 :]) in known for pair in ((w, s), (s, w))}
    assert got == expected


def test_words_of_documents(spark):
    texts = ["Ärger ÄRGER don't a×b naïve123Zoë", None, "", "42 --", "Ünder" * 20_000]
    got = collections.defaultdict(list)
    for r in document_words(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")).collect():
        got[r["doc_id"]].append(r["word"])
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    assert got == {i: [w.translate(lower) for w in re.findall("[A-Za-zÀ-ÿ]+", t)] for i, t in enumerate(texts) if t and t != "42 --"}


def test_roots_of_long_chains_and_no_words(spark):
    chain = [(f"w{i}", f"w{i + 1}") for i in range(21)]
    assert {tuple(r) for r in roots(spark.createDataFrame(chain, "word string, form string")).collect()} == {(w, "w21") for w, _ in chain}
    assert spelling_forms(spark.createDataFrame([], "word string")).collect() == []
