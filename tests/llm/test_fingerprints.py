"""Fingerprints against whole shingle sets."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from claimwright.llm.fingerprints import as_text, containment, fingerprint, merged, with_fingerprints


def _shingles(text, width=5):
    words = (text or "").lower().split()
    return {tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def test_containment_of_unequal_texts(spark):
    rng = random.Random(1)
    long = " ".join(f"w{rng.randrange(500)}" for _ in range(20_000))
    words = long.split()
    other = " ".join(f"v{rng.randrange(500)}" for _ in range(600))
    pairs = [(" ".join(words[5000:5600]), long), (" ".join(words[:300]) + " " + other, long), (other, long), (long, long)]
    df = with_fingerprints(spark.createDataFrame(pairs, "a string, b string"), {"a": "x", "b": "y"})
    got = [r[0] for r in df.select(containment(F.col("x"), F.col("y"))).collect()]
    exact = [len(_shingles(a) & _shingles(b)) / min(len(_shingles(a)), len(_shingles(b))) for a, b in pairs]
    assert got == pytest.approx(exact, abs=0.12) and got[0] == got[3] == 1 and got[2] == 0


def test_odd_texts(spark):
    texts = [None, "", " \n", "one", "One", "one two", "a b c d e f", "A b c  d\te f", "é " * 50_000]
    df = with_fingerprints(spark.createDataFrame([(t, 1) for t in texts], "text string, x int"), {"text": "sketch"})
    got = [r["sketch"] for r in df.collect()]
    assert got[0] == got[1] == got[2] == [] and got[3] == got[4] != got[5] and got[6] == got[7]
    assert all(len(s) >= 1 and min(s) > 0 for s in got[3:]) and len(got[8]) == 1
    alike = df.select(containment(F.col("sketch"), F.array().cast("array<long>"))).collect()
    assert [r[0] for r in alike] == [1, 1, 1] + [0] * 6
    assert df.select(as_text(F.col("sketch"))).first()[0] == ""
    assert with_fingerprints(df.limit(0), {"text": "s"}).collect() == []


def test_parts_merge_into_the_whole(spark):
    rng = random.Random(2)
    for size in (2, 5, 40):
        words = [f"w{rng.randrange(99)}" for _ in range(size * 6)]
        # Overlapping by four words, the parts have all shingles of the whole.
        parts = " ".join(words[: size * 3 + 4]), " ".join(words[size * 3 :]), " ".join(words)
        df = spark.createDataFrame([parts], "a string, b string, whole string")
        sketch = fingerprint()
        row = df.select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"), sketch(F.col("whole")).alias("whole")).select(
            merged(F.col("a"), F.col("b")), "whole").first()
        assert row[0] == row[1]
